"""Field-level change detection for resubmitted items.

The report's Change label only indicates that an item already exists in the catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from shelfwatch.feed.items import get_keyed_rows
from shelfwatch.operators.ordered import OrderedGroups, distinct_rows
from shelfwatch.schemas import ARRIVAL_ORDER, LINEAGE, PRICE, TEXT

TEXT_FIELDS = ("item_name", "mfr_name", "part_number", "uom", "vendor_part_number")
PRICE_FIELDS = ("sell_price",)

_VALUE_COLUMNS = ("old_text", "new_text", "old_price", "new_price")


def item_field_changes(feed: DataFrame) -> DataFrame:
    """Return one row per field changed since the item's previous row, using exact comparison."""
    fields = (*TEXT_FIELDS, *PRICE_FIELDS)
    keyed_df = get_keyed_rows(feed).select("item_key", *ARRIVAL_ORDER, *fields)
    changed_df = (
        OrderedGroups.of(keyed_df, ["item_key"], ARRIVAL_ORDER, distinct_rows)
        .previous("before", *fields)
        .where(col("before") != struct(*fields))
        .rows()
    )
    field_diffs = array_compact(array(*map(_field_diff, fields)))
    return changed_df.select("*", inline(field_diffs)).select(
        *LINEAGE, "field", "item_key", *_VALUE_COLUMNS
    )


def _field_diff(field: str) -> Column:
    old, new = col(f"before.{field}"), col(field)
    if field in TEXT_FIELDS:
        values = [old, new] + [lit(None).cast(PRICE)] * 2
    else:
        values = [lit(None).cast(TEXT)] * 2 + [old, new]
    value_cols = (value.alias(name) for value, name in zip(values, _VALUE_COLUMNS))
    return when(~old.eqNullSafe(new), struct(lit(field).alias("field"), *value_cols))
