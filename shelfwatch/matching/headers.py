"""Suggest header mappings for renamed workbook columns.

Each column with an unknown header is scored against each expected column missing from its sheet:

* ``wording``: string similarity of the header to the expected header or one of its aliases;
* ``known_values``: the fraction of its values that occur in that column of the loaded feed;
* ``shape``: similarity of the two columns' value patterns (length and character classes).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    log2,
    map_from_arrays,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sqrt,
    transform,
    try_divide,
    upper,
    when,
)

from shelfwatch.feed.workbooks import (
    feed_rows,
    missing_headers,
    read_vendor_sheets,
    with_renamed_headers,
)
from shelfwatch.functions.text import folded
from shelfwatch.operators.joins import lookup_join, prefilter_by_keys
from shelfwatch.operators.skew import KeyProfile
from shelfwatch.schemas import FEED_HEADERS, PRICE, SHEET_COLUMNS
from shelfwatch.sources.sheets import cell_text
from shelfwatch.storage.scratch import materialize

# Common aliases for the expected columns in price lists.
HEADER_ALIASES = {
    "Item Number": ["item #", "item id", "item no", "stock number"],
    "Vendor Name": ["supplier", "vendor"],
    "Item Name": ["description", "product name", "title"],
    "Mfr Name": ["brand", "maker", "manufacturer"],
    "Part Number": ["mfr part number", "mpn", "part #", "part no"],
    "UOM": ["unit", "unit of issue", "unit of measure"],
    "Vendor Part Number": ["sku", "supplier part number", "vendor sku"],
    "Sell Price": ["price", "selling price", "unit price"],
    "Contract Number": ["contract", "contract #"],
    "BPA Number": ["agreement", "bpa"],
    "SIN": ["category code", "special item number"],
    "Price Category": ["price type", "pricing tier"],
    "Sched Price": ["contract price", "list price", "schedule price"],
    "Cost Price": ["cost", "purchase price", "unit cost"],
}

_WEIGHTS = {"wording": 0.5, "known_values": 0.3, "shape": 0.2}
_COLUMN_KEYS = ("file_name", "column_no", "header")


def suggest_header_mappings(
    records: DataFrame, feed: DataFrame, min_score: float = 0.4
) -> DataFrame:
    """Return the best ``suggested_header`` for each renamed column from ``read_vendor_sheets``.

    Scores range from 0 to 1. Unmatched columns are omitted, and each header is suggested at most
    once per file.
    """
    cells = _get_unknown_column_cells(records)
    cell_count = cells.count()
    feed_cells = _unpivot_feed(feed)
    join_keys = ["suggested_header", "value"]
    known_values = (
        prefilter_by_keys(feed_cells, cells, join_keys, cell_count)
        .distinct()
        .withColumn("known", lit(1))
    )

    pattern_counts = (
        lookup_join(
            cells,
            known_values,
            join_keys,
            "left",
            KeyProfile.of(cells, join_keys, cell_count),
        )
        .groupBy(
            *_COLUMN_KEYS,
            "suggested_header",
            _encode_value_pattern(col("value")).alias("looks")
        )
        .agg(count("value").alias("cells"), count("known").alias("known"))
        # Small enough to broadcast: 14 columns and at most a few thousand patterns.
        .join(
            broadcast(_compute_pattern_frequencies(feed_cells)),
            ["suggested_header", "looks"],
            "left",
        )
    )
    total_cells = F.sum("cells")
    overlap = F.sum(sqrt(col("cells") * col("share")))
    scored = (
        pattern_counts.groupBy(*_COLUMN_KEYS, "suggested_header")
        .agg(
            try_divide(F.sum("known"), total_cells).alias("known_values"),
            # Bhattacharyya coefficient of the two value pattern distributions.
            try_divide(overlap, sqrt(total_cells)).alias("shape"),
        )
        .fillna(0.0, ["known_values", "shape"])
        .withColumn(
            "wording", _header_similarity(col("header"), col("suggested_header"))
        )
        .withColumn(
            "score", sum(col(name) * weight for name, weight in _WEIGHTS.items())
        )
        .withColumns({name: F.round(name, 4) for name in ("score", *_WEIGHTS)})
        .where(col("score") >= min_score)
    )
    for partition_key, tiebreaker in (
        ("column_no", "suggested_header"),
        ("suggested_header", "column_no"),
    ):
        rank_window = Window.partitionBy("file_name", partition_key).orderBy(
            desc("score"), tiebreaker
        )
        scored = scored.withColumn("place", row_number().over(rank_window)).where(
            "place = 1"
        )
    return scored.select(*_COLUMN_KEYS, "suggested_header", "score", *_WEIGHTS)


def recover_renamed_columns(
    files: DataFrame, feed: DataFrame, min_score: float = 0.6
) -> DataFrame:
    """Apply suggested mappings to workbooks with renamed headers and return their feed rows.

    These files otherwise lose the renamed columns, or all rows if the key column was renamed. The
    mappings are applied without manual review, so ``min_score`` defaults to a stricter threshold.
    """
    records = materialize(read_vendor_sheets(files).where(size(missing_headers()) > 0))
    header_mappings = materialize(suggest_header_mappings(records, feed, min_score))
    return feed_rows(with_renamed_headers(records, header_mappings))


def _get_unknown_column_cells(records: DataFrame) -> DataFrame:
    """Return cells under unknown headers, once per expected header missing from their sheet."""
    return materialize(
        records.where(col("row_no") != 1)
        .withColumn("suggested_header", explode(missing_headers()))
        .select("*", posexplode("header").alias("index", "header_cell"))
        .select(
            col("source_file").alias("file_name"),
            (col("index") + 1).alias("column_no"),
            cell_text(col("header_cell")).alias("header"),
            "suggested_header",
            folded(cell_text(get("cells", "index"))).alias("value"),
        )
        .where(~col("header").isin(*FEED_HEADERS))
    )


def _unpivot_feed(feed: DataFrame) -> DataFrame:
    """Unpivot the feed to non-null (header, value) rows, formatting values to match cell text."""

    def format_as_cell_text(name: str, dtype: object) -> Column:
        if dtype != PRICE:
            return folded(name)
        integer_text = when(
            col(name) % 1 == 0, col(name).try_cast("long").cast("string")
        )
        return coalesce(integer_text, col(name).cast("string"))

    formatted_feed = feed.select(
        [
            format_as_cell_text(name, dtype).alias(header)
            for name, header, dtype in SHEET_COLUMNS
        ]
    )
    return formatted_feed.unpivot([], None, "suggested_header", "value").dropna()


def _compute_pattern_frequencies(feed_cells: DataFrame) -> DataFrame:
    counts = feed_cells.groupBy(
        "suggested_header", _encode_value_pattern(col("value")).alias("looks")
    ).count()
    frequency = col("count") / F.sum("count").over(
        Window.partitionBy("suggested_header")
    )
    return counts.select("suggested_header", "looks", frequency.alias("share"))


def _encode_value_pattern(value: Column) -> Column:
    """Encode a value's length bucket and character class flags as an integer."""
    flags = [
        value.rlike(r"\d"),
        value != upper(value),
        *(value.contains(char) for char in " -."),
    ]
    pattern = floor(2 * log2(length(value) + 1))
    for flag in flags:
        pattern = pattern * 2 + flag.cast("int")
    return pattern


def _header_similarity(header: Column, expected_header: Column) -> Column:
    """Return the best normalized Levenshtein similarity to the expected header or its aliases."""
    aliases_by_header = map_from_arrays(
        lit(list(HEADER_ALIASES)),
        lit([[name.lower(), *aliases] for name, aliases in HEADER_ALIASES.items()]),
    )
    normalized = folded(regexp_replace(header, r"[\s_.:]+", " "))

    def compute_similarity(name: Column) -> Column:
        return 1 - levenshtein(normalized, name) / greatest(
            length(normalized), length(name)
        )

    return array_max(transform(aliases_by_header[expected_header], compute_similarity))
