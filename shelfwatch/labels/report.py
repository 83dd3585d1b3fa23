"""The change report: for every vendor row, whether its item is added, changed or deleted."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfwatch.feed.items import current_items, get_tracked_rows, with_prefix
from shelfwatch.functions.dates import status_date_of
from shelfwatch.labels.classify import Labeller, build_item_facts, derive_status
from shelfwatch.schemas import FEED_COLUMNS, REPORT_COLUMNS, require_columns
from shelfwatch.settings import TRACKED_PREFIXES

# Contract terms and purchase prices, which must not be exposed to stores.
CONTRACT_COLUMNS = tuple(name for name in FEED_COLUMNS if name not in REPORT_COLUMNS)


def drop_contract_columns(feed: DataFrame) -> DataFrame:
    """Drop the contract columns. Raise an error if the feed is missing any of ``FEED_COLUMNS``."""
    return require_columns(feed, FEED_COLUMNS, "the vendor feed").drop(
        *CONTRACT_COLUMNS
    )


def with_status_date(df: DataFrame, run_date: Column | date) -> DataFrame:
    return df.withColumn("status_date", status_date_of(run_date))


def build_report(
    feed: DataFrame,
    labeller: Labeller,
    run_date: Column | date,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Label a feed and select the feed columns in ``keep``, followed by the report columns."""
    labelled = labeller.label(drop_contract_columns(feed))
    return with_status_date(with_prefix(labelled), run_date).select(
        *keep, *REPORT_COLUMNS
    )


def change_report(
    feed: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    run_date: date,
    prefixes: Sequence[str] = TRACKED_PREFIXES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each feed row once per label of its item, or once with a null status if untracked.

    Tied history rows and duplicate catalog keys fan out an item's rows, possibly with different
    labels. Use ``resolved_change_report`` for one row per item.
    """
    require_columns(feed, FEED_COLUMNS, "the vendor feed")
    labeller = Labeller(build_item_facts(history, catalog, prefixes, feed), prefixes)
    return build_report(feed, labeller, run_date, keep)


def resolved_change_report(
    feed: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    run_date: date,
    prefixes: Sequence[str] = TRACKED_PREFIXES,
) -> DataFrame:
    """Return the latest feed row per tracked item, with label precedence Delete > Change > Add."""
    item_columns = ("item_number", "vendor_name", "item_name", "uom", "sell_price")
    items = current_items(get_tracked_rows(feed, prefixes), *item_columns)
    enriched = items.join(
        build_item_facts(history, catalog, prefixes, feed), "item_key", "left"
    )
    status = derive_status(col("latest_deletes") > 0, col("dated_rows") > 0)
    return with_status_date(enriched, run_date).select(
        "item_key", "status_date", status.alias("status"), *item_columns
    )
