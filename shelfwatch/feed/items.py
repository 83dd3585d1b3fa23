"""Item-level transformations and aggregations for the vendor feed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, rtrim, struct, trunc

from shelfwatch.functions.keys import has_prefix, match_key, prefix_of
from shelfwatch.schemas import ARRIVAL_ORDER, VENDOR_FEED
from shelfwatch.settings import TRACKED_PREFIXES


def union_feeds(feeds: Iterable[DataFrame]) -> DataFrame:
    """Union feeds by column name, casting to the feed schema and null-filling missing columns."""

    def conform_to_schema(feed: DataFrame) -> DataFrame:
        input_cols = {name: col(name) for name in feed.columns}
        return feed.select(
            [
                input_cols.get(field.name, lit(None))
                .try_cast(field.dataType)
                .alias(field.name)
                for field in VENDOR_FEED
            ]
        )

    return reduce(DataFrame.union, map(conform_to_schema, feeds))


def with_received_month(df: DataFrame) -> DataFrame:
    """Add the ``received_month`` partition column by truncating ``received_at`` to the month."""
    return df.withColumn(
        "received_month", trunc(col("received_at").cast("date"), "month")
    )


def with_prefix(feed: DataFrame) -> DataFrame:
    return feed.withColumn("prefix", prefix_of("item_number"))


def with_item_key(feed: DataFrame) -> DataFrame:
    return feed.withColumn("item_key", match_key("item_number"))


def get_keyed_rows(feed: DataFrame) -> DataFrame:
    """Return rows with a non-blank item number, adding ``item_key``."""
    return with_item_key(feed.where(rtrim("item_number") != ""))


def get_tracked_rows(
    feed: DataFrame, prefixes: Sequence[str] = TRACKED_PREFIXES
) -> DataFrame:
    """Return rows with a tracked prefix (case-sensitive), adding ``item_key``."""
    return with_item_key(feed.where(has_prefix("item_number", prefixes)))


def get_tracked_item_numbers(
    feed: DataFrame, prefixes: Sequence[str] = TRACKED_PREFIXES
) -> DataFrame:
    """Return the distinct raw ``item_number`` values of tracked items, with their ``item_key``."""
    return get_tracked_rows(feed.select("item_number").distinct(), prefixes)


def newest(value: Column | str) -> Column:
    """Return an aggregate expression that takes ``value`` from the latest row by arrival order."""
    return max_by(value, struct(*ARRIVAL_ORDER))


def current_items(feed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``item_key``, with ``columns`` from its latest feed row."""
    latest_df = (
        get_keyed_rows(feed)
        .groupBy("item_key")
        .agg(newest(struct(*columns)).alias("newest"))
    )
    return latest_df.select("item_key", "newest.*")
