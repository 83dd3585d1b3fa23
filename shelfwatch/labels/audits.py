"""Audits for diagnosing unexpected labels."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, rtrim, when

from shelfwatch.functions.keys import history_number, match_key
from shelfwatch.labels.classify import STATUS_COUNTS, summarize_items
from shelfwatch.settings import TRACKED_PREFIXES


def label_fanout_audit(
    feed: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    prefixes: Sequence[str] = TRACKED_PREFIXES,
) -> DataFrame:
    """Find item numbers with more report rows than feed rows, and the counts behind the fan-out."""
    label_count = col("adds") + col("changes") + col("deletes")
    statuses = concat_ws(
        ",",
        *(
            when(col(name) > 0, status)
            for name, status in STATUS_COUNTS.items()
            if status
        )
    )
    return (
        summarize_items(feed, history, catalog, prefixes)
        .where(label_count > 1)
        .fillna(0, ["latest_rows", "catalog_rows"])
        .select(
            "item_number",
            "feed_rows",
            "latest_rows",
            "catalog_rows",
            (col("feed_rows") * label_count).alias("report_rows"),
            statuses.alias("statuses"),
            statuses.contains(",").alias("conflicting"),
        )
    )


def key_spelling_variants(
    feed: DataFrame, history: DataFrame, catalog: DataFrame
) -> DataFrame:
    """For items with multiple spellings, return each variant and its row count in each table."""
    sources = {
        "feed_rows": feed.select("item_number"),
        "history_rows": history.select(history_number()),
        "catalog_rows": catalog.select("part_no"),
    }
    occurrences = reduce(
        DataFrame.union,
        (
            item_numbers.toDF("spelling").withColumn("source", lit(source))
            for source, item_numbers in sources.items()
        ),
    )
    spellings = (
        occurrences.where(rtrim("spelling") != "")
        .groupBy("spelling")
        .agg(*(count_if(col("source") == source).alias(source) for source in sources))
        .withColumn("item_key", match_key("spelling"))
    )
    # Each window partition has one row per spelling, regardless of the item's row count.
    variant_count = count("*").over(Window.partitionBy("item_key"))
    return (
        spellings.withColumn("variants", variant_count)
        .where(col("variants") > 1)
        .select("spelling", "item_key", *sources)
    )


def find_catalog_spelling_matches(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join distinct feed item numbers to distinct catalog part numbers on the normalized key.

    Pairs that are not ``exact`` match only because case and trailing spaces are ignored.
    """
    item_numbers = feed.select("item_number").distinct()
    part_numbers = catalog.select("part_no").distinct()
    matches = item_numbers.join(
        part_numbers, match_key("item_number") == match_key("part_no")
    )
    return matches.withColumn("exact", col("item_number") == col("part_no"))
