"""Per-store report row counts, computed from aggregates without building the full report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, grouping, when

from shelfwatch.feed.items import with_item_key, with_prefix
from shelfwatch.labels.classify import (
    STATUS_COUNTS,
    build_item_facts,
    sum_status_counts,
    summarize_items,
    with_status_counts,
)
from shelfwatch.operators.joins import dimension_join, lookup_join
from shelfwatch.operators.skew import KeyProfile
from shelfwatch.routing.routes import enabled_routes
from shelfwatch.settings import TRACKED_PREFIXES


def count_rows_by_store(
    feed: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    stores: DataFrame,
    prefixes: Sequence[str] = TRACKED_PREFIXES,
) -> DataFrame:
    """Return the ``row_count`` for each enabled store with at least one report row."""
    label_count = sum(col(name) for name in STATUS_COUNTS)
    prefix_counts = (
        with_prefix(summarize_items(feed, history, catalog, prefixes))
        .groupBy("prefix")
        .agg(F.sum(col("feed_rows") * label_count).alias("row_count"))
    )
    routes_with_counts = enabled_routes(stores).join(prefix_counts, "prefix")
    return routes_with_counts.groupBy("store_name").agg(
        F.sum("row_count").alias("row_count")
    )


def store_status_rollup(
    feed: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    stores: DataFrame,
    prefixes: Sequence[str] = TRACKED_PREFIXES,
) -> DataFrame:
    """Roll up routed status and distinct item counts by store and vendor, by store and overall.

    Each item number has exactly one prefix, so distinct counts can be computed per prefix before
    routing and then summed over the distinct prefixes in each group.
    """
    feed_counts = feed.groupBy("item_number", "vendor_name").agg(
        count("*").alias("feed_rows")
    )
    facts = build_item_facts(history, catalog, prefixes, feed)
    profile = KeyProfile.of(with_item_key(feed), ["item_key"])
    enriched_items = lookup_join(
        with_item_key(feed_counts), facts, ["item_key"], "left", profile
    )
    prefix_counts = (
        with_prefix(with_status_counts(enriched_items, prefixes))
        .withColumns({name: col(name) * col("feed_rows") for name in STATUS_COUNTS})
        .groupingSets([["prefix", "vendor_name"], ["prefix"]], "prefix", "vendor_name")
        .agg(
            (grouping("vendor_name") == 0).alias("per_vendor"),
            count_distinct("item_number").alias("item_count"),
            *sum_status_counts(),
        )
    )

    routes = enabled_routes(stores)
    # Rows with a null store name hold the totals across all stores.
    route_counts = routes.groupingSets(
        [["prefix", "store_name"], ["prefix"]], "prefix", "store_name"
    ).agg(count("*").alias("times_listed"))
    has_store = col("store_name").isNotNull()
    level = when(col("per_vendor"), "vendor").when(has_store, "store").otherwise("all")
    return (
        dimension_join(prefix_counts, route_counts, ["prefix"])
        .where(has_store | ~col("per_vendor"))
        .withColumns({name: col(name) * col("times_listed") for name in STATUS_COUNTS})
        .groupBy(level.alias("level"), "store_name", "vendor_name")
        .agg(*sum_status_counts(), F.sum("item_count").alias("item_count"))
    )
