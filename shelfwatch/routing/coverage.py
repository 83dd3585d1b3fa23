"""Coverage checks between the routing config and the feed: which rows are routed or unrouted.

The feed is pre-aggregated to one row per prefix, so all joins are between small tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    split,
    stack,
    transform,
    when,
)

from shelfwatch.feed.items import with_prefix
from shelfwatch.functions.text import folded
from shelfwatch.routing.configs import explode_config_stores, parse_configs
from shelfwatch.routing.routes import (
    enabled_routes,
    filter_enabled_stores,
    flatten_routes,
)
from shelfwatch.settings import TRACKED_PREFIXES


def _aggregate_by_prefix(feed: DataFrame, *agg_exprs: Column) -> DataFrame:
    return (
        with_prefix(feed)
        .groupBy("prefix")
        .agg(count("*").alias("feed_rows"), *agg_exprs)
    )


def with_feed_row_counts(
    routes: DataFrame, feed: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Add the ``feed_rows`` count and any extra feed aggregates for each row's ``prefix``."""
    prefix_stats = _aggregate_by_prefix(feed, *agg_exprs)
    joined = routes.join(prefix_stats, "prefix", "left").fillna(0, ["feed_rows"])
    return joined.select(*routes.columns, *prefix_stats.columns[1:])


def route_coverage(feed: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the matching feed row count and latest arrival time for each enabled route."""
    last_received_at = F.max("received_at").alias("last_received_at")
    routes = with_feed_row_counts(enabled_routes(stores), feed, last_received_at)
    return routes.withColumn("present", col("feed_rows") > 0)


def compute_store_coverage(feed: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the ``route_count`` and total matching ``feed_rows`` for each enabled store."""
    totals = (
        with_feed_row_counts(enabled_routes(stores), feed)
        .groupBy("store_name")
        .agg(count("*").alias("route_count"), F.sum("feed_rows").alias("feed_rows"))
    )
    return (
        filter_enabled_stores(stores)
        .select("store_name")
        .join(totals, "store_name", "left")
        .fillna(0)
    )


def prefix_coverage(
    feed: DataFrame, stores: DataFrame, prefixes: Sequence[str] = TRACKED_PREFIXES
) -> DataFrame:
    """Classify each prefix in the feed by routing outcome.

    A prefix routed to an enabled store is ``delivered`` if tracked and ``unlabelled`` otherwise.
    Any other prefix is ``unrouted`` if tracked and ``dropped`` otherwise.
    """
    prefix_stats = _aggregate_by_prefix(
        feed, count_distinct("item_number").alias("item_count")
    )
    store_counts = (
        enabled_routes(stores)
        .groupBy("prefix")
        .agg(count_distinct("store_name").alias("store_count"))
    )
    is_tracked = col("tracked")
    is_routed = col("store_count") > 0
    outcome = (
        when(is_tracked & is_routed, "delivered")
        .when(is_tracked, "unrouted")
        .when(is_routed, "unlabelled")
        .otherwise("dropped")
    )
    return (
        prefix_stats.withColumn(
            "tracked", coalesce(col("prefix").isin(*prefixes), lit(False))
        )
        .join(store_counts, "prefix", "left")
        .fillna(0, ["store_count"])
        .withColumn("outcome", outcome)
    )


def recipient_digest(feed: DataFrame, stores: DataFrame) -> DataFrame:
    """Count distribution list entries and routed feed rows per recipient of an enabled store.

    Each feed row is counted once per address, even if it matches multiple stores or routes.
    """
    address_lists = stack(lit(2), lit(True), "mail_to", lit(False), "mail_cc")
    recipients = (
        filter_enabled_stores(stores)
        .select("store_name", "routes", address_lists.alias("is_to", "addresses"))
        .withColumn("address", explode(transform(split("addresses", ","), folded)))
        .where(col("address") != "")
    )
    recipient_counts = recipients.groupBy("address").agg(
        count("*").alias("times_listed"),
        count_distinct("store_name").alias("store_count"),
        count_distinct(when(col("is_to"), col("store_name"))).alias("to_count"),
    )
    recipient_prefixes = recipients.select(
        "address", explode("routes.prefix").alias("prefix")
    ).distinct()
    feed_totals = (
        with_feed_row_counts(recipient_prefixes, feed)
        .groupBy("address")
        .agg(
            count("prefix").alias("prefix_count"), F.sum("feed_rows").alias("feed_rows")
        )
    )
    return recipient_counts.join(feed_totals, "address", "left").fillna(
        0, ["prefix_count", "feed_rows"]
    )


def diff_routing_configs(
    feed: DataFrame, configs: DataFrame, old: str, new: str
) -> DataFrame:
    """Compare two configs by store and prefix, returning each change and its feed row delta.

    Disabled stores and missing or invalid configs are treated as having no routes.
    """
    config_name = col("config_name")
    stores = explode_config_stores(
        parse_configs(configs.where(config_name.isin(old, new)))
    )
    old_count = col("old_routes")
    new_count = col("new_routes")
    change_type = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("recounted")
    )
    differences = (
        flatten_routes(filter_enabled_stores(stores))
        .groupBy("store_name", "prefix")
        .agg(
            count_if(config_name == old).alias("old_routes"),
            count_if(config_name == new).alias("new_routes"),
        )
        .where(old_count != new_count)
        .withColumn("change", change_type)
    )
    row_delta = (new_count - old_count) * col("feed_rows")
    return (
        with_feed_row_counts(differences, feed)
        .withColumn("row_delta", row_delta)
        .drop("feed_rows")
    )
