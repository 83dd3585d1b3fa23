"""Current price comparisons. An item's current price comes from its latest feed row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from shelfwatch.feed.items import current_items
from shelfwatch.functions.text import all_filled, folded
from shelfwatch.history.log import item_states
from shelfwatch.operators.joins import lookup_join
from shelfwatch.operators.ordered import OrderedGroups
from shelfwatch.storage.scratch import materialize

# A product is identified by its manufacturer, manufacturer part number and unit of measure.
PRODUCT_KEYS = ("mfr", "part", "unit")


def _get_current_products(feed: DataFrame) -> DataFrame:
    items = current_items(
        feed, "mfr_name", "part_number", "uom", "vendor_name", "sell_price"
    )
    return items.select(
        "item_key",
        folded("mfr_name").alias("mfr"),
        folded("part_number").alias("part"),
        folded("uom").alias("unit"),
        folded("vendor_name").alias("vendor"),
        "sell_price",
    )


def _is_offer() -> Column:
    return all_filled(*PRODUCT_KEYS) & (col("sell_price") > 0)


def summarize_price_compliance(feed: DataFrame) -> DataFrame:
    """Summarize above-schedule items, below-cost items and margin per contract and price category.

    Only items with a positive current price are included. The margin excludes items with no cost.
    """
    price = col("sell_price")
    scheduled_price = col("sched_price")
    cost = col("cost_price")
    group_cols = ("contract_number", "price_category")
    return (
        current_items(feed, *group_cols, "sell_price", "sched_price", "cost_price")
        .where(price > 0)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("item_count"),
            count_if(price > scheduled_price).alias("above_schedule"),
            F.sum(greatest(price - scheduled_price, lit(0.0))).alias("excess_total"),
            count_if(price < cost).alias("below_cost"),
            (F.sum(price - cost) / F.sum(when(cost.isNotNull(), price))).alias(
                "margin_rate"
            ),
        )
    )


def compare_vendor_prices(feed: DataFrame) -> DataFrame:
    """Return the price range and cheapest item for each product offered by multiple vendors.

    The exact median is computed from ranks to avoid holding all of a product's prices in memory.
    """
    offers = materialize(
        _get_current_products(feed).where(_is_offer() & all_filled("vendor"))
    )
    ranked_offers = (
        OrderedGroups.of(offers, PRODUCT_KEYS, ["sell_price", "item_key"])
        .numbered("rank")
        .group_max("last_rank", col("rank"))
        .rows()
    )
    is_median_rank = F.abs(2 * col("rank") - col("last_rank") - 1) <= 1
    return (
        ranked_offers.groupBy(*PRODUCT_KEYS)
        .agg(
            count("*").alias("offer_count"),
            count_distinct("vendor").alias("vendor_count"),
            F.min("sell_price").alias("min_price"),
            avg(when(is_median_rank, col("sell_price"))).alias("median_price"),
            F.max("sell_price").alias("max_price"),
            min_by("item_key", "rank").alias("cheapest_item_key"),
        )
        .where(col("vendor_count") > 1)
    )


def deleted_item_substitutes(feed: DataFrame, history: DataFrame) -> DataFrame:
    """For each deleted feed item, count active offers of the same product and find the cheapest."""
    deleted_items = item_states(history).where("deleted").select("item_key", "deleted")
    items = materialize(
        _get_current_products(feed)
        .drop("vendor")
        .join(deleted_items, "item_key", "left")
    )
    substitutes = (
        items.where(col("deleted").isNull() & _is_offer())
        .groupBy(*PRODUCT_KEYS)
        .agg(
            count("*").alias("offers"),
            F.min(struct("sell_price", "item_key")).alias("best"),
        )
    )
    return lookup_join(
        items.where("deleted"), substitutes, PRODUCT_KEYS, "left"
    ).select(
        "item_key",
        coalesce("offers", lit(0)).alias("substitute_count"),
        col("best.item_key").alias("substitute_key"),
        col("best.sell_price").alias("substitute_price"),
    )
