"""Entry points for approximate queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sketches import profiles, screen
from shelfwatch.sources.tables import Tables
from shelfwatch.storage.scratch import create_scratch_dir


def approx_distinct_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches of the history and use them to estimate distinct item counts."""
    sketch_dir = output_dir or create_scratch_dir(spark)
    profiles.store_item_sketches(Tables(spark, data_dir).history, sketch_dir)
    return profiles.estimate_distinct_items(spark, sketch_dir)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per product category and unit."""
    return profiles.estimate_price_quantiles(Tables(spark, data_dir).feed)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent items, vendors and manufacturers in the history and the feed."""
    tables = Tables(spark, data_dir)
    return profiles.find_heavy_hitters(tables.history, tables.feed)


def approx_catalog_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a catalog Bloom filter and use it to identify feed items that are definitely new."""
    tables = Tables(spark, data_dir)
    filter_dir = output_dir or create_scratch_dir(spark)
    screen.store_catalog_filter(tables.catalog, filter_dir)
    return screen.probe_catalog_filter(tables.feed, filter_dir)
