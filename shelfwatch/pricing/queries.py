"""Query entry points for price analysis on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.pricing import current, movements
from shelfwatch.sources.tables import Tables


def contract_price_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current prices above schedule or below cost, per contract and price category."""
    return current.summarize_price_compliance(Tables(spark, data_dir).feed)


def cross_vendor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current prices of the same product across vendors."""
    return current.compare_vendor_prices(Tables(spark, data_dir).feed)


def deleted_item_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest active offer of the same product for each deleted item."""
    tables = Tables(spark, data_dir)
    return current.deleted_item_substitutes(tables.feed, tables.history)


def top_price_moves(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the items with the largest relative price changes for each store."""
    tables = Tables(spark, data_dir)
    return movements.top_price_moves(tables.feed, tables.stores, top)


def price_spikes(
    spark: SparkSession, data_dir: str, factor: float = 10.0, tolerance: float = 1.5
) -> DataFrame:
    """Find likely data entry errors: prices that spike by ``factor`` and immediately revert."""
    return movements.detect_price_spikes(
        Tables(spark, data_dir).feed, factor, tolerance
    )
