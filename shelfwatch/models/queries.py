"""Entry points for running model queries on a directory of input tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.models import categories, deletes, prices
from shelfwatch.settings import RUN_DATE
from shelfwatch.sources.tables import Tables

# Items received in the last week count as new: they are scored but excluded from training.
_TRAINING_CUTOFF = RUN_DATE - timedelta(weeks=1)


def sin_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = _TRAINING_CUTOFF
) -> DataFrame:
    """Predict a category code for each item that is newly received or has no code."""
    return categories.predict_categories(Tables(spark, data_dir).feed, cutoff)


def sell_price_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = _TRAINING_CUTOFF
) -> DataFrame:
    """Estimate a price for each item that is newly received or has no valid price."""
    return prices.estimate_prices(Tables(spark, data_dir).feed, cutoff)


def delete_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 11, 1)
) -> DataFrame:
    """Predict the probability that each item active at the cutoff is deleted within 90 days."""
    return deletes.predict_delete_risk(Tables(spark, data_dir).history, cutoff)
