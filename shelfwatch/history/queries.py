"""Predefined history queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.keys import history_key, history_number
from shelfwatch.history import assortment, lifecycle, log, submissions
from shelfwatch.settings import RUN_DATE
from shelfwatch.sources.tables import Tables


def keyed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with each row's full item number and join key."""
    history = Tables(spark, data_dir).history
    return history.withColumns(
        {"item_number": history_number(), "item_key": history_key()}
    )


def flagged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deletes in the history, ignoring case and trailing spaces in the action code."""
    return log.with_delete_flag(Tables(spark, data_dir).history)


def latest_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest history rows for each item, including ties."""
    return log.get_latest_history_rows(Tables(spark, data_dir).history)


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive actions, per prefix."""
    return lifecycle.count_action_transitions(Tables(spark, data_dir).history)


def item_active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each item was active."""
    return lifecycle.item_active_periods(Tables(spark, data_dir).history)


def assortment_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2023, 7, 1),
    end: date = date(2024, 1, 1),
) -> DataFrame:
    """Return the net adds, changes and deletes between two dates."""
    return assortment.diff_assortment_snapshots(
        Tables(spark, data_dir).history, start, end
    )


def active_items_by_day(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2021, 1, 1),
    last: date = RUN_DATE,
) -> DataFrame:
    """Count active items per tracked prefix and day."""
    return assortment.count_active_items_by_day(
        Tables(spark, data_dir).history, first, last
    )


def mass_delete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a prefix's deletes far exceed its daily mean over the previous four weeks."""
    return assortment.find_mass_delete_days(Tables(spark, data_dir).history)


def item_last_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last process dates for each tracked feed item."""
    tables = Tables(spark, data_dir)
    return submissions.summarize_item_processing(tables.feed, tables.history)


def point_in_time_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each tracked feed row's item was deleted as of receipt, and whether it is now."""
    tables = Tables(spark, data_dir)
    return submissions.flag_point_in_time_deletes(tables.feed, tables.history)


def feed_processing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag from submission to the item's next history entry, per prefix and week."""
    tables = Tables(spark, data_dir)
    return submissions.compute_feed_processing_lag(tables.feed, tables.history)


def unreported_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that were deleted after their last report, so no store has been notified."""
    tables = Tables(spark, data_dir)
    return submissions.find_unreported_deletes(tables.feed, tables.history)
