"""Predefined feed queries over a directory of input tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.feed import changes, items, quality, workbooks
from shelfwatch.settings import RUN_DATE
from shelfwatch.sources.tables import Tables
from shelfwatch.storage.scratch import create_scratch_dir


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all stored vendor workbooks into typed feed rows."""
    records = workbooks.read_vendor_sheets(Tables(spark, data_dir).workbook_files)
    return workbooks.feed_rows(records).drop("message_id", "prefix")


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sheet and headers of every stored workbook."""
    return workbooks.validate_workbooks(Tables(spark, data_dir).workbook_files)


def feed_with_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loaded feed with pending workbook rows, whose ``received_at`` is null."""
    return items.union_feeds(
        [Tables(spark, data_dir).feed, workbook_scan(spark, data_dir)]
    )


def prefixed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with each row's routing prefix."""
    return items.with_prefix(Tables(spark, data_dir).feed)


def tracked_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows with a tracked prefix, which are eligible for labelling."""
    return items.get_tracked_rows(Tables(spark, data_dir).feed)


def tracked_item_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct item numbers used for history and catalog lookups."""
    return items.get_tracked_item_numbers(Tables(spark, data_dir).feed)


def feed_row_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into clean and quarantine tables and return the rule violations."""
    return quality.quarantine_rows(
        Tables(spark, data_dir).feed, output_dir or create_scratch_dir(spark)
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume and data quality metrics for each vendor."""
    return quality.vendor_scorecard(Tables(spark, data_dir).feed)


def vendor_silent_gaps(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find vendor submission gaps of five or more business days, through the run date."""
    return quality.vendor_silent_gaps(
        Tables(spark, data_dir).feed, run_date + timedelta(days=1)
    )


def item_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level changes between consecutive submissions of each item."""
    return changes.item_field_changes(Tables(spark, data_dir).feed)
