"""Predefined labelling queries over a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.feed.items import get_tracked_item_numbers
from shelfwatch.labels import audits, classify, report, trace
from shelfwatch.settings import RUN_DATE, TRACKED_PREFIXES
from shelfwatch.sources.tables import Tables


def change_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    prefixes: Sequence[str] = TRACKED_PREFIXES,
) -> DataFrame:
    """Report whether the item in each vendor row is added, changed or deleted."""
    tables = Tables(spark, data_dir)
    return report.change_report(
        tables.feed, tables.history, tables.catalog, run_date, prefixes
    )


def resolved_change_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return exactly one report row and one label per tracked item."""
    tables = Tables(spark, data_dir)
    return report.resolved_change_report(
        tables.feed, tables.history, tables.catalog, run_date
    )


def classify_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for each distinct tracked item number."""
    tables = Tables(spark, data_dir)
    return classify.classify_items(tables.feed, tables.history, tables.catalog)


def labelled_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row, with all its columns, once per label of its item."""
    tables = Tables(spark, data_dir)
    return classify.Labeller.of(tables, feed=tables.feed).label(tables.feed)


def feed_without_contract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-facing feed, without contract terms and purchase prices."""
    return report.drop_contract_columns(Tables(spark, data_dir).feed)


def feed_with_status_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the feed with the run's reporting date added."""
    return report.with_status_date(Tables(spark, data_dir).feed, run_date)


def label_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with join fan-out or conflicting labels in the report."""
    tables = Tables(spark, data_dir)
    return audits.label_fanout_audit(tables.feed, tables.history, tables.catalog)


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differently spelled item numbers that normalize to the same key."""
    tables = Tables(spark, data_dir)
    return audits.key_spelling_variants(tables.feed, tables.history, tables.catalog)


def catalog_spelling_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog spellings that match each feed item number, and flag exact matches."""
    tables = Tables(spark, data_dir)
    return audits.find_catalog_spelling_matches(tables.feed, tables.catalog)


def history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tracked item number to all of its history rows."""
    tables = Tables(spark, data_dir)
    return trace.lookup_history(get_tracked_item_numbers(tables.feed), tables.history)


def latest_process_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest process date for each tracked item number."""
    tables = Tables(spark, data_dir)
    return trace.get_latest_process_date(
        get_tracked_item_numbers(tables.feed), tables.history
    )


def latest_row_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tracked item number to the history rows on its latest date."""
    tables = Tables(spark, data_dir)
    return trace.lookup_latest_rows(
        get_tracked_item_numbers(tables.feed), tables.history
    )


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tracked item number to its catalog rows."""
    tables = Tables(spark, data_dir)
    return trace.lookup_catalog(get_tracked_item_numbers(tables.feed), tables.catalog)


def label_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label with the history row and catalog date it was derived from."""
    tables = Tables(spark, data_dir)
    return trace.build_label_evidence(
        get_tracked_item_numbers(tables.feed), tables.history, tables.catalog
    )
