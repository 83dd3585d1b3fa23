"""Predefined catalog queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.catalog import upkeep
from shelfwatch.functions.dates import has_catalog_date
from shelfwatch.settings import RUN_DATE
from shelfwatch.sources.tables import Tables
from shelfwatch.storage.scratch import create_scratch_dir


def catalog_with_has_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with the ``has_date`` flag that distinguishes a Change from an Add."""
    return Tables(spark, data_dir).catalog.withColumn(
        "has_date", has_catalog_date("catalog_date")
    )


def catalog_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that are inconsistent between the catalog and the history."""
    tables = Tables(spark, data_dir)
    return upkeep.reconcile_with_history(tables.history, tables.catalog)


def catalog_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated catalog with parsed dates, plus a table of rows that need repair."""
    return upkeep.clean_catalog(
        Tables(spark, data_dir).catalog, output_dir or create_scratch_dir(spark)
    )


def catalog_merge(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the feed into a stored copy of the catalog, creating the copy if it does not exist."""
    tables = Tables(spark, data_dir)
    stored_catalog = upkeep.StoredCatalog(
        spark, output_dir or create_scratch_dir(spark)
    )
    stored_catalog.create_if_absent(tables.catalog)
    stored_catalog.merge(tables.feed, tables.history, run_date)
    return stored_catalog.read()
