"""Query entry points that run the scheduled jobs on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.plans import backfill, daily
from shelfwatch.settings import RUN_DATE
from shelfwatch.sources.tables import Tables
from shelfwatch.storage.scratch import create_scratch_dir


def daily_store_reports(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    config_name: str = "active",
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily job and return the rows read back from the generated store workbooks."""
    tables = Tables(spark, data_dir)
    run = daily.run_daily(
        tables, run_date, config_name, output_dir or create_scratch_dir(spark)
    )
    return run.workbook_rows()


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 11, 2),
    last: date = date(2024, 1, 30),
    output_dir: str | None = None,
) -> DataFrame:
    """Run or resume the report backfill for a date range and return the table's summary counts."""
    tables = Tables(spark, data_dir)
    table_dir = output_dir or create_scratch_dir(spark)
    backfill.backfill_reports(tables, first, last, table_dir)
    return backfill.summarize_dated_report(backfill.read_dated_report(spark, table_dir))
