"""Streaming jobs that label, route and deduplicate vendor rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from shelfwatch.feed.items import get_keyed_rows
from shelfwatch.feed.workbooks import (
    REJECTED_FILES,
    feed_rows,
    get_rejected_files,
    read_vendor_sheets,
)
from shelfwatch.functions.dates import day_of
from shelfwatch.labels.classify import Labeller, count_statuses
from shelfwatch.labels.report import build_report
from shelfwatch.operators.joins import get_new_rows
from shelfwatch.routing.delivery import STORE_REPORT
from shelfwatch.routing.routes import route
from shelfwatch.schemas import LINEAGE, REPORT, to_ddl
from shelfwatch.settings import FEED_SHEET
from shelfwatch.storage.datasets import Dataset, Table
from shelfwatch.storage.scratch import cached
from shelfwatch.streaming.runner import CommitBatch, stream_to_dataset

WORKBOOK_REPORT = Table(
    "report", f"source_file string, source_row long, {to_ddl(REPORT)}"
)
ROUTED_ROWS = Table(
    "store_report",
    f"{STORE_REPORT.schema}, received_day date",
    partition_by=("store_name",),
)
UPDATES = Table(
    "updates",
    "item_key string, received_day date, vendor_name string, item_name string, uom string, "
    "sell_price double, received_month date",
    partition_by=("received_month",),
)


def stream_to_workbook_report(
    files_df: DataFrame,
    labeller: Labeller,
    run_date: date,
    output_dir: str,
    sheet: str = FEED_SHEET,
) -> DataFrame:
    """Append the labelled rows of new workbooks from ``stream_files`` to the ``report`` table.

    Unreadable files are quarantined in ``set_aside`` and do not fail the job.
    """

    def process_batch(batch_df: DataFrame, commit: CommitBatch) -> None:
        with cached(read_vendor_sheets(batch_df, sheet)) as records_df:
            report_df = build_report(
                feed_rows(records_df), labeller, run_date, keep=LINEAGE
            )
            commit(
                {
                    WORKBOOK_REPORT: report_df,
                    REJECTED_FILES: get_rejected_files(records_df),
                }
            )

    dataset = Dataset(files_df.sparkSession, output_dir)
    stream_to_dataset(files_df, dataset, process_batch)
    return dataset.read(WORKBOOK_REPORT)


def stream_to_store_reports(
    feed_df: DataFrame,
    labeller: Labeller,
    stores_df: DataFrame,
    run_date: date,
    output_dir: str,
) -> DataFrame:
    """Label and route new rows from a feed stream into a table partitioned by store."""

    def process_batch(batch_df: DataFrame, commit: CommitBatch) -> None:
        dated_df = batch_df.withColumn("received_day", day_of("received_at"))
        report_df = build_report(dated_df, labeller, run_date, keep=["received_day"])
        commit({ROUTED_ROWS: route(report_df, stores_df)})

    dataset = Dataset(feed_df.sparkSession, output_dir)
    stream_to_dataset(feed_df, dataset, process_batch)
    return dataset.read(ROUTED_ROWS)


def compute_daily_store_totals(routed_df: DataFrame) -> DataFrame:
    """Count the rows from ``stream_to_store_reports`` by store, day and status."""
    return routed_df.groupBy("store_name", "received_day").agg(*count_statuses())


def stream_to_distinct_updates(feed_df: DataFrame, output_dir: str) -> DataFrame:
    """Append item updates from a feed stream, deduplicated within each day.

    Each micro-batch is compared only against the stored updates in its date range.
    """
    columns = UPDATES.columns
    day = day_of("received_at")
    date_cols = {"received_day": day, "received_month": trunc(day, "month")}
    updates_df = get_keyed_rows(feed_df).withColumns(date_cols).select(columns)
    dataset = Dataset(feed_df.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, commit: CommitBatch) -> None:
        commit(
            {
                UPDATES: get_new_rows(
                    batch_df, dataset.read(UPDATES), columns, list(date_cols)
                )
            }
        )

    stream_to_dataset(updates_df, dataset, process_batch)
    return dataset.read(UPDATES).drop("received_month")
