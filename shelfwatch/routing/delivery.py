"""Per-store outputs: workbooks, a report table and outbox messages. This module sends no mail."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shelfwatch.feed.items import with_prefix
from shelfwatch.functions.dates import day_of, next_business_day, status_date_of
from shelfwatch.functions.names import attachment_name, report_subject
from shelfwatch.labels.classify import count_statuses
from shelfwatch.routing.routes import filter_enabled_stores, route
from shelfwatch.schemas import REPORT, REPORT_HEADERS, to_ddl
from shelfwatch.settings import Settings
from shelfwatch.sinks.workbooks import (
    SheetLayout,
    build_workbook_manifest,
    read_workbooks,
    write_workbooks,
)
from shelfwatch.storage.datasets import Table
from shelfwatch.storage.published import publish, read_published

STORE_REPORT = Table(
    "store_report", f"store_name string, {to_ddl(REPORT)}", partition_by=("store_name",)
)
OUTBOX = Table(
    "outbox",
    "store_name string, sender string, reply_to string, mail_to string, mail_cc string, "
    "mail_bcc string, subject string, body_html string, attachment_name string, row_count long",
)


def report_layout(settings: Settings = Settings()) -> SheetLayout:
    headers = REPORT_HEADERS if settings.report_header else ()
    return SheetLayout(settings.report_sheet, REPORT, headers)


def with_workbook_name(routed: DataFrame) -> DataFrame:
    return routed.withColumn(
        "workbook", attachment_name("store_name", col("status_date"))
    )


def read_store_workbooks(
    routed: DataFrame, workbook_dir: str, layout: SheetLayout
) -> DataFrame:
    """Read the workbooks written to ``workbook_dir`` for the ``routed`` rows."""
    manifest = build_workbook_manifest(
        with_workbook_name(routed), workbook_dir, layout, keep=["store_name"]
    )
    return read_workbooks(manifest, layout).withColumnRenamed(
        "workbook", "attachment_name"
    )


def export_store_workbooks(
    routed: DataFrame, workbook_dir: str, layout: SheetLayout
) -> DataFrame:
    """Write the result of ``route_in_order`` as one workbook per store that has rows.

    Returns control totals per workbook, computed from the written files rather than the input.
    """
    write_workbooks(with_workbook_name(routed), workbook_dir, layout)
    written_rows = read_store_workbooks(routed, workbook_dir, layout)
    return written_rows.groupBy("store_name", "attachment_name").agg(
        F.max("sheet_no").alias("sheet_count"),
        count("*").alias("row_count"),
        *count_statuses(),
        F.sum("sell_price").alias("price_total"),
    )


def publish_store_report(report: DataFrame, stores: DataFrame, table_dir: str) -> None:
    """Overwrite the report table, partitioned by store, with this run's routed rows.

    All rows from earlier runs are removed, even if this run produces no rows.
    """
    publish(route(report, stores), STORE_REPORT, table_dir)


def read_store_report(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_published(spark, STORE_REPORT, table_dir)


def build_outbox(stores: DataFrame, row_counts: DataFrame, run_date: date) -> DataFrame:
    """Build one message per enabled store.

    ``row_counts`` holds the ``row_count`` of each ``store_name`` with rows. A store without rows
    still gets a message, with no attachment. Address lists are passed through unchanged.
    """
    status_date = status_date_of(run_date)
    attachment = when(col("row_count") > 0, attachment_name("store_name", status_date))
    stores_with_counts = filter_enabled_stores(stores).join(
        row_counts, "store_name", "left"
    )
    return stores_with_counts.fillna(0, ["row_count"]).select(
        "store_name",
        col("from_reply_to").alias("sender"),
        col("from_reply_to").alias("reply_to"),
        "mail_to",
        "mail_cc",
        lit("").alias("mail_bcc"),
        report_subject("store_name", status_date).alias("subject"),
        "body_html",
        attachment.alias("attachment_name"),
        "row_count",
    )


def publish_outbox(messages: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite the Parquet outbox table with this run's messages for a downstream mailer."""
    publish(messages, OUTBOX, table_dir)
    return read_published(messages.sparkSession, OUTBOX, table_dir)


def list_expected_reports(feed: DataFrame, stores: DataFrame) -> DataFrame:
    """List the workbooks expected from daily runs over the feed, for archive reconciliation."""
    status_date = status_date_of(next_business_day(day_of("received_at"))).alias(
        "status_date"
    )
    prefix_dates = with_prefix(feed).select("prefix", status_date).distinct()
    reports = route(prefix_dates, stores).select("store_name", "status_date").distinct()
    return reports.withColumns(
        {
            "subject": report_subject("store_name", col("status_date")),
            "attachment_name": attachment_name("store_name", col("status_date")),
        }
    )
