"""Predefined mailbox queries over a directory of input tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format

from shelfwatch.functions import dates
from shelfwatch.mail import audits, pickup
from shelfwatch.settings import RUN_DATE
from shelfwatch.sources.tables import Tables
from shelfwatch.storage.scratch import create_scratch_dir


def message_search(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the vendor messages matched by a run's search."""
    return pickup.search_messages(Tables(spark, data_dir).messages, run_date).drop(
        "mime_parts"
    )


def attachment_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every MIME part in the mailbox that has a file name."""
    return pickup.attachment_entries(Tables(spark, data_dir).messages)


def decoded_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decode outcome, content size and hash of each payload in the mailbox."""
    return pickup.decode_payloads(Tables(spark, data_dir).attachments).drop("content")


def mailbox_attachment_landing(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Land a run's latest attachment per file name and return the file metadata."""
    tables = Tables(spark, data_dir)
    landing = pickup.land_attachments(
        tables.messages,
        tables.attachments,
        run_date,
        output_dir or create_scratch_dir(spark),
    )
    return landing.select(*pickup.FILE_METADATA_COLUMNS)


def mailbox_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest a run's workbook attachments into a single typed feed table."""
    tables = Tables(spark, data_dir)
    return pickup.ingest_mail(
        tables.messages,
        tables.attachments,
        run_date,
        output_dir or create_scratch_dir(spark),
    )


def attachment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attachment, flagging unusable payloads and duplicate files."""
    tables = Tables(spark, data_dir)
    return audits.attachment_audit(tables.messages, tables.attachments)


def attachment_load_statuses(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the load status of each attachment in a run, with the reason if it is not loaded."""
    tables = Tables(spark, data_dir)
    return audits.audit_attachment_outcomes(
        tables.messages, tables.attachments, run_date
    )


def mail_pickup_overlap(
    spark: SparkSession, data_dir: str, end_date: date = RUN_DATE + timedelta(days=1)
) -> DataFrame:
    """Count messages reported twice by consecutive runs in the two weeks ending on ``end_date``."""
    start_date = end_date - timedelta(days=13)
    return audits.mail_pickup_overlap(
        Tables(spark, data_dir).messages, start_date, end_date
    )


def message_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's scheduled run date and the status date that run reports on."""
    run_date = dates.next_business_day(dates.day_of("received_at"))
    return Tables(spark, data_dir).messages.select(
        "message_id",
        run_date.alias("run_date"),
        dates.status_date_of(run_date).alias("status_date"),
    )


def message_date_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each message's ``received_at`` timestamp for names, search queries and cells."""
    formats = {
        "iso_date": dates.ISO_DATE,
        "search_date": dates.SEARCH_DATE,
        "cell_date": dates.CELL_DATE,
        "cell_datetime": dates.CELL_DATETIME,
    }
    date_columns = (
        date_format("received_at", fmt).alias(name) for name, fmt in formats.items()
    )
    return Tables(spark, data_dir).messages.select("message_id", *date_columns)
