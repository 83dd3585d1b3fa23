"""Audits of mailbox attachments and search window overlap."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_format,
    explode,
    hour,
    lit,
    posexplode,
    sequence,
    when,
)

from shelfwatch.feed.workbooks import REJECTED_FILES, ingest_workbooks
from shelfwatch.functions.dates import (
    SEARCH_DATE,
    date_literal,
    day_of,
    is_business_day,
    next_business_day,
    status_date_of,
)
from shelfwatch.mail.pickup import (
    ARRIVAL_ORDER_COLUMNS,
    SKIPPED,
    to_workbook_files,
    attachment_entries,
    decode_payloads,
    has_subject,
    land_attachments,
    search_messages,
    with_payloads,
)
from shelfwatch.operators.ordered import OrderedGroups
from shelfwatch.settings import MAIL_SUBJECT, Settings
from shelfwatch.storage.datasets import Dataset
from shelfwatch.storage.scratch import materialize, create_scratch_dir


def attachment_audit(messages: DataFrame, attachments: DataFrame) -> DataFrame:
    """Return every attachment in the mailbox with its payload status.

    ``copy_no`` numbers attachments with identical content in arrival order, so a value above 1
    marks a duplicate. Payloads are hashed map-side and never shuffled.
    """
    columns = ("message_id", "entry_idx", "filename", "outcome", "size_bytes", "sha256")
    payloads = decode_payloads(attachments).drop("content")
    entries = materialize(with_payloads(attachment_entries(messages), payloads))
    is_ok = col("outcome") == "ok"
    numbered_copies = OrderedGroups.of(
        entries.where(is_ok), ["sha256"], ARRIVAL_ORDER_COLUMNS
    ).numbered("copy_no")
    audited = numbered_copies.rows().unionByName(
        entries.where(~is_ok), allowMissingColumns=True
    )
    return audited.select(*columns, "copy_no")


def audit_attachment_outcomes(
    messages: DataFrame,
    attachments: DataFrame,
    run_date: date,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return the load status of each attachment in a run, to diagnose missing vendor files.

    ``fate`` is the first status that applies: missing, empty or invalid payload; superseded by a
    newer file of the same name; not_workbook, no_sheet or no_key; no_rows; loaded. ``feed_rows``
    sums to the run's feed row count, since the audit is a dry run of the same ingestion steps.
    """
    spark = messages.sparkSession
    join_keys = ["message_id", "entry_idx"]
    mail_dataset = Dataset(spark, create_scratch_dir(spark))
    ingest_dataset = Dataset(spark, create_scratch_dir(spark))
    landing = land_attachments(
        messages, attachments, run_date, mail_dataset.path, settings.mail_subject
    )
    feed = ingest_workbooks(
        to_workbook_files(landing), ingest_dataset.path, settings.feed_sheet
    )

    row_counts = feed.groupBy("source_file").agg(count("*").alias("feed_rows"))
    load_status = when(col("feed_rows") > 0, "loaded").otherwise("no_rows")
    landed = (
        landing.select(*join_keys, col("filename").alias("source_file"))
        .join(
            ingest_dataset.read(REJECTED_FILES).drop("message_id"),
            "source_file",
            "left",
        )
        .join(row_counts, "source_file", "left")
        .select(*join_keys, coalesce("reason", load_status).alias("fate"), "feed_rows")
    )
    skipped = mail_dataset.read(SKIPPED).select(*join_keys, col("reason").alias("fate"))
    return (
        attachment_entries(search_messages(messages, run_date, settings.mail_subject))
        .join(landed.unionByName(skipped, allowMissingColumns=True), join_keys, "left")
        .fillna({"fate": "superseded", "feed_rows": 0})
        .select(*join_keys, "received_at", "filename", "fate", "feed_rows")
    )


def search_text(since_date: Column, subject: str = MAIL_SUBJECT) -> Column:
    """Build a run's search query in mail client syntax."""
    formatted_date = date_format(since_date, SEARCH_DATE)
    return concat(lit("after: "), formatted_date, lit(f" subject: {subject}"))


def mail_pickup_overlap(
    messages: DataFrame,
    start_date: date,
    end_date: date,
    run_hour: int = 9,
    subject: str = MAIL_SUBJECT,
) -> DataFrame:
    """Replay each business day's search and count messages also matched by an earlier run.

    Searches are stateless and their windows start at midnight. A message therefore matches the
    next business day's run, and also the same day's run if it arrived before ``run_hour``.
    """
    first_run = date_literal(start_date)
    last_run = date_literal(end_date)
    received_date = day_of("received_at")
    same_day_run = when(
        is_business_day(received_date) & (hour("received_at") < run_hour), received_date
    )
    matching_runs = F.filter(
        array(same_day_run, next_business_day(received_date)),
        lambda run: run.between(first_run, last_run),
    )
    attachment_count = array_size(
        F.filter("mime_parts", lambda part: part["filename"] != "")
    )
    counts_by_run = (
        messages.where(has_subject(subject))
        .select(
            attachment_count.alias("files"),
            posexplode(matching_runs).alias("earlier_runs", "run_date"),
        )
        .groupBy("run_date")
        .agg(
            count("*").alias("found"),
            count_if(col("earlier_runs") > 0).alias("repeated"),
            F.sum("files").alias("attachment_count"),
        )
    )
    runs = (
        messages.sparkSession.range(1, numPartitions=1)
        .select(explode(sequence(first_run, last_run)).alias("run_date"))
        .where(is_business_day(col("run_date")))
        .withColumn("since_date", status_date_of(col("run_date")))
        .withColumn("search_text", search_text(col("since_date"), subject))
    )
    return runs.join(counts_by_run, "run_date", "left").fillna(0)
