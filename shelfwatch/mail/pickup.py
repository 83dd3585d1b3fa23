"""Search for vendor mail and load its attachments into a landing table.

Sender-supplied file names are only stored as column values and never used as paths.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, max_by, posexplode, struct, when

from shelfwatch.feed.workbooks import ingest_workbooks
from shelfwatch.functions.dates import status_date_of
from shelfwatch.functions.payloads import decode_payload, fingerprint, payload_outcome
from shelfwatch.operators.joins import prefilter_by_keys
from shelfwatch.settings import MAIL_SUBJECT, Settings
from shelfwatch.storage.datasets import Dataset, Table
from shelfwatch.storage.scratch import cached

PAYLOAD_KEY = ["message_id", "attachment_id"]

# Sort key that defines the arrival order of attachments.
ARRIVAL_ORDER_COLUMNS = ("received_at", "message_id", "entry_idx")

# Metadata columns of a file in the landing table.
FILE_METADATA_COLUMNS = (
    "filename",
    "message_id",
    "received_at",
    "size_bytes",
    "sha256",
)


def newest_per_filename(files: DataFrame) -> DataFrame:
    """Deduplicate by exact file name, keeping the latest file in arrival order."""
    file_struct = struct(*ARRIVAL_ORDER_COLUMNS, "size_bytes", "sha256", "content")
    latest_files = files.groupBy("filename").agg(
        max_by(file_struct, struct(*ARRIVAL_ORDER_COLUMNS)).alias("file")
    )
    return latest_files.select("filename", "file.*")


LANDING = Table(
    "landing",
    "filename string, message_id string, received_at timestamp_ntz, entry_idx int, "
    "size_bytes long, sha256 string, content binary",
    combine=newest_per_filename,
)
SKIPPED = Table(
    "skipped", "message_id string, entry_idx int, filename string, reason string"
)


def has_subject(subject: str) -> Column:
    """Return whether the message subject contains ``subject``, ignoring case."""
    return lower("subject").contains(lower(lit(subject)))


def search_messages(
    messages: DataFrame, run_date: date, subject: str = MAIL_SUBJECT
) -> DataFrame:
    """Return vendor messages received on or after the run's status date, with no upper bound."""
    return messages.where(
        (col("received_at") >= status_date_of(run_date)) & has_subject(subject)
    )


def explode_message_parts(messages: DataFrame) -> DataFrame:
    """Return one row per top-level MIME part, with its zero-based position as ``entry_idx``."""
    parts = messages.select("*", posexplode("mime_parts").alias("entry_idx", "part"))
    return parts.select("message_id", "received_at", "subject", "entry_idx", "part.*")


def is_attachment() -> Column:
    """Return whether a MIME part is an attachment. Message bodies have no file name."""
    return col("filename") != ""


def attachment_entries(messages: DataFrame) -> DataFrame:
    return explode_message_parts(messages).where(is_attachment()).drop("subject")


def decode_payloads(attachments: DataFrame) -> DataFrame:
    """Replace ``data`` with its decode ``outcome`` and, if 'ok', its content, size and hash."""
    content = when(col("outcome") == "ok", decode_payload(col("data")))
    return (
        attachments.withColumn("outcome", payload_outcome(col("data")))
        .withColumn("content", content)
        .select("*", *fingerprint("content"))
        .drop("data")
    )


def with_payloads(entries: DataFrame, payloads: DataFrame) -> DataFrame:
    """Left join entries to ``decode_payloads`` output. Unmatched entries get outcome 'missing'."""
    return entries.join(payloads, PAYLOAD_KEY, "left").fillna("missing", ["outcome"])


def fetch_attachments(
    messages: DataFrame,
    attachments: DataFrame,
    run_date: date,
    subject: str = MAIL_SUBJECT,
) -> DataFrame:
    """Return a run's attachment entries with payloads, without decoding the rest of the mailbox."""
    entries = attachment_entries(search_messages(messages, run_date, subject))
    run_attachments = prefilter_by_keys(
        attachments, entries, PAYLOAD_KEY, entries.count()
    )
    return with_payloads(entries, decode_payloads(run_attachments))


def build_landing_changes(entries: DataFrame) -> dict[Table, DataFrame]:
    """Split fetched attachment entries into rows for the ``landing`` and ``skipped`` tables."""
    is_ok = col("outcome") == "ok"
    return {
        LANDING: newest_per_filename(entries.where(is_ok)),
        SKIPPED: entries.where(~is_ok).withColumnRenamed("outcome", "reason"),
    }


def land_attachments(
    messages: DataFrame,
    attachments: DataFrame,
    run_date: date,
    output_dir: str,
    subject: str = MAIL_SUBJECT,
) -> DataFrame:
    """Write and return a run's ``landing`` table, with the latest decodable file per file name.

    Entries with a missing, empty or invalid payload are written to the ``skipped`` table.
    """
    dataset = Dataset(messages.sparkSession, output_dir)
    with cached(fetch_attachments(messages, attachments, run_date, subject)) as entries:
        dataset.replace(build_landing_changes(entries))
    return dataset.read(LANDING)


def to_workbook_files(landing: DataFrame) -> DataFrame:
    """Project a landing table to the input schema of the workbook readers."""
    return landing.select(col("filename").alias("file_name"), "message_id", "content")


def ingest_mail(
    messages: DataFrame,
    attachments: DataFrame,
    run_date: date,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Land a run's attachments in ``mail/``, parse them into ``ingest/`` and return the feed."""
    landing = land_attachments(
        messages, attachments, run_date, f"{output_dir}/mail", settings.mail_subject
    )
    return ingest_workbooks(
        to_workbook_files(landing), f"{output_dir}/ingest", settings.feed_sheet
    )
