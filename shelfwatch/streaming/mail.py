"""Attachment ingestion from messages and payloads that arrive separately, in either order.

A stream-stream join without a watermark would keep every payload in state indefinitely. Instead, a
payload that arrives before its message is stored once, and only unmatched keys are carried over.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from shelfwatch.mail.pickup import (
    LANDING,
    PAYLOAD_KEY,
    decode_payloads,
    has_subject,
    is_attachment,
    build_landing_changes,
    explode_message_parts,
)
from shelfwatch.operators.joins import prefilter_by_keys
from shelfwatch.settings import MAIL_SUBJECT
from shelfwatch.storage.datasets import Dataset, Table
from shelfwatch.storage.scratch import materialize, materialize_with_metrics
from shelfwatch.streaming.runner import CommitBatch, stream_to_dataset

EARLY_PAYLOADS = Table(
    "early_payloads", "message_id string, attachment_id string, data string"
)

# Each row is an unmatched message entry or the key of a payload stored in batch ``payload_batch``.
PENDING_ENTRIES = Table(
    "waiting",
    "message_id string, attachment_id string, received_at timestamp_ntz, wanted boolean, "
    "entry_idx int, filename string, payload_batch int",
    is_snapshot=True,
)


def stream_to_mail_landing(
    messages_df: DataFrame,
    attachments_df: DataFrame,
    output_dir: str,
    subject: str = MAIL_SUBJECT,
) -> DataFrame:
    """Join both streams and upsert the latest file for each name into the ``landing`` table.

    Unrelated mail and message bodies are also joined and then dropped, so their payloads do not
    remain pending.
    """
    should_ingest = has_subject(subject) & is_attachment()
    entries_df = (
        explode_message_parts(messages_df)
        .withColumn("wanted", should_ingest)
        .drop("subject")
    )
    keyed_df = entries_df.dropna(subset=PAYLOAD_KEY)
    stream_df = keyed_df.unionByName(attachments_df, allowMissingColumns=True)
    dataset = Dataset(messages_df.sparkSession, output_dir)
    has_entry = col("entry_idx").isNotNull()
    has_payload = col("payload_batch").isNotNull()
    is_ready = has_entry & has_payload & col("wanted")

    def process_batch(batch_df: DataFrame, commit: CommitBatch) -> None:
        prior_commits = dataset.live_commits(EARLY_PAYLOADS)
        batch_df = materialize(
            batch_df.withColumn("payload_batch", when(~has_entry, len(prior_commits)))
        )
        candidates_df = batch_df.drop("data").unionByName(dataset.read(PENDING_ENTRIES))
        payload_keys_df = candidates_df.where(has_payload).select(
            *PAYLOAD_KEY, "payload_batch"
        )
        joined_df, metrics = materialize_with_metrics(
            candidates_df.where(has_entry)
            .select(entries_df.columns)
            .join(payload_keys_df, PAYLOAD_KEY, "full"),
            count_if(is_ready).alias("payloads"),
            F.min(when(is_ready, col("payload_batch"))).alias("since"),
        )
        new_df = batch_df.where(has_payload)[EARLY_PAYLOADS.columns]
        ready_df = joined_df.where(is_ready)
        source_commits = prior_commits[metrics.since :] if metrics.payloads else []
        stored_df = dataset.read_versions(EARLY_PAYLOADS, source_commits)[
            EARLY_PAYLOADS.columns
        ]
        payloads_df = prefilter_by_keys(
            new_df.union(stored_df), ready_df, PAYLOAD_KEY, metrics.payloads
        )
        commit(
            build_landing_changes(
                materialize(decode_payloads(ready_df.join(payloads_df, PAYLOAD_KEY)))
            )
            | {
                EARLY_PAYLOADS: new_df.join(
                    joined_df.where(~has_entry), PAYLOAD_KEY, "left_semi"
                ),
                PENDING_ENTRIES: joined_df.where(~(has_entry & has_payload)),
            }
        )

    stream_to_dataset(stream_df, dataset, process_batch)
    return dataset.read(LANDING)
