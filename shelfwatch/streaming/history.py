"""Streaming aggregations over the action log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, struct

from shelfwatch.functions.dates import day_of
from shelfwatch.functions.keys import action_is, prefix_of
from shelfwatch.history.log import get_dated_actions
from shelfwatch.history.state import ITEM_STATE, summarize_history
from shelfwatch.storage.datasets import Dataset, Table
from shelfwatch.streaming.runner import CommitBatch, stream_to_dataset

_ACTION_COUNTS = {"adds": "A", "changes": "C", "deletes": "D"}


def _get_latest_counts(updates: DataFrame) -> DataFrame:
    latest_counts = max_by(struct(*_ACTION_COUNTS, "other_actions"), "version").alias(
        "counts"
    )
    daily_df = updates.groupBy("key_prefix", "calendar_day").agg(latest_counts)
    return daily_df.select("key_prefix", "calendar_day", "counts.*")


DAILY_COUNTS = Table(
    "daily_counts",
    "key_prefix string, calendar_day date, adds long, changes long, deletes long, "
    "other_actions long",
    combine=_get_latest_counts,
)


def follow_item_state(history: DataFrame, output_dir: str) -> DataFrame:
    """Upsert each item's latest state from a history stream into the item state table.

    Pass ``output_dir`` to ``Tables`` as ``state_dir`` to have jobs label items from this table.
    """

    def process_batch(batch_df: DataFrame, commit: CommitBatch) -> None:
        commit({ITEM_STATE: summarize_history(batch_df)})

    dataset = Dataset(history.sparkSession, output_dir)
    stream_to_dataset(history, dataset, process_batch)
    state_df = dataset.read(ITEM_STATE)
    return state_df.withColumn("deleted", col("latest_deletes") > 0).drop(
        "latest_deletes"
    )


def follow_daily_counts(history: DataFrame, output_dir: str) -> DataFrame:
    """Upsert action counts per prefix and day from a history stream.

    Late rows update the counts for their event date. The state has one row per prefix and day.
    """
    action_counts = {
        name: count_if(action_is(code)) for name, code in _ACTION_COUNTS.items()
    }
    counts_df = (
        get_dated_actions(history)
        .groupBy(
            prefix_of("item_key").alias("key_prefix"),
            day_of("process_date").alias("calendar_day"),
        )
        .agg(
            *(count.alias(name) for name, count in action_counts.items()),
            (F.count("*") - sum(action_counts.values())).alias("other_actions"),
        )
    )
    dataset = Dataset(history.sparkSession, output_dir)
    stream_to_dataset(
        counts_df, dataset, lambda df, commit: commit({DAILY_COUNTS: df}), "update"
    )
    return dataset.read(DAILY_COUNTS)
