"""Persisted table of each item's latest state, so labelling can avoid a full history scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by

from shelfwatch.functions.keys import is_delete
from shelfwatch.history.log import get_keyed_actions
from shelfwatch.storage.datasets import Table


def summarize_history(history: DataFrame) -> DataFrame:
    """Aggregate any subset of the history into ``ITEM_STATE`` rows."""
    row_states = get_keyed_actions(history).select(
        "item_key",
        lit(1).alias("history_rows"),
        col("process_date").alias("last_process_date"),
        lit(1).alias("latest_rows"),
        is_delete().cast("int").alias("latest_deletes"),
    )
    return _merge_item_states(row_states)


def _merge_item_states(states: DataFrame) -> DataFrame:
    """Merge row-level or batch-level states. The result is independent of input order."""

    def get_latest_count(name: str) -> Column:
        return coalesce(max_by(name, "last_process_date"), lit(0)).alias(name)

    per_date = states.groupBy("item_key", "last_process_date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("history_rows", "latest_rows", "latest_deletes")
        )
    )
    return per_date.groupBy("item_key").agg(
        F.sum("history_rows").alias("history_rows"),
        F.max("last_process_date").alias("last_process_date"),
        get_latest_count("latest_rows"),
        get_latest_count("latest_deletes"),
    )


# latest_rows and latest_deletes count rows at last_process_date, and are 0 if all rows are undated.
ITEM_STATE = Table(
    "item_state",
    "item_key string, history_rows long, last_process_date timestamp_ntz, latest_rows long, "
    "latest_deletes long",
    combine=_merge_item_states,
)
