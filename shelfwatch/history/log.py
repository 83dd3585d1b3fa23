"""Key the action log by item and derive each item's latest state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, when

from shelfwatch.functions.keys import has_history_key, history_key, is_delete
from shelfwatch.operators.rows import get_latest_with_ties
from shelfwatch.schemas import ITEM_HISTORY


def get_keyed_actions(history: DataFrame) -> DataFrame:
    """Return ``item_key``, ``process_date`` and ``action`` for rows with a non-empty key."""
    keyed = history.where(has_history_key())
    return keyed.select(history_key().alias("item_key"), "process_date", "action")


def get_dated_actions(history: DataFrame) -> DataFrame:
    """Return ``get_keyed_actions`` without undated rows, which never determine an item's state."""
    return get_keyed_actions(history).where(col("process_date").isNotNull())


def latest_action_is_delete(timestamp: Column) -> Column:
    """Build an aggregate that checks for any delete at the group's latest ``timestamp``.

    Null if the group has no timestamped rows. Comparing two maxima avoids a sort and a second
    pass, and allows partial aggregation before the shuffle.
    """
    latest = F.max(timestamp)
    return when(
        latest.isNotNull(), latest.eqNullSafe(F.max(when(is_delete(), timestamp)))
    )


def item_states(history: DataFrame) -> DataFrame:
    """Return ``last_process_date`` and ``deleted`` for each ``item_key`` with dated history."""
    process_date = col("process_date")
    return (
        get_dated_actions(history)
        .groupBy("item_key")
        .agg(
            F.max(process_date).alias("last_process_date"),
            latest_action_is_delete(process_date).alias("deleted"),
        )
    )


def count_latest_actions(actions: DataFrame) -> DataFrame:
    """Count each key's dated ``actions`` on its latest date: ``latest_rows``, ``latest_deletes``.

    Uses two aggregations because a ranking window would send all of a key's ties to one task.
    """
    per_date = actions.groupBy("item_key", "process_date").agg(
        count("*").alias("row_count"), count_if(is_delete()).alias("deletes")
    )
    return per_date.groupBy("item_key").agg(
        max_by("row_count", "process_date").alias("latest_rows"),
        max_by("deletes", "process_date").alias("latest_deletes"),
    )


def with_delete_flag(history: DataFrame) -> DataFrame:
    """Add ``delete_flag``: 'Delete' for a delete, null for any other action."""
    return history.withColumn("delete_flag", when(is_delete(), "Delete"))


def get_latest_history_rows(history: DataFrame) -> DataFrame:
    """Return the latest history rows for each key, including ties and preserving stored values."""
    keyed = history.select(history_key().alias("item_key"), *ITEM_HISTORY.names)
    return with_delete_flag(get_latest_with_ties(keyed, ["item_key"], "process_date"))
