"""Track changes in the assortment (the set of active items) over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    transform,
    unix_date,
    when,
)

from shelfwatch.functions.dates import date_literal, day_of
from shelfwatch.functions.keys import is_delete, key_has_prefix, match_key, prefix_of
from shelfwatch.history.log import get_dated_actions, latest_action_is_delete
from shelfwatch.operators.ordered import OrderedGroups
from shelfwatch.settings import TRACKED_PREFIXES


def diff_assortment_snapshots(history: DataFrame, start: date, end: date) -> DataFrame:
    """Compute each item's net change from ``start`` (inclusive) to ``end`` (exclusive).

    ``net_status`` compares whether the item was active at the start of each date: Add, Delete,
    Change (active at both) or Inactive (at neither). Items with no history in range are excluded.
    """
    process_date = col("process_date")
    is_before_start = process_date < date_literal(start)
    items = (
        get_dated_actions(history)
        .where(process_date < date_literal(end))
        .groupBy("item_key")
        .agg(
            (~latest_action_is_delete(when(is_before_start, process_date))).alias(
                "at_start"
            ),
            (~latest_action_is_delete(process_date)).alias("at_end"),
            count_if(~is_before_start).alias("rows_between"),
            F.max(process_date).alias("last_process_date"),
        )
    )
    net_status = (
        when(col("at_start") & col("at_end"), "Change")
        .when(col("at_end"), "Add")
        .when(col("at_start"), "Delete")
        .otherwise("Inactive")
    )
    return items.where(col("rows_between") > 0).select(
        "item_key", net_status.alias("net_status"), "rows_between", "last_process_date"
    )


def count_active_items_by_day(
    history: DataFrame,
    first: date,
    last: date,
    prefixes: Sequence[str] = TRACKED_PREFIXES,
) -> DataFrame:
    """Count end-of-day active items, and items gained and lost, for each prefix and day.

    To avoid exploding items into one row per day, only state changes are counted. The active
    count is their running total, including any history before ``first``.
    """

    def get_end_of_day_states(rows: DataFrame) -> DataFrame:
        is_active = ~latest_action_is_delete(col("process_date"))
        day = day_of("process_date").alias("calendar_day")
        return rows.groupBy("item_key", day).agg(is_active.alias("active"))

    actions = get_dated_actions(history).where(key_has_prefix("item_key", prefixes))
    state_changes = (
        OrderedGroups.of(actions, ["item_key"], ["calendar_day"], get_end_of_day_states)
        .previous("before", "active")
        .where(col("active") != coalesce("before.active", lit(False)))
        .rows()
        .select(prefix_of("item_key").alias("key_prefix"), "calendar_day", "active")
    )
    days = sequence(date_literal(first), date_literal(last))
    date_spine = (
        history.sparkSession.range(1, numPartitions=1)
        .select(explode(transform(lit(list(prefixes)), match_key)).alias("key_prefix"))
        .withColumn("calendar_day", explode(days))
    )
    daily_changes = (
        state_changes.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("key_prefix", "calendar_day")
        .agg(count_if("active").alias("gained"), count_if(~col("active")).alias("lost"))
    )
    # Each window partition has at most one row per day, regardless of history size.
    running_window = Window.partitionBy("key_prefix").orderBy("calendar_day")
    return (
        daily_changes.withColumn(
            "active_items", F.sum(col("gained") - col("lost")).over(running_window)
        )
        .where(col("calendar_day").between(date_literal(first), date_literal(last)))
        .select("key_prefix", "calendar_day", "active_items", "gained", "lost")
    )


def find_mass_delete_days(
    history: DataFrame, lookback_days: int = 28, factor: int = 5, min_items: int = 3
) -> DataFrame:
    """Find days when a prefix's deleted item count exceeds ``factor`` times its trailing daily mean."""
    daily_deletes = (
        get_dated_actions(history)
        .where(is_delete())
        .groupBy(
            prefix_of("item_key").alias("key_prefix"),
            day_of("process_date").alias("calendar_day"),
        )
        .agg(count_distinct("item_key").alias("deleted_items"))
    )
    # Each window partition has at most one row per day, regardless of history size.
    day_window = Window.partitionBy("key_prefix").orderBy(unix_date("calendar_day"))
    prior_deletes = F.sum("deleted_items").over(
        day_window.rangeBetween(-lookback_days, -1)
    )
    deleted_items = col("deleted_items")
    return daily_deletes.withColumn(
        "prior_deletes", coalesce(prior_deletes, lit(0))
    ).where(
        (deleted_items >= min_items)
        & (deleted_items * lookback_days > col("prior_deletes") * factor)
    )
