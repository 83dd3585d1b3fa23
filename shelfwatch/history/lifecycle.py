"""Derive each item's lifecycle from its sequence of actions.

Rows with the same item and timestamp are merged into one event, so duplicates have no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shelfwatch.functions.dates import SECONDS_PER_DAY, seconds_between
from shelfwatch.functions.keys import action_is, prefix_of
from shelfwatch.history.log import get_dated_actions
from shelfwatch.operators.ordered import OrderedGroups


def _group_item_events(history: DataFrame) -> OrderedGroups:
    """Group events by item. On ties, D takes precedence over A; anything else counts as C."""
    action = when(F.max("deletes"), "D").when(F.max("adds"), "A").otherwise("C")

    def deduplicate_events(rows: DataFrame) -> DataFrame:
        return rows.groupBy("item_key", "process_date").agg(action.alias("action"))

    rows = get_dated_actions(history).select(
        "item_key",
        "process_date",
        action_is("D").alias("deletes"),
        action_is("A").alias("adds"),
    )
    return OrderedGroups.of(rows, ["item_key"], ["process_date"], deduplicate_events)


def count_action_transitions(history: DataFrame) -> DataFrame:
    """Count action transitions per prefix, with their item count and mean gap in days.

    D to A indicates reactivated items, and D to C changes to deleted items. An item's first event
    is a transition from 'start' and has no gap.
    """
    gap_seconds = seconds_between(col("before.process_date"), col("process_date"))

    def count_per_item(events: DataFrame) -> DataFrame:
        return events.groupBy(
            "item_key",
            coalesce("before.action", lit("start")).alias("from_action"),
            col("action").alias("to_action"),
        ).agg(count("*").alias("transitions"), F.sum(gap_seconds).alias("gap_seconds"))

    per_item = (
        _group_item_events(history)
        .previous("before", "action", "process_date")
        .reduced(count_per_item)
    )
    gap_days = F.sum("gap_seconds").cast("double") / SECONDS_PER_DAY
    key_prefix = prefix_of("item_key").alias("key_prefix")
    return per_item.groupBy(key_prefix, "from_action", "to_action").agg(
        F.sum("transitions").alias("transitions"),
        count("*").alias("item_count"),
        (gap_days / F.sum("transitions")).alias("mean_gap_days"),
    )


def item_active_periods(history: DataFrame) -> DataFrame:
    """Return each item's numbered active periods; ``active_to`` is null for an open period.

    A period starts at an item's first non-delete event, or its first one after a delete, and ends
    at the next delete. ``event_count`` excludes the closing delete.
    """
    is_active = col("action") != "D"
    was_active = coalesce(col("before.action") != "D", lit(False))

    def aggregate_periods(events: DataFrame) -> DataFrame:
        return events.groupBy("item_key", "period_no").agg(
            F.min("process_date").alias("active_from"),
            F.max(when(~is_active, col("process_date"))).alias("active_to"),
            count_if(is_active).alias("event_count"),
        )

    return (
        _group_item_events(history)
        .previous("before", "action")
        .running_sum("period_no", (is_active & ~was_active).cast("int"))
        .where(is_active | was_active)
        .reduced(aggregate_periods)
    )
