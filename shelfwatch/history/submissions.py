"""Compare vendor feed submissions with item history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from shelfwatch.feed.items import (
    current_items,
    get_tracked_item_numbers,
    get_tracked_rows,
)
from shelfwatch.functions.dates import date_literal, day_of, next_business_day
from shelfwatch.functions.keys import history_key, is_delete, key_has_prefix, prefix_of
from shelfwatch.history.log import get_dated_actions, item_states, get_keyed_actions
from shelfwatch.operators.joins import lookup_join, prefilter_by_keys
from shelfwatch.operators.ordered import OrderedGroups, distinct_rows
from shelfwatch.schemas import LINEAGE
from shelfwatch.settings import TRACKED_PREFIXES
from shelfwatch.storage.scratch import materialize_with_count, materialize


def summarize_item_processing(
    feed: DataFrame, history: DataFrame, prefixes: Sequence[str] = TRACKED_PREFIXES
) -> DataFrame:
    """Return history row counts (0 if none) and the date range for each tracked item number."""
    history_stats = (
        get_keyed_actions(history)
        .where(key_has_prefix("item_key", prefixes))
        .groupBy("item_key")
        .agg(
            count("*").alias("history_rows"),
            count_if(col("process_date").isNull()).alias("undated_rows"),
            F.min("process_date").alias("first_process_date"),
            F.max("process_date").alias("last_process_date"),
        )
    )
    return (
        get_tracked_item_numbers(feed, prefixes)
        .join(history_stats, "item_key", "left")
        .fillna(0, ["history_rows", "undated_rows"])
        .drop("item_key")
    )


def flag_point_in_time_deletes(
    feed: DataFrame, history: DataFrame, prefixes: Sequence[str] = TRACKED_PREFIXES
) -> DataFrame:
    """Flag each distinct tracked feed row with its item's delete status as of receipt and now.

    The as-of join sorts feed rows and history into one timeline and carries the latest event
    forward, so no row is joined to an item's full history. History that predates the feed is
    collapsed into one event per item.
    """
    submissions = get_tracked_rows(feed, prefixes).select(
        "item_key", col("received_at").alias("time"), *LINEAGE, "item_number"
    )
    is_recent = col("process_date") >= _get_feed_start_date(feed)
    is_tracked = key_has_prefix(history_key(), prefixes)
    recent_actions = get_dated_actions(history.where(is_recent & is_tracked))
    events = (
        materialize(item_states(history.where(~is_recent & is_tracked)))
        .union(recent_actions.select("item_key", "process_date", is_delete()))
        .toDF("item_key", "time", "deleted")
    )
    # Events have null lineage columns, so they sort before feed rows with the same timestamp.
    # Among tied events, a delete takes precedence.
    is_event = col("source_file").isNull()
    event = when(is_event, struct("time", "deleted"))
    timeline = submissions.unionByName(events, allowMissingColumns=True)
    return (
        OrderedGroups.of(
            timeline, ["item_key"], ["time", *LINEAGE, "deleted"], distinct_rows
        )
        .running_max("then", event)
        .group_max("now", event)
        .where(~is_event)
        .rows()
        .select(
            *LINEAGE,
            "item_number",
            col("then.time").alias("process_date_then"),
            coalesce("then.deleted", lit(False)).alias("deleted_then"),
            coalesce("now.deleted", lit(False)).alias("deleted_now"),
        )
    )


def compute_feed_processing_lag(
    feed: DataFrame, history: DataFrame, prefixes: Sequence[str] = TRACKED_PREFIXES
) -> DataFrame:
    """Summarize the days from each distinct feed row to its next history entry, by prefix and week.

    Time of day is ignored. A row is pending if its item has no entry on or after the received date.
    """
    # Negate the day numbers so that each item's timeline sorts in reverse chronological order.
    submissions = get_tracked_rows(feed, prefixes).select(
        "item_key",
        (-unix_date(day_of("received_at"))).alias("countdown"),
        *LINEAGE,
        prefix_of("item_number").alias("prefix"),
    )
    history_entries = (
        get_dated_actions(
            history.where(col("process_date") >= _get_feed_start_date(feed))
        )
        .where(key_has_prefix("item_key", prefixes))
        .select("item_key", (-unix_date(day_of("process_date"))).alias("countdown"))
    )
    is_history_entry = col("source_file").isNull()
    negated_day = col("countdown")
    timeline = submissions.unionByName(history_entries, allowMissingColumns=True)
    with_next_entry = (
        OrderedGroups.of(timeline, ["item_key"], ["countdown", *LINEAGE], distinct_rows)
        .running_max("next_entry", when(is_history_entry, negated_day))
        .where(~is_history_entry)
        .rows()
    )
    lag_days = negated_day - col("next_entry")
    week_start = trunc(date_from_unix_date(-negated_day), "week").alias("week_start")
    return with_next_entry.groupBy("prefix", week_start).agg(
        count("*").alias("submissions"),
        count_if(lag_days.isNull()).alias("pending"),
        count_if(lag_days == 0).alias("same_day"),
        avg(lag_days).alias("mean_lag_days"),
        F.max(lag_days).alias("max_lag_days"),
    )


def find_unreported_deletes(
    feed: DataFrame, history: DataFrame, prefixes: Sequence[str] = TRACKED_PREFIXES
) -> DataFrame:
    """Find tracked items that are currently deleted but whose delete was never reported.

    A report covers only the items in that day's feed, so stores are never notified of a delete
    recorded on or after ``last_run_date``, the day the item's last feed row was reported. Items
    labelled Delete in that report and not reactivated since are excluded.
    """
    display_cols = ("item_number", "vendor_name", "item_name")
    latest_submissions = current_items(
        get_tracked_rows(feed, prefixes), *display_cols, "received_at"
    )
    recent_history = history.where(col("process_date") >= _get_feed_start_date(feed))
    deleted_items = item_states(recent_history).where(
        col("deleted") & key_has_prefix("item_key", prefixes)
    )
    candidates, candidate_count = materialize_with_count(
        latest_submissions.join(deleted_items, "item_key")
        .withColumn("last_run_date", next_business_day(day_of("received_at")))
        .where(col("last_process_date") >= col("last_run_date"))
        .select(
            "item_key",
            *display_cols,
            "last_run_date",
            col("last_process_date").alias("deleted_at"),
        )
    )

    process_date = col("process_date")
    events = (
        prefilter_by_keys(
            get_dated_actions(history), candidates, ["item_key"], candidate_count
        )
        .groupBy("item_key", process_date)
        .agg(bool_or(is_delete()).alias("deleted"))
    )
    last_reported = F.max(when(process_date < col("last_run_date"), process_date))
    last_active = F.max(when(~col("deleted"), process_date))
    is_reported = last_reported.isNotNull() & ~(
        last_active >= last_reported
    ).eqNullSafe(True)
    reported_flags = (
        lookup_join(
            materialize(events), candidates["item_key", "last_run_date"], ["item_key"]
        )
        .groupBy("item_key")
        .agg(is_reported.alias("is_known"))
    )
    return candidates.join(reported_flags.where("is_known"), "item_key", "left_anti")


def _get_feed_start_date(feed: DataFrame) -> Column:
    """Return the feed's start date as a literal, for predicate pushdown into the history scan."""
    return date_literal(feed.agg(day_of(F.min("received_at"))).first()[0] or date.max)
