"""Classify items as Add, Change or Delete.

An item gets one label for each pair of a latest-date history row and a catalog row. A side with no
rows counts as one row, as in a left join. The label is Delete if the history row is a delete,
otherwise Change if the catalog row has a date, otherwise Add.

The pairs are never materialized. Both sides are aggregated to per-item counts, the counts are
multiplied, and rows are expanded only in the final step, by the jobs that need them.
"""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stack,
    when,
)

from shelfwatch.catalog.upkeep import get_keyed_catalog
from shelfwatch.feed.items import (
    get_tracked_item_numbers,
    get_tracked_rows,
    with_item_key,
)
from shelfwatch.functions.dates import has_catalog_date
from shelfwatch.functions.keys import has_prefix, key_has_prefix
from shelfwatch.history.log import get_dated_actions, count_latest_actions
from shelfwatch.operators.joins import (
    fits_broadcast,
    lookup_join,
    prefilter_by_keys,
    size_aggregates,
)
from shelfwatch.operators.rows import repeat_rows
from shelfwatch.operators.skew import KeyProfile
from shelfwatch.settings import TRACKED_PREFIXES
from shelfwatch.sources.tables import Tables
from shelfwatch.storage.scratch import materialize_with_metrics

ADD, CHANGE, DELETE = "Add", "Change", "Delete"

# Maps each count column to its status. Rows with an untracked prefix have a null status.
STATUS_COUNTS = {"adds": ADD, "changes": CHANGE, "deletes": DELETE, "unlabelled": None}


def derive_status(is_deleted: Column, is_dated: Column) -> Column:
    """Return the label for one (history row, catalog row) pair."""
    return when(is_deleted, DELETE).when(is_dated, CHANGE).otherwise(ADD)


def count_statuses() -> list[Column]:
    """Return aggregates that count rows by ``status`` into the ``STATUS_COUNTS`` columns."""
    status = col("status")
    return [
        count_if(status.eqNullSafe(label)).alias(name)
        for name, label in STATUS_COUNTS.items()
    ]


def sum_status_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in STATUS_COUNTS]


def build_item_facts(
    history: DataFrame,
    catalog: DataFrame,
    prefixes: Sequence[str] = TRACKED_PREFIXES,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Build the counts needed for labelling, one row per tracked ``item_key`` in either table.

    The counts are ``latest_rows`` with its subset ``latest_deletes``, and ``catalog_rows`` with its
    subset ``dated_rows``. They are null for a side with no rows. Items absent from ``feed`` may be
    filtered out, so that a daily feed does not shuffle the entire history.
    """
    filter_items = _build_item_filter(prefixes, feed)
    history_counts = count_latest_actions(filter_items(get_dated_actions(history)))
    return _join_catalog_counts(
        history_counts, filter_items(get_keyed_catalog(catalog))
    )


def build_item_facts_from_states(
    states: DataFrame,
    catalog: DataFrame,
    prefixes: Sequence[str] = TRACKED_PREFIXES,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Like ``build_item_facts``, but use the stored ``ITEM_STATE`` table instead of the history."""
    filter_items = _build_item_filter(prefixes, feed)
    history_counts = states.where("latest_rows > 0").select(
        "item_key", "latest_rows", "latest_deletes"
    )
    return _join_catalog_counts(
        filter_items(history_counts), filter_items(get_keyed_catalog(catalog))
    )


def _build_item_filter(
    prefixes: Sequence[str], feed: DataFrame | None
) -> Callable[[DataFrame], DataFrame]:
    """Build an ``item_key`` filter for tracked items, limited to the feed's if it is small."""
    if feed is not None and fits_broadcast(
        feed.sparkSession, feed_size := feed.count()
    ):
        return lambda df: prefilter_by_keys(
            df, get_tracked_rows(feed, prefixes), ["item_key"], feed_size
        )
    return lambda df: df.where(key_has_prefix("item_key", prefixes))


def _join_catalog_counts(
    history_counts: DataFrame, keyed_catalog: DataFrame
) -> DataFrame:
    catalog_counts = keyed_catalog.groupBy("item_key").agg(
        count("*").alias("catalog_rows"),
        count_if(has_catalog_date("catalog_date")).alias("dated_rows"),
    )
    return history_counts.join(catalog_counts, "item_key", "full")


def with_status_counts(
    df: DataFrame, prefixes: Sequence[str] = TRACKED_PREFIXES
) -> DataFrame:
    """Add the ``STATUS_COUNTS`` columns. Requires ``item_number`` and the item fact columns."""
    latest_rows, catalog_rows = (
        coalesce(name, lit(1)) for name in ("latest_rows", "catalog_rows")
    )
    delete_rows, dated_rows = (
        coalesce(name, lit(0)) for name in ("latest_deletes", "dated_rows")
    )
    is_tracked = when(has_prefix("item_number", prefixes), 1).otherwise(0).cast("long")
    return df.withColumns(
        {
            "adds": is_tracked
            * (latest_rows - delete_rows)
            * (catalog_rows - dated_rows),
            "changes": is_tracked * (latest_rows - delete_rows) * dated_rows,
            "deletes": is_tracked * delete_rows * catalog_rows,
            "unlabelled": 1 - is_tracked,
        }
    )


def summarize_items(
    feed: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    prefixes: Sequence[str] = TRACKED_PREFIXES,
) -> DataFrame:
    """Return ``feed_rows``, item facts and status counts for each distinct raw ``item_number``.

    The status counts apply to a single feed row.
    """
    items = with_item_key(
        feed.groupBy("item_number").agg(count("*").alias("feed_rows"))
    )
    facts = build_item_facts(history, catalog, prefixes, feed)
    return with_status_counts(items.join(facts, "item_key", "left"), prefixes)


def unpivot_status_counts(df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot non-zero status counts into rows of ``status`` and ``label_rows``."""
    stack_args = (
        arg for name, label in STATUS_COUNTS.items() for arg in (lit(label), col(name))
    )
    stack_expr = stack(lit(len(STATUS_COUNTS)), *stack_args).alias(
        "status", "label_rows"
    )
    return df.select(*id_columns, stack_expr).where(col("label_rows") > 0)


class Labeller:
    """Materializes item facts once and reuses them to label any number of batches."""

    def __init__(self, facts: DataFrame, prefixes: Sequence[str] = TRACKED_PREFIXES):
        pair_count = coalesce("latest_rows", lit(1)) * coalesce("catalog_rows", lit(1))
        max_labels = coalesce(F.max(pair_count), lit(1)).alias("most_labels")
        self._facts, self._size = materialize_with_metrics(
            facts, max_labels, *size_aggregates(facts)
        )
        self._prefixes = prefixes

    @classmethod
    def of(
        cls,
        tables: Tables,
        prefixes: Sequence[str] = TRACKED_PREFIXES,
        feed: DataFrame | None = None,
    ) -> Self:
        """Create a labeller for the items in ``feed`` (default: all), using stored state if any."""
        if tables.state_dir:
            facts = build_item_facts_from_states(
                tables.item_states, tables.catalog, prefixes, feed
            )
        else:
            facts = build_item_facts(tables.history, tables.catalog, prefixes, feed)
        return cls(facts, prefixes)

    def label(self, df: DataFrame, profile: KeyProfile | None = None) -> DataFrame:
        """Repeat each row once per label of its ``item_number``, with the label in ``status``.

        A row whose prefix is not tracked appears once, with a null status.
        """
        enriched = self._with_facts(with_item_key(df), profile)
        status_counts = unpivot_status_counts(
            with_status_counts(enriched, self._prefixes), df.columns
        )
        return repeat_rows(status_counts, "label_rows", self._size.most_labels)

    def _with_facts(self, df: DataFrame, profile: KeyProfile | None) -> DataFrame:
        """Left join the facts. If either side is small, avoid a full shuffle of the other."""
        facts, join_keys = self._facts, ["item_key"]
        if fits_broadcast(df.sparkSession, self._size.row_count, self._size.text_bytes):
            return df.join(broadcast(facts), join_keys, "left")
        profile = profile or KeyProfile.of(df, join_keys)
        filtered_facts = prefilter_by_keys(facts, df, join_keys, profile.row_bound)
        return lookup_join(df, filtered_facts, join_keys, "left", profile)


def classify_items(
    feed: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    prefixes: Sequence[str] = TRACKED_PREFIXES,
) -> DataFrame:
    """Return one row per label (``status``) for each distinct tracked ``item_number``."""
    labeller = Labeller(build_item_facts(history, catalog, prefixes, feed), prefixes)
    item_numbers = get_tracked_item_numbers(feed, prefixes).select("item_number")
    return labeller.label(item_numbers, KeyProfile.even(["item_key"]))


def count_labels(
    feed: DataFrame,
    history: DataFrame,
    catalog: DataFrame,
    prefixes: Sequence[str] = TRACKED_PREFIXES,
) -> DataFrame:
    """Return the distinct rows of ``classify_items``, with their counts in ``label_rows``."""
    items = summarize_items(
        get_tracked_rows(feed, prefixes), history, catalog, prefixes
    )
    return unpivot_status_counts(items, ["item_number"])
