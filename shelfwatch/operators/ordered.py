"""Skew-aware window functions."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from shelfwatch.operators.skew import KeyProfile
from shelfwatch.session import get_shuffle_partitions
from shelfwatch.storage.scratch import materialize

# Session config: approximate maximum rows sorted per task, even with few shuffle partitions.
MAX_WINDOW_ROWS = "spark.shelfwatch.maxWindowRows"
_DEFAULT_MAX_WINDOW_ROWS = 500_000

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing

_WindowFunction = Callable[[Column, WindowSpec], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for window columns over rows partitioned by ``keys`` and sorted by ``order``.

    Non-skewed groups use a standard window, which processes each group in a single task. Skewed
    groups are range-partitioned into consecutive blocks. The window function runs within each
    block, then over one summary row per block to propagate values across block boundaries. The
    task count scales with the row count to keep per-task memory bounded.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    blocks: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> OrderedGroups:
        """Group ``rows`` by ``keys``. The input is scanned repeatedly and should be cheap to read.

        ``deduplicate`` is an aggregation that preserves the keys and makes ``order`` unique within
        each group. For non-skewed groups, it shares a single shuffle with all window functions.
        """
        spark = rows.sparkSession
        task_rows = int(spark.conf.get(MAX_WINDOW_ROWS, str(_DEFAULT_MAX_WINDOW_ROWS)))
        profile = KeyProfile.of(rows, keys, task_rows=task_rows)
        required_partitions = math.ceil(profile.row_bound / task_rows)
        num_partitions = max(required_partitions, get_shuffle_partitions(spark))

        def repartition_by(df: DataFrame, *columns: str) -> DataFrame:
            # Without an explicit count, Spark coalesces partitions by compressed size, down to one
            # per core. That suits small tables, but compressed size poorly predicts sort memory.
            if required_partitions <= min(
                get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
            ):
                return df.repartition(*columns)
            return df.repartition(num_partitions, *columns)

        blocks = None
        if profile.is_skewed:
            total_splits = len(profile.hot_hashes) * profile.pieces
            block_count = min(total_splits, 4 * num_partitions)
            # Range boundaries are sampled, so materialize the blocks to compute them only once.
            blocks = materialize(
                deduplicate(rows.where(profile.is_hot))
                .repartitionByRange(block_count, *keys, *order)
                .withColumns({"_group": struct(*keys), "_block": spark_partition_id()})
            )
            blocks = repartition_by(blocks, "_group", "_block")
            rows = rows.where(~profile.is_hot)
        return cls(
            tuple(keys), tuple(order), deduplicate(repartition_by(rows, *keys)), blocks
        )

    def previous(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of the previous row's ``columns``; null for a group's first row."""

        def lag(value: Column, window: WindowSpec) -> Column:
            return F.lag(value).over(window)

        def last_value(value: Column) -> Column:
            return max_by(value, struct(*self.order))

        return self._add(name, struct(*columns), lag, last_value, lag, coalesce)

    def following(self, name: str, *columns: str) -> OrderedGroups:
        """Add a struct of the next row's ``columns``; null for a group's last row."""

        def lead(value: Column, window: WindowSpec) -> Column:
            return F.lead(value).over(window)

        def first_value(value: Column) -> Column:
            return min_by(value, struct(*self.order))

        return self._add(name, struct(*columns), lead, first_value, lead, coalesce)

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the group's running sum of a non-null ``value``, including the current row."""

        def add_offset(block_sum: Column, offset: Column) -> Column:
            return block_sum + coalesce(offset, lit(0))

        return self._add(
            name,
            value,
            _running_aggregate(F.sum, 0),
            F.sum,
            _running_aggregate(F.sum, -1),
            add_offset,
        )

    def running_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the group's running maximum of ``value`` through the current row, ignoring nulls."""
        return self._add(
            name,
            value,
            _running_aggregate(F.max, 0),
            F.max,
            _running_aggregate(F.max, -1),
            greatest,
        )

    def group_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the maximum of ``value`` over the entire group, ignoring nulls."""
        unbounded_max = _running_aggregate(F.max, _LAST)
        return self._add(name, value, unbounded_max, F.max, unbounded_max, greatest)

    def numbered(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.running_sum(name, lit(1))

    def where(self, condition: Column) -> OrderedGroups:
        blocks = None if self.blocks is None else self.blocks.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), blocks=blocks)

    def rows(self) -> DataFrame:
        return self.reduced(lambda rows: rows)

    def reduced(self, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a per-group aggregation without reshuffling the non-skewed groups."""
        non_skewed_df = aggregate(self.ordinary)
        if self.blocks is None:
            return non_skewed_df
        return non_skewed_df.unionByName(
            aggregate(self.blocks.drop("_group", "_block"))
        )

    def _add(
        self,
        name: str,
        value: Column,
        window_fn: _WindowFunction,
        summarize_block: Callable[[Column], Column],
        cross_block_fn: _WindowFunction,
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        non_skewed_df = self.ordinary.withColumn(name, window_fn(value, group_window))
        if self.blocks is None:
            return replace(self, ordinary=non_skewed_df)

        # The summaries have at most (hot keys + blocks) rows, so they are safe to broadcast.
        cross_block_window = Window.partitionBy("_group").orderBy("_block")
        block_summaries = (
            self.blocks.groupBy("_group", "_block")
            .agg(summarize_block(value).alias("_carried"))
            .withColumn("_carried", cross_block_fn(col("_carried"), cross_block_window))
        )
        block_window = Window.partitionBy("_group", "_block").orderBy(*self.order)
        blocks = (
            self.blocks.withColumn(name, window_fn(value, block_window))
            .join(broadcast(block_summaries), ["_group", "_block"])
            .withColumn(name, combine(col(name), col("_carried")))
            .drop("_carried")
        )
        return replace(self, ordinary=non_skewed_df, blocks=blocks)


def _running_aggregate(
    aggregate: Callable[[Column], Column], frame_end: int
) -> _WindowFunction:
    """Build a window function that aggregates from the first row through offset ``frame_end``."""
    return lambda value, window: aggregate(value).over(
        window.rowsBetween(_FIRST, frame_end)
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates. Use as the ``deduplicate`` step when tied rows are identical."""
    return rows.distinct()
