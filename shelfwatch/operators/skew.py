"""Data skew detection: find hot keys with too many rows for a single task."""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, xxhash64

from shelfwatch.session import get_shuffle_partitions

# Session config: groups up to this size are never split, regardless of their share of the rows.
MIN_SPLIT_ROWS = "spark.shelfwatch.minSplitRows"
_DEFAULT_MIN_SPLIT_ROWS = 50_000

# Sizes of the frequent-items sketches. Together they bound the error at 0.15% of the rows.
_MERGE_BUCKETS = 64
_REPORTED_VALUES = 1_000
_TRACKED_VALUES = 6_000

# Above this many shuffle partitions, a hot key's share of the rows falls within the sketch error.
_MAX_SKETCHED_PARTITIONS = 250

# Expected number of sampled rows for a key at the hot-key threshold. A key twice that size is
# almost certain to be detected.
_SAMPLES_PER_HOT_KEY = 100


def sketch_frequent_values(
    df: DataFrame, value: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Estimate the most frequent values in a single pass that shuffles only the sketches.

    Input partitions are assigned to a fixed number of buckets (``lane``) so that no single task
    merges every sketch. Returns one row per group and bucket, with the exact ``row_count`` and
    ``top``, an array of (item, count) estimates. Both can be summed across buckets.
    """
    top_k = expr(f"approx_top_k(value, {_REPORTED_VALUES}, {_TRACKED_VALUES})")
    return (
        df.select(
            *group_cols,
            value.alias("value"),
            (spark_partition_id() % _MERGE_BUCKETS).alias("lane"),
        )
        .groupBy(*group_cols, "lane")
        .agg(F.count("*").alias("row_count"), top_k.alias("top"))
    )


@dataclass(frozen=True)
class KeyProfile:
    """A table's hot keys: those with more rows than half an average shuffle partition.

    This limits hot keys to about two per partition, regardless of table size. ``pieces`` is the
    number of splits for the most frequent key, and ``row_bound`` is a known upper bound on the
    table's row count.

    The profile is only used to choose between equivalent plans, so an inaccurate estimate or a
    hash collision can affect performance but not correctness.
    """

    keys: tuple[str, ...]
    hot_hashes: tuple[int, ...] = ()
    pieces: int = 1
    row_bound: int = sys.maxsize

    @classmethod
    def even(cls, keys: Sequence[str]) -> KeyProfile:
        """Return a profile with no hot keys, for a table known to have few rows per key."""
        return cls(tuple(keys))

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        row_bound: int | None = None,
        task_rows: int = sys.maxsize,
    ) -> KeyProfile:
        """Profile the key columns, skipping the scan if ``row_bound`` rules out hot keys.

        ``task_rows`` is the per-partition row limit for callers that add partitions to enforce one.
        """
        spark = df.sparkSession
        key_hash = xxhash64(*keys)
        if row_bound is not None and row_bound <= _hot_key_threshold(spark, 0):
            return cls(tuple(keys), row_bound=row_bound)
        num_partitions = get_shuffle_partitions(spark)
        if num_partitions > _MAX_SKETCHED_PARTITIONS:
            row_count, counts = df.count(), {}
        else:
            row_count, counts = _estimate_counts_from_sketch(df, key_hash)

        num_partitions = max(num_partitions, math.ceil(row_count / task_rows))
        threshold = _hot_key_threshold(spark, row_count // num_partitions)
        if num_partitions > _MAX_SKETCHED_PARTITIONS and row_count > threshold:
            counts = _estimate_counts_from_sample(df, key_hash, threshold)
        hot_hashes = tuple(
            sorted(key for key, count in counts.items() if count > threshold)
        )
        # Several splits may share a partition, so keep each one well below the threshold.
        num_splits = math.ceil(8 * max(counts.values(), default=1) / threshold)
        return cls(tuple(keys), hot_hashes, num_splits, row_count)

    @property
    def is_skewed(self) -> bool:
        return bool(self.hot_hashes)

    @property
    def is_hot(self) -> Column:
        """Predicate matching rows with a hot key. Works on any table with the same key columns."""
        if not self.is_skewed:
            return lit(False)
        # A SQL string sends thousands of hashes to the JVM in one call instead of one per hash.
        keys = ", ".join(f"`{key}`" for key in self.keys)
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.hot_hashes)
        return expr(f"xxhash64({keys}) IN ({hashes})")


def _hot_key_threshold(spark: SparkSession, rows_per_partition: int) -> int:
    """Return the row count above which a key is hot for the given partition size."""
    min_split_rows = int(spark.conf.get(MIN_SPLIT_ROWS, str(_DEFAULT_MIN_SPLIT_ROWS)))
    return max(min_split_rows, rows_per_partition // 2)


def _estimate_counts_from_sketch(
    df: DataFrame, value: Column
) -> tuple[int, Mapping[int, float]]:
    """Return the total row count and estimated counts of frequent values in a single pass."""
    threshold_divisor = 8 * get_shuffle_partitions(df.sparkSession)
    frequent_items = F.filter(
        "top", lambda entry: entry["count"] * threshold_divisor > col("row_count")
    )
    row_count, counts = 0, Counter()
    for bucket_size, top_k in (
        sketch_frequent_values(df, value).select("row_count", frequent_items).collect()
    ):
        row_count += bucket_size
        counts.update(dict(top_k))
    return row_count, counts


def _estimate_counts_from_sample(
    df: DataFrame, value: Column, threshold: int
) -> Mapping[int, float]:
    """Estimate counts above ``threshold`` by sampling a few hundred rows per shuffle partition."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    estimate = (F.count("*") / fraction).alias("estimate")
    estimates = df.sample(fraction, seed=0).groupBy(value).agg(estimate)
    return dict(estimates.where(col("estimate") > threshold).collect())
