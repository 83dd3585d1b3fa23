"""Skew-aware operators for selecting, indexing and replicating rows."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)

from shelfwatch.operators.skew import KeyProfile
from shelfwatch.session import get_shuffle_partitions
from shelfwatch.storage.scratch import materialize

# Maximum number of copies of a row that a task generates at once.
_COPIES_PER_CHUNK = 256


def get_latest_with_ties(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the latest rows per key, including ties. Rows with a null key or time are dropped."""
    for col_name in (*keys, time_col):
        df = df.where(col(col_name).isNotNull())
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(time_col)))

    def filter_top_ranked(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")

    profile = KeyProfile.of(df, keys)
    if not profile.is_skewed:
        return filter_top_ranked(df)
    # A hot key can have any number of ties, so avoid shuffling its rows by semi-joining against a
    # broadcast of one row per hot key.
    skewed_df = df.where(profile.is_hot)
    latest_times = skewed_df.groupBy(*keys).agg(F.max(time_col).alias(time_col))
    latest_skewed_df = skewed_df.join(
        broadcast(latest_times), [*keys, time_col], "left_semi"
    )
    return filter_top_ranked(df.where(~profile.is_hot)).unionByName(latest_skewed_df)


def with_row_index(df: DataFrame, order: Sequence[str], index_col: str) -> DataFrame:
    """Add a contiguous 0-based row index sorted by ``order``. Tied rows must be identical.

    Rows are range-partitioned, sorted and materialized with a partition-local index. Adding each
    partition's offset then gives the global index, and the result is cheap to reread.
    """
    # Break ties by input partition so that a long run of duplicates can span several ranges.
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .select(*df.columns, monotonically_increasing_id().alias("_id"))
    )
    # The ID stores the partition ID in its upper bits and the local row index in the lower 33.
    partition_id = shiftright("_id", 33).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        index_col, partition_offset + col("_id") % (1 << 33)
    ).drop("_id")


def repeat_rows(df: DataFrame, count_col: str, max_copies: int) -> DataFrame:
    """Replicate each row by the count in ``count_col``, which must be at least 1.

    ``max_copies`` is an upper bound on that column. If it is large, the counts are first split
    into small chunks and repartitioned to distribute the work across the cluster.
    """
    one = lit(1).cast("long")
    if max_copies > _COPIES_PER_CHUNK:
        chunk_size = lit(_COPIES_PER_CHUNK).cast("long")
        chunks = df.withColumn(
            "_first", explode(sequence(one, col(count_col), chunk_size))
        )
        df = (
            chunks.repartition(get_shuffle_partitions(df.sparkSession))
            .withColumn(
                count_col, least(chunk_size, col(count_col) - col("_first") + 1)
            )
            .drop("_first")
        )
    return df.withColumn(count_col, explode(sequence(one, col(count_col)))).drop(
        count_col
    )
