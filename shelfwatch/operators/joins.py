"""Skew-aware joins and size-checked broadcast joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfwatch.operators.skew import KeyProfile
from shelfwatch.storage.scratch import materialize_with_metrics

# Session config key: the maximum row count for a narrow table to get a broadcast hint.
MAX_BROADCAST_ROWS = "spark.shelfwatch.maxBroadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = 1_000_000

# Also cap the total string size of a broadcast table, since a single value can be arbitrarily long.
_MAX_BROADCAST_TEXT_BYTES = 4 << 20

_TILE_ROWS = 128


def fits_broadcast(spark: SparkSession, row_count: int, text_bytes: int = 0) -> bool:
    max_rows = int(spark.conf.get(MAX_BROADCAST_ROWS, str(_DEFAULT_MAX_BROADCAST_ROWS)))
    return row_count <= max_rows and text_bytes <= _MAX_BROADCAST_TEXT_BYTES


def size_aggregates(rows: DataFrame) -> list[Column]:
    """Build ``row_count`` and ``text_bytes`` aggregates for a table without nested columns."""
    string_cols = (name for name, dtype in rows.dtypes if dtype == "string")
    text_bytes = coalesce(F.sum(octet_length(concat_ws("", *string_cols))), lit(0))
    return [count("*").alias("row_count"), text_bytes.alias("text_bytes")]


def is_broadcastable(rows: DataFrame) -> bool:
    """Measure a table without nested columns and return whether it is small enough to broadcast."""
    return fits_broadcast(rows.sparkSession, *rows.agg(*size_aggregates(rows)).first())


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table of any size with few rows per key.

    Hot keys are salted, and their lookup rows are replicated for every salt value. Adaptive query
    execution is not enough: it does not split a skewed join whose other side is an aggregate on
    the same key. ``how`` is inner, left, left_semi or left_anti. Pass ``profile`` if it is already
    known, or cheaper to compute upstream of ``rows``.
    """
    _require_same_key_types(rows, lookup, keys)
    profile = profile or KeyProfile.of(rows, keys)
    if not profile.is_skewed:
        return rows.join(lookup, list(keys), how)
    # Salt by input partition ID: unlike a hash it spreads duplicate rows, and unlike a random
    # number it is stable across task retries.
    salt = when(profile.is_hot, spark_partition_id() % profile.pieces).otherwise(0)
    max_salt = when(profile.is_hot, profile.pieces - 1).otherwise(0)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return (
        rows.withColumn("_salt", salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def dimension_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Broadcast-join a narrow dimension table, falling back to a shuffle join if it is too large.

    Pass ``small`` to skip the size check and reuse the result from a table of the same size.
    """
    if small is None:
        small = is_broadcastable(dimension)
    if small:
        return rows.join(broadcast(dimension), list(keys), how)
    return lookup_join(rows, dimension, keys, how)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join in which both sides may be skewed.

    For each hot key, distinct right rows are hashed into small buckets (tiles), and left rows are
    replicated to every tile. This spreads the key's matches across many tasks instead of one.
    """
    tile_count = ceil(count("*") / _TILE_ROWS).alias("_tiles")
    hot_keys = right.groupBy(*keys).agg(tile_count).where(col("_tiles") > 1)
    hot_keys, metrics = materialize_with_metrics(hot_keys, *size_aggregates(hot_keys))
    if metrics.row_count == 0:
        return lookup_join(left, right, keys)
    can_broadcast = fits_broadcast(left.sparkSession, *metrics)

    def with_tile(rows: DataFrame, tile: Column) -> DataFrame:
        joined = dimension_join(rows, hot_keys, keys, "left", can_broadcast).fillna(
            1, ["_tiles"]
        )
        return joined.withColumn("_tile", tile).drop("_tiles")

    replicated_left = with_tile(left, explode(sequence(lit(0), col("_tiles") - 1)))
    tiled_right = with_tile(right, pmod(xxhash64(*right.columns), "_tiles"))
    return lookup_join(replicated_left, tiled_right, [*keys, "_tile"]).drop("_tile")


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], other_count: int
) -> DataFrame:
    """Drop rows that cannot match in a later join with ``other``, if that needs no shuffle.

    If ``other`` is small enough, its join key hashes are broadcast to filter ``rows`` during the
    scan. Otherwise ``rows`` is returned unchanged. Either way, the caller must still do the join.
    """
    _require_same_key_types(rows, other, keys)
    if not fits_broadcast(rows.sparkSession, other_count):
        return rows
    key_hashes = other.select(xxhash64(*keys).alias("_wanted"))
    return rows.join(
        broadcast(key_hashes), xxhash64(*keys) == col("_wanted"), "left_semi"
    )


def get_new_rows(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], time_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct ``rows`` whose keys are not in the stored table ``existing`` (null-safe).

    Rows with equal keys must have equal, non-null values in ``time_cols``. This limits the scan of
    ``existing`` to the time range of ``rows``. If ``rows`` is small, only its matches are shuffled.
    """
    range_aggs = (
        array(F.min(name), F.max(name)).cast("array<string>") for name in time_cols
    )
    row_count, *time_ranges = rows.agg(count("*"), *range_aggs).first()
    for name, bounds in zip(time_cols, time_ranges):
        dtype = rows.schema[name].dataType
        existing = existing.where(
            col(name).between(*(lit(bound).cast(dtype) for bound in bounds))
        )
    existing = prefilter_by_keys(existing, rows, keys, row_count)
    # Avoid an anti join: the optimizer may push it below ``distinct``, which would shuffle all
    # duplicates of a row to the same partition.
    join_key = struct(*keys)
    joined = rows.distinct().join(
        existing.select(join_key.alias("_seen")), join_key == col("_seen"), "left"
    )
    return joined.where(col("_seen").isNull()).drop("_seen")


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``TypeError`` if the join key types differ between the two sides.

    A join would cast the keys implicitly, but their hashes would differ and matches would be lost.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"key {key} is both {left_types[key]} and {right_types[key]}"
            )
