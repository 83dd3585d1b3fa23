"""Schema conventions and helpers shared by all corpus operators.

A documents table has an integer ``doc_id`` and a ``text``; some operators also need ``lang`` and
``source``. Any value may be null, ids need not be unique, and extra columns may have any name.
Operators that *report* on documents return only their own columns. Those that *filter* or *edit*
documents return all input columns, which are packed into a struct to avoid name collisions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores, preserving order, if most would be idle.

    A Parquet row group is read by a single task, however expensive its texts are to process. A
    table with enough row groups is not shuffled, and the check reads only its footers.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    non_empty_partitions = df.select(spark_partition_id()).distinct().count()
    if 2 * non_empty_partitions >= cores:
        return df
    indexed = df.select(row_struct(), monotonically_increasing_id().alias("place"))
    return (
        indexed.repartitionByRange(cores, "place")
        .sortWithinPartitions("place")
        .select("row.*")
    )


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct; unpack it with ``select("row.*")``."""
    return struct("*").alias("row")


def document_key() -> Column:
    """Build a key that sorts by id and identifies documents even with null or duplicate ids.

    Rows with the same id and text are the same document. Null ids sort last. The key depends only
    on the row, so it is deterministic across task retries.
    """
    # Cast to the type the key has when read back from a table, so joins can reuse its partitioning.
    key = struct(col("doc_id").isNull(), "doc_id", xxhash64("text"))
    return key.cast("struct<no_id boolean, doc_id long, text_hash long>").alias("key")


def is_held_out(folds: int) -> Column:
    """Flag one in ``folds`` documents as held out for evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(1).alias("held_out")
