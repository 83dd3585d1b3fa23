"""Read workbooks, table files and routing files from landing directories.

Spark's file sources skip empty files and names that start with a dot or an underscore, and fail on
names with a colon. Since vendors control the file names, directory listings are loaded as
DataFrames and tasks open each file by path. Uploads are ignored while their names start with
``.draft-``.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat, lit, regexp_replace
from pyspark.sql.types import StructType

from shelfwatch.errors import InputError
from shelfwatch.storage.folders import Folder
from shelfwatch.storage.scratch import (
    materialize_with_count,
    materialize,
    scratch_scope,
)
from shelfwatch.storage.task_files import file_names, open_file

_LISTING_SCHEMA = "file_name string, path string"

# Spark's file stream source ignores files older than ``maxFileAge`` relative to the newest file.
_MAX_FILE_AGE = "36500d"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the ``file_name`` and ``path`` of every file in ``folder``."""
    return materialize(_build_file_listing(spark, folder))


def stream_files(
    spark: SparkSession, folder: str, output_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the ``list_files`` listing, emitting each file name once regardless of file age.

    Each call appends new file names to an arrivals table under the job's ``output_dir`` and
    returns a stream over that table.
    """
    arrivals_uri = Folder(spark, f"{output_dir}/arrivals").create().uri
    seen_df = spark.read.schema(_LISTING_SCHEMA).parquet(arrivals_uri)
    with scratch_scope():
        new_df, new_count = materialize_with_count(
            _build_file_listing(spark, folder).join(seen_df, "file_name", "left_anti")
        )
        if new_count:
            new_df.write.option("maxRecordsPerFile", files_per_batch).mode(
                "append"
            ).parquet(arrivals_uri)
    return stream_table(
        spark, arrivals_uri, StructType.fromDDL(_LISTING_SCHEMA), files_per_batch=1
    )


def stream_table(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream rows from the Parquet files that land in ``folder``.

    File names must not contain glob characters, which cause duplicate file reads within a batch.
    """
    reader = spark.readStream.format("parquet").schema(schema)
    return reader.load(
        folder, maxFileAge=_MAX_FILE_AGE, maxFilesPerTrigger=files_per_batch
    )


def read_routing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``config_name`` and ``body`` for each ``<config_name>.json``, even if empty."""
    files_df = _build_file_listing(spark, folder).where(
        col("file_name").endswith(".json")
    )
    return files_df.select(
        regexp_replace("file_name", r"\.json\z", "").alias("config_name"),
        arrow_udf(_read_file_contents, "binary")("path").cast("string").alias("body"),
    )


def _build_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    if not Folder(spark, folder).exists():
        raise InputError(f"there is no folder {folder}")
    uri = Folder(spark, folder).uri

    def list_file_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pa.table(
            {"file_name": pa.array(file_names(uri), "string")}
        ).to_batches(10_000)

    names_df = spark.range(1, numPartitions=1).mapInArrow(
        list_file_names, "file_name string"
    )
    return names_df.withColumn("path", concat(lit(f"{uri}/"), "file_name"))


def _read_file_contents(paths: pa.Array) -> pa.Array:
    def read_bytes(path: str) -> bytes:
        with open_file(path) as file:
            return file.read()

    return pa.array(map(read_bytes, paths.to_pylist()), pa.binary())
