"""Plain Parquet tables for downstream consumers, containing only the latest run.

Each run is staged in the sibling directory ``<table>.runs`` and renamed into place once complete.
The previous run is moved to that same directory for a retention job to clean up. Readers therefore
never see partial output, an older run or a mix of runs, and a run that fails while writing leaves
the table unchanged. Concurrent writers are not supported.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.errors import InputError
from shelfwatch.storage.datasets import Table
from shelfwatch.storage.folders import Folder

_MARKER = "_published"


def publish(df: DataFrame, table: Table, table_dir: str) -> None:
    """Overwrite the table at ``table_dir`` with ``df``, even if ``df`` is empty."""
    spark = df.sparkSession
    target = Folder(spark, table_dir)
    if _MARKER not in target.file_names() and (
        target.file_names() or target.folder_names()
    ):
        raise InputError(f"{table_dir} holds something other than a published table")

    run_prefix = (
        f"{target.uri}.runs/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    staging = Folder(spark, f"{run_prefix}-draft")
    df = df.to(table.struct)
    df.write.partitionBy(*table.partition_by).parquet(staging.uri)
    if table.partition_by and not staging.folder_names():
        # An empty partitioned write produces no data file for readers to infer the schema from.
        df.limit(0).write.mode("append").parquet(staging.uri)
    staging.add_marker(_MARKER)
    if target.exists():
        target.move_to(Folder(spark, f"{run_prefix}-replaced"))
    staging.move_to(target)


def read_published(spark: SparkSession, table: Table, table_dir: str) -> DataFrame:
    df = spark.read.schema(table.struct).parquet(table_dir)
    return table.with_partition_values(df).select(table.columns)
