"""Scratch storage for intermediate results that must survive executor loss."""

import functools
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count

from shelfwatch.storage.folders import Folder

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _default_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    # The warehouse directory is only guaranteed to be shared with tasks in local mode.
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"


def create_scratch_dir(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts as long as the enclosing ``scratch_scope``, or else as long as the application.
    """
    path = f"{_default_scratch_root(spark)}/shelfwatch-{uuid.uuid4().hex}"
    return Folder(spark, path).create_temporary(_SCOPE.get()).uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Evaluate ``rows`` eagerly and truncate the lineage by writing to a scratch table.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate
    size statistics. ``options`` are passed to the Parquet writer.
    """
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession), **options)


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``rows`` and compute the named aggregates in ``metrics`` in the same pass.

    In Spark 4.1, a session cannot be serialized after its first observation. A freshly fitted
    Spark ML model references the session through its summary, so score with its coefficients
    directly or reload the model first.
    """
    observation = Observation()
    return materialize(rows.observe(observation, *metrics)), Row(**observation.get)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, count("*").alias("row_count")
    )
    return materialized_df, metrics.row_count


def keeps_only_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a multi-pass job to materialize its result and delete its intermediate tables."""

    @functools.wraps(job)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        result_dir = create_scratch_dir(rows.sparkSession)
        with scratch_scope():
            return _write_and_reload(job(rows, *args, **kwargs), result_dir)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_reload(rows: DataFrame, scratch_dir: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
