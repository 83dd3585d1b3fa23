"""Helpers for ``availableNow`` streaming queries and exactly-once writes to a dataset."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from shelfwatch.session import configured
from shelfwatch.storage.datasets import Dataset, Table
from shelfwatch.storage.scratch import scratch_scope

CommitBatch = Callable[[Mapping[Table, DataFrame]], None]

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_available(
    stream_df: DataFrame,
    output_dir: str,
    handle_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``handle_batch`` on each micro-batch of data received since the last run, then stop.

    The checkpoint is stored in ``output_dir``. After a crash, the last micro-batch may be replayed.
    Each micro-batch's scratch tables are deleted when it finishes.
    """
    spark = stream_df.sparkSession
    writer = (
        stream_df.writeStream.foreachBatch(scratch_scope()(handle_batch))
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(availableNow=True)
    )
    # By default, Spark launches one task per file in a batch just to look up its size.
    with configured(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    ):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def stream_to_dataset(
    stream_df: DataFrame,
    dataset: Dataset,
    process_batch: Callable[[DataFrame, CommitBatch], None],
    output_mode: str = "append",
) -> None:
    """Write a stream to a dataset with ``run_available``, skipping already committed micro-batches.

    ``process_batch`` receives a micro-batch and a callback that commits its result.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id}"
        if not dataset.has_batch(batch_name):
            process_batch(batch_df, lambda changes: dataset.add(changes, batch_name))
        elif output_mode != "append":
            # Spark commits aggregation state only if the output is consumed.
            batch_df.write.format("noop").mode("append").save()

    run_available(stream_df, dataset.path, handle_batch, output_mode)
