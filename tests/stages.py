"""Helpers for capturing Spark task metrics in tests."""

import uuid
from contextlib import contextmanager


@contextmanager
def task_metrics(spark):
    """Yield a list that is populated on exit with metrics for each task completed in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = []
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 10_000)
        optional_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        metrics += [option.get() for option in optional_metrics if option.isDefined()]


def max_task_shuffle_read_rows(metrics):
    return max(task.shuffleReadMetrics().recordsRead() for task in metrics)
