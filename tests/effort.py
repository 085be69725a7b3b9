"""Measure the resource usage of Spark jobs in a code block from the session's task metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    """Total shuffle writes and the peak execution memory of any single task, in bytes."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    task_memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Yield a ``ResourceUsage`` for the block's jobs, populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    usage = ResourceUsage()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield usage
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    java_context = sc._jsc.sc()
    java_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = java_context.statusStore().taskList(stage_id, 0, 100_000)
        for index in range(tasks.size()):
            if (metrics := tasks.apply(index).taskMetrics()).isDefined():
                shuffle_metrics = metrics.get().shuffleWriteMetrics()
                usage.shuffled_rows += shuffle_metrics.recordsWritten()
                usage.shuffled_bytes += shuffle_metrics.bytesWritten()
                usage.task_memory = max(
                    usage.task_memory, metrics.get().peakExecutionMemory()
                )
