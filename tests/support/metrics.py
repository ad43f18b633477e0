"""Measure the rows read and shuffled by the Spark jobs in a code block, using the session's task metrics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    # Maximum number of shuffle records read by a single task that sorts or hashes them.
    largest_share: int = 0


@contextmanager
def measuring(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield a metrics object that is populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = WorkloadMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark may already have evicted skipped stages from the status store.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage_data.inputRecords()
        metrics.rows_shuffled += stage_data.shuffleWriteRecords()
        tasks = (
            sc._jsc.sc()
            .statusStore()
            .taskList(stage_id, stage_data.attemptId(), stage_data.numTasks())
        )
        for task_metrics in (tasks.apply(i).taskMetrics() for i in range(tasks.size())):
            if (
                task_metrics.isDefined()
                and task_metrics.get().peakExecutionMemory() > 0
            ):
                metrics.largest_share = max(
                    metrics.largest_share,
                    task_metrics.get().shuffleReadMetrics().recordsRead(),
                )
