"""Collect stage metrics for a Spark action."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    execution_memory: int
    rows_read: int
    rows_shuffled: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``action`` and return per-stage metrics, including peak execution (sort/hash) memory in bytes."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    attempts = [
        status_store.lastStageAttempt(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    ]
    return [
        StageMetrics(
            attempt.numCompleteTasks(),
            attempt.peakExecutionMemory(),
            attempt.inputRecords(),
            attempt.shuffleWriteRecords(),
        )
        for attempt in attempts
    ]
