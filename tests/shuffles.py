"""Test helpers that collect input and shuffle-write row counts from Spark jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4


@contextmanager
def shuffled_rows(spark) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the block's per-stage shuffle-write row counts."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    counts += [
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    ]
    assert any(counts)


@contextmanager
def scanned_rows(spark) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the block's per-stage file input row counts.

    Stages are selected by ID range because a streaming query runs in its own job group.
    """
    jvm_sc, counts = spark.sparkContext._jsc.sc(), []
    first_stage_id = jvm_sc.dagScheduler().nextStageId()
    yield counts
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = jvm_sc.statusStore()
    stage_ids = filter(
        tracker.getStageInfo, range(first_stage_id, jvm_sc.dagScheduler().nextStageId())
    )
    counts += [
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    ]
    assert any(counts)
