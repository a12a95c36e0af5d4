"""Collect shuffle metrics for the Spark jobs run inside a ``with`` block."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def shuffled(spark):
    """Count this thread's shuffle write records. ``rows`` is set only after the block exits."""
    context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id) is not None:
            stage = context._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(rows=stage.shuffleWriteRecords())
