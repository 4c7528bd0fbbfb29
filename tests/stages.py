"""Collect Spark stage metrics for tests that check parallelism."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def tasks_by_stage(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = map(
        tracker.getStageInfo,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    task_counts += [
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    ]
