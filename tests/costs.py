"""Helpers for measuring Spark task counts and peak memory usage."""

import tracemalloc
import uuid

from presswatch.session import LIMIT_PREFIX, configure_session

SHUFFLE_PARTITIONS = 64


def many_partitions_session(spark, **limits):
    """Create a session with far more shuffle partitions than the tests have shards."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", SHUFFLE_PARTITIONS)
    for name, value in limits.items():
        session.conf.set(LIMIT_PREFIX + name, value)
    return session


def count_tasks(spark, func):
    """Call `func()` and return the number of Spark tasks it completed."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )


def measure_peak_memory(func):
    """Call `func()` and return the peak memory allocated by Python and NumPy, in bytes."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
