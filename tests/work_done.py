"""Test helper for capturing input and shuffle metrics from Spark stages."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def capture_stage_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter populated on exit with `read_rows`, `shuffled_rows` and `shuffled_bytes`.

    Only completed stages count towards `read_rows`, as a failed stage's progress depends on timing.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    metrics, prior_job_ids = Counter(), get_job_ids()
    yield metrics
    for stage_id in {
        sid
        for job_id in get_job_ids() - prior_job_ids
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # Stage info may be missing in a long session, where Spark evicts skipped stages first.
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read_rows=(
                    stage.inputRecords() if stage.status().name() == "COMPLETE" else 0
                ),
                shuffled_rows=stage.shuffleWriteRecords(),
                shuffled_bytes=stage.shuffleWriteBytes(),
            )
    assert metrics, "no stage was seen"
