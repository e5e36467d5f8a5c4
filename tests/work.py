"""Measure a job's input, shuffle and output row counts using Spark task metrics."""

from typing import Any, NamedTuple


class JobMetrics(NamedTuple):
    result: Any
    read: int
    shuffled: int
    written: int


def measure_job(spark, job):
    """Run `job` and return its result with total input, shuffle write and output row counts."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    result = job()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    stages = list(map(jvm_context.statusStore().lastStageAttempt, tracked_stage_ids))
    return JobMetrics(
        result,
        read=sum(stage.inputRecords() for stage in stages),
        shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
        written=sum(stage.outputRecords() for stage in stages),
    )
