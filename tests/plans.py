"""Helpers for inspecting Spark physical plans and shuffle metrics."""

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame, SparkSession

# stdout is shared across threads, so only one thread may redirect it at a time.
_EXPLAIN_LOCK = threading.Lock()


def plan_of(rows: DataFrame) -> str:
    """Return the formatted physical plan, which starts from any already materialized data."""
    with _EXPLAIN_LOCK, redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def get_plan_operators(plan: str) -> list[str]:
    """Return a plan's operator names bottom-up, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the plan of every query run in the block.

    This includes queries that only materialize intermediate results. Queries from other threads
    are excluded unless this block started them.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    job_label = uuid.uuid4().hex
    plans = []

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        return (
            store.executionsList().last().executionId() + 1
            if store.executionsCount()
            else 0
        )

    first_execution_id = get_next_execution_id()
    spark.sparkContext.setJobDescription(job_label)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    for execution in map(
        store.execution, range(first_execution_id, get_next_execution_id())
    ):
        if execution.isDefined() and execution.get().description() == job_label:
            plans.append(execution.get().physicalPlanDescription())


def capture_shuffle_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list that is populated on exit with each stage's shuffle write row count."""
    return _capture_stage_metric(spark, "shuffleWriteRecords")


def capture_shuffle_bytes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Like `capture_shuffle_rows`, but capture the compressed shuffle write size in bytes."""
    return _capture_stage_metric(spark, "shuffleWriteBytes")


@contextmanager
def _capture_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    jvm_context = spark.sparkContext._jsc.sc()
    metric_values = []
    first_job = jvm_context.dagScheduler().nextJobId()
    yield metric_values
    jvm_context.listenerBus().waitUntilEmpty(120_000)
    tracker = spark.sparkContext.statusTracker()
    next_job = jvm_context.dagScheduler().nextJobId()
    stages = [
        stage
        for job in range(first_job, next_job)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    # Spark evicts skipped stages from the status store early, so their info may be missing.
    for stage in filter(tracker.getStageInfo, stages):
        metric_values.append(
            getattr(jvm_context.statusStore().lastStageAttempt(stage), metric)()
        )
