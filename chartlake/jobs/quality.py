"""Run the data quality gate and persist its results."""

import logging
from collections.abc import Sequence

from pyspark.sql.functions import col

from chartlake.jobs.run import Run
from chartlake.quality import gate
from chartlake.schemas import STRING, record
from chartlake.session import run_concurrently
from chartlake.sources.lake import Lake, TableSpec

log = logging.getLogger(__name__)

QUALITY_REPORT = TableSpec(
    "control", "quality_report", record(gate.REPORT_SCHEMA, load=STRING), ("load",)
)
QUALITY_ALERTS = QUALITY_REPORT.named("quality_alerts")


def run_gate(
    tables: Sequence[gate.CheckedTable],
    lake: Lake,
    run: Run,
    thresholds: gate.Thresholds = gate.DEFAULT_THRESHOLDS,
) -> gate.GateResult:
    """Check tables as of the run's start, write the report and alerts, and return the result."""
    result = gate.check_tables(lake.spark, tables, run.started_at, thresholds)
    log.info("%d of %d checks failed.", len(result.failures), len(result.checks))
    report = result.report(lake.spark)
    run_concurrently(
        lake.spark,
        lambda: lake.table(QUALITY_REPORT).put(run.job_name, report),
        lambda: lake.table(QUALITY_ALERTS).put(
            run.job_name, report.filter(~col("passed"))
        ),
    )
    return result
