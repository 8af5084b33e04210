"""Resumable end-to-end pipeline from raw data to Gold."""

import json
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from chartlake.jobs.categories import get_categories_table, load_categories
from chartlake.jobs.gold import refresh_gold
from chartlake.jobs.quality import run_gate
from chartlake.jobs.run import Run
from chartlake.jobs.silver import (
    BEST_OBSERVATIONS,
    merge_observations,
    write_input_profile,
)
from chartlake.plans.observations import build_observations
from chartlake.quality.bronze_audits import profile_observations
from chartlake.quality.faults import QualityError
from chartlake.quality.gate import DEFAULT_THRESHOLDS, CheckedTable, Thresholds
from chartlake.session import run_concurrently
from chartlake.sources.dataset import summarize_error
from chartlake.sources.filesystem import Folder
from chartlake.sources.lake import Lake
from chartlake.streaming.batches import load_incremental

STAGES = ("categories", "silver", "quality", "gold")

FINISHED = "finished"
SKIPPED = "skipped"
REJECTED = "refused"
FAILED = "failed"


def run_medallion(
    flat: DataFrame,
    responses: DataFrame,
    category_files: DataFrame,
    lake: Lake,
    run: Run,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    stop_after: str = STAGES[-1],
) -> dict[str, str]:
    """Load a batch into the lake stage by stage and return the outcome of each stage reached.

    Inputs are tables or file streams; for streams, only files unread by earlier runs are processed.
    Both are merged into the existing data, so incremental loads produce the same Silver and Gold as
    a single full load. Gold is left unchanged while Silver fails the quality gate, and catches up
    on the next run that passes.

    Stages that finished under the same job name are `skipped`, so use a unique job name for each
    daily load. If a quality gate rejects the data, its stage is `refused` and no later stage runs.
    Any other error is recorded as `failed` and re-raised.
    """
    silver = lake.table(BEST_OBSERVATIONS)
    checked_tables = [CheckedTable.statistics("statistics", silver.read)]
    stage_tasks = {
        "categories": lambda: _ingest_categories(category_files, lake, run),
        "silver": lambda: _ingest_observations(
            build_observations(flat, responses), lake, run
        ),
        "quality": lambda: run_gate(checked_tables, lake, run, limits).require(),
        "gold": lambda: refresh_gold(
            silver, get_categories_table(lake).read(), lake, run
        ),
    }
    status_folder = lake.folder("control", "stages", run.job_name)
    outcomes = {}
    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        outcomes[stage] = _run_stage(status_folder, stage, stage_tasks[stage])
        if outcomes[stage] == REJECTED:
            break
    return outcomes


def _ingest_categories(files: DataFrame, lake: Lake, run: Run) -> None:
    def process_batch(batch: DataFrame, batch_run: Run) -> None:
        load_categories(batch, lake, batch_run)

    load_incremental(files, lake, run, "medallion_categories", process_batch)
    get_categories_table(lake).register()


def _ingest_observations(observations: DataFrame, lake: Lake, run: Run) -> None:
    silver = lake.table(BEST_OBSERVATIONS)

    def process_batch(batch: DataFrame, batch_run: Run) -> None:
        run_concurrently(
            lake.spark,
            lambda: silver.register(merge_observations(batch, lake, batch_run)),
            lambda: write_input_profile(profile_observations(batch), lake, batch_run),
        )

    load_incremental(observations, lake, run, "medallion_observations", process_batch)


def _run_stage(status_folder: Folder, stage: str, task: Callable[[], object]) -> str:
    def record_outcome(outcome: str, error: Exception | None = None) -> str:
        entry = {
            "outcome": outcome,
            "ended_at": datetime.now(UTC).isoformat(),
            "error": error and summarize_error(error),
        }
        status_folder.write_text(f"{stage}.json", json.dumps(entry))
        return outcome

    if (
        json.loads(status_folder.read_text(f"{stage}.json") or "{}").get("outcome")
        == FINISHED
    ):
        return SKIPPED
    try:
        task()
    except QualityError as error:
        return record_outcome(REJECTED, error)
    except Exception as error:
        record_outcome(FAILED, error)
        raise
    return record_outcome(FINISHED)
