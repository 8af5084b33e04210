"""Incrementally load Silver tables from Bronze files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from chartlake.jobs.categories import (
    SILVER_CATEGORIES,
    get_categories_table,
    load_categories,
)
from chartlake.jobs.run import Run
from chartlake.jobs.silver import (
    BEST_OBSERVATIONS,
    QUARANTINE,
    SILVER,
    merge_observations,
)
from chartlake.plans import silver as plan
from chartlake.plans.observations import build_observations
from chartlake.schemas import LONG, record
from chartlake.session import run_concurrently
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.sources.scratch import staged
from chartlake.streaming.batches import drain

APPENDED = TableSpec(
    "silver",
    "appended_statistics",
    record(SILVER.schema, batch=LONG),
    ("region", "batch"),
    rebalance=False,
)


def append_unseen(flat: DataFrame, responses: DataFrame, lake: Lake) -> Table:
    """Clean the unprocessed files from both streams and append the result.

    Each micro-batch, numbered from 0, overwrites its own partition per region, so retries are
    idempotent. A run is a single batch unless its streams limit the batch size.
    """
    table = lake.table(APPENDED)
    quarantine = lake.table(QUARANTINE)
    run = Run(APPENDED.name)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(plan.deduplicate_and_validate(batch)) as validated:
            accepted = run.stamp(plan.get_accepted_rows(validated)).withColumn(
                "batch", lit(batch_id)
            )
            run_concurrently(
                lake.spark,
                lambda: table.overwrite_partitions(accepted),
                lambda: quarantine.put(
                    run.batch(batch_id).job_name, plan.get_rejected_rows(validated)
                ),
            )

    drain(build_observations(flat, responses), lake, run.job_name, append_batch)
    return table


def merge_unseen(flat: DataFrame, responses: DataFrame, lake: Lake) -> Table:
    """Upsert new records from both streams, keeping the best observation for each key."""
    run = Run(BEST_OBSERVATIONS.name)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_observations(batch, lake, run.batch(batch_id))

    drain(build_observations(flat, responses), lake, run.job_name, merge_batch)
    return lake.table(BEST_OBSERVATIONS)


def refresh_categories(files: DataFrame, lake: Lake) -> Table:
    """Overwrite a region's categories when the notification stream delivers a newer valid file."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_categories(batch, lake, Run(f"{SILVER_CATEGORIES.name}-{batch_id}"))

    drain(files, lake, SILVER_CATEGORIES.name, load_batch)
    return get_categories_table(lake)
