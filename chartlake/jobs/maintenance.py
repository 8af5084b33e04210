"""Silver table maintenance: upserts, compaction, backfills and repairs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, lit

from chartlake.jobs.run import Run
from chartlake.jobs.silver import (
    QUARANTINE,
    SILVER,
    SILVER_BY_DAY,
    SILVER_BY_REGION_DAY,
)
from chartlake.operators.joins import null_safe_join, split_by_key_bitmap
from chartlake.operators.merge import merge_into, new_rows_first
from chartlake.plans import silver as plan
from chartlake.plans.observations import build_flat_observations, build_observations
from chartlake.quality.faults import QualityError, count_violations, require_no_faults
from chartlake.schemas import DATE, KEY, LONG, ORIGIN, REGION_DAY_KEY, STRING, record
from chartlake.session import run_concurrently
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.sources.scratch import TEXT_CODEC, staged

_LOG_KEY_SCHEMA = record(
    load=STRING, video_id=STRING, region=STRING, trending_date=DATE
)
MERGE_LOG = TableSpec(
    "control", "merge_log", record(_LOG_KEY_SCHEMA, merge_action=STRING), ("load",)
)
COMPACTION_LOG = TableSpec(
    "control", "compaction_log", record(_LOG_KEY_SCHEMA, rows_removed=LONG), ("load",)
)
REPAIRED = TableSpec(
    "silver",
    "repaired_statistics",
    record(SILVER.schema, ORIGIN, load=STRING),
    ("load",),
)


def upsert(
    batch: DataFrame, lake: Lake, run: Run, target: TableSpec = SILVER_BY_DAY
) -> DataFrame:
    """Upsert cleaned rows with unique keys into Silver, replacing the entire row on a key match.

    Returns the batch's keys with their `merge_action`, `updated` or `inserted`. The batch is read
    several times, so it should be materialized to files.
    """
    silver = lake.table(target)
    merge_log = lake.table(MERGE_LOG)
    changes = run.stamp(batch)
    affected_partitions = silver.partitions_of(changes)
    existing = silver.read_partitions(affected_partitions)
    existing_keys = existing.select(
        *KEY, lit("updated").alias("merge_action")
    ).distinct()
    actions = changes.select(*KEY).join(existing_keys, list(KEY), "left")
    _, violations = run_concurrently(
        lake.spark,
        lambda: merge_log.put(
            run.job_name, actions.fillna({"merge_action": "inserted"})
        ),
        count_violations(existing).select("repeated_keys").first,
    )
    check_unique_keys = partial(require_no_faults, faults=("repeated_keys",))
    order_by = [new_rows_first(), desc("_processed_at")]
    has_unique_keys = not violations.repeated_keys
    merge_into(
        silver,
        changes,
        KEY,
        order_by,
        check_unique_keys,
        affected_partitions,
        has_unique_keys,
    )
    return merge_log.get(run.job_name)


def merge_bronze(
    flat: DataFrame,
    responses: DataFrame,
    lake: Lake,
    run: Run,
    target: TableSpec = SILVER_BY_DAY,
) -> DataFrame:
    """Clean a batch from both sources, quarantine the invalid rows and `upsert` the valid ones."""
    with staged(
        plan.deduplicate_and_validate(build_observations(flat, responses)), TEXT_CODEC
    ) as validated:
        actions, _ = run_concurrently(
            lake.spark,
            lambda: upsert(plan.get_accepted_rows(validated), lake, run, target),
            lambda: lake.table(QUARANTINE).put(
                run.job_name, plan.get_rejected_rows(validated)
            ),
        )
    return actions


def compact(lake: Lake, run: Run, target: TableSpec = SILVER) -> DataFrame:
    """Deduplicate an append-mode table, keeping the latest version of each key.

    The old files are replaced only after the retained and removed row counts reconcile with the
    original. Only rows with duplicate keys are shuffled. Returns those keys, with `rows_removed`.
    """
    silver = lake.table(target)
    compaction_log = lake.table(COMPACTION_LOG)
    existing = silver.read_partitions(silver.partitions())
    duplicate_counts = existing.groupBy(*KEY).agg(
        (count("*") - 1).alias("rows_removed")
    )
    compaction_log.put(run.job_name, duplicate_counts.filter(col("rows_removed") > 0))
    duplicate_keys = compaction_log.get(run.job_name)
    key_covers_partition_columns = set(target.partition_by) <= set(KEY)
    duplicates = (
        duplicate_keys
        if key_covers_partition_columns
        else null_safe_join(existing, duplicate_keys, KEY, "semi")
    )
    affected_partitions = silver.partitions_of(duplicates)
    original = silver.read_partitions(affected_partitions)

    def verify_row_counts(compacted: DataFrame) -> None:
        original_count, retained_count, (removed_count,) = run_concurrently(
            lake.spark,
            original.count,
            compacted.count,
            duplicate_keys.agg(F.sum("rows_removed")).first,
        )
        if retained_count + removed_count != original_count:
            raise QualityError(
                f"Of {original_count} rows, {retained_count} were kept and {removed_count} removed."
            )

    if affected_partitions:
        candidate_rows, unique_rows = split_by_key_bitmap(
            original, duplicate_keys, *KEY
        )
        latest = plan.latest_versions(candidate_rows)
        if target.rebalance:
            latest = latest.hint("rebalance", *target.partition_by)
        silver.rewrite_partitions(
            unique_rows.unionByName(latest),
            verify_row_counts,
            affected_partitions,
            grouped=True,
        )
    return duplicate_keys


def backfill(
    flat: DataFrame, lake: Lake, run: Run, target: TableSpec = SILVER_BY_REGION_DAY
) -> Table:
    """Replace, whole, every region and day for which the flat export has a good row."""
    if set(target.partition_by) != set(REGION_DAY_KEY):
        raise ValueError(
            "A backfill needs a table that is partitioned by region and day."
        )
    silver = lake.table(target)
    silver.overwrite_partitions(
        run.stamp(
            plan.get_accepted_rows(
                plan.deduplicate_and_validate(build_flat_observations(flat))
            )
        )
    )
    return silver


def replay_quarantine(quarantined: DataFrame, lake: Lake, run: Run) -> DataFrame:
    """Repair observations with missing dates and return the top-ranked row per key for `upsert`.

    Rows that still have no date are quarantined under this run's job name.
    """
    repaired = lake.table(REPAIRED)
    quarantine = lake.table(QUARANTINE)
    undated = quarantined.filter(isnull("trending_date"))
    with staged(plan.with_repaired_date(undated)) as repair_results:
        run_concurrently(
            lake.spark,
            lambda: repaired.put(
                run.job_name,
                run.stamp(plan.clean_observations(plan.winners(repair_results))),
            ),
            lambda: quarantine.put(
                run.job_name, repair_results.filter(isnull("trending_date"))
            ),
        )
    return repaired.get(run.job_name)


def restore_quarantined(
    load_name: str, lake: Lake, run: Run, target: TableSpec = SILVER_BY_REGION_DAY
) -> DataFrame:
    """Replay the rows quarantined by the given load and `upsert` the keys missing from Silver.

    A row with an inferred date never overwrites one dated by the source, and rows with negative
    views are excluded.
    """
    if load_name == run.job_name:
        raise ValueError(
            "A replay needs its own job name, or it would replace what it replays."
        )
    repaired = replay_quarantine(lake.table(QUARANTINE).get(load_name), lake, run)
    silver = lake.table(target)
    existing = silver.read_partitions(silver.partitions_of(repaired))
    with staged(
        repaired.filter(col("views") >= 0).join(existing, list(KEY), "anti")
    ) as missing_rows:
        return upsert(missing_rows, lake, run, target)
