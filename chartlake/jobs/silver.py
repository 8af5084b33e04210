"""Bronze-to-Silver load strategies: rebuild, strict, lenient and incremental merge."""

import logging
from collections.abc import Sequence
from datetime import UTC

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from chartlake.jobs.gold import record_changed_days
from chartlake.jobs.run import Run
from chartlake.operators.merge import merge_into, merge_unique
from chartlake.plans import silver as plan
from chartlake.plans.observations import build_observations
from chartlake.quality.bronze_audits import quality_aggregates, profile_raw_sources
from chartlake.quality.faults import (
    VIOLATION_TYPES,
    count_violations,
    require_no_faults,
)
from chartlake.schemas import (
    CLEAN_STATISTICS,
    CORE_REGIONS,
    BOOLEAN,
    KEY,
    LONG,
    ORIGIN,
    REGION_DAY_KEY,
    RUN_METADATA,
    STATISTICS,
    STRING,
    record,
)
from chartlake.session import run_concurrently
from chartlake.sources.lake import Lake, Partition, Table, TableSpec
from chartlake.sources.scratch import TEXT_CODEC, Workspace, staged

log = logging.getLogger(__name__)

# Sorting by video helps compression: most of a row is text repeated across regions and days.
SILVER = TableSpec(
    "silver",
    "statistics",
    record(CLEAN_STATISTICS, RUN_METADATA),
    ("region",),
    rebalance=False,
    sort_by=("video_id",),
    compression=TEXT_CODEC,
)
# A batch covers every region but only a few days, so partitioning by day keeps merges small.
SILVER_BY_DAY = SILVER.named("statistics_by_day").partitioned_by("trending_date")
SILVER_BY_REGION_DAY = SILVER.named("statistics_by_region_day").partitioned_by(
    *REGION_DAY_KEY
)
# Rows keep their lineage so later observations can be ranked against them. A top-ranked row with
# negative views is hidden from readers, but stored so lower-ranked rows cannot take its place.
BEST_OBSERVATIONS = TableSpec(
    "silver",
    "best_observations",
    record(SILVER.schema, ORIGIN),
    ("trending_date",),
    shown_where="views >= 0",
    sort_by=SILVER.sort_by,
    compression=SILVER.compression,
)
QUARANTINE = TableSpec(
    "quarantine",
    "observations",
    record(STATISTICS, ORIGIN, reason=STRING, load=STRING),
    ("load",),
)
INPUT_PROFILE = TableSpec(
    "control",
    "input_profile",
    record(
        load=STRING,
        source=STRING,
        region=STRING,
        observations=LONG,
        null_video_ids=LONG,
        null_titles=LONG,
        null_channels=LONG,
        null_views=LONG,
        negative_views=LONG,
        warn=BOOLEAN,
    ),
    ("load",),
)
REGION_VERDICTS = TableSpec(
    "control",
    "region_verdicts",
    record(
        load=STRING,
        region=STRING,
        rows_read=LONG,
        invalid_dates=LONG,
        negative_views=LONG,
        outcome=STRING,
    ),
    ("load",),
)
PUBLISHED = "published"


def load_silver(
    exports: DataFrame,
    responses: DataFrame,
    lake: Lake,
    run: Run,
    target: TableSpec = SILVER,
) -> Table:
    """Rebuild the Silver regions covered by the two sources, quarantining invalid rows.

    The wide rows are read and ranked once, then staged. Final validation, the quarantine and Silver
    all use the staged copy, and `QualityError` is raised before Silver is modified.
    """
    silver = lake.table(target)

    def load() -> None:
        with staged(
            plan.deduplicate_and_validate(build_observations(exports, responses))
        ) as validated:
            accepted_rows = plan.get_accepted_rows(validated)
            run_concurrently(
                lake.spark,
                lambda: require_no_faults(accepted_rows),
                lambda: lake.table(QUARANTINE).put(
                    run.job_name, plan.get_rejected_rows(validated)
                ),
            )
            silver.overwrite_partitions(run.stamp(accepted_rows))

    run_concurrently(
        lake.spark,
        load,
        lambda: write_input_profile(profile_raw_sources(exports, responses), lake, run),
    )
    silver.register()
    return silver


def write_input_profile(profile: DataFrame, lake: Lake, run: Run) -> None:
    """Write a load's input profile and log warnings for observations that will be dropped."""
    table = lake.table(INPUT_PROFILE)
    table.put(run.job_name, profile)
    totals = [F.sum(name).alias(name) for name in ("null_video_ids", "negative_views")]
    for issue, count in table.get(run.job_name).agg(*totals).first().asDict().items():
        if count:
            log.warning("%s read %d observations with %s.", run.job_name, count, issue)


def merge_observations(observations: DataFrame, lake: Lake, run: Run) -> set[Partition]:
    """Upsert observations, keeping the top-ranked row per key, and return the affected partitions.

    The merge is idempotent, and the result does not depend on how observations are batched or on
    the order of the batches. Files in other day partitions are not rewritten.
    """
    table = lake.table(BEST_OBSERVATIONS)
    with staged(plan.deduplicate_and_validate(observations), TEXT_CODEC) as validated:
        updates = run.stamp(plan.clean_observations(plan.drop_missing_dates(validated)))

        def merge() -> set[Partition]:
            affected_partitions = {
                (day,) for day in record_changed_days(table, updates)
            }
            merge_unique(
                table, updates, affected_partitions, KEY, plan.precedence_order()
            )
            return affected_partitions

        def quarantine() -> None:
            lake.table(QUARANTINE).put(run.job_name, plan.get_rejected_rows(validated))

        return run_concurrently(lake.spark, merge, quarantine)[0]


def load_silver_strictly(
    exports: DataFrame,
    responses: DataFrame,
    lake: Lake,
    run: Run,
    target: TableSpec = SILVER,
) -> DataFrame:
    """Rebuild each Silver region completely or not at all, and return the validation results.

    Any unparseable date, or any violation in the deduplicated rows, rejects a region. Validation
    reads only the key and views, so the wide rows of a rejected region are never shuffled.
    """
    results_table = lake.table(REGION_VERDICTS)
    results_table.put(
        run.job_name,
        _validate_regions(build_observations(exports, responses, ["views"])),
    )
    validation_results = results_table.get(run.job_name)
    valid_regions = [
        row.region
        for row in validation_results.filter(col("outcome") == PUBLISHED).collect()
    ]
    if valid_regions:
        deduplicated = plan.winners(
            build_observations(exports, responses).filter(
                col("region").isin(valid_regions)
            )
        )
        silver = lake.table(target)
        silver.overwrite_partitions(run.stamp(plan.clean_observations(deduplicated)))
        silver.register()
    return validation_results


def _validate_regions(observations: DataFrame) -> DataFrame:
    date_checks = observations.groupBy("region").agg(
        F.count("*").alias("rows_read"),
        count_if(isnotnull("video_id") & isnull("trending_date")).alias(
            "invalid_dates"
        ),
    )
    violation_counts = count_violations(plan.winners(observations), "region")
    failure_reasons = [
        when(col(violation) > 0, violation)
        for violation in ("invalid_dates", *VIOLATION_TYPES)
    ]
    region_checks = date_checks.join(violation_counts, "region", "left").fillna(0)
    return region_checks.withColumn(
        "outcome", coalesce(*failure_reasons, lit(PUBLISHED))
    )


def load_single_source(
    bronze: DataFrame,
    lake: Lake,
    run: Run,
    regions: Sequence[str] = CORE_REGIONS,
    target: TableSpec = SILVER_BY_REGION_DAY,
) -> Table:
    """Upsert selected regions of a flat or nested Bronze table into Silver without quality gates.

    Nulls and negative views are logged as warnings. Empty input writes nothing, and only the
    regions and days present in the input are rewritten.
    """
    silver = lake.table(target)
    region_filter = col("region").isin(*regions)
    if bronze.filter(region_filter).isEmpty():
        log.info("No rows for the regions %s: nothing to load.", ", ".join(regions))
        return silver
    updates = plan.build_lenient_statistics(
        bronze, regions, run.started_at.astimezone(UTC).date()
    )
    with Workspace() as scratch:
        # Merging into an existing table reads the updates twice; stage them to rank only once.
        target_exists = silver.is_written()
        updates = run.stamp(scratch.store(updates) if target_exists else updates)

        def merge() -> None:
            affected_partitions = (
                silver.partitions_of(updates) if target_exists else None
            )
            merge_into(silver, updates, KEY, touched=affected_partitions)
            silver.register(affected_partitions)

        _, issue_counts = run_concurrently(
            lake.spark, merge, updates.agg(*quality_aggregates()).first
        )
    for issue, count in issue_counts.asDict().items():
        if count:
            log.warning("%s wrote %d rows with %s.", run.job_name, count, issue)
    return silver
