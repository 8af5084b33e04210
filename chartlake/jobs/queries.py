"""Queries that run the batch jobs against a directory of source tables.

Each query runs its job in a fresh lake under the session's shared directory, then reads back and
returns the job's output. To publish to a persistent lake, call the job directly.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    when,
)

from chartlake.jobs import (
    categories,
    gold,
    gold_refresh,
    landing,
    maintenance,
    silver,
    uploads,
)
from chartlake.jobs.medallion import run_medallion
from chartlake.jobs.polls import read_valid_responses
from chartlake.jobs.purge import purge_videos
from chartlake.jobs.quality import QUALITY_ALERTS, QUALITY_REPORT, run_gate
from chartlake.jobs.run import Run
from chartlake.operators.dedup import drop_exact_duplicates
from chartlake.operators.joins import null_safe_join, split_by_key_bitmap
from chartlake.plans.categories import build_category_lookup
from chartlake.plans.flattening import profile_columns, unpivot_fields
from chartlake.plans.gold import category_totals, channel_totals, trending_totals
from chartlake.plans.observations import build_observations
from chartlake.plans.silver import (
    current_rows_low_shuffle,
    deduplicate_and_validate,
    with_ratios,
)
from chartlake.quality.gate import CRITICAL_STATISTICS_COLUMNS, CheckedTable
from chartlake.schemas import (
    CATEGORY,
    CLEAN_STATISTICS,
    CORE_REGIONS,
    COUNT_COLUMNS,
    FLAT_COLUMNS,
    KEY,
    RAW_STATISTICS,
    REGION_DAY_KEY,
    RUN_METADATA,
)
from chartlake.session import run_concurrently
from chartlake.sources.bronze_files import write_polls
from chartlake.sources.dataset import (
    Dataset,
    create_local_dataframe,
    try_open_table,
    open_table,
)
from chartlake.sources.deliveries import (
    simulate_deliveries,
    compute_time_boundaries,
    split_by_time,
)
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.sources.scratch import materialize

_CHECKED_AT = datetime(2024, 4, 2, 12, tzinfo=UTC)
_CHECK_COLUMNS = ("table_name", "check_name", "column_name", "measured")
_CHECK_DETAIL_COLUMNS = (
    "missing_columns",
    "negative_count",
    "extreme_count",
    "latest_record",
    "cutoff",
)
# Identifying columns and main metrics of the three Gold tables.
_GOLD_SUMMARY_COLUMNS = (
    *(
        "table_name",
        *REGION_DAY_KEY,
        "category_id",
        "channel_title",
        "category_name",
        "categories",
    ),
    *(
        "total_videos",
        "video_count",
        "total_views",
        "avg_engagement_rate",
        "unique_channels",
    ),
    *("view_share_pct", "rank_in_region"),
)


def land_trending_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land successful chart API responses in Bronze and return the landed documents."""
    lake = Lake.fresh(spark)
    landing.land_charts(Dataset(spark, data_dir).fetch_results, lake)
    return landing.read_landed_charts(lake)


def land_category_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest successful category response per region and day, and return the documents."""
    lake = Lake.fresh(spark)
    landing.land_category_lists(Dataset(spark, data_dir).fetch_results, lake)
    return landing.read_landed_category_lists(lake)


def ingestion_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingestion run's successful regions, failed regions by call, and alert flag."""
    fetch_results = Dataset(spark, data_dir).fetch_results
    return landing.write_run_report(
        fetch_results, Lake.fresh(spark), Run("ingestion")
    ).drop("failures")


def landed_charts_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the chart responses as files, then load Silver from those files."""
    lake = Lake.fresh(spark)
    documents = landing.land_charts(Dataset(spark, data_dir).fetch_results, lake)
    empty_exports = create_local_dataframe(spark, RAW_STATISTICS)
    run = Run("landed_charts")
    table = silver.load_silver(
        empty_exports, read_valid_responses(documents.path, lake, run), lake, run
    )
    return table.read().select(*CLEAN_STATISTICS.names)


def _load_uploads(data: Dataset, lake: Lake, run: Run) -> Table:
    uploads.write_upload_files(data.csv_uploads, lake.path("files"))
    return uploads.load_exports(lake.path("files"), lake, run)


def load_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploaded exports to files and load their records into the flat Bronze table."""
    bronze = _load_uploads(
        Dataset(spark, data_dir), Lake.fresh(spark), Run("load_csv_uploads")
    )
    return bronze.read().select("object_key", "region", *FLAT_COLUMNS)


def export_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded export's status and its loaded and quarantined record counts."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    run = Run("load_csv_uploads")
    _load_uploads(data, lake, run)
    return uploads.summarize_upload_outcomes(data.csv_uploads, lake, run)


def mixed_bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write exports and polls to one directory, then count its records for the core regions."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    statistics_path = lake.path("files", "statistics")
    run_concurrently(
        spark,
        lambda: uploads.write_upload_files(data.csv_uploads, lake.path("files")),
        lambda: write_polls(
            drop_exact_duplicates(data.raw_responses, "response_id"), statistics_path
        ),
    )
    return uploads.count_folder_contents(spark, statistics_path, CORE_REGIONS)


def reference_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored categories after overwriting each region from its latest valid file."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    lake.table(categories.SILVER_CATEGORIES).overwrite_partitions(
        data.stored_categories
    )
    table = categories.load_categories(
        data.category_files, lake, Run("load_categories")
    )
    table.register()
    return table.read().select(*CATEGORY.names)


def reference_widening_load(
    spark: SparkSession,
    data_dir: str,
    first_run_at: datetime = datetime(2024, 4, 20, tzinfo=UTC),
) -> DataFrame:
    """Return the categories after two loads, unpivoting the columns added by schema evolution."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    lake.table(categories.SILVER_CATEGORIES).overwrite_partitions(
        data.stored_categories
    )
    deliveries = split_by_time(data.category_files, "arrived_at", [first_run_at])
    for run_no, files in enumerate(deliveries):
        table = categories.load_categories(
            files, lake, Run("load_categories").batch(run_no)
        )
        table.register()
    extra_fields = explode_outer(unpivot_fields(table.spec.schema)).alias(
        "column_name", "column_value"
    )
    return table.read().select(
        "region", "id", "snippet_title", "_source_file", extra_fields
    )


def reference_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category file's accepted rows, removed duplicates, missing fields or failure."""
    lake = Lake.fresh(spark)
    run = Run("check_category_files")
    outcomes = categories.write_file_outcomes(
        Dataset(spark, data_dir).category_files, lake, run
    )
    categories.alert_failed_files(outcomes, lake, run)
    return outcomes.drop("arrived_at")


def reference_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten earlier and later category files into one table and report when columns appeared."""
    files = Dataset(spark, data_dir).category_files
    lake = Lake.fresh(spark)
    batches = split_by_time(
        files, "arrived_at", compute_time_boundaries(files, "arrived_at", 2)
    )
    for load_no, batch in enumerate(batches, 1):
        categories.append_flattened(batch, lake, load_no)
    return profile_columns(categories.read_flattened(lake))


def category_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's title history per region, with validity periods."""
    files = Dataset(spark, data_dir).category_files
    return categories.write_title_history(files, Lake.fresh(spark)).read()


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver from both sources: one clean row per video, region and day."""
    data = Dataset(spark, data_dir)
    run = Run("bronze_to_silver")
    table = silver.load_silver(
        data.raw_statistics, data.raw_responses, Lake.fresh(spark), run
    )
    return table.read().select(*CLEAN_STATISTICS.names)


def bronze_to_silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the all-or-nothing load and return each region's validation result and Silver totals."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    run = Run("strict_load")
    validation_results = silver.load_silver_strictly(
        data.raw_statistics, data.raw_responses, lake, run
    )
    written_totals = (
        lake.table(silver.SILVER)
        .read()
        .groupBy("region")
        .agg(count("*").alias("rows_written"), F.sum("views").alias("views_written"))
    )
    return validation_results.join(written_totals, "region", "left").fillna(0)


def _run_single_source_load(bronze: DataFrame, run: Run) -> DataFrame:
    table = silver.load_single_source(bronze, Lake.fresh(bronze.sparkSession), run)
    return table.read().select(*CLEAN_STATISTICS.names)


def single_source_flat_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lenient load on the flat export's core regions."""
    return _run_single_source_load(
        Dataset(spark, data_dir).raw_statistics, Run("flat_load")
    )


def single_source_nested_load(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = datetime(2024, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Run the lenient load on the polled charts' core regions, using the run date for all rows."""
    return _run_single_source_load(
        Dataset(spark, data_dir).raw_responses, Run("nested_load", run_at)
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table's current rows after upserting the cleaned Bronze data."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    table = lake.table(silver.SILVER_BY_DAY)
    current = current_rows_low_shuffle(data.stored_statistics, table.spec.partition_by)
    table.overwrite_partitions(with_ratios(current), grouped=True)
    actions = maintenance.merge_bronze(
        data.raw_statistics, data.raw_responses, lake, Run("upsert")
    )
    merged = table.read().select(
        *KEY, "title", "channel_title", "category_id", *COUNT_COLUMNS
    )
    candidates, unmatched = split_by_key_bitmap(merged, actions, *KEY)
    annotated = candidates.join(actions, list(KEY), "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return annotated.fillna({"merge_action": "kept"})


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the stored table and return it with the number of rows removed per key."""
    lake = Lake.fresh(spark)
    table = lake.table(silver.SILVER)
    table.overwrite_partitions(with_ratios(Dataset(spark, data_dir).stored_statistics))
    removal_counts = maintenance.compact(lake, Run("compaction"))
    compacted = table.read().select(
        *KEY, "title", "channel_title", *COUNT_COLUMNS, *RUN_METADATA.names
    )
    candidates, unmatched = split_by_key_bitmap(compacted, removal_counts, *KEY)
    annotated = null_safe_join(candidates, removal_counts, KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return annotated.fillna({"rows_removed": 0})


def silver_backfill_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the stored table from the flat export and summarize each partition."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    run = Run("backfill")
    table = lake.table(silver.SILVER_BY_REGION_DAY)
    table.overwrite_partitions(with_ratios(data.stored_statistics))
    maintenance.backfill(data.raw_statistics, lake, run)
    return (
        table.read()
        .groupBy(*REGION_DAY_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("video_id").alias("videos"),
            F.sum("views").alias("total_views"),
            bool_and(col("_processed_at") == run.started_at).alias("reloaded"),
        )
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that fail date validation but can be repaired, one per key."""
    data = Dataset(spark, data_dir)
    observations = build_observations(data.raw_statistics, data.raw_responses)
    quarantined = deduplicate_and_validate(observations.filter(isnull("trending_date")))
    repaired = maintenance.replay_quarantine(
        quarantined, Lake.fresh(spark), Run("replay")
    )
    return repaired.select(*KEY, "source", "source_id", "raw_date", "views")


def _run_quality_checks(
    data: Dataset,
    as_of: datetime,
    spec: TableSpec,
    **extra_factories: Callable[..., CheckedTable]
) -> DataFrame:
    """Check both stored tables, a missing table and any extras, and return the recorded results."""
    lake = Lake.fresh(data.spark)
    run = Run("quality_gate", as_of)
    table_factories = {
        "stored_statistics": CheckedTable.statistics,
        "stored_categories": CheckedTable.categories,
        "missing_table": CheckedTable,
        **extra_factories,
    }
    tables = [
        factory(name, partial(open_table, data.spark, data.location(name)))
        for name, factory in table_factories.items()
    ]
    run_gate(tables, lake, run)
    return lake.table(spec).get(run.job_name)


def quality_gate(
    spark: SparkSession, data_dir: str, as_of: datetime = _CHECKED_AT
) -> DataFrame:
    """Return every quality check result for the Silver tables and whether Gold may be built."""
    report = _run_quality_checks(Dataset(spark, data_dir), as_of, QUALITY_REPORT)
    return report.select(*_CHECK_COLUMNS, "passed", "quality_passed")


def quality_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = _CHECKED_AT
) -> DataFrame:
    """Return the alerts for failed quality checks, with passed and total check counts."""
    alerts = _run_quality_checks(Dataset(spark, data_dir), as_of, QUALITY_ALERTS)
    return alerts.select(*_CHECK_COLUMNS, "checks_passed", "checks_total")


def table_quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = _CHECKED_AT
) -> DataFrame:
    """Return the quality report for the Silver and Bronze tables, with typed details per check."""
    bronze_factories = {
        "raw_responses": partial(
            CheckedTable, critical_columns=CRITICAL_STATISTICS_COLUMNS
        ),
        "raw_statistics": CheckedTable,
    }
    report = _run_quality_checks(
        Dataset(spark, data_dir), as_of, QUALITY_REPORT, **bronze_factories
    )
    # The other checks report their results in the detail columns.
    has_metric = col("check_name").isin("row_count", "null_pct") & isnotnull("measured")
    metric_columns = [
        when(has_metric, col(name)).alias(name) for name in ("measured", "threshold")
    ]
    total_columns = ("checks_passed", "checks_total")
    return report.select(
        *_CHECK_COLUMNS[:3],
        "passed",
        *metric_columns,
        *_CHECK_DETAIL_COLUMNS,
        *total_columns,
    )


def _publish_and_read(rows: DataFrame, spec: TableSpec) -> DataFrame:
    table = gold.publish(rows, spec, Lake.fresh(rows.sparkSession), Run(spec.name))
    return table.read().drop("_aggregated_at")


def gold_trending_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of daily totals per region."""
    totals = trending_totals(Dataset(spark, data_dir).stored_statistics)
    return _publish_and_read(totals, gold.TRENDING_ANALYTICS)


def gold_channel_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of channel performance, ranked within each region."""
    data = Dataset(spark, data_dir)
    totals = channel_totals(
        data.stored_statistics, build_category_lookup(data.category_lookup)
    )
    return _publish_and_read(totals, gold.CHANNEL_ANALYTICS)


def gold_category_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of daily category totals and view shares."""
    data = Dataset(spark, data_dir)
    totals = category_totals(
        data.stored_statistics, build_category_lookup(data.category_lookup)
    )
    return _publish_and_read(totals, gold.CATEGORY_ANALYTICS)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full Gold job with and without category names and return the control totals."""
    data = Dataset(spark, data_dir)

    def run_gold_job(with_names: bool) -> DataFrame:
        lake = Lake.fresh(spark)
        missing_table_path = lake.table(categories.SILVER_CATEGORIES).path
        lookup = (
            data.category_lookup
            if with_names
            else try_open_table(spark, missing_table_path)
        )
        tables = gold.build_gold(
            data.stored_statistics, lookup, lake, Run("silver_to_gold")
        )
        totals = reduce(DataFrame.unionByName, map(gold.control_totals, tables))
        return totals.select(lit(with_names).alias("with_names"), "*")

    totals_with_names, totals_without_names = run_concurrently(
        spark, partial(run_gold_job, True), partial(run_gold_job, False)
    )
    return totals_with_names.unionByName(totals_without_names)


def gold_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2024, 3, 9, tzinfo=UTC),
) -> DataFrame:
    """Build the daily totals from Silver as of `built_at`, then refresh them incrementally."""
    statistics = Dataset(spark, data_dir).stored_statistics
    lake = Lake.fresh(spark)
    gold_refresh.refresh_daily_totals(
        statistics.filter(col("_processed_at") < built_at), lake
    )
    table = gold_refresh.refresh_daily_totals(statistics, lake)
    is_refreshed = col("last_processed_at") >= built_at
    previous_views = when(is_refreshed, col("replaced_views")).otherwise(
        col("total_views")
    )
    return table.read().select(
        *[
            name
            for name in gold_refresh.DAILY_TOTALS_SCHEMA.names
            if name != "total_comments"
        ],
        is_refreshed.alias("refreshed"),
        previous_views.alias("previous_views"),
    )


def gold_channel_refresh(
    spark: SparkSession,
    data_dir: str,
    batch_ends: tuple[datetime, ...] = (
        datetime(2024, 2, 1, tzinfo=UTC),
        datetime(2024, 3, 1, tzinfo=UTC),
    ),
) -> DataFrame:
    """Return the all-time channel totals after processing stored rows in incremental batches."""
    statistics = Dataset(spark, data_dir).stored_statistics
    lake = Lake.fresh(spark)
    for batch_no, batch in enumerate(
        split_by_time(statistics, "_processed_at", batch_ends), 1
    ):
        gold_refresh.refresh_channel_totals(batch, batch_no, lake)
    return lake.table(gold_refresh.CHANNEL_TOTALS).read()


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline through Silver, resume it, and return the Gold category table."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    run_pipeline = partial(
        run_medallion, data.raw_statistics, data.raw_responses, data.category_files
    )
    run_pipeline(lake, Run("medallion"), stop_after="silver")
    run_pipeline(lake, Run("medallion"))
    return lake.table(gold.CATEGORY_ANALYTICS).read().drop("_aggregated_at")


def medallion_incremental(
    spark: SparkSession,
    data_dir: str,
    delivery_ends: tuple[datetime, ...] = (
        datetime(2024, 4, 20, tzinfo=UTC),
        datetime(2024, 4, 29, tzinfo=UTC),
    ),
) -> DataFrame:
    """Process one new delivery per run and return a snapshot of all Gold tables after each run."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    snapshots = []
    sources = (data.raw_statistics, data.raw_responses, data.category_files)
    source_deliveries = [
        simulate_deliveries(df, lake.path("inbox", name), "arrived_at", delivery_ends)
        for name, df in zip(("flat", "nested", "categories"), sources, strict=True)
    ]
    for run_no, streams in enumerate(zip(*source_deliveries, strict=True), 1):
        run_medallion(*streams, lake, Run("medallion").batch(run_no))
        tables = [
            lake.table(spec).read().withColumn("table_name", lit(spec.name))
            for spec in gold.GOLD_TABLES
        ]
        gold_rows = reduce(lambda left, right: left.unionByName(right, True), tables)
        snapshots.append(
            materialize(
                gold_rows.select(lit(run_no).alias("run_no"), *_GOLD_SUMMARY_COLUMNS)
            )
        )
    return reduce(DataFrame.union, snapshots)


def removed_video_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge removed videos from a copy of Silver and its Gold tables, and return the report."""
    data = Dataset(spark, data_dir)
    lake = Lake.fresh(spark)
    table = lake.table(silver.SILVER_BY_DAY)
    run_concurrently(
        spark,
        lambda: table.overwrite_partitions(
            with_ratios(data.stored_statistics), grouped=True
        ),
        lambda: gold.build_gold(
            data.stored_statistics, data.category_lookup, lake, Run("gold")
        ),
    )
    removed_videos = table.read().filter("video_error_or_removed")
    return purge_videos(removed_videos, data.category_lookup, lake, Run("purge"))
