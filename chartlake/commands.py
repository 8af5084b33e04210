"""CLI command handlers. Each one reads its inputs and runs a job."""

import logging
from argparse import Namespace
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartlake import schemas
from chartlake.jobs import gold_refresh, landing, maintenance, polls, uploads
from chartlake.jobs import silver as loads
from chartlake.jobs.categories import SILVER_CATEGORIES, load_categories
from chartlake.jobs.gold import build_gold
from chartlake.jobs.medallion import REJECTED, run_medallion
from chartlake.jobs.purge import purge_videos
from chartlake.jobs.quality import run_gate
from chartlake.jobs.run import Run
from chartlake.plans.observations import is_nested
from chartlake.plans.silver import with_typed_date
from chartlake.quality.faults import QualityError
from chartlake.quality.gate import CheckedTable, Thresholds
from chartlake.registry import all_queries
from chartlake.session import new_session_with_defaults
from chartlake.sources.bronze_files import (
    read_category_files,
    stream_exports,
    stream_polls,
)
from chartlake.sources.bronze_tables import to_raw_statistics, to_raw_responses
from chartlake.sources.dataset import create_local_dataframe, try_open_table, open_table
from chartlake.sources.deliveries import read_file_stream
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.streaming import bronze, charts, monitors, sessions
from chartlake.streaming.batches import load_incremental
from chartlake.streaming.gold import follow_daily_totals
from chartlake.streaming.silver import (
    APPENDED,
    append_unseen,
    merge_unseen,
    refresh_categories,
)

log = logging.getLogger(__name__)

SILVER_LAYOUTS = {
    "region": loads.SILVER,
    "day": loads.SILVER_BY_DAY,
    "region-day": loads.SILVER_BY_REGION_DAY,
}
# The extra layouts are loaded only by their streaming jobs and `medallion`, but can still be
# validated, read and maintained.
STORED_LAYOUTS = SILVER_LAYOUTS | {
    "region-batch": APPENDED,
    "best": loads.BEST_OBSERVATIONS,
}
# Maps each streaming job's name to its function, followed by its source schemas in order.
STREAMS = {
    "exports": (bronze.append_exports, schemas.FLAT_RECORD),
    "polls": (bronze.append_polls, schemas.CHART_DOCUMENT),
    "silver-append": (append_unseen, schemas.RAW_STATISTICS, schemas.RAW_RESPONSES),
    "silver-upsert": (merge_unseen, schemas.RAW_STATISTICS, schemas.RAW_RESPONSES),
    "categories": (refresh_categories, schemas.CATEGORY_FILES),
    "poll-items": (charts.append_poll_items, schemas.RAW_RESPONSES),
    "daily-totals": (follow_daily_totals, schemas.STORED_STATISTICS),
    "channel-windows": (charts.follow_channel_windows, schemas.RAW_RESPONSES),
    "chart-sessions": (sessions.follow_chart_sessions, schemas.RAW_RESPONSES),
    "view-milestones": (charts.follow_view_milestones, schemas.RAW_RESPONSES),
    "trending-now": (charts.follow_trending_now, schemas.RAW_RESPONSES),
    "call-pairs": (
        monitors.follow_call_pairs,
        schemas.FETCH_RESULTS,
        schemas.FETCH_RESULTS,
    ),
    "delivery-quality": (monitors.watch_deliveries, schemas.RAW_STATISTICS),
}


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a registered query and show its first rows, or write the full result as Parquet."""
    result_df = all_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def land(spark: SparkSession, options: Namespace) -> None:
    """Land successful chart API responses in Bronze and write the ingestion run report."""
    calls_df = open_table(spark, options.calls, schemas.FETCH_RESULTS)
    lake = _build_lake(spark, options)
    landing.land_charts(calls_df, lake)
    landing.land_category_lists(calls_df, lake)
    landing.write_run_report(calls_df, lake, _build_run(options))


def load_exports(spark: SparkSession, options: Namespace) -> None:
    """Load CSV exports into the flat Bronze table, quarantining malformed records."""
    uploads.load_exports(
        options.files, _build_lake(spark, options), _build_run(options)
    ).register()


def load_polls(spark: SparkSession, options: Namespace) -> None:
    """Load JSON polls in any layout into the nested Bronze table, quarantining malformed JSON."""
    polls.load_polls(
        options.files, _build_lake(spark, options), _build_run(options)
    ).register()


def categories(spark: SparkSession, options: Namespace) -> None:
    """Overwrite each region's Silver categories with its latest valid file."""
    files_df = _read_category_files(spark, options)
    load_categories(
        files_df, _build_lake(spark, options), _build_run(options)
    ).register()


def silver(spark: SparkSession, options: Namespace) -> None:
    """Load both Bronze sources into Silver.

    `rebuild` overwrites the partitions present in the sources and quarantines invalid rows.
    `strict` rebuilds only the regions with no invalid rows. `upsert` merges into the existing table.
    """
    job_args = (
        *_read_bronze_sources(spark, options),
        _build_lake(spark, options),
        _build_run(options),
        _get_target_spec(options),
    )
    if options.mode == "rebuild":
        loads.load_silver(*job_args)
    elif options.mode == "upsert":
        maintenance.merge_bronze(*job_args)
        _build_lake(spark, options).table(_get_target_spec(options)).register()
    else:
        region_results = (
            loads.load_silver_strictly(*job_args).orderBy("region").collect()
        )
        failed_regions = [
            f"{row.region} ({row.outcome})"
            for row in region_results
            if row.outcome != loads.PUBLISHED
        ]
        if failed_regions:
            raise QualityError(
                f"These regions were not loaded: {', '.join(failed_regions)}."
            )


def single_source(spark: SparkSession, options: Namespace) -> None:
    """Merge selected regions of one Bronze table into Silver. Quality checks only warn."""
    bronze_df = open_table(spark, options.bronze)
    lake = _build_lake(spark, options)
    target = _get_target_spec(options)
    if options.unseen:
        bronze_df = read_file_stream(spark, options.bronze, bronze_df.schema)
    stream_name = (
        f"{target.name}_from_{'responses' if is_nested(bronze_df) else 'records'}"
    )
    raw_df = (
        to_raw_responses(bronze_df)
        if is_nested(bronze_df)
        else to_raw_statistics(bronze_df)
    )

    def load_batch(batch_df: DataFrame, run: Run) -> None:
        loads.load_single_source(batch_df, lake, run, options.regions, target)

    load_incremental(raw_df, lake, _build_run(options), stream_name, load_batch)


def quality(spark: SparkSession, options: Namespace) -> None:
    """Validate both Silver tables, or those named with --check, and fail unless all checks pass."""
    lookup_location = _get_lookup_location(spark, options)
    tables = [
        CheckedTable(
            name, partial(open_table, spark, name), tuple(critical_cols), options.ranged
        )
        for name, *critical_cols in options.check
    ] or [
        CheckedTable.statistics("statistics", lambda: _read_statistics(spark, options)),
        CheckedTable.categories(
            "categories", lambda: open_table(spark, lookup_location)
        ),
    ]
    run_gate(
        tables,
        _build_lake(spark, options),
        _build_run(options),
        _build_thresholds(options),
    ).require()


def gold(spark: SparkSession, options: Namespace) -> None:
    """Build the daily, channel and category tables from Silver."""
    lookup_df = try_open_table(spark, _get_lookup_location(spark, options))
    build_gold(
        _read_statistics(spark, options),
        lookup_df,
        _build_lake(spark, options),
        _build_run(options),
    )


def refresh_daily(spark: SparkSession, options: Namespace) -> None:
    """Recompute the daily totals for the regions and dates that have new Silver rows."""
    silver_df = with_typed_date(_read_statistics(spark, options))
    gold_refresh.refresh_daily_totals(silver_df, _build_lake(spark, options)).register()


def refresh_channels(spark: SparkSession, options: Namespace) -> None:
    """Update the all-time channel totals and ranks with a batch of new Silver rows."""
    batch_df = with_typed_date(open_table(spark, options.batch))
    lake = _build_lake(spark, options)
    gold_refresh.refresh_channel_totals(batch_df, options.number, lake).register()


def medallion(spark: SparkSession, options: Namespace) -> None:
    """Load a batch into the category table, Silver and, if the quality gate passes, Gold.

    Previously loaded data is kept. Stages already completed under this job name are skipped.
    """
    if options.unseen:
        inputs = _read_incremental_inputs(spark, options)
    else:
        inputs = (
            *_read_bronze_sources(spark, options),
            _read_category_files(spark, options),
        )
    lake = _build_lake(spark, options)
    run = _build_run(options)
    outcomes = run_medallion(
        *inputs, lake, run, _build_thresholds(options), options.stop_after
    )
    for stage, outcome in outcomes.items():
        log.info("%s: %s", stage, outcome)
        if outcome == REJECTED:
            raise QualityError(f"The {stage} stage refused the data.")


def compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite Silver to the latest version of each video, region and day."""
    maintenance.compact(
        _build_lake(spark, options), _build_run(options), _get_target_spec(options)
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Overwrite all Silver rows for each region and date present in a flat export."""
    flat_df, _ = _read_bronze_sources(spark, options)
    maintenance.backfill(
        flat_df,
        _build_lake(spark, options),
        _build_run(options),
        _get_target_spec(options),
    ).register()


def replay(spark: SparkSession, options: Namespace) -> None:
    """Repair the dates of quarantined rows and insert those whose key is not yet in Silver."""
    maintenance.restore_quarantined(
        options.load,
        _build_lake(spark, options),
        _build_run(options),
        _get_target_spec(options),
    )


def purge(spark: SparkSession, options: Namespace) -> None:
    """Delete videos from Silver and Gold, and show the purge report."""
    videos_df = open_table(spark, options.videos)
    lake = _build_lake(spark, options)
    lookup_df = try_open_table(spark, _get_lookup_location(spark, options))
    lake.table(_get_target_spec(options)).read_written()
    report_df = purge_videos(
        videos_df, lookup_df, lake, _build_run(options), _get_target_spec(options)
    )
    report_df.orderBy("table_name", "region").show(1000)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    job, *source_schemas = STREAMS[options.job]
    if len(options.inbox) != len(source_schemas):
        raise SystemExit(f"{options.job} needs {len(source_schemas)} inbox folders.")
    if job is monitors.watch_deliveries:
        spark = new_session_with_defaults(spark, monitors.MONITOR_SPARK_CONF)
    streams = [
        _read_folder_stream(spark, path, schema, options)
        for path, schema in zip(options.inbox, source_schemas, strict=True)
    ]
    job(*streams, _build_lake(spark, options)).register()


def _build_lake(spark: SparkSession, options: Namespace) -> Lake:
    return Lake(spark, options.lake, options.database)


def _build_run(options: Namespace) -> Run:
    default_name = f"{options.command}-{options.run_at:%Y%m%d_%H%M%S}"
    return Run(options.job_name or default_name, options.run_at)


def _get_target_spec(options: Namespace) -> TableSpec:
    spec = STORED_LAYOUTS[options.by]
    return spec.named(options.table or spec.name)


def _build_thresholds(options: Namespace) -> Thresholds:
    return Thresholds(
        **{field.name: getattr(options, field.name) for field in fields(Thresholds)}
    )


def _read_bronze_sources(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Read the flat records and the poll responses.

    Each is the union of its table and file inputs, or an empty DataFrame if neither is given.
    """
    if not (options.flat or options.exports or options.responses or options.polls):
        raise SystemExit(
            "Give at least one of --flat, --exports, --responses and --polls."
        )
    flat_df = create_local_dataframe(spark, schemas.RAW_STATISTICS)
    responses_df = create_local_dataframe(spark, schemas.RAW_RESPONSES)
    if options.flat:
        flat_df = to_raw_statistics(open_table(spark, options.flat))
    if options.exports:
        exports_df = uploads.read_valid_records(
            options.exports, _build_lake(spark, options), _build_run(options)
        )
        flat_df = flat_df.unionByName(exports_df.select(*flat_df.columns))
    if options.responses:
        responses_df = to_raw_responses(open_table(spark, options.responses))
    if options.polls:
        polls_df = polls.read_valid_responses(
            options.polls, _build_lake(spark, options), _build_run(options)
        )
        responses_df = responses_df.unionByName(polls_df.select(*responses_df.columns))
    return flat_df, responses_df


def _read_incremental_inputs(
    spark: SparkSession, options: Namespace
) -> list[DataFrame]:
    """Read the `medallion` inputs as file streams, first appending any raw files to Bronze."""
    lake, inputs = _build_lake(spark, options), []
    if options.exports:
        bronze.append_exports(stream_exports(spark, options.exports), lake)
    if options.polls:
        bronze.append_polls(stream_polls(spark, options.polls), lake)
    for bronze_spec, path, schema in (
        (bronze.ARRIVED_RECORDS, options.flat, schemas.RAW_STATISTICS),
        (bronze.ARRIVED_RESPONSES, options.responses, schemas.RAW_RESPONSES),
    ):
        stream_df = _read_table_stream(lake.table(bronze_spec), schema)
        inputs.append(
            stream_df.union(read_file_stream(spark, path, schema))
            if path
            else stream_df
        )
    if options.notices:
        return [
            *inputs,
            read_file_stream(spark, options.notices, schemas.CATEGORY_FILES),
        ]
    return [*inputs, _read_category_files(spark, options)]


def _read_table_stream(
    table: Table, schema: StructType, bytes_per_batch: int | None = None
) -> DataFrame:
    stream_df = read_file_stream(
        table.spark, f"{table.path}/batch=*", schema, bytes_per_batch
    )
    return stream_df.select(*schema.names)


def _read_folder_stream(
    spark: SparkSession, path: str, schema: StructType, options: Namespace
) -> DataFrame:
    if schema == schemas.FLAT_RECORD:
        return stream_exports(spark, path, options.batch_bytes)
    if schema == schemas.CHART_DOCUMENT:
        return stream_polls(spark, path, options.batch_bytes)
    if schema == schemas.RAW_RESPONSES and options.polls_as == "json":
        files_df = stream_polls(spark, path, options.batch_bytes)
        bronze_table = bronze.append_polls(files_df, _build_lake(spark, options))
        return _read_table_stream(bronze_table, schema, options.batch_bytes)
    return read_file_stream(spark, path, schema, options.batch_bytes)


def _read_category_files(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.lists:
        return read_category_files(spark, options.lists)
    return open_table(spark, options.notices, schemas.CATEGORY_FILES)


def _read_statistics(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.statistics:
        return open_table(spark, options.statistics)
    return _build_lake(spark, options).table(_get_target_spec(options)).read_written()


def _get_lookup_location(spark: SparkSession, options: Namespace) -> str:
    return (
        options.categories or _build_lake(spark, options).table(SILVER_CATEGORIES).path
    )
