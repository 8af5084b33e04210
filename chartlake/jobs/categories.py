"""Load incoming category lists into Silver, preserving new fields, title history and failures."""

import json
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_filter, when, zip_with
from pyspark.sql.types import StructType

from chartlake.functions.times import instant_text
from chartlake.jobs.run import Run
from chartlake.plans import categories as plan
from chartlake.plans.flattening import (
    OVERFLOW_SCHEMA,
    extract_entry_fields,
    flatten_entries,
    pivot_fields,
)
from chartlake.schemas import (
    INT,
    LONG,
    STORED_CATEGORIES,
    STRING,
    STRING_ARRAY,
    TIMESTAMP,
    record,
)
from chartlake.session import run_concurrently
from chartlake.sources.dataset import create_local_dataframe
from chartlake.sources.lake import Lake, Table, TableSpec
from chartlake.sources.scratch import staged

# Base schema only. `get_categories_table` also includes columns added by schema evolution.
SILVER_CATEGORIES = TableSpec(
    "silver",
    "categories",
    record(STORED_CATEGORIES, OVERFLOW_SCHEMA, file_id=LONG, arrived_at=TIMESTAMP),
    ("region",),
)
_ADDED_COLUMNS_FILE = "_gained_columns"
# JSON paths within an entry that map to base schema columns.
_KNOWN_PATHS = {("snippet", name) for name in ("channelId", "title", "assignable")}
_FILE_SCHEMA = record(
    load=STRING,
    file_id=LONG,
    arrived_at=TIMESTAMP,
    source_file=STRING,
    region=STRING,
    status=STRING,
)
FILE_OUTCOMES = TableSpec(
    "control",
    "category_file_outcomes",
    record(
        _FILE_SCHEMA,
        row_count=LONG,
        duplicates_removed=LONG,
        missing_columns=STRING_ARRAY,
    ),
    ("load",),
)
FILE_ALERTS = TableSpec(
    "control", "category_file_alerts", record(_FILE_SCHEMA, error=STRING), ("load",)
)
TITLE_HISTORY = TableSpec(
    "silver",
    "category_title_history",
    record(
        region=STRING,
        id=STRING,
        version_no=INT,
        title=STRING,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        files=LONG,
    ),
    ("region",),
)
# This table has no fixed schema: each new entry field adds a column.
_FLATTENED_TABLE = ("silver", "category_entries")


def write_file_outcomes(files: DataFrame, lake: Lake, run: Run) -> DataFrame:
    """Write and return the processing outcome of each file."""
    table = lake.table(FILE_OUTCOMES)
    table.put(run.job_name, plan.summarize_file_outcomes(files))
    return table.get(run.job_name)


def alert_failed_files(outcomes: DataFrame, lake: Lake, run: Run) -> None:
    """Write an alert record for each file that produced no rows."""
    error = when(col("status") == plan.EMPTY, "The list of items is empty.").otherwise(
        "The body is missing or is not a JSON object."
    )
    failed = outcomes.filter(col("status") != plan.PROCESSED)
    lake.table(FILE_ALERTS).put(run.job_name, failed.withColumn("error", error))


def get_categories_table(lake: Lake) -> Table:
    """Return the Silver category table, including columns added by schema evolution."""
    schema_json = lake.table(SILVER_CATEGORIES).folder.read_text(_ADDED_COLUMNS_FILE)
    added_schema = (
        StructType.fromJson(json.loads(schema_json)) if schema_json else record()
    )
    return lake.table(
        replace(
            SILVER_CATEGORIES, schema=record(SILVER_CATEGORIES.schema, added_schema)
        )
    )


def load_categories(files: DataFrame, lake: Lake, run: Run) -> Table:
    """Overwrite each region's categories with its latest valid file, if newer than the stored one.

    Failed, late and duplicate files are recorded but leave the table unchanged, so files can arrive
    in any order and across any number of loads. A previously unseen field becomes a new column,
    which is null for other regions.
    """
    outcomes = write_file_outcomes(files, lake, run)
    run_concurrently(
        lake.spark,
        lambda: alert_failed_files(outcomes, lake, run),
        lambda: _overwrite_regions(files, outcomes, lake, run),
    )
    return get_categories_table(lake)


def _overwrite_regions(
    files: DataFrame, outcomes: DataFrame, lake: Lake, run: Run
) -> None:
    table = get_categories_table(lake)
    version_columns = ["region", "arrived_at", "file_id"]
    existing = table.read().select(*version_columns)
    incoming = outcomes.filter(col("status") == plan.PROCESSED).select(*version_columns)
    newer_files = plan.get_latest_file_per_region(incoming.unionByName(existing)).join(
        existing, "file_id", "anti"
    )
    # Collects at most one id per region; filtering on them lets the scan skip irrelevant files.
    file_ids = [row.file_id for row in newer_files.dropna(subset=["file_id"]).collect()]
    if not file_ids:
        return
    with staged(
        _extract_entries_with_fields(files.filter(col("file_id").isin(file_ids)))
    ) as entries:
        pivoted = pivot_fields(entries, table.spec.schema)
        added_schema = StructType(
            [column for column in pivoted.schema if "field" in column.metadata]
        )
        table.folder.write_text(_ADDED_COLUMNS_FILE, added_schema.json())
        timestamped = pivoted.withColumn(
            "_ingestion_timestamp", instant_text(lit(run.started_at))
        )
        get_categories_table(lake).overwrite_partitions(timestamped)


def _extract_entries_with_fields(files: DataFrame) -> DataFrame:
    """Extract deduplicated entries, with a `fields` map of values outside the base schema."""

    def with_extra_fields(entry: Column, fields: Column) -> Column:
        extra_fields = map_filter(
            fields, lambda name, _: ~name.isin(STORED_CATEGORIES.names)
        )
        return entry.withField("fields", extra_fields)

    parsed = plan.parse_files(files).withColumn(
        "flat", flatten_entries(col("body"), _KNOWN_PATHS)
    )
    parsed = parsed.withColumn(
        "entries", zip_with("entries", "flat", with_extra_fields)
    )
    return plan.deduplicate_entries(plan.explode_entries(parsed, "fields")).drop(
        "position"
    )


def write_title_history(files: DataFrame, lake: Lake) -> Table:
    """Rebuild the history of category titles from all files."""
    table = lake.table(TITLE_HISTORY)
    table.overwrite_partitions(plan.build_title_history(files))
    return table


def append_flattened(files: DataFrame, lake: Lake, load_no: int) -> None:
    """Append the files' entries, with all their fields, to the flattened entries table.

    Each load stores only its own columns. Reusing a load number overwrites that load. Files that
    produce no entries, such as those nested too deeply for Spark to parse, get an alert record.
    """
    run = Run(f"{_FLATTENED_TABLE[-1]}-{load_no}")

    def append_entries() -> None:
        with staged(extract_entry_fields(files)) as entries:
            pivoted = pivot_fields(entries, read_flattened(lake).schema)
            pivoted.write.parquet(
                lake.path(*_FLATTENED_TABLE, f"_load={load_no}"), mode="overwrite"
            )

    run_concurrently(
        lake.spark,
        append_entries,
        lambda: alert_failed_files(plan.summarize_file_outcomes(files), lake, run),
    )


def read_flattened(lake: Lake) -> DataFrame:
    """Read the flattened table with schema merging; columns added later are null in older rows."""
    if not lake.folder(*_FLATTENED_TABLE).matching("_load=*/part-*"):
        return create_local_dataframe(
            lake.spark,
            record(OVERFLOW_SCHEMA, _file_id=LONG, _arrived_at=TIMESTAMP, _load=INT),
        )
    return lake.spark.read.option("mergeSchema", "true").parquet(
        lake.path(*_FLATTENED_TABLE)
    )
