"""Parse incoming category JSON files into entries and build the category name lookup."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    desc,
    exists,
    from_json,
    isnotnull,
    lit,
    posexplode,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from chartlake.functions.documents import (
    STRICT_JSON_OPTIONS,
    array_size_or_zero,
    with_parsed_items,
)
from chartlake.functions.parsing import read_integer
from chartlake.functions.paths import decode_notice_key, region_of
from chartlake.functions.text import get_matching_labels
from chartlake.functions.times import MICROS_PER_HOUR, period_start
from chartlake.operators.dedup import first_per_key, drop_exact_duplicates
from chartlake.operators.sequences import with_version_columns, collapse_runs
from chartlake.schemas import CATEGORY_ENTRY, record

log = logging.getLogger(__name__)

UNKNOWN_CATEGORY = "Unknown"

PROCESSED = "processed"
EMPTY = "empty"
UNREADABLE = "unreadable"


def parse_files(files: DataFrame) -> DataFrame:
    """Parse notifications into a decoded `source_file`, `region`, `status`, `body` and `entries`.

    A document without an `items` array is treated as a single entry, with `is_list` false. Entries
    are parsed individually so that a malformed one does not affect the others.
    """
    source_file = decode_notice_key(col("object_key"))
    items = col("document.items")
    is_readable = isnotnull("document")
    raw_entries = when(is_readable, coalesce("objects", array("exact_body")))
    status = when(~is_readable, UNREADABLE).when(array_size(items) == 0, EMPTY)
    return with_parsed_items(files, record()).select(
        "file_id",
        "arrived_at",
        "body",
        source_file.alias("source_file"),
        region_of(source_file).alias("region"),
        status.otherwise(PROCESSED).alias("status"),
        items.isNotNull().alias("is_list"),
        transform(raw_entries, _parse_entry).alias("entries"),
    )


def _parse_entry(text: Column) -> Column:
    return from_json(text, CATEGORY_ENTRY, STRICT_JSON_OPTIONS)


def summarize_file_outcomes(files: DataFrame) -> DataFrame:
    """Return one row per file with its status, row count, duplicate count and missing columns."""
    ids = col("entries.id")
    distinct_id_count = array_size_or_zero(array_distinct(ids))

    def is_field_missing(values: Column) -> Column:
        return (col("status") == PROCESSED) & ~exists(values, isnotnull)

    missing_checks = {
        "id": is_field_missing(ids),
        "snippet.title": is_field_missing(col("entries.snippet.title")),
    }
    # Repartition because the bodies compress so well that Spark would parse them in too few tasks.
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return parse_files(
        drop_exact_duplicates(files, "file_id").repartition(parallelism)
    ).select(
        "file_id",
        "arrived_at",
        "source_file",
        "region",
        "status",
        distinct_id_count.alias("row_count"),
        (array_size_or_zero("entries") - distinct_id_count).alias("duplicates_removed"),
        get_matching_labels(missing_checks).alias("missing_columns"),
    )


def get_latest_file_per_region(files: DataFrame) -> DataFrame:
    """Return the latest file for each region by arrival time."""
    return first_per_key(files, ["region"], [desc("arrived_at"), desc("file_id")])


def explode_entries(parsed_files: DataFrame, *extra_fields: str) -> DataFrame:
    """Flatten parsed files into one row per entry, with its `position` and any `extra_fields`."""
    return parsed_files.select(
        "*", posexplode("entries").alias("position", "entry")
    ).select(
        "region",
        "entry.id",
        "entry.kind",
        "entry.etag",
        col("entry.snippet.channelId").alias("snippet_channel_id"),
        col("entry.snippet.title").alias("snippet_title"),
        col("entry.snippet.assignable").alias("snippet_assignable"),
        col("source_file").alias("_source_file"),
        "file_id",
        "arrived_at",
        "position",
        *(f"entry.{name}" for name in extra_fields),
    )


def deduplicate_entries(file_entries: DataFrame, id_column: str = "id") -> DataFrame:
    """Keep the last entry for each ID within a file, treating null IDs as equal."""
    return first_per_key(file_entries, ["file_id", id_column], [desc("position")])


def build_title_history(files: DataFrame) -> DataFrame:
    """Build the SCD Type 2 title history per region and category, with a file count per version.

    Runs of equal titles are first collapsed within each hour, so the window over a category's full
    history only sorts the changes plus one row per hour.
    """
    key = ["region", "id"]
    order = ["arrived_at", "file_id"]
    entries = explode_entries(parse_files(files).filter("is_list")).dropna(
        subset=["id", "snippet_title"]
    )
    hour = period_start(unix_micros("arrived_at"), MICROS_PER_HOUR).alias("hour")
    titles = deduplicate_entries(entries).select(
        *key, *order, hour, col("snippet_title").alias("title"), lit(1).alias("files")
    )
    hourly_runs = collapse_runs(titles, [*key, "hour"], order, ["title"], "files")
    versions = with_version_columns(
        collapse_runs(hourly_runs, key, order, ["title"], "files"), key, order
    )
    return versions.select(
        *key, "version_no", "title", "valid_from", "valid_to", "files"
    )


def build_category_lookup(categories: DataFrame | None) -> DataFrame | None:
    """Map each `category_id` to a `category_name`, using the title that sorts first across regions.

    Logs a warning and returns None if the table is missing or has no ID or title column.
    """
    title_column = None if categories is None else _find_title_column(categories.schema)
    if title_column is None or "id" not in categories.columns:
        log.warning(
            "No usable category table: every category is named %s.", UNKNOWN_CATEGORY
        )
        return None
    category_id = read_integer(col("id").cast("string")).alias("category_id")
    titles = categories.select(category_id, col(title_column).alias("title")).dropna()
    return titles.groupBy("category_id").agg(F.min("title").alias("category_name"))


def _find_title_column(schema: StructType) -> str | None:
    """Find the title column, which writers may flatten in different ways or leave nested."""
    for name in ("snippet.title", "snippet_title"):
        if name in schema.names:
            return f"`{name}`"
    snippet_type = schema["snippet"].dataType if "snippet" in schema.names else None
    has_nested_title = (
        isinstance(snippet_type, StructType) and "title" in snippet_type.names
    )
    return "snippet.title" if has_nested_title else None


def with_category_name(df: DataFrame, lookup: DataFrame | None) -> DataFrame:
    """Add `category_name` from a `build_category_lookup` result. No rows are lost or duplicated."""
    if lookup is None:
        return df.withColumn("category_name", lit(UNKNOWN_CATEGORY))
    keyed = df.withColumn("category_id", col("category_id").try_cast("bigint"))
    category_name = coalesce("category_name", lit(UNKNOWN_CATEGORY)).alias(
        "category_name"
    )
    return keyed.join(lookup, "category_id", "left").select(*df.columns, category_name)
