"""Normalize flat export records and polled chart items to a common observation schema."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_prepend,
    array_size,
    arrays_zip,
    col,
    inline,
    isnotnull,
    lit,
    sequence,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from chartlake.functions.parsing import (
    normalize_region,
    read_dotted_day,
    read_flag,
    read_integer,
    read_iso_day,
)
from chartlake.operators.dedup import drop_exact_duplicates
from chartlake.schemas import COUNT_COLUMNS, FLAG_COLUMNS, RAW_RESPONSES, prune_schema

FLAT = "flat"
NESTED = "nested"

# Maps each flat export column to its field path in a chart item.
ITEM_FIELDS = {
    "video_id": "id",
    "title": "snippet.title",
    "channel_title": "snippet.channelTitle",
    "category_id": "snippet.categoryId",
    "publish_time": "snippet.publishedAt",
    "description": "snippet.description",
    "views": "statistics.viewCount",
    "likes": "statistics.likeCount",
    "comment_count": "statistics.commentCount",
    "tags": "snippet.tags",
    "thumbnail_link": "snippet.thumbnails.default.url",
}
# The two-source load excludes the tags and thumbnails of polled videos.
STANDARD_FIELDS = tuple(
    name for name in ITEM_FIELDS if name not in ("tags", "thumbnail_link")
)
# Default string values for fields that the chart service does not report.
_UNREPORTED_DEFAULTS = {"dislikes": "0", **dict.fromkeys(FLAG_COLUMNS, "false")}

# Parsers for the non-string Silver columns.
COLUMN_PARSERS: dict[str, Callable[[Column], Column]] = {
    **dict.fromkeys(("category_id", *COUNT_COLUMNS), read_integer),
    **dict.fromkeys(FLAG_COLUMNS, read_flag),
}


def is_nested(bronze: DataFrame) -> bool:
    """Return whether a Bronze table holds polled responses rather than flat records."""
    return "items" in bronze.columns


def _project_item_fields(fields: Sequence[str]) -> Column:
    """Project a response's items to `video_id`, a 1-based `position` and the unparsed `fields`.

    Spark reads every leaf of an exploded struct, including long descriptions, so the required
    fields are selected and zipped before exploding.
    """
    video_ids, *field_arrays = [
        col(f"items.{ITEM_FIELDS[name]}").alias(name)
        for name in dict.fromkeys(("video_id", *fields))
    ]
    item_count = array_size("items.id")
    positions = when(item_count > 0, sequence(lit(1), item_count)).alias("position")
    return arrays_zip(video_ids, positions, *field_arrays)


def explode_chart_items(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per item, with `video_id`, a 1-based `position` and the unparsed `fields`."""
    return responses.select("*", inline(_project_item_fields(fields))).drop("items")


def cast_columns(df: DataFrame) -> DataFrame:
    """Parse any count, category ID and flag columns present; unparseable values become null."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: parse(col(name))
            for name, parse in COLUMN_PARSERS.items()
            if name in existing_columns
        }
    )


def flat_to_raw_observations(
    flat: DataFrame, parse_date: Callable[[Column], Column] = read_dotted_day
) -> DataFrame:
    """Convert flat records to observations, parsing only the date; `raw_date` keeps the original."""
    return flat.withColumns(
        {
            "source": lit(FLAT),
            "source_id": col("record_id"),
            "position": lit(1),
            "observed_at": col("arrived_at"),
            "raw_date": col("trending_date"),
            "trending_date": parse_date(col("trending_date")),
        }
    ).drop("record_id")


def nested_to_raw_observations(
    responses: DataFrame, fields: Sequence[str] = STANDARD_FIELDS
) -> DataFrame:
    """Convert chart items to observations, parsing only the date, from the `poll_date` partition."""
    envelopes = responses.select(
        "items",
        "region",
        "arrived_at",
        lit(NESTED).alias("source"),
        col("response_id").alias("source_id"),
        col("polled_at").alias("observed_at"),
        col("poll_date").alias("raw_date"),
        read_iso_day(col("poll_date")).alias("trending_date"),
    )
    defaults = {name: lit(value) for name, value in _UNREPORTED_DEFAULTS.items()}
    return explode_chart_items(envelopes, fields).withColumns(defaults)


def with_normalized_region(df: DataFrame) -> DataFrame:
    """Trim and lowercase the `region` column."""
    return df.withColumn("region", normalize_region())


def build_flat_observations(flat: DataFrame) -> DataFrame:
    """Build typed observations with normalized regions from the flat export only."""
    return cast_columns(flat_to_raw_observations(with_normalized_region(flat)))


def build_observations(
    flat: DataFrame, responses: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Union both sources, cast columns and normalize regions, without filtering or filling nulls.

    Rows have the Silver key, lineage columns (`schemas.ORIGIN`), `arrived_at`, and either the given
    `fields` or all columns. Passing `fields` prunes the other nested chart fields from the scan.
    """
    items = nested_to_raw_observations(
        with_normalized_region(responses), STANDARD_FIELDS if fields is None else fields
    )
    records = flat_to_raw_observations(with_normalized_region(flat))
    if fields is not None:
        items = items.drop(*_UNREPORTED_DEFAULTS)
        records = records.select(*items.columns)
    return cast_columns(records.unionByName(items, allowMissingColumns=True))


def polls(responses: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Select each response's ID, normalized region, poll time and a `chart` pruned to `fields`."""
    chart = _project_item_fields(fields).alias("chart")
    return responses.select(
        "response_id", normalize_region().alias("region"), "polled_at", chart
    )


def poll_schema(fields: Sequence[str] = ()) -> StructType:
    """Return the pruned response schema that a reader must declare for `polls`."""
    field_paths = [f"items.{ITEM_FIELDS[name]}" for name in ("video_id", *fields)]
    return prune_schema(
        RAW_RESPONSES,
        ["response_id", "region", "polled_at", "arrived_at", *field_paths],
    )


def extract_typed_items(polls_df: DataFrame) -> DataFrame:
    """Explode the charts returned by `polls` into one typed row per item."""
    return cast_columns(polls_df.select("*", inline("chart")).drop("chart"))


def extract_appearances(polls_df: DataFrame) -> DataFrame:
    """Return one typed row per video in each chart from `polls`, keeping its first `position`.

    Each chart array is sorted by video ID within its row, so deduplication needs no shuffle.
    """
    sorted_polls = polls_df.withColumn("chart", sort_array("chart"))
    previous_ids = array_prepend("chart.video_id", lit(None).cast("string")).alias(
        "preceding"
    )
    items = sorted_polls.select(
        "*", inline(arrays_zip(col("chart").alias("item"), previous_ids))
    )
    is_first = isnotnull("item.video_id") & ~col("item.video_id").eqNullSafe(
        col("preceding")
    )
    return cast_columns(
        items.filter(is_first).select(*polls_df.drop("chart").columns, "item.*")
    )


def extract_distinct_appearances(
    responses: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate redelivered responses, then apply `extract_appearances`."""
    return extract_appearances(
        drop_exact_duplicates(polls(responses, fields), "response_id")
    )
