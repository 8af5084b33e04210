"""Chart API call logs: validation, Bronze landing documents and run outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    unix_micros,
    when,
)

from chartlake.functions import times
from chartlake.functions.documents import (
    append_field,
    array_size_or_zero,
    with_parsed_document,
)
from chartlake.operators.joins import match_as_of
from chartlake.plans.observations import with_normalized_region
from chartlake.schemas import STRING_ARRAY, record

TRENDING = "trending"
CATEGORIES = "categories"
SOURCE_NAME = "chart_api"

_INVALID_BODY_MESSAGE = "The body is not a JSON object."
_MISSING_CALL_MESSAGE = "No call was logged."


def validate_calls(calls: DataFrame, count_items: bool = False) -> DataFrame:
    """Normalize the region and flag calls as `good` if they have no error and a JSON object body.

    With `count_items`, also adds `item_count`, the length of the body's `items` array.
    """
    parsed = with_parsed_document(
        calls, record(items=STRING_ARRAY) if count_items else record()
    )
    if count_items:
        parsed = parsed.withColumn("item_count", array_size_or_zero("document.items"))
    is_valid = isnull("error_text") & isnotnull("document")
    return with_normalized_region(parsed).withColumn("good", is_valid).drop("document")


def build_landing_documents(calls: DataFrame, kind: str) -> DataFrame:
    """Return the valid calls of one kind as JSON lines in `value`, with their partition columns.

    The raw body is preserved, including unknown fields, and `ingest_meta` is appended. The metadata
    also identifies the call, so a later load can determine whether its data is newer.
    """
    is_chart = kind == TRENDING
    valid_calls = validate_calls(
        calls.filter(col("kind") == kind), count_items=is_chart
    ).filter("good")
    metadata = struct(
        times.ingestion_id("run_at").alias("ingestion_id"),
        "region",
        times.instant_text("run_at").alias("ingestion_timestamp"),
        *([col("item_count").alias("video_count")] if is_chart else []),
        lit(SOURCE_NAME).alias("source"),
        times.instant_text("fetched_at").alias("fetched_at"),
        "fetch_id",
    )
    return valid_calls.select(
        append_field(col("body"), "ingest_meta", metadata).alias("value"),
        "region",
        times.format_partition_date("run_at").alias("date"),
        times.hour_text("run_at").alias("hour"),
    )


def summarize_region_outcomes(calls: DataFrame) -> DataFrame:
    """Return the `failed_call` kind and last `error` per run and region, both null on success."""

    def has_succeeded(kind: str) -> Column:
        return bool_or((col("kind") == kind) & col("good"))

    def get_last_error(kind: str) -> Column:
        sort_key = when(col("kind") == kind, struct("fetched_at", "fetch_id"))
        error = max_by(coalesce("error_text", lit(_INVALID_BODY_MESSAGE)), sort_key)
        return coalesce(error, lit(_MISSING_CALL_MESSAGE))

    chart_failed = ~has_succeeded(TRENDING)
    categories_failed = ~has_succeeded(CATEGORIES)
    error = when(chart_failed, get_last_error(TRENDING)).when(
        categories_failed, get_last_error(CATEGORIES)
    )
    return (
        validate_calls(calls)
        .groupBy("run_at", "region")
        .agg(
            when(chart_failed, TRENDING)
            .when(categories_failed, CATEGORIES)
            .alias("failed_call"),
            error.alias("error"),
        )
    )


def summarize_run_outcomes(calls: DataFrame) -> DataFrame:
    """Return one row per ingestion run, with its regions by outcome and detailed `failures`."""
    failed_call = col("failed_call")

    def collect_failed_regions(kind: str) -> Column:
        return sort_array(collect_list(when(failed_call == kind, col("region"))))

    failure = when(failed_call.isNotNull(), struct("region", "failed_call", "error"))
    return (
        summarize_region_outcomes(calls)
        .groupBy("run_at")
        .agg(
            times.ingestion_id("run_at").alias("ingestion_id"),
            count("*").alias("regions"),
            count_if(failed_call.isNull()).alias("succeeded"),
            collect_failed_regions(TRENDING).alias("failed_trending"),
            collect_failed_regions(CATEGORIES).alias("failed_categories"),
            (count(failed_call) > 0).alias("alert"),
            sort_array(collect_list(failure)).alias("failures"),
        )
    )


def pair_calls(validated_calls: DataFrame, max_wait_seconds: float = 30) -> DataFrame:
    """Match each valid chart call to the next category call within `max_wait_seconds`, if any."""
    key = ["run_at", "region"]
    chart_calls = validated_calls.filter((col("kind") == TRENDING) & col("good"))
    chart_calls = chart_calls.select("fetch_id", *key, "fetched_at").distinct()
    category_matches = match_as_of(
        chart_calls,
        validated_calls.filter(col("kind") == CATEGORIES),
        key,
        "fetched_at",
        value=struct("fetch_id", "fetched_at", "good"),
        priority=bitwise_not("fetch_id"),
        forward=True,
    )
    wait_micros = unix_micros("match.fetched_at") - unix_micros("fetched_at")
    is_on_time = coalesce(
        wait_micros <= max_wait_seconds * times.MICROS_PER_SECOND, lit(False)
    )
    status = (
        when(~is_on_time, "missing")
        .when(col("match.good"), "complete")
        .otherwise("failed")
    )
    return chart_calls.join(category_matches, [*key, "fetched_at"]).select(
        "fetch_id",
        *key,
        when(is_on_time, col("match.fetch_id")).alias("partner_id"),
        when(is_on_time, wait_micros / times.MICROS_PER_SECOND).alias("wait_seconds"),
        status.alias("status"),
    )
