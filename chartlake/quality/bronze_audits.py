"""Data quality audits of raw Bronze data, run before cleaning masks source issues."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    col,
    concat,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from chartlake.functions import times
from chartlake.functions.documents import array_size_or_zero
from chartlake.functions.parsing import normalize_region
from chartlake.functions.ratios import percent
from chartlake.functions.text import get_matching_labels
from chartlake.plans import observations as obs
from chartlake.plans.silver import (
    drop_missing_dates,
    drop_missing_video_ids,
    precedence_key,
)
from chartlake.schemas import KEY, REGION_DAY_KEY, REGIONS

_FEED_KEY = ("source", "region")
_PROFILED_COLUMNS = ("title", "channel_title", "views")


def quality_aggregates() -> list[Column]:
    """Return aggregate expressions that count negative views and nulls in the critical columns."""
    return [
        count_if(isnull("video_id")).alias("null_video_ids"),
        count_if(isnull("title")).alias("null_titles"),
        count_if(isnull("channel_title")).alias("null_channels"),
        count_if(isnull("views")).alias("null_views"),
        count_if(col("views") < 0).alias("negative_views"),
    ]


def profile_raw_sources(flat: DataFrame, responses: DataFrame) -> DataFrame:
    """Count nulls and negative views per source and region; set `warn` if rows will be dropped."""
    return profile_observations(
        obs.build_observations(flat, responses, _PROFILED_COLUMNS)
    )


def profile_observations(observations: DataFrame) -> DataFrame:
    """Compute the `profile_raw_sources` metrics from existing observations."""
    profile = observations.groupBy(*_FEED_KEY).agg(
        F.count("*").alias("observations"), *quality_aggregates()
    )
    return profile.withColumn(
        "warn", (col("null_video_ids") > 0) | (col("negative_views") > 0)
    )


def invalid_dates(flat: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize invalid date strings per source and region, with first and last arrival times."""
    undated = drop_missing_video_ids(
        obs.build_observations(flat, responses, [])
    ).filter(isnull("trending_date"))
    return undated.groupBy(*_FEED_KEY, "raw_date").agg(
        F.count("*").alias("observations"),
        count_distinct("video_id").alias("videos"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def count_unreadable_values(flat: DataFrame, responses: DataFrame) -> DataFrame:
    """Count parseable, missing and unparseable values per source and typed column.

    Only unparseable values keep their raw text, so the rest are pre-aggregated before the shuffle.
    """
    nested_columns = [name for name in obs.COLUMN_PARSERS if name in obs.ITEM_FIELDS]
    unpivoted = _unpivot_columns(flat, obs.FLAT, list(obs.COLUMN_PARSERS)).unionByName(
        _unpivot_columns(
            obs.explode_chart_items(responses, nested_columns),
            obs.NESTED,
            nested_columns,
        )
    )
    count = col("count")
    is_unparseable = isnotnull("bad_text")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    most_common_unparseable = min_by(
        "bad_text", when(is_unparseable, struct(-count, "bad_text"))
    )
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("source", "column_name")
        .agg(
            count_where(~col("absent") & ~is_unparseable).alias("readable"),
            count_where(col("absent")).alias("missing"),
            count_where(is_unparseable).alias("unreadable"),
            most_common_unparseable.alias("commonest_unreadable"),
        )
    )


def _unpivot_columns(df: DataFrame, source: str, columns: Sequence[str]) -> DataFrame:
    parse_results = [
        struct(
            lit(name).alias("column_name"),
            isnull(name).alias("absent"),
            when(obs.COLUMN_PARSERS[name](col(name)).isNull(), col(name)).alias(
                "bad_text"
            ),
        )
        for name in columns
    ]
    return df.select(lit(source).alias("source"), inline(array(*parse_results)))


def count_row_outcomes(flat: DataFrame, responses: DataFrame) -> DataFrame:
    """Count observations by their outcome in the Silver load, per source and region."""
    key_stats = (
        obs.build_observations(flat, responses, ["views"])
        .groupBy(*KEY, "source")
        .agg(
            F.count("*").alias("rows"),
            max_by(zeroifnull("views"), precedence_key()).alias("views"),
        )
    )
    row_count = col("rows")
    was_polled = bool_or(col("source") == obs.NESTED).over(Window.partitionBy(*KEY))
    outcome = (
        when(isnull("video_id"), "null_id")
        .when(isnull("trending_date"), "bad_date")
        .when((col("source") == obs.FLAT) & was_polled, "lost_to_nested")
        .when(col("views") < 0, "negative_views")
        .otherwise("published")
    )

    def sum_for_outcomes(value: Column, *outcomes: str) -> Column:
        return F.sum(when(col("fate").isin(*outcomes), value).otherwise(0))

    return (
        key_stats.withColumn("fate", outcome)
        .groupBy(*_FEED_KEY)
        .agg(
            F.sum(row_count).alias("observations"),
            *[
                sum_for_outcomes(row_count, name).alias(name)
                for name in ("null_id", "bad_date", "lost_to_nested")
            ],
            sum_for_outcomes(row_count - 1, "negative_views", "published").alias(
                "superseded"
            ),
            *[
                sum_for_outcomes(lit(1), name).alias(name)
                for name in ("negative_views", "published")
            ],
        )
    )


def reconcile_sources(flat: DataFrame, responses: DataFrame) -> DataFrame:
    """Per region and day: the videos that each source lacks, and how far shared ones differ."""
    observations = drop_missing_dates(
        drop_missing_video_ids(
            obs.build_observations(flat, responses, ["title", "views"])
        )
    )

    def get_latest_values(source: str) -> Column:
        latest = max_by(
            struct("title", "views"), when(col("source") == source, precedence_key())
        )
        return latest.alias(source)

    exported = col(obs.FLAT)
    polled = col(obs.NESTED)
    in_both = exported.isNotNull() & polled.isNotNull()
    views_diff = polled["views"] - exported["views"]
    return (
        observations.groupBy(*KEY)
        .agg(get_latest_values(obs.FLAT), get_latest_values(obs.NESTED))
        .groupBy(*REGION_DAY_KEY)
        .agg(
            count_if(polled.isNull()).alias("flat_only"),
            count_if(exported.isNull()).alias("nested_only"),
            count_if(in_both).alias("in_both"),
            count_if(in_both & ~exported["title"].eqNullSafe(polled["title"])).alias(
                "title_differs"
            ),
            count_if(views_diff != 0).alias("views_differ"),
            zeroifnull(F.sum(views_diff)).alias("view_gap"),
            zeroifnull(F.max(F.abs(views_diff))).alias("max_abs_gap"),
        )
    )


def profile_late_arrivals(flat: DataFrame, responses: DataFrame) -> DataFrame:
    """Count keys by days from trending date to first arrival, with a cumulative percentage."""
    first_arrivals = (
        drop_missing_dates(
            drop_missing_video_ids(obs.build_observations(flat, responses, []))
        )
        .groupBy("source", *KEY)
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    delay = datediff(times.utc_day("arrived_at"), "trending_date").alias("delay_days")
    delay_counts = first_arrivals.groupBy(*_FEED_KEY, delay).agg(
        F.count("*").alias("key_count")
    )
    feed_window = Window.partitionBy(*_FEED_KEY)
    key_total = F.sum("key_count")
    cumulative_pct = percent(
        key_total.over(feed_window.orderBy("delay_days")), key_total.over(feed_window)
    )
    return delay_counts.withColumn("complete_pct", cumulative_pct)


def find_envelope_mismatches(responses: DataFrame) -> DataFrame:
    """Return one row per inconsistency in a response's payload, metadata and partition values."""
    item_count = array_size_or_zero("items.id")
    video_ids = array_compact("items.id")
    date_mismatch = col("poll_date") != times.format_partition_date("polled_at")
    checks = {
        "no_items": item_count == 0,
        "no_metadata": isnull("ingest_meta"),
        "count_mismatch": col("ingest_meta.video_count") != item_count,
        "region_mismatch": normalize_region("ingest_meta.region") != normalize_region(),
        "folder_mismatch": date_mismatch
        | (col("poll_hour") != times.hour_text("polled_at")),
        "repeated_video": array_size(array_distinct(video_ids)) < array_size(video_ids),
    }
    delivery_counts = responses.groupBy(
        "response_id",
        normalize_region().alias("region"),
        "polled_at",
        get_matching_labels(checks).alias("problems"),
    ).count()
    failed_checks = concat(
        "problems", get_matching_labels({"redelivered": col("count") > 1})
    )
    return delivery_counts.select(
        "response_id", explode(failed_checks).alias("problem"), "region", "polled_at"
    )


def find_coverage_gaps(
    responses: DataFrame, regions: Sequence[str] = REGIONS, slot_hours: int = 6
) -> DataFrame:
    """Find ranges of consecutive polling slots in which a region received no non-empty chart.

    Each region gets sentinel slots just before the table's first slot and just after its last,
    so every gap, even at either end, lies between two non-adjacent covered slots.
    """
    slot_micros = slot_hours * times.MICROS_PER_HOUR
    slot = col("slot")
    polls = responses.select(
        normalize_region().alias("region"),
        times.period_start(unix_micros("polled_at"), slot_micros).alias("slot"),
        (array_size_or_zero("items.id") > 0).alias("has_items"),
    )
    sentinel_slots = (
        polls.agg(
            array(F.min(slot) - slot_micros, F.max(slot) + slot_micros).alias("slots")
        )
        .select(explode("slots").alias("slot"))
        .select(explode(lit(list(regions))).alias("region"), slot)
    )
    non_empty_polls = polls.filter(col("has_items") & col("region").isin(*regions))
    covered_slots = (
        non_empty_polls.select("region", slot).distinct().unionByName(sentinel_slots)
    )
    gap_start = lag(slot).over(Window.partitionBy("region").orderBy(slot)) + slot_micros
    gaps = covered_slots.withColumn("start", gap_start).filter(col("start") < slot)
    return gaps.select(
        "region",
        timestamp_micros("start").alias("gap_start"),
        timestamp_micros(slot).alias("gap_end"),
        ((slot - col("start")) / slot_micros).cast("bigint").alias("missed_slots"),
    )
