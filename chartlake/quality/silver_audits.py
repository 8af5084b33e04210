"""Audits of the stored Silver tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    max_by,
    sequence,
    size,
    sort_array,
    when,
    zeroifnull,
)

from chartlake.functions.parsing import read_integer
from chartlake.functions.ratios import percent
from chartlake.functions.text import get_matching_labels
from chartlake.plans.silver import drop_missing_dates
from chartlake.quality.gate import DEFAULT_THRESHOLDS, Thresholds
from chartlake.schemas import COUNT_COLUMNS, KEY, REGION_DAY_KEY
from chartlake.sources.scratch import materialize

_BASELINE_DAYS = 7


def find_duplicate_keys(statistics_df: DataFrame) -> DataFrame:
    """Return duplicate keys with their excess views and whether their count columns conflict."""
    conflicts = [F.min(name) != F.max(name) for name in COUNT_COLUMNS]
    keys_df = statistics_df.groupBy(*KEY).agg(
        count("*").alias("row_count"),
        count_distinct("_processed_at").alias("runs"),
        F.min("_processed_at").alias("first_run"),
        F.max("_processed_at").alias("last_run"),
        greatest(*conflicts).alias("conflicting"),
        (F.sum("views") - max_by("views", "_processed_at")).alias("excess_views"),
    )
    return keys_df.filter(col("row_count") > 1)


def check_partition_quality(
    statistics_df: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """The gates' checks for each region and day, where table-wide figures cannot hide a fault."""
    key_metrics_df = statistics_df.groupBy(*KEY).agg(
        count("*").alias("rows"),
        count_if(isnull("title")).alias("null_titles"),
        count_if(isnull("channel_title")).alias("null_channels"),
        count_if(col("views") < 0).alias("negative"),
        count_if(col("views") > limits.max_views).alias("extreme"),
    )
    daily_metrics_df = key_metrics_df.groupBy(*REGION_DAY_KEY).agg(
        F.sum("rows").alias("row_count"),
        percent(F.sum("null_titles"), F.sum("rows")).alias("null_title_pct"),
        percent(F.sum("null_channels"), F.sum("rows")).alias("null_channel_pct"),
        F.sum("negative").alias("negative_views"),
        F.sum("extreme").alias("extreme_views"),
        count_if(col("rows") > 1).alias("duplicate_keys"),
    )
    failure_conditions = {
        "duplicate_key": col("duplicate_keys") > 0,
        "null_date": isnull("trending_date"),
        "null_pct": greatest("null_title_pct", "null_channel_pct")
        > limits.max_null_pct,
        "row_count": col("row_count") < limits.min_rows,
        "value_range": col("negative_views") + col("extreme_views") > 0,
    }
    checks_df = daily_metrics_df.withColumn(
        "failed_checks", get_matching_labels(failure_conditions)
    )
    return checks_df.withColumn("passed", size("failed_checks") == 0)


def check_lookup_coverage(
    statistics_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Classify each category ID in either table as unnamed, conflicting, unused or ok."""
    lookup_df = categories_df.groupBy(read_integer(col("id")).alias("category_id")).agg(
        sort_array(collect_set("snippet_title")).alias("titles"),
        count_distinct("region").alias("listed_regions"),
    )
    usage_df = statistics_df.groupBy("category_id").agg(
        count("*").alias("row_count"), count_distinct("video_id").alias("videos")
    )
    has_id = isnotnull("category_id")
    coverage_df = (
        lookup_df.filter(has_id)
        .join(usage_df.filter(has_id), "category_id", "full")
        .fillna(0)
    )
    status = (
        when(size("titles") == 0, "unnamed")
        .when(size("titles") > 1, "conflicting")
        .when(col("row_count") == 0, "unused")
        .otherwise("ok")
    )
    return coverage_df.withColumn("titles", coalesce("titles", array())).withColumn(
        "status", status
    )


def detect_volume_anomalies(statistics_df: DataFrame) -> DataFrame:
    """Compare each region's row count per calendar day with the median of the previous 7 days."""
    volumes_df = materialize(
        drop_missing_dates(statistics_df)
        .groupBy(*REGION_DAY_KEY)
        .agg(count("*").alias("row_count"))
    )
    date_range = volumes_df.agg(
        sequence(F.min("trending_date"), F.max("trending_date"))
    ).scalar()
    date_spine_df = (
        volumes_df.select("region")
        .distinct()
        .withColumn("days", date_range)
        .select("region", explode("days").alias("trending_date"))
    )
    daily_df = date_spine_df.join(volumes_df, list(REGION_DAY_KEY), "left").fillna(
        0, ["row_count"]
    )
    baseline_window = (
        Window.partitionBy("region")
        .orderBy("trending_date")
        .rowsBetween(-_BASELINE_DAYS, -1)
    )
    prior_counts = sort_array(collect_list("row_count").over(baseline_window))
    median = when(
        size(prior_counts) == _BASELINE_DAYS, get(prior_counts, _BASELINE_DAYS // 2)
    )
    row_count = col("row_count")
    baseline = col("baseline")
    status = (
        when(zeroifnull(baseline) == 0, "no_baseline")
        .when(row_count == 0, "missing")
        .when(2 * row_count < baseline, "low")
        .when(2 * row_count > 3 * baseline, "high")
        .otherwise("normal")
    )
    return daily_df.withColumn("baseline", median).withColumn("status", status)
