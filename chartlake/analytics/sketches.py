"""Approximate aggregations using fixed-size, mergeable sketches. Only the sketches are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from chartlake.analytics.tags import explode_tags
from chartlake.functions.times import month_start
from chartlake.plans.silver import drop_missing_dates
from chartlake.schemas import BINARY, DATE, REGION_DAY_KEY, STRING, record
from chartlake.sources.lake import TableSpec

REACH_SUMMARIES = TableSpec(
    "gold",
    "reach_summaries",
    record(region=STRING, trending_date=DATE, videos=BINARY, channels=BINARY),
    ("region",),
)

# 2^14 HyperLogLog registers take about 8 KiB and give a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# This many counters bounds a tag's count error at 0.035 percent of all tag occurrences.
_MAX_TAGS_TRACKED = 10_000
# Number of buckets used to parallelize the first-stage merge of each region's tag sketches.
_MERGE_BUCKETS = 256


def build_daily_reach_sketches(silver_df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct videos and channels per region and trending date."""

    def build_hll_sketch(col_name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        hashed_value = when(isnotnull(col_name), xxhash64(col_name))
        return hll_sketch_agg(hashed_value, _HLL_LG_CONFIG_K)

    grouped = drop_missing_dates(silver_df).groupBy(*REGION_DAY_KEY)
    return grouped.agg(
        build_hll_sketch("video_id").alias("videos"),
        build_hll_sketch("channel_title").alias("channels"),
    )


def reach_estimate_exprs() -> list[Column]:
    """Return aggregates that estimate reach for any subset of `build_daily_reach_sketches` rows."""
    return [
        count_distinct("trending_date").alias("active_days"),
        hll_sketch_estimate(hll_union_agg("videos", True)).alias("videos"),
        hll_sketch_estimate(hll_union_agg("channels", True)).alias("channels"),
    ]


def estimate_monthly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos and channels by region and month, region, month, and overall."""
    with_month = daily_sketches.withColumn("month_start", month_start("trending_date"))
    grouping_sets = [("region", "month_start"), ("region",), ("month_start",)]
    subtotals = with_month.groupingSets(grouping_sets, "region", "month_start").agg(
        *reach_estimate_exprs()
    )
    return subtotals.unionByName(
        daily_sketches.agg(*reach_estimate_exprs()), allowMissingColumns=True
    )


def estimate_view_quantiles(silver_df: DataFrame) -> DataFrame:
    """Compute the exact min/max and approximate quantiles of views per region and category."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "views", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return silver_df.groupBy("region", "category_id").agg(
        count("*").alias("row_count"),
        F.min("views").alias("min_views"),
        F.max("views").alias("max_views"),
        *[
            quantiles[index].alias(f"p{pct}_views")
            for index, pct in enumerate(percentiles)
        ],
    )


def find_frequent_tags(silver_df: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find tags estimated to make up at least `min_share` of their region's tag occurrences.

    Each scan task builds one sketch per region. The sketches are merged in two stages so that no
    single task has to merge all of a region's sketches.
    """
    max_items_tracked = lit(_MAX_TAGS_TRACKED)
    sketch = col("sketch")
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("tag"), max_items_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", sketch, max_items_tracked)
    top_tags = call_function("approx_top_k_estimate", sketch, max_items_tracked)
    return (
        explode_tags(
            silver_df.select(
                "region", "tags", (spark_partition_id() % _MERGE_BUCKETS).alias("merge")
            )
        )
        .groupBy("region", "merge")
        .agg(partial_sketch.alias("sketch"), count("*").alias("uses"))
        .groupBy("region")
        .agg(merged_sketch.alias("sketch"), F.sum("uses").alias("total_uses"))
        .select("region", inline(top_tags).alias("tag", "estimated_uses"), "total_uses")
        .filter(col("estimated_uses") >= min_share * col("total_uses"))
    )
