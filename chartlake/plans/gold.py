"""Gold aggregates by day, channel and category.

Category names are joined after the first aggregation to avoid joining against row-level Silver data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    sort_array,
)

from chartlake.functions.ratios import percent, safe_divide
from chartlake.operators.ranking import with_rank
from chartlake.plans.categories import with_category_name
from chartlake.plans.silver import current_rows, with_ratios
from chartlake.schemas import REGION_DAY_KEY

CHANNEL_KEY = ("region", "channel_title")


def trending_totals(statistics: DataFrame) -> DataFrame:
    """Compute totals, averages and distinct counts per region and date, without deduplicating."""
    return (
        with_ratios(statistics)
        .groupBy(*REGION_DAY_KEY)
        .agg(
            count("video_id").alias("total_videos"),
            F.sum("views").alias("total_views"),
            F.sum("likes").alias("total_likes"),
            F.sum("dislikes").alias("total_dislikes"),
            F.sum("comment_count").alias("total_comments"),
            avg("views").alias("avg_views_per_video"),
            avg("like_ratio").alias("avg_like_ratio"),
            avg("engagement_rate").alias("avg_engagement_rate"),
            F.max("views").alias("max_views"),
            count_distinct("channel_title").alias("unique_channels"),
            count_distinct("category_id").alias("unique_categories"),
        )
    )


def current_day_totals(stored: DataFrame) -> DataFrame:
    """Compute totals per region and trending date using only the latest version of each key."""
    return (
        current_rows(stored)
        .groupBy(*REGION_DAY_KEY)
        .agg(
            count("*").alias("total_videos"),
            F.sum("views").alias("total_views"),
            F.sum("likes").alias("total_likes"),
            F.sum("comment_count").alias("total_comments"),
            F.max("views").alias("max_views"),
            count_distinct("channel_title").alias("unique_channels"),
        )
    )


def video_totals(statistics: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate by region, channel and video, to be rolled up by `channel_aggregates`."""
    return (
        with_ratios(statistics)
        .groupBy(*CHANNEL_KEY, "video_id", *extra_keys)
        .agg(
            count("*").alias("row_count"),
            F.sum("views").alias("total_views"),
            F.sum("likes").alias("total_likes"),
            F.sum("comment_count").alias("total_comments"),
            F.sum("engagement_rate").alias("total_engagement"),
            F.max("views").alias("peak_views"),
            count("trending_date").alias("times_trending"),
            F.min("trending_date").alias("first_trending"),
            F.max("trending_date").alias("last_trending"),
        )
    )


def channel_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up partial channel totals of any grain."""
    return [
        F.sum("total_views").alias("total_views"),
        F.max("peak_views").alias("peak_views"),
        F.sum("times_trending").alias("times_trending"),
        F.min("first_trending").alias("first_trending"),
        F.max("last_trending").alias("last_trending"),
    ]


def channel_order() -> list[Column]:
    """Return the channel sort order: views descending, then title ascending with nulls last."""
    return [desc("total_views"), asc_nulls_last("channel_title")]


def with_rank_in_region(channels: DataFrame) -> DataFrame:
    """Add each channel's 1-based rank in its region, without sorting a region in a single task."""
    ranked = with_rank(channels, ["region"], channel_order(), "rank_in_region")
    return ranked.withColumn("rank_in_region", col("rank_in_region").cast("int"))


def channel_totals(
    statistics: DataFrame, category_lookup: DataFrame | None
) -> DataFrame:
    """Compute each channel's metrics and rank per region, without deduplicating."""
    videos = with_category_name(
        video_totals(statistics, "category_id"), category_lookup
    )
    channels = videos.groupBy(*CHANNEL_KEY).agg(
        *channel_aggregates(),
        count_distinct("video_id").alias("total_videos"),
        F.sum("total_likes").alias("total_likes"),
        F.sum("total_comments").alias("total_comments"),
        safe_divide(F.sum("total_views"), F.sum("row_count")).alias(
            "avg_views_per_video"
        ),
        safe_divide(F.sum("total_engagement"), F.sum("row_count")).alias(
            "avg_engagement_rate"
        ),
        sort_array(collect_set("category_name")).alias("categories"),
    )
    return with_rank_in_region(channels)


def category_totals(
    statistics: DataFrame, category_lookup: DataFrame | None
) -> DataFrame:
    """Compute each category's totals and share of views per region and trending date."""
    totals = (
        with_ratios(statistics)
        .groupBy(*REGION_DAY_KEY, "category_id")
        .agg(
            count("video_id").alias("video_count"),
            F.sum("views").alias("total_views"),
            F.sum("likes").alias("total_likes"),
            F.sum("comment_count").alias("total_comments"),
            avg("engagement_rate").alias("avg_engagement_rate"),
            count_distinct("channel_title").alias("unique_channels"),
        )
    )
    daily_views = F.sum("total_views").over(Window.partitionBy(*REGION_DAY_KEY))
    shares = totals.withColumn(
        "view_share_pct", F.round(percent("total_views", daily_views), 2)
    )
    return with_category_name(shares, category_lookup)
