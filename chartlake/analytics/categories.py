"""Category metrics over time and across regions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from chartlake.functions.parsing import normalize_region, read_integer
from chartlake.functions.paths import extract_partition_value
from chartlake.functions.ratios import percent
from chartlake.functions.times import month_start
from chartlake.operators.joins import match_as_of
from chartlake.plans.categories import (
    PROCESSED,
    UNKNOWN_CATEGORY,
    explode_entries,
    deduplicate_entries,
    parse_files,
    with_category_name,
)
from chartlake.plans.observations import (
    extract_distinct_appearances,
    with_normalized_region,
)
from chartlake.plans.silver import current_counts, current_rows, has_plausible_views
from chartlake.schemas import REGION_DAY_KEY, REGIONS
from chartlake.sources.scratch import materialize


def compute_share_trend(
    silver_df: DataFrame, category_lookup: DataFrame | None
) -> DataFrame:
    """Compute each category's share of regional views for the current and previous 7 days."""

    def rolling_weekly_sums(*partition_cols: str) -> list[Column]:
        window = Window.partitionBy(*partition_cols).orderBy(unix_date("trending_date"))
        return [
            F.sum("day_views").over(window.rangeBetween(end - 6, end))
            for end in (0, -7)
        ]

    daily_views = (
        current_counts(silver_df)
        .filter(has_plausible_views())
        .groupBy("region", "category_id", "trending_date")
        .agg(F.sum("views").alias("day_views"))
    )
    region_totals = (
        daily_views.groupBy(*REGION_DAY_KEY)
        .agg(F.sum("day_views").alias("day_views"))
        .select(*REGION_DAY_KEY, *rolling_weekly_sums("region"))
        .toDF(*REGION_DAY_KEY, "all_views", "all_before")
    )
    current_sum, prev_sum = rolling_weekly_sums("region", "category_id")
    rolling_views = daily_views.withColumns(
        {"week_views": current_sum, "before": zeroifnull(prev_sum)}
    )
    return with_category_name(
        rolling_views.join(region_totals, list(REGION_DAY_KEY)), category_lookup
    ).select(
        "region",
        "category_id",
        "trending_date",
        "category_name",
        "day_views",
        "week_views",
        percent("week_views", "all_views").alias("share_pct"),
        percent("before", "all_before").alias("previous_share_pct"),
    )


def build_region_matrix(
    silver_df: DataFrame,
    category_lookup: DataFrame | None,
    regions: Sequence[str] = REGIONS,
) -> DataFrame:
    """Pivot distinct video counts into one row per category name and one column per region.

    Pre-aggregating to region flags per category name and video gives all distinct counts in one
    pass.
    """
    region_flags = {
        f"videos_{region}": bool_or(col("region") == region) for region in regions
    }
    return (
        with_category_name(silver_df, category_lookup)
        .groupBy("category_name", "video_id")
        .agg(*[flag.alias(name) for name, flag in region_flags.items()])
        .groupBy("category_name")
        .agg(
            *[count_if(name).alias(name) for name in region_flags],
            count("*").alias("videos_all"),
        )
    )


def cube(silver_df: DataFrame) -> DataFrame:
    """Build a cube of totals and exact distinct counts over region, category and month.

    Daily rows are pre-aggregated per video, so the cube expands far fewer rows.
    """
    dimensions = ("region", "category_id", "month_start")
    total_views = F.sum("views")
    total_likes = F.sum("likes")
    video_totals = (
        current_rows(silver_df)
        .withColumn("month_start", month_start("trending_date"))
        .groupBy(*dimensions, "video_id", "channel_title")
        .agg(
            count("*").alias("days"),
            total_views.alias("views"),
            total_likes.alias("likes"),
        )
    )
    cube_df = video_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("grouping_level"),
        F.sum("days").alias("row_count"),
        count_distinct("video_id").alias("videos"),
        count_distinct("channel_title").alias("channels"),
        total_views.alias("total_views"),
        total_likes.alias("total_likes"),
        when(total_views > 0, percent(total_likes, total_views)).alias("like_pct"),
    )
    return cube_df.select("grouping_level", *cube_df.drop("grouping_level").columns)


def join_category_names_as_of(
    responses: DataFrame, category_files: DataFrame
) -> DataFrame:
    """Join each chart appearance to its region's category name as of the poll time.

    The as-of join runs per poll rather than per appearance, and only the matched category lists
    are exploded.
    """
    poll_key = ["region", "polled_at"]
    category_lists = parse_files(category_files).filter(
        col("is_list") & (col("status") == PROCESSED)
    )
    list_versions = category_lists.select(
        normalize_region(extract_partition_value(col("source_file"), "region")).alias(
            "region"
        ),
        col("arrived_at").alias("polled_at"),
        "file_id",
    )
    file_id = col("file_id")
    matches = match_as_of(
        with_normalized_region(responses),
        list_versions,
        ["region"],
        "polled_at",
        file_id,
        priority=file_id,
    )
    effective_files = materialize(matches.withColumnRenamed("match", "file_id"))
    entries = explode_entries(
        parse_files(category_files.join(effective_files, "file_id", "semi"))
    )
    titles = deduplicate_entries(
        entries.withColumn("category_id", read_integer(col("id"))), "category_id"
    )
    titles = materialize(titles.select("file_id", "category_id", "snippet_title"))
    return (
        extract_distinct_appearances(responses, ["category_id"])
        .join(effective_files, poll_key)
        .join(titles, ["file_id", "category_id"], "left")
        .select(
            "response_id",
            "video_id",
            *poll_key,
            "category_id",
            "file_id",
            coalesce("snippet_title", lit(UNKNOWN_CATEGORY)).alias("category_name"),
        )
    )
