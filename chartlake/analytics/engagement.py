"""Engagement metrics: outliers, performance by publish time and like elasticity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    hour,
    ln,
    var_pop,
    weekday,
    when,
)

from chartlake.functions.parsing import read_instant
from chartlake.functions.ratios import percent, safe_divide, total_engagements
from chartlake.functions.times import to_utc_ntz
from chartlake.operators.joins import null_safe_join
from chartlake.operators.ranking import compute_exact_medians
from chartlake.plans.silver import (
    repartition_by_video,
    current_counts,
    current_rows,
    get_latest_row_per_video,
    has_plausible_views,
)
from chartlake.schemas import KEY
from chartlake.sources.scratch import materialize

# Converts distances from median absolute deviations (MADs) to normal standard deviations.
_MAD_SCALE_FACTOR = 0.6745


def find_outliers(
    silver_df: DataFrame, min_rows: int = 20, z_threshold: float = 3.5
) -> DataFrame:
    """Find rows whose engagement rate is far from the median for their region and category.

    Uses the modified z-score, which is robust to the outliers themselves.
    """
    group_cols = ["region", "category_id"]
    rate = col("rate")
    rows_with_views = current_counts(silver_df).filter(col("views") > 0)
    rates = materialize(
        rows_with_views.select(
            *KEY, "category_id", percent(total_engagements(), "views").alias("rate")
        )
    )
    medians = compute_exact_medians(rates, group_cols, "rate").filter(
        col("size") >= min_rows
    )
    medians = materialize(
        medians.select(*group_cols, col("median").alias("median_rate"))
    )
    signed_deviation = rate - col("median_rate")
    deviations = null_safe_join(rates, medians, group_cols).withColumn(
        "deviation", F.abs(signed_deviation)
    )
    mad_df = materialize(compute_exact_medians(deviations, group_cols, "deviation"))
    z_score = safe_divide(_MAD_SCALE_FACTOR * signed_deviation, "median").alias("score")
    scored = null_safe_join(deviations, mad_df, group_cols)
    scored = scored.select(*KEY, "category_id", rate, "median_rate", z_score)
    return scored.filter(F.abs("score") > z_threshold)


def aggregate_by_publish_time(silver_df: DataFrame) -> DataFrame:
    """Compute median peak views and mean trending days by UTC publish weekday and hour."""
    group_cols = ["publish_weekday", "publish_hour"]
    published_at = to_utc_ntz(F.min(read_instant(col("publish_time"))))
    video_stats = materialize(
        repartition_by_video(current_rows(silver_df))
        .groupBy("video_id")
        .agg(
            (weekday(published_at) + 1).alias("publish_weekday"),
            hour(published_at).alias("publish_hour"),
            F.max("views").alias("peak"),
            count_distinct("trending_date").alias("days"),
        )
        .dropna(subset=group_cols)
        .drop("video_id")
    )
    avg_days = video_stats.groupBy(*group_cols).agg(
        avg("days").alias("avg_days_trending")
    )
    median_peaks = compute_exact_medians(video_stats, group_cols, "peak").toDF(
        *group_cols, "videos", "median_peak_views"
    )
    return median_peaks.join(avg_days, group_cols)


def compute_like_elasticity(silver_df: DataFrame, min_videos: int = 3) -> DataFrame:
    """Fit a least-squares regression of log likes on log views over each category's videos."""
    valid_df = current_rows(silver_df).filter(
        has_plausible_views(least=1) & (col("likes") > 0)
    )
    x, y = ln("views"), ln("likes")
    views_vary, likes_vary = (F.min(name) != F.max(name) for name in ("views", "likes"))
    slope = when(views_vary, safe_divide(covar_pop(x, y), var_pop(x)))
    r_squared = when(likes_vary, slope * safe_divide(covar_pop(x, y), var_pop(y)))
    regressions = (
        get_latest_row_per_video(valid_df)
        .groupBy("category_id")
        .agg(
            count("*").alias("videos"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            r_squared.alias("r_squared"),
        )
    )
    return regressions.filter(col("videos") >= min_videos)
