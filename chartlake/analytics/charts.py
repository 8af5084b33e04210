"""Chart metrics: top videos, turnover and position changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    isnull,
    lag,
    unix_date,
    unix_micros,
    zeroifnull,
)

from chartlake.analytics.videos import chart_day_window
from chartlake.functions.ratios import percent, safe_divide
from chartlake.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, period_start
from chartlake.operators.dedup import top_per_key
from chartlake.operators.sequences import with_previous
from chartlake.plans.categories import with_category_name
from chartlake.plans.observations import extract_distinct_appearances
from chartlake.plans.silver import current_counts, current_rows, drop_missing_dates
from chartlake.schemas import KEY, REGION_DAY_KEY


def get_top_videos(
    silver_df: DataFrame, category_lookup: DataFrame | None, top_n: int = 10
) -> DataFrame:
    """The most viewed videos of each region and day, with their share of the day's views."""
    order_by = [desc("views"), "video_id"]
    top_videos = top_per_key(
        current_rows(silver_df), REGION_DAY_KEY, order_by, top_n, "view_rank"
    )
    daily_views = (
        current_counts(silver_df)
        .groupBy(*REGION_DAY_KEY)
        .agg(F.sum("views").alias("day_views"))
    )
    return with_category_name(
        top_videos.join(daily_views, list(REGION_DAY_KEY)), category_lookup
    ).select(
        *REGION_DAY_KEY,
        "view_rank",
        "video_id",
        "title",
        "channel_title",
        "category_name",
        "views",
        percent("views", "day_views").alias("share_pct"),
    )


def compute_turnover(silver_df: DataFrame) -> DataFrame:
    """Count new, retained, returning and dropped videos per region and day."""
    gap_days = datediff("trending_date", lag("trending_date").over(chart_day_window()))
    daily_counts = (
        drop_missing_dates(silver_df)
        .select(*KEY)
        .distinct()
        .withColumn("away", gap_days)
        .groupBy(*REGION_DAY_KEY)
        .agg(
            count("*").alias("videos"),
            count_if(isnull("away")).alias("debuts"),
            count_if(col("away") == 1).alias("stayed"),
            count_if(col("away") > 1).alias("returned"),
        )
    )
    region_window = Window.partitionBy("region").orderBy(unix_date("trending_date"))
    prev_day_count = zeroifnull(
        F.max("videos").over(region_window.rangeBetween(-1, -1))
    )
    return daily_counts.withColumns(
        {
            "dropped": prev_day_count - col("stayed"),
            "turnover_pct": percent(col("debuts") + col("returned"), "videos"),
        }
    )


def compute_position_changes(responses: DataFrame) -> DataFrame:
    """Compute position change and views gained per hour between consecutive chart appearances."""
    appearances = with_previous(
        extract_distinct_appearances(responses, ["views"]),
        key=["video_id", "region"],
        order=["polled_at", "response_id"],
        values=["polled_at", "position", "views"],
        period=period_start(unix_micros("polled_at"), MICROS_PER_MINUTE),
    )
    elapsed_hours = (
        unix_micros("polled_at") - unix_micros("previous.polled_at")
    ) / MICROS_PER_HOUR
    views_delta = col("views").cast("decimal(20)") - col("previous.views")
    return appearances.select(
        "response_id",
        "video_id",
        "region",
        "polled_at",
        col("position").alias("chart_position"),
        col("previous.position").alias("previous_position"),
        (col("previous.position") - col("position")).alias("climb"),
        "views",
        safe_divide(views_delta, elapsed_hours).alias("views_per_hour"),
    )
