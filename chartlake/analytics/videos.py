"""Per-video analytics on regional trending charts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from chartlake.functions.parsing import read_instant
from chartlake.functions.ratios import percent, safe_divide
from chartlake.functions.times import utc_day
from chartlake.operators.dedup import first_per_key
from chartlake.operators.sequences import with_version_columns, collapse_runs
from chartlake.plans.silver import current_counts, current_rows, drop_missing_dates
from chartlake.schemas import DATE, INT, KEY, LONG, STRING, record
from chartlake.sources.lake import TableSpec

_VIDEO_KEY = ("video_id", "region")
_METADATA_COLUMNS = ("title", "channel_title", "category_id")

METADATA_HISTORY = TableSpec(
    "gold",
    "video_metadata_history",
    record(
        video_id=STRING,
        region=STRING,
        version_no=INT,
        title=STRING,
        channel_title=STRING,
        category_id=LONG,
        valid_from=DATE,
        valid_to=DATE,
        days_seen=LONG,
    ),
    ("region",),
)


def chart_day_window() -> WindowSpec:
    """Return a window partitioned by video and region and ordered by trending date."""
    return Window.partitionBy(*_VIDEO_KEY).orderBy("trending_date")


def compute_lifecycles(silver_df: DataFrame) -> DataFrame:
    """Compute the date range, days trending, peak views and latest title per video and region."""
    date_col = "trending_date"
    return (
        current_rows(silver_df)
        .groupBy(*_VIDEO_KEY)
        .agg(
            max_by("title", date_col).alias("title"),
            max_by("channel_title", date_col).alias("channel_title"),
            F.min(date_col).alias("first_day"),
            F.max(date_col).alias("last_day"),
            count("*").alias("days_trending"),
            min_by("views", date_col).alias("entry_views"),
            max_by("views", date_col).alias("last_views"),
            F.max("views").alias("peak_views"),
            max_by(date_col, struct("views", -unix_date(date_col))).alias("peak_day"),
        )
    )


def compute_daily_growth(silver_df: DataFrame) -> DataFrame:
    """Compute view and like deltas since the previous chart day, skipping days without views."""

    def previous(col_name: str) -> Column:
        return lag(col_name).over(chart_day_window())

    view_gain = col("view_gain")
    counts_df = current_counts(silver_df).filter(col("views") > 0)
    deltas_df = counts_df.select(
        *KEY,
        "views",
        previous("trending_date").alias("previous_date"),
        (col("views") - previous("views")).alias("view_gain"),
        (col("likes") - previous("likes")).alias("like_gain"),
    )
    return deltas_df.withColumns(
        {
            "views_per_day": safe_divide(
                view_gain, datediff("trending_date", "previous_date")
            ),
            "growth_pct": percent(view_gain, col("views") - view_gain),
            "views_fell": zeroifnull(view_gain) < 0,
        }
    )


def find_streaks(silver_df: DataFrame) -> DataFrame:
    """Find each streak of consecutive trending days and the gap since the previous streak."""
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_id = unix_date("trending_date") - row_number().over(chart_day_window())
    date_col = "trending_date"
    streaks_df = (
        current_counts(silver_df)
        .withColumn("streak", streak_id)
        .groupBy(*_VIDEO_KEY, "streak")
        .agg(
            F.min(date_col).alias("start_day"),
            F.max(date_col).alias("end_day"),
            count("*").cast("int").alias("streak_days"),
            (max_by("views", date_col) - min_by("views", date_col)).alias("view_gain"),
        )
    )
    streak_window = Window.partitionBy(*_VIDEO_KEY).orderBy("start_day")
    return streaks_df.select(
        *_VIDEO_KEY,
        row_number().over(streak_window).alias("streak_no"),
        "start_day",
        "end_day",
        "streak_days",
        (datediff("start_day", lag("end_day").over(streak_window)) - 1).alias(
            "days_away"
        ),
        "view_gain",
    )


def build_metadata_history(silver_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of title, channel title and category per video and region."""
    order_by = ["trending_date"]
    daily_df = current_rows(silver_df).select(
        *KEY, *_METADATA_COLUMNS, lit(1).alias("days_seen")
    )
    versions_df = collapse_runs(
        daily_df, _VIDEO_KEY, order_by, _METADATA_COLUMNS, "days_seen"
    )
    return with_version_columns(versions_df, _VIDEO_KEY, order_by).select(
        *METADATA_HISTORY.schema.names
    )


def compute_time_to_trend(silver_df: DataFrame) -> DataFrame:
    """Summarize the days from publication to first trending date, per region and category.

    Durations are whole days, so exact quantiles can be computed from a small histogram.
    """
    group_cols = ("region", "category_id")
    wait_days = col("wait")
    video_count = F.sum("count")
    first_seen_df = first_per_key(
        drop_missing_dates(silver_df),
        _VIDEO_KEY,
        ["trending_date", desc("_processed_at")],
    )
    days_to_trend = datediff(
        "trending_date", utc_day(read_instant(col("publish_time")))
    )
    histogram_df = (
        first_seen_df.groupBy(*group_cols, days_to_trend.alias("wait"))
        .count()
        .filter(wait_days.isNotNull())
    )
    window = Window.partitionBy(*group_cols)
    cumulative_df = histogram_df.withColumns(
        {
            "up_to": video_count.over(window.orderBy(wait_days)),
            "all": video_count.over(window),
        }
    )

    def quantile(pct: int) -> Column:
        return F.min(when(100 * col("up_to") >= pct * col("all"), wait_days))

    return cumulative_df.groupBy(*group_cols).agg(
        video_count.alias("videos"),
        safe_divide(F.sum(wait_days * col("count")), video_count).alias("mean_days"),
        quantile(50).alias("median_days"),
        quantile(90).alias("p90_days"),
        F.max(wait_days).alias("max_days"),
    )


def compute_survival_curve(silver_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days trending per region.

    Videos still trending on the latest date are right-censored.
    """
    latest_date = silver_df.agg(F.max("trending_date")).scalar()
    videos_df = (
        drop_missing_dates(silver_df)
        .groupBy(*_VIDEO_KEY)
        .agg(
            count_distinct("trending_date").alias("duration_days"),
            F.max("trending_date").alias("last_day"),
        )
        .withColumn("is_open", col("last_day") == latest_date)
    )
    durations_df = videos_df.groupBy("region", "duration_days").agg(
        count_if(~col("is_open")).alias("ended"), count_if("is_open").alias("censored")
    )
    region_window = Window.partitionBy("region")
    exit_count = col("ended") + col("censored")
    at_risk = F.sum(exit_count).over(region_window.orderBy(desc("duration_days")))
    survival = product(1 - safe_divide("ended", "at_risk")).over(
        region_window.orderBy("duration_days")
    )
    return durations_df.withColumn("at_risk", at_risk).select(
        "region",
        "duration_days",
        "at_risk",
        "ended",
        "censored",
        survival.alias("survival"),
    )
