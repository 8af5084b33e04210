"""Channel rankings, rank changes, view concentration, retention and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    lag,
    min_by,
    posexplode,
    struct,
    unix_date,
    when,
)

from chartlake.functions.ratios import percent, safe_divide
from chartlake.functions.times import month_start, week_start
from chartlake.operators.dedup import top_per_key
from chartlake.operators.graphs import connected_components
from chartlake.operators.ranking import with_rank
from chartlake.plans.gold import CHANNEL_KEY, channel_order
from chartlake.plans.silver import current_rows, drop_missing_dates, has_plausible_views
from chartlake.sources.scratch import materialize


def _drop_null_channel_titles(df: DataFrame) -> DataFrame:
    return df.filter(isnotnull("channel_title"))


def get_top_channels(silver_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's top channels by the Gold ranking, with their share of its views."""
    channel_totals = silver_df.groupBy(*CHANNEL_KEY).agg(
        F.sum("views").alias("total_views"),
        count_distinct("video_id").alias("total_videos"),
    )
    region_totals = silver_df.groupBy("region").agg(
        F.sum("views").alias("region_views")
    )
    top_channels = top_per_key(
        channel_totals, ["region"], channel_order(), top_n, "rank_in_region"
    )
    return top_channels.join(region_totals, "region").select(
        "region",
        "rank_in_region",
        "channel_title",
        "total_views",
        "total_videos",
        percent("total_views", "region_views").alias("share_pct"),
    )


def rank_by_net_views(silver_df: DataFrame) -> DataFrame:
    """Rank channels globally, counting each video's cumulative views once, at their peak.

    Each video is attributed to its latest non-null channel title.
    """
    latest_first = struct(-unix_date("trending_date"), "region")
    recency_key = when(isnotnull("channel_title"), latest_first)
    video_stats = (
        current_rows(silver_df)
        .filter(has_plausible_views())
        .groupBy("video_id")
        .agg(
            min_by("channel_title", recency_key).alias("channel_title"),
            F.max("views").alias("peak"),
            F.sum("views").alias("gross"),
            collect_set("region").alias("regions"),
        )
    )
    is_first_region = col("index") == 0
    channel_totals = (
        _drop_null_channel_titles(video_stats)
        .select("*", posexplode("regions").alias("index", "region"))
        .groupBy("channel_title")
        .agg(
            count_if(is_first_region).alias("videos"),
            count_distinct("region").alias("regions"),
            F.sum(when(is_first_region, col("peak"))).alias("net_views"),
            F.sum(when(is_first_region, col("gross"))).alias("gross_views"),
        )
        .withColumn("overcount", safe_divide("gross_views", "net_views"))
    )
    return with_rank(
        channel_totals, [], [desc("net_views"), "channel_title"], "world_rank"
    )


def compute_weekly_rank_changes(silver_df: DataFrame) -> DataFrame:
    """Compute each channel's weekly rank per region and its week-over-week change."""
    weekly_views = (
        _drop_null_channel_titles(current_rows(silver_df))
        .groupBy(
            "region", week_start("trending_date").alias("week_start"), "channel_title"
        )
        .agg(F.sum("views").alias("total_views"))
    )
    ranked = with_rank(
        weekly_views, ["region", "week_start"], channel_order(), "week_rank"
    )
    channel_window = Window.partitionBy(*CHANNEL_KEY).orderBy("week_start")
    rank = col("week_rank").cast("int")
    gap_days = datediff("week_start", lag("week_start").over(channel_window))
    prev_rank = when(gap_days == 7, lag(rank).over(channel_window))
    movement = (
        when(gap_days.isNull(), "new")
        .when(prev_rank.isNull(), "back")
        .when(prev_rank > rank, "up")
        .when(prev_rank < rank, "down")
        .otherwise("same")
    )
    change_cols = {
        "previous_rank": prev_rank,
        "climb": prev_rank - rank,
        "movement": movement,
    }
    return ranked.withColumns({"week_rank": rank, **change_cols})


def compute_view_concentration(silver_df: DataFrame) -> DataFrame:
    """Compute the top-10 view share, Herfindahl index and Gini coefficient per region and month.

    The Gini coefficient is derived from ranks, since each channel ranks above `n - rank` others
    and below `rank - 1`. The rank-weighted sum can overflow 64 bits, so it uses a decimal.
    """
    group_cols = ["region", "month_start"]
    views = col("total_views")
    rank = col("rank")
    monthly_views = (
        _drop_null_channel_titles(current_rows(silver_df))
        .filter(has_plausible_views(least=1))
        .groupBy(*CHANNEL_KEY, month_start("trending_date").alias("month_start"))
        .agg(F.sum("views").alias("total_views"))
    )
    channel_count = count("*")
    total_views = F.sum(views).cast("double")
    decimal_views = views.cast("decimal(19)")
    pairwise_diff_sum = (channel_count + 1) * F.sum(decimal_views) - 2 * F.sum(
        decimal_views * rank
    )
    return (
        with_rank(monthly_views, group_cols, channel_order(), "rank")
        .groupBy(*group_cols)
        .agg(
            channel_count.alias("channels"),
            F.sum(views).alias("total_views"),
            safe_divide(F.sum(when(rank <= 10, views)), total_views).alias(
                "top10_share"
            ),
            safe_divide(F.sum(F.pow(views, 2)), F.pow(total_views, 2)).alias("hhi"),
            safe_divide(pairwise_diff_sum, channel_count * total_views).alias("gini"),
        )
    )


def compute_cohort_retention(silver_df: DataFrame) -> DataFrame:
    """Compute weekly channel retention per region, with cohorts defined by first trending week."""
    channel_weeks = _drop_null_channel_titles(drop_missing_dates(silver_df)).select(
        *CHANNEL_KEY, week_start("trending_date").alias("week")
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    cohorts = (
        channel_weeks.distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(*CHANNEL_KEY)))
        .groupBy("region", "cohort_week", weeks_later)
        .agg(count("*").alias("active_channels"))
    )
    cohort_size = F.max("active_channels").over(
        Window.partitionBy("region", "cohort_week")
    )
    return cohorts.select(
        "region",
        "cohort_week",
        "weeks_later",
        cohort_size.alias("cohort_size"),
        "active_channels",
        percent("active_channels", cohort_size).alias("retention_pct"),
    )


def resolve_channel_identities(silver_df: DataFrame) -> DataFrame:
    """Group channel titles that share a video, directly or transitively.

    Each of a video's titles gets an edge to its lexicographically smallest title (the anchor),
    which connects them without generating all pairs.
    """
    video_channels = materialize(
        _drop_null_channel_titles(silver_df)
        .select("video_id", "channel_title")
        .distinct()
    )
    anchors = materialize(
        video_channels.groupBy("video_id").agg(F.min("channel_title").alias("anchor"))
    )
    edges = materialize(
        video_channels.join(anchors, "video_id")
        .groupBy("channel_title", "anchor")
        .count()
    )
    is_anchor = col("channel_title") == col("anchor")
    components = connected_components(edges.filter(~is_anchor).toDF("a", "b", "count"))
    # Count each video only under its anchor title to avoid double counting within a group.
    titles = materialize(
        edges.groupBy("channel_title")
        .agg(F.sum(when(is_anchor, col("count"))).alias("videos"))
        .join(components.toDF("channel_title", "component"), "channel_title", "left")
        .withColumn("component", coalesce("component", "channel_title"))
    )
    groups = titles.groupBy("component").agg(
        F.min("channel_title").alias("group_title"),
        count("*").alias("group_size"),
        F.sum("videos").alias("group_videos"),
    )
    return titles.join(materialize(groups), "component").drop("component", "videos")
