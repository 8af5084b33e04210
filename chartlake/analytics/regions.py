"""Cross-region spread and overlap of trending videos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    size,
    sort_array,
    struct,
    transform,
)

from chartlake.functions.ratios import safe_divide
from chartlake.operators.pairs import explode_pairs
from chartlake.plans.silver import drop_missing_dates


def get_first_trending_dates(silver_df: DataFrame) -> DataFrame:
    """Return the first trending date per video and region as `debut`."""
    return (
        drop_missing_dates(silver_df)
        .groupBy("video_id", "region")
        .agg(F.min("trending_date").alias("debut"))
    )


def compute_spread(silver_df: DataFrame) -> DataFrame:
    """Compute each video's origin region and the order and lag of its debuts in other regions."""
    sorted_debuts = sort_array(collect_list(struct("debut", "region"))).alias("stops")
    origin = col("stops")[0]
    lag_days = transform("stops.debut", lambda debut: datediff(debut, origin["debut"]))
    return (
        get_first_trending_dates(silver_df)
        .groupBy("video_id")
        .agg(sorted_debuts)
        .select(
            "video_id",
            origin["region"].alias("origin_region"),
            origin["debut"].alias("first_day"),
            size("stops").alias("regions"),
            col("stops.region").alias("route"),
            lag_days.alias("lag_days"),
            get("stops.debut", 1).eqNullSafe(origin["debut"]).alias("shared_origin"),
        )
    )


def compute_overlap(silver_df: DataFrame) -> DataFrame:
    """Compute video overlap and lead/lag statistics for each pair of regions.

    Pairs are generated only from arrays of regions, whose length does not grow with data volume.
    """
    debuts = get_first_trending_dates(silver_df)
    pair_cols = [col("a.region").alias("region_a"), col("b.region").alias("region_b")]

    def collect_by_region(value_col: str):
        return sort_array(collect_list(struct("region", value_col))).alias("regions")

    lag_days = datediff("b.debut", "a.debut")
    overlap_stats = (
        explode_pairs(
            debuts.groupBy("video_id").agg(collect_by_region("debut")), "regions"
        )
        .groupBy(*pair_cols)
        .agg(
            count("*").alias("shared"),
            count_if(lag_days > 0).alias("a_first"),
            count_if(lag_days < 0).alias("b_first"),
            count_if(lag_days == 0).alias("same_day"),
            avg(lag_days).alias("avg_lag_days"),
        )
    )
    video_counts = debuts.groupBy("region").agg(count("debut").alias("videos"))
    all_pairs = explode_pairs(
        video_counts.agg(collect_by_region("videos")), "regions"
    ).select(
        *pair_cols, col("a.videos").alias("videos_a"), col("b.videos").alias("videos_b")
    )
    count_cols = ["shared", "a_first", "b_first", "same_day"]
    joined = all_pairs.join(overlap_stats, ["region_a", "region_b"], "left").fillna(
        0, count_cols
    )
    union_size = col("videos_a") + col("videos_b") - col("shared")
    jaccard = safe_divide("shared", union_size).alias("jaccard")
    return joined.select(
        *all_pairs.columns, "shared", jaccard, *count_cols[1:], "avg_lag_days"
    )
