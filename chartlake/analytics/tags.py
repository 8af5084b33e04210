"""Tag popularity and co-occurrence graph analysis.

A video's tag string repeats across days, so rows are deduplicated or aggregated before the string
is split.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    row_number,
    when,
    zeroifnull,
)

from chartlake.functions.ratios import safe_divide
from chartlake.functions.text import tag_set
from chartlake.functions.times import week_start
from chartlake.operators.graphs import (
    symmetrize_edges,
    propagate_labels,
    shared_owner_pagerank,
)
from chartlake.operators.pairs import (
    deduplicate_sets,
    find_frequent_pairs,
    find_similar_sets,
)
from chartlake.plans.silver import (
    repartition_by_video,
    current_rows,
    current_rows_low_shuffle,
)
from chartlake.session import run_concurrently
from chartlake.sources.scratch import materialize


def explode_tags(df: DataFrame) -> DataFrame:
    """Explode each row's `tags` string into one row per distinct `tag`."""
    return df.withColumn("tag", explode(tag_set("tags"))).drop("tags")


def _get_distinct_tags(silver_df: DataFrame, owner_col: str) -> DataFrame:
    """Return the distinct tags per video or channel as (`owner`, `item`) rows."""
    tag_strings = (
        current_rows_low_shuffle(silver_df)
        .select(owner_col, "tags")
        .dropna()
        .distinct()
    )
    return materialize(explode_tags(tag_strings).distinct().toDF("owner", "item"))


def compute_popularity(silver_df: DataFrame) -> DataFrame:
    """Aggregate appearances, videos, channels and peak views per region and tag."""
    date_range_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    video_stats = (
        repartition_by_video(current_rows(silver_df))
        .groupBy("region", "video_id", "channel_title", "tags")
        .agg(
            count("*").alias("appearances"),
            F.max("views").alias("peak"),
            F.min("trending_date").alias("first_day"),
            F.max("trending_date").alias("last_day"),
        )
    )
    # A video has multiple rows per region and tag only if its tags or channel changed.
    # Count it once, using the row with the highest peak views.
    peak_rank = row_number().over(
        Window.partitionBy("region", "video_id", "tag").orderBy(desc("peak"))
    )
    return (
        explode_tags(video_stats)
        .withColumn("is_peak", peak_rank == 1)
        .groupBy("region", "tag")
        .agg(
            F.sum("appearances").alias("appearances"),
            count_if("is_peak").alias("videos"),
            count_distinct("channel_title").alias("channels"),
            F.sum(when(col("is_peak"), col("peak"))).alias("peak_views"),
            *date_range_aggs,
        )
    )


def find_rising_tags(
    silver_df: DataFrame, min_videos: int = 3, min_growth_factor: int = 2
) -> DataFrame:
    """Find tags whose trending video count grew by at least `min_growth_factor` week over week."""
    week = col("week_start")
    video_count = col("videos")
    prev_count = col("previous_videos")
    tag_strings = repartition_by_video(current_rows(silver_df)).select(
        week_start("trending_date").alias("week_start"), "video_id", "tags"
    )
    grouped = explode_tags(tag_strings.distinct()).groupBy(week, "tag")
    tag_window = Window.partitionBy("tag").orderBy(week)
    gap_days = datediff(week, lag(week).over(tag_window))
    weekly_counts = grouped.agg(count_distinct("video_id").alias("videos")).withColumns(
        {
            "previous_videos": when(
                gap_days == 7, lag(video_count).over(tag_window)
            ).otherwise(0),
            "is_new": gap_days.isNull(),
        }
    )
    first_week = silver_df.agg(week_start(F.min("trending_date"))).scalar()
    is_rising = (
        (week > first_week)
        & (video_count >= min_videos)
        & (video_count >= min_growth_factor * prev_count)
    )
    growth = safe_divide(video_count + 1, prev_count + 1).alias("growth")
    return weekly_counts.filter(is_rising).select(
        week, "tag", video_count, prev_count, growth, "is_new"
    )


def compute_associations(silver_df: DataFrame, min_videos: int = 3) -> DataFrame:
    """Find frequently co-occurring tag pairs, with lift and confidence in both directions."""
    video_tags = _get_distinct_tags(silver_df, "video_id")
    tagged_video_count = video_tags.agg(count_distinct("owner")).scalar()
    return find_frequent_pairs(deduplicate_sets(video_tags), min_videos).select(
        col("a").alias("tag_a"),
        col("b").alias("tag_b"),
        "together",
        col("owners_a").alias("videos_a"),
        col("owners_b").alias("videos_b"),
        safe_divide("together", "owners_a").alias("confidence_ab"),
        safe_divide("together", "owners_b").alias("confidence_ba"),
        (
            safe_divide("together", "owners_a")
            * safe_divide(tagged_video_count, "owners_b")
        ).alias("lift"),
    )


def compute_centrality(silver_df: DataFrame, iterations: int = 15) -> DataFrame:
    """Compute degree, strength (weighted degree) and PageRank for each non-isolated tag.

    Most edges have weight 1 and are never materialized: a tag's degree is its strength minus the
    sum of `weight - 1` over its edges with weight above 1.
    """
    video_tags = deduplicate_sets(_get_distinct_tags(silver_df, "video_id"))

    def compute_surplus_weights() -> DataFrame:
        heavy_edges = symmetrize_edges(find_frequent_pairs(video_tags, min_together=2))
        surplus = F.sum(col("together") - 1).alias("surplus")
        return materialize(heavy_edges.groupBy(col("node").alias("item")).agg(surplus))

    pagerank_df, surplus_weights = run_concurrently(
        silver_df.sparkSession,
        lambda: shared_owner_pagerank(video_tags, iterations),
        compute_surplus_weights,
    )
    return pagerank_df.join(surplus_weights, "item", "left").select(
        col("item").alias("tag"),
        (col("strength") - zeroifnull("surplus")).alias("neighbours"),
        "strength",
        "score",
    )


def detect_communities(silver_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect tag communities using label propagation.

    Two tags share an edge if they co-occur in at least two videos and in at least 10% of each
    tag's videos.
    """
    pairs = find_frequent_pairs(
        deduplicate_sets(_get_distinct_tags(silver_df, "video_id")), min_together=2
    )
    strong_edges = pairs.filter(
        10 * col("together") >= greatest("owners_a", "owners_b")
    )
    labels = propagate_labels(
        strong_edges.withColumnRenamed("together", "weight"), iterations
    )
    community_sizes = materialize(labels.groupBy("label").count())
    communities = labels.join(community_sizes, "label").select("node", "label", "count")
    return communities.toDF("tag", "community", "community_size")


def find_similar_channels(
    silver_df: DataFrame, min_jaccard: Fraction = Fraction(2, 5), min_tags: int = 5
) -> DataFrame:
    """Find all channel pairs whose tag sets have a Jaccard similarity of at least `min_jaccard`."""
    pairs = find_similar_sets(
        _get_distinct_tags(silver_df, "channel_title"), min_jaccard, min_tags
    )
    return pairs.toDF("channel_a", "channel_b", "shared_tags", "jaccard")
