"""Predict which regions a video will reach from the regions where it first trends."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from chartlake.analytics.regions import get_first_trending_dates
from chartlake.operators.dedup import top_per_key
from chartlake.sources.scratch import materialize

# Prior weight, in videos, for smoothing a transition rate towards the target region's overall rate.
_PRIOR_VIDEOS = 10


def predict_regions(statistics: DataFrame, cutoff: date, top_k: int = 3) -> DataFrame:
    """Rank the most likely next regions for each video that first trends on or after `cutoff`.

    The model is the transition rate at which earlier videos that started in one region reached
    another. A video's score for a region sums these rates over its starting regions, so predictions
    are computed once per set of starting regions rather than per video.
    """
    debuts = col("stops")
    first_day = col("first_day")
    videos = materialize(
        get_first_trending_dates(statistics)
        .groupBy("video_id")
        .agg(
            sort_array(collect_list(struct("region", "debut"))).alias("stops"),
            F.min("debut").alias("first_day"),
        )
        .select(
            "video_id",
            (first_day < cutoff).alias("is_known"),
            F.filter(debuts, lambda x: x["debut"] == first_day)["region"].alias(
                "starts"
            ),
            F.filter(debuts, lambda x: x["debut"] < cutoff)["region"].alias("seen"),
            debuts["region"].alias("regions"),
        )
    )
    train_df = videos.filter("is_known")
    test_df = videos.filter(~col("is_known"))
    candidates = train_df.select(explode("seen")).agg(collect_set("col")).first()[0]
    target_region = explode(
        array_except(lit(candidates).cast("array<string>"), "starts")
    )

    def explode_region_pairs(df: DataFrame) -> DataFrame:
        return df.withColumn("region", target_region).withColumn(
            "start", explode("starts")
        )

    n_reached = when(array_contains("seen", col("region")), col("count")).otherwise(0)
    transitions = materialize(
        explode_region_pairs(train_df.groupBy("starts", "seen").count())
        .groupBy("start", "region")
        .agg(F.sum(n_reached).alias("went"), F.sum("count").alias("could"))
    )
    priors = transitions.groupBy("region").agg(
        (F.sum("went") / F.sum("could")).alias("usual")
    )
    rate = (col("went") + _PRIOR_VIDEOS * col("usual")) / (col("could") + _PRIOR_VIDEOS)
    scores = (
        explode_region_pairs(test_df.select("starts").distinct())
        .join(transitions, ["start", "region"], "left")
        .join(priors, "region", "left")
        .fillna(0)
        .groupBy("starts", "region")
        .agg(F.round(F.sum(rate), 12).alias("score"))
    )
    top_regions = top_per_key(
        scores, ["starts"], [desc("score"), "region"], top_k, "pick_rank"
    )
    reached = array_contains("regions", col("region")).alias("reached")
    predictions = test_df.join(materialize(top_regions), "starts")
    return predictions.select("video_id", "pick_rank", "region", reached)
