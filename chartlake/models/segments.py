"""Cluster channels into segments with similar audiences."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, isnotnull, least, lit, ln, stddev_pop

from chartlake.plans.silver import current_rows, has_plausible_views
from chartlake.sources.scratch import materialize

_FEATURE_COLUMNS = ("log_views", "log_like_rate", "log_comment_rate")


def compute_channel_features(statistics: DataFrame) -> DataFrame:
    """Compute each channel's log-transformed average views, like rate and comment rate."""

    def log_rate(col_name: str) -> Column:
        return ln((F.sum(col(col_name).cast("double")) + 1) / F.sum("views"))

    is_valid = has_plausible_views(least=1) & (least("likes", "comment_count") >= 0)
    return (
        current_rows(statistics)
        .filter(is_valid & isnotnull("channel_title"))
        .groupBy("channel_title")
        .agg(ln(avg("views")), log_rate("likes"), log_rate("comment_count"))
        .toDF("channel_title", *_FEATURE_COLUMNS)
    )


def segment_channels(
    statistics: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each channel's features and `segment`, by k-means on unit-variance scaled features."""
    features = materialize(compute_channel_features(statistics))
    stddevs = features.agg(
        *[stddev_pop(name).alias(name) for name in _FEATURE_COLUMNS]
    ).first()
    scaled = [col(name) / stddevs[name] for name in _FEATURE_COLUMNS if stddevs[name]]
    if not scaled:
        return features.withColumn("segment", lit(0))
    vectors = features.withColumn("features", array_to_vector(array(*scaled)))
    kmeans = KMeans(
        k=n_segments, predictionCol="segment", maxIter=100, tol=0.01, seed=seed
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")
