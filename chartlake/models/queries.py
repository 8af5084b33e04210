"""Entry points that train and apply the models on a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartlake.models import next_day, next_region, segments
from chartlake.sources.dataset import Dataset
from chartlake.sources.lake import Lake

# First chart day of the prediction period. The models train on earlier days.
CUTOFF = date(2024, 3, 11)


def next_day_views_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each trending video's total views for the next day."""
    return next_day.forecast_views(Dataset(spark, data_dir).stored_statistics, cutoff)


def stays_trending_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each video is still on its region's chart the next day."""
    return next_day.predict_staying(Dataset(spark, data_dir).stored_statistics, cutoff)


def next_region_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the three regions that each new video is most likely to reach."""
    return next_region.predict_regions(
        Dataset(spark, data_dir).stored_statistics, cutoff
    )


def channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into five segments by audience size, like rate and comment rate."""
    return segments.segment_channels(Dataset(spark, data_dir).stored_statistics)
