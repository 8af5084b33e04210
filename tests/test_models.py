"""Tests for model accuracy on held-out days and for leakage of future data into predictions."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartlake.definitions import load_query_sql
from chartlake.models import next_day, next_region, queries
from chartlake.models.queries import CUTOFF
from chartlake.schemas import KEY
from chartlake.sources.dataset import Dataset
from tests.comparison import assert_same_rows, run_sql
from tests.rows import day, stored, values


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def current_rows(data_dir: str) -> pd.DataFrame:
    """Return the latest record for each key, ordered by date and region."""
    query = f"FROM ({load_query_sql('current_rows')}) ORDER BY trending_date, region"
    return run_sql(data_dir, query).to_pandas()


def with_next_day_views(df: pd.DataFrame) -> pd.DataFrame:
    """Return rows on or after the cutoff, with each key's next-day views as `outcome`."""
    next_day_df = df.assign(
        trending_date=df.trending_date - timedelta(days=1), outcome=df.views
    )
    joined_df = df[[*KEY, "views"]].merge(next_day_df[[*KEY, "outcome"]], how="left")
    return joined_df[joined_df.trending_date >= CUTOFF]


@pytest.fixture(scope="module")
def current(folders) -> pd.DataFrame:
    return current_rows(folders["sf0.1"])


def test_forecast_nearly_halves_naive_baseline_error(spark, folders, current):
    labels_df = with_next_day_views(current[current.views > 0])
    forecast_df = to_pandas(queries.next_day_views_forecast(spark, folders["sf0.1"]))
    joined_df = forecast_df.merge(labels_df)
    assert len(joined_df) == len(forecast_df) == len(labels_df)
    assert joined_df.next_views.equals(joined_df.outcome)
    assert (
        np.isfinite(joined_df.predicted_views) & (joined_df.predicted_views > 0)
    ).all()

    def median_abs_log_error(predicted: pd.Series) -> float:
        return np.log(predicted / joined_df.outcome).abs().median()

    assert median_abs_log_error(
        joined_df.predicted_views
    ) <= 0.55 * median_abs_log_error(joined_df.views)


def test_stays_trending_classifier_meets_auc_threshold_and_is_calibrated(
    spark, folders, current
):
    labels_df = with_next_day_views(current)
    predictions_df = to_pandas(
        queries.stays_trending_classifier(spark, folders["sf0.1"])
    )
    joined_df = predictions_df.merge(labels_df)
    assert len(joined_df) == len(predictions_df) == len(labels_df)
    assert joined_df.probability.between(0, 1).all()
    assert joined_df.stayed.isna().equals(
        joined_df.trending_date == current.trending_date.max()
    )
    eval_df = joined_df[joined_df.stayed.notna()]
    stayed = eval_df.outcome.notna()
    assert (eval_df.stayed == stayed).all()
    auc = (eval_df.probability.rank()[stayed].mean() - (stayed.sum() + 1) / 2) / (
        ~stayed
    ).sum()
    assert auc >= 0.6
    assert eval_df.probability.mean() == pytest.approx(stayed.mean(), abs=0.05)


def test_region_predictions_beat_popularity_baseline(spark, folders, current):
    first_seen_df = current.drop_duplicates(["video_id", "region"])
    ranked_regions = list(
        first_seen_df.region[first_seen_df.trending_date < CUTOFF].value_counts().index
    )
    reached, baseline = set(), set()
    for video_id, video_df in first_seen_df.groupby("video_id"):
        if video_df.trending_date.min() >= CUTOFF:
            origins = set(
                video_df.region[video_df.trending_date == video_df.trending_date.min()]
            )
            reached |= {(video_id, region) for region in set(video_df.region) - origins}
            baseline |= set(
                [
                    (video_id, region)
                    for region in ranked_regions
                    if region not in origins
                ][:3]
            )
    predictions = queries.next_region_prediction(spark, folders["sf0.1"]).collect()
    assert len(predictions) == len(baseline)
    assert all(
        row.reached == ((row.video_id, row.region) in reached) for row in predictions
    )
    assert sum(row.reached for row in predictions) >= len(
        baseline & reached
    ) + 0.05 * len(reached)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_assign_channels_to_nearest_centroid(
    spark, folders, size
):
    df = current_rows(folders[size])
    df = df[df.views.between(1, 5e10) & (df.likes >= 0) & (df.comment_count >= 0)]
    totals_df = df.groupby("channel_title")[["views", "likes", "comment_count"]].sum()
    avg_views = totals_df.views / df.groupby("channel_title").size()
    rates = [
        (totals_df[column] + 1) / totals_df.views
        for column in ("likes", "comment_count")
    ]
    features = np.log([avg_views, *rates])
    segments_df = to_pandas(queries.channel_segments(spark, folders[size])).set_index(
        "channel_title"
    )
    labels = segments_df.sort_index().segment.to_numpy()
    assert segments_df.sort_index().drop(columns="segment").to_numpy() == pytest.approx(
        features.T
    )
    assert set(labels) == set(range(5))
    scaled_features = features.T / features.std(axis=1)
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((scaled_features - centroids[labels]) ** 2).mean() <= 0.55


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (next_day.forecast_views, "predicted_views"),
        (next_day.predict_staying, "probability"),
    ],
)
def test_next_day_predictions_do_not_leak_future_data(spark, folders, model, column):
    df = Dataset(spark, folders["sf0.01"]).stored_statistics
    date_col = col("trending_date")
    with_future, without_future = (
        [
            row[-1]
            for row in values(
                model(input_df, CUTOFF).where(date_col == CUTOFF), *KEY, column
            )
        ]
        for input_df in (df, df.where(date_col <= CUTOFF))
    )
    assert without_future
    assert with_future == pytest.approx(without_future)


def test_region_predictions_do_not_leak_future_data(spark, folders):
    df = Dataset(spark, folders["sf0.01"]).stored_statistics
    without_future_df = next_region.predict_regions(
        df.where(col("trending_date") <= CUTOFF), CUTOFF
    )
    with_future_df = next_region.predict_regions(df, CUTOFF).join(
        without_future_df, "video_id", "semi"
    )
    assert not without_future_df.isEmpty()
    assert_same_rows(with_future_df, without_future_df.drop("reached"))
