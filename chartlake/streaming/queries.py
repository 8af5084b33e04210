"""Queries that run the streaming jobs over a directory of source tables.

Each query replays its table into a fresh lake in three deliveries. After each delivery, the job
resumes from its checkpoint, processes the new data and stops. The query returns the final table.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartlake.plans.calls import CATEGORIES, TRENDING
from chartlake.plans.observations import poll_schema
from chartlake.schemas import CATEGORY, CLEAN_STATISTICS, COUNT_COLUMNS, KEY
from chartlake.session import new_session_with_defaults
from chartlake.sources.dataset import Dataset
from chartlake.sources.deliveries import simulate_deliveries
from chartlake.sources.lake import Lake, Table
from chartlake.streaming import charts, gold, monitors, sessions, silver

_Job = Callable[[DataFrame, Lake], Table]


def _replay(job: _Job, rows: DataFrame, time_column: str = "arrived_at") -> DataFrame:
    lake = Lake.fresh(rows.sparkSession)
    for stream in simulate_deliveries(rows, lake.path("inbox"), time_column):
        table = job(stream, lake)
    return table.read()


def _responses(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ()
) -> DataFrame:
    return Dataset(spark, data_dir).open("raw_responses", poll_schema(fields))


def _simulate_bronze_deliveries(
    data: Dataset, lake: Lake, cutoffs: Sequence[datetime] | None = None
) -> Iterator[tuple[DataFrame, DataFrame]]:
    return zip(
        simulate_deliveries(
            data.raw_statistics, lake.path("inbox", "flat"), "arrived_at", cutoffs
        ),
        simulate_deliveries(
            data.raw_responses, lake.path("inbox", "nested"), "arrived_at", cutoffs
        ),
        strict=True,
    )


def bookmarked_silver_append(
    spark: SparkSession,
    data_dir: str,
    run_times: tuple[datetime, ...] = (
        datetime(2024, 4, 20, tzinfo=UTC),
        datetime(2024, 4, 26, tzinfo=UTC),
    ),
) -> DataFrame:
    """Return the rows appended by scheduled incremental runs.

    The job runs at each run time, once more for the remaining data, and once with no new input.
    """
    lake = Lake.fresh(spark)
    for flat, responses in _simulate_bronze_deliveries(
        Dataset(spark, data_dir), lake, run_times
    ):
        silver.append_unseen(flat, responses, lake)
    table = silver.append_unseen(flat, responses, lake)
    run_no = (col("batch") + 1).cast("int").alias("run_no")
    return table.read().select(
        run_no, *KEY, "channel_title", *COUNT_COLUMNS, "engagement_rate"
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver table after upserting each delivery from both sources."""
    lake = Lake.fresh(spark)
    for flat, responses in _simulate_bronze_deliveries(Dataset(spark, data_dir), lake):
        table = silver.merge_unseen(flat, responses, lake)
    return table.read().select(*CLEAN_STATISTICS.names)


def stream_reference_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each region's latest valid category file."""
    categories = _replay(
        silver.refresh_categories, Dataset(spark, data_dir).category_files
    )
    return categories.select(*CATEGORY.names, "file_id")


def stream_poll_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item of every polled chart exactly once."""
    responses = _responses(spark, data_dir, charts.POLL_ITEM_FIELDS)
    return _replay(charts.append_poll_items, responses).drop("batch")


def stream_daily_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per region, with corrections replacing superseded records."""
    versions = Dataset(spark, data_dir).stored_statistics.select(
        *gold.VERSION_SCHEMA.names
    )
    return _replay(gold.follow_daily_totals, versions, "_processed_at")


def stream_channel_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's chart presence per region over a one-day sliding window."""
    responses = _responses(spark, data_dir, charts.WINDOW_FIELDS)
    return _replay(charts.follow_channel_windows, responses).drop("start_day")


def stream_chart_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's sessions, the continuous periods it spent on a region's chart."""
    responses = _responses(spark, data_dir)
    return _replay(sessions.follow_chart_sessions, responses).drop(
        "last_batch", "last_day"
    )


def stream_view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when and where each video was first seen at or above each view count milestone."""
    responses = _responses(spark, data_dir, charts.MILESTONE_FIELDS)
    return _replay(charts.follow_view_milestones, responses).drop(
        "response_id", "reached_day"
    )


def stream_trending_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos seen in each region's last day of polls."""
    responses = _responses(spark, data_dir, charts.TRENDING_NOW_FIELDS)
    return _replay(charts.follow_trending_now, responses).drop("response_id")


def stream_fetch_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each successful chart call to its follow-up category call in the time window, if any."""
    calls = Dataset(spark, data_dir).fetch_results
    lake = Lake.fresh(spark)
    deliveries_by_kind = [
        simulate_deliveries(
            calls.filter(col("kind") == kind), lake.path("inbox", kind), "fetched_at"
        )
        for kind in (TRENDING, CATEGORIES)
    ]
    for chart_calls, category_calls in zip(*deliveries_by_kind, strict=True):
        monitors.follow_call_pairs(chart_calls, category_calls, lake)
    return lake.table(monitors.CALL_PAIRS).read().drop("run_day")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat export's fault counts and alerts per region and day of delivery."""
    data = Dataset(
        new_session_with_defaults(spark, monitors.MONITOR_SPARK_CONF), data_dir
    )
    flat = data.raw_statistics.select(*monitors.MONITORED_COLUMNS)
    return _replay(monitors.watch_deliveries, flat).drop("month_start")
