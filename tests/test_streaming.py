"""Test that streams match batch results in any arrival order and recover from mid-batch failures."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand

from chartlake.jobs.silver import QUARANTINE
from chartlake.schemas import RAW_RESPONSES, RAW_STATISTICS
from chartlake.sources.deliveries import read_file_stream
from chartlake.sources.lake import Lake, Table
from chartlake.streaming import (
    batches,
    charts,
    gold,
    monitors,
    queries,
    sessions,
    silver,
)
from tests.files import arrive, crashing, get_data_file_mtimes
from tests.plans import capture_shuffle_rows
from tests.rows import at, calls, day, flat, item, responses, stored, values

ORDER_INDEPENDENT_QUERIES = [
    name for name in vars(queries) if name.startswith("stream_")
]


def deliver_poll(lake: Lake, hours: float, *items: dict, **overrides) -> DataFrame:
    response = {
        "response_id": round(100 * hours),
        "polled_at": at(hours),
        "items": list(items),
    }
    return arrive(lake, responses(lake.spark, response | overrides))


def split_out_of_order(df: DataFrame, time_column: str, cutoffs) -> list[DataFrame]:
    """Split rows randomly, ignoring time, so that rows arrive late and duplicates span batches."""
    return [df.filter(floor(3 * rand(1)) == bucket) for bucket in range(3)]


@contextmanager
def every_batch_repeated() -> Iterator[None]:
    """Force replays by failing micro-batches after processing but before the checkpoint commit."""

    def process_with_replay(
        stream: DataFrame, lake: Lake, name: str, process_batch: Callable, **options
    ) -> None:
        def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            raise OSError("made-up outage")

        with pytest.raises(Exception, match="made-up outage"):
            batches.drain(stream, lake, name, process_then_fail, **options)
        batches.drain(stream, lake, name, process_batch, **options)

    with pytest.MonkeyPatch.context() as patch:
        for module in (charts, gold, monitors, sessions, silver):
            patch.setattr(module, "drain", process_with_replay)
        yield


def test_interrupted_scheduled_run_appends_rows_exactly_once(spark, lake):
    polls_stream = arrive(lake, responses(spark), "polls")
    records_stream = arrive(lake, flat(spark, {}, {"trending_date": "soon"}))
    with crashing(Table, "overwrite_partitions", after=True):
        silver.append_unseen(records_stream, polls_stream, lake)
    table = silver.append_unseen(
        arrive(lake, flat(spark, {"views": "7"})), polls_stream, lake
    )
    assert values(table.read(), "batch", "views") == [(0, 100), (1, 7)]
    assert values(lake.table(QUARANTINE).read(), "reason") == ["invalid_date"]


def test_merge_rewrites_only_affected_partitions_and_is_noop_without_new_files(
    spark, lake
):
    polls_stream = arrive(lake, responses(spark), "polls")
    records_stream = arrive(lake, flat(spark, {}, {"trending_date": "24.19.04"}))
    table = silver.merge_unseen(records_stream, polls_stream, lake)
    unaffected_mtimes = get_data_file_mtimes(table, f"trending_date={day(-1)}")
    arrive(lake, responses(spark, {"items": [item(views="-1")]}), "polls")
    silver.merge_unseen(records_stream, polls_stream, lake)
    table.register()
    for df in (table.read(), spark.table(table.catalog_name)):
        assert values(df, "trending_date") == [day(-1)]
    assert get_data_file_mtimes(table, f"trending_date={day(-1)}") == unaffected_mtimes
    mtimes_after_merge = get_data_file_mtimes(table)
    schemas = {"main": RAW_STATISTICS, "polls": RAW_RESPONSES}
    streams = [
        read_file_stream(spark, lake.path("inbox", name), schemas[name])
        for name in schemas
    ]
    silver.merge_unseen(*streams, lake)
    assert get_data_file_mtimes(table) == mtimes_after_merge


def test_backlog_is_split_into_batches_and_redelivery_is_deduplicated(spark, lake):
    for hours in (0, 6, 0):
        deliver_poll(lake, hours, item(), None)
    backlog_stream = read_file_stream(
        spark, lake.path("inbox", "main"), RAW_RESPONSES, bytes_per_batch=1
    )
    items_df = charts.append_poll_items(backlog_stream, lake).read()
    assert values(items_df, "batch", "chart_position") == [
        (0, 1),
        (0, 2),
        (1, 1),
        (1, 2),
    ]


def test_late_poll_merges_two_sessions_despite_interrupted_write(lake):
    deliver_poll(lake, 12, item())
    table = sessions.follow_chart_sessions(deliver_poll(lake, 30, item()), lake)
    assert values(table.read(), "first_seen") == [at(12), at(30)]
    late_poll_stream = deliver_poll(lake, 21, item())
    with crashing(Table, "_fill_folder"):
        sessions.follow_chart_sessions(late_poll_stream, lake)
    sessions.follow_chart_sessions(late_poll_stream, lake)
    assert values(table.read(), "first_seen", "last_seen", "sightings") == [
        (at(12), at(30), 3)
    ]


def test_out_of_order_poll_corrects_milestone(lake):
    charts.follow_view_milestones(deliver_poll(lake, 30, item(views="1000000")), lake)
    table = charts.follow_view_milestones(
        deliver_poll(lake, 6, item(views="100000"), region="gb"), lake
    )
    actual = values(table.read(), "milestone", "reached_at", "region")
    assert actual == [(100_000, at(6), "gb"), (1_000_000, at(30), "us")]


@pytest.mark.parametrize(
    "job", [sessions.follow_chart_sessions, charts.follow_view_milestones]
)
def test_late_poll_does_not_shuffle_or_rewrite_history_of_other_videos(
    spark, lake, job
):
    for days in (1, 2, 3):
        history_stream = deliver_poll(
            lake, 24 * days, *(item(f"{days}-{n}", "100000") for n in range(500))
        )
    table = job(history_stream, lake)
    mtimes_before = get_data_file_mtimes(table)
    with capture_shuffle_rows(spark) as shuffle_row_counts:
        job(deliver_poll(lake, 0, item("early", "100000")), lake)
    assert 0 < max(shuffle_row_counts) < 100
    assert mtimes_before.items() < get_data_file_mtimes(table).items()
    assert table.read().count() == 1501


def test_empty_poll_expires_videos_and_late_poll_does_not_restore_them(lake):
    table = charts.follow_trending_now(deliver_poll(lake, 1, item()), lake)
    assert values(table.read(), "video_id") == ["v"]
    charts.follow_trending_now(deliver_poll(lake, 25), lake)
    assert values(table.read(), "video_id") == []
    deliver_poll(lake, 0, item())
    charts.follow_trending_now(deliver_poll(lake, 2, item("recent")), lake)
    assert values(table.read(), "video_id") == ["recent"]


def test_correction_lowers_streaming_daily_totals(spark, lake):
    steps = [({"views": 900}, 900), ({"views": 5, "_processed_at": at(2)}, 5)]
    steps.append(({"views": 700, "_processed_at": at(1)}, 5))
    for version, expected in steps:
        table = gold.follow_daily_totals(arrive(lake, stored(spark, version)), lake)
        assert values(table.read(), "total_videos", "max_views") == [(1, expected)]


def test_call_pair_completes_when_missing_category_call_arrives(spark, lake):
    chart_calls = arrive(lake, calls(spark, {}))
    for log_records, status in (
        ([], "missing"),
        ([{"kind": "categories", "fetch_id": 1}], "complete"),
    ):
        category_calls = arrive(lake, calls(spark, *log_records), "categories")
        table = monitors.follow_call_pairs(chart_calls, category_calls, lake)
        assert values(table.read(), "status") == [status]


def test_alert_is_logged_then_cleared_when_daily_row_count_reaches_threshold(
    spark, lake
):
    for new_row_count, expected in ((9, (9, True)), (1, (10, False))):
        table = monitors.watch_deliveries(
            arrive(lake, flat(spark, *[{}] * new_row_count)), lake
        )
        assert values(table.read(), "row_count", "alert") == [expected]
    assert values(
        lake.table(monitors.DELIVERY_ALERTS).read(), "batch", "row_count"
    ) == [(0, 9)]
