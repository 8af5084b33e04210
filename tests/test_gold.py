"""Tests for Gold builds, incremental refreshes and the end-to-end medallion pipeline."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit, sequence

from chartlake.jobs import gold, gold_refresh, medallion
from chartlake.jobs.quality import QUALITY_ALERTS
from chartlake.jobs.run import Run
from chartlake.jobs.silver import BEST_OBSERVATIONS
from chartlake.plans.silver import with_typed_date
from chartlake.sources.filesystem import Folder
from chartlake.sources.lake import Table
from tests.comparison import assert_same_rows
from tests.files import arrive, crashing, get_data_file_mtimes
from tests.plans import capture_shuffle_rows
from tests.rows import (
    BASE_DATE,
    at,
    category_files,
    make_category_json,
    day,
    flat,
    item,
    responses,
    stored,
    values,
)

RUN = Run("gold", at(30))


def test_build_gold_publishes_three_tables_idempotently(spark, lake):
    silver_df = stored(
        spark,
        {"channel_title": None, "likes": 10},
        {"channel_title": "b", "category_id": 2},
        {"channel_title": "B", "category_id": 2},
        {"region": "gb", "views": 0},
    )
    lookup_df = spark.sql("SELECT '1' AS id, 'Music' AS snippet_title")
    for _ in range(2):
        tables = gold.build_gold(silver_df, lookup_df, lake, RUN)
    daily_df, channel_df, category_df = (
        spark.table(table.catalog_name) for table in tables
    )
    assert values(
        daily_df, "region", "total_views", "unique_channels", "_aggregated_at"
    ) == [
        ("gb", 0, 1, at(30)),
        ("us", 300, 2, at(30)),
    ]
    ranks = values(
        channel_df.filter("region = 'us'"),
        "rank_in_region",
        "channel_title",
        "categories",
    )
    assert ranks == [(1, "B", ["Unknown"]), (2, "b", ["Unknown"]), (3, None, ["Music"])]
    assert values(category_df, "region", "category_name", "view_share_pct") == [
        ("gb", "Music", None),
        ("us", "Music", 33.33),
        ("us", "Unknown", 66.67),
    ]


def test_with_typed_date_handles_string_dates(spark):
    string_date_df = stored(spark, {}).withColumn("trending_date", lit("2024-04-20"))
    parsed_date_df = string_date_df.withColumns(
        {"trending_date": lit("20th"), "trending_date_parsed": lit(BASE_DATE)}
    )
    for df in (string_date_df, parsed_date_df):
        assert values(with_typed_date(df), "trending_date") == [BASE_DATE]


def test_daily_refresh_recomputes_only_affected_partitions(spark, lake):
    initial_rows = [{}, {"video_id": "other"}, {"region": "gb"}]
    table = gold_refresh.refresh_daily_totals(stored(spark, *initial_rows), lake)
    gb_mtimes = get_data_file_mtimes(table, "region=gb")
    corrected_df = stored(spark, *initial_rows, {"views": 5, "_processed_at": at(1)})
    gold_refresh.refresh_daily_totals(corrected_df, lake)
    actual = values(table.read(), "region", "total_views", "replaced_views")
    assert actual == [("gb", 100, None), ("us", 105, 200)]
    assert get_data_file_mtimes(table, "region=gb") == gb_mtimes
    refreshed_mtimes = get_data_file_mtimes(table)
    gold_refresh.refresh_daily_totals(corrected_df, lake)
    assert get_data_file_mtimes(table) == refreshed_mtimes


def test_channel_batch_is_applied_exactly_once_after_crash_or_replay(spark, lake):
    first_df = stored(spark, {})
    second_df = stored(spark, {"views": 1}, {"video_id": "new", "views": 2})
    gold_refresh.refresh_channel_totals(first_df, 1, lake)
    with crashing(Folder, "write_text"):
        gold_refresh.refresh_channel_totals(second_df, 2, lake)
    for batch_df, batch_id in ((second_df, 2), (second_df, 2), (first_df, 1)):
        table = gold_refresh.refresh_channel_totals(batch_df, batch_id, lake)
    assert values(table.read(), "total_videos", "total_views", "times_trending") == [
        (2, 103, 3)
    ]
    with pytest.raises(ValueError, match="Batch 3 must be taken in"):
        gold_refresh.refresh_channel_totals(second_df, 4, lake)


def test_small_channel_batch_does_not_shuffle_previously_counted_videos(spark, lake):
    ids = explode(sequence(lit(1), lit(5000)).cast("array<string>"))
    gold_refresh.refresh_channel_totals(
        stored(spark, {}).withColumn("video_id", ids), 1, lake
    )
    with capture_shuffle_rows(spark) as shuffle_rows:
        for batch_id, video_ids in enumerate(
            (["1", "a"], ["b"], ["2", "a", "b", "c"], ["3", "c"]), 2
        ):
            batch_df = stored(
                spark, *[{"video_id": video_id} for video_id in video_ids]
            )
            table = gold_refresh.refresh_channel_totals(batch_df, batch_id, lake)
    assert 0 < max(shuffle_rows) < 100
    assert values(table.read(), "total_videos", "times_trending") == [(5003, 5009)]


def run_medallion(lake, videos: int, **options) -> dict[str, str]:
    raw_df = flat(lake.spark, *[{"video_id": f"v{i}"} for i in range(videos)])
    sources = (raw_df, responses(lake.spark), category_files(lake.spark, {}))
    return medallion.run_medallion(*sources, lake, RUN, **options)


def test_restart_skips_finished_stages_and_retries_failed_stage(lake):
    with crashing(medallion, "run_gate"):
        run_medallion(lake, videos=10)
    stage_status = json.loads(
        Path(lake.path("control/stages/gold/quality.json")).read_text()
    )
    assert (stage_status["outcome"], stage_status["error"]) == (
        "failed",
        "made-up outage",
    )
    silver_mtimes = get_data_file_mtimes(lake.table(BEST_OBSERVATIONS))
    outcomes = run_medallion(lake, videos=10)
    assert list(outcomes.values()) == ["skipped", "skipped", "finished", "finished"]
    assert get_data_file_mtimes(lake.table(BEST_OBSERVATIONS)) == silver_mtimes
    category_df = lake.table(gold.CATEGORY_ANALYTICS).read()
    assert values(category_df, "category_name", "total_views") == [("Music", 1000)]


def test_failed_quality_gate_blocks_gold(lake):
    outcomes = run_medallion(lake, videos=9)
    assert outcomes == {
        "categories": "finished",
        "silver": "finished",
        "quality": "refused",
    }
    assert values(lake.table(QUALITY_ALERTS).read(), "check_name") == ["row_count"]
    assert not Path(lake.path("gold")).exists()


def test_incremental_loads_match_full_load(spark, lake):
    history = [{"video_id": f"v{i}", "trending_date": "24.19.04"} for i in range(10)]
    history += [{"video_id": "polled"}, {"video_id": "hidden", "region": "gb"}]
    api_responses = [
        {"items": [item("polled", "7")]},
        {"region": "gb", "items": [item("hidden", "-1")]},
    ]
    category_update = {"file_id": 9, "body": make_category_json(("1", "Songs"))}
    batches = [
        (flat(spark, *history), responses(spark), category_files(spark, {})),
        (flat(spark), responses(spark, *api_responses), category_files(spark)),
        (flat(spark), responses(spark), category_files(spark, category_update)),
    ]
    silver_table = lake.table(BEST_OBSERVATIONS)
    daily_table = lake.table(gold.TRENDING_ANALYTICS)
    for i, batch in enumerate(batches):
        inputs = (*map(arrive, [lake] * 3, batch, "abc"), lake, Run(f"day-{i}", at(i)))
        if i:
            with crashing(Table, "replace_all", after=True):
                medallion.run_medallion(*inputs)
        medallion.run_medallion(*inputs)
        if not i:
            previous_day_mtimes = get_data_file_mtimes(
                silver_table, f"trending_date={day(-1)}"
            )
    assert (
        get_data_file_mtimes(silver_table, f"trending_date={day(-1)}")
        == previous_day_mtimes
        != {}
    )
    actual = values(
        daily_table.read(), "trending_date", "total_views", "_aggregated_at"
    )
    assert actual == [(day(-1), 1000, at(0)), (BASE_DATE, 7, at(1))]

    specs = (BEST_OBSERVATIONS, *gold.GOLD_TABLES)
    mtimes_before = [get_data_file_mtimes(lake.table(spec)) for spec in specs]
    medallion.run_medallion(*inputs[:4], Run("idle", at(4)))
    assert [get_data_file_mtimes(lake.table(spec)) for spec in specs] == mtimes_before

    full_load_lake = replace(
        lake, root=f"{lake.root}-once", database=f"{lake.database}_once"
    )
    combined_sources = [
        first.union(second).union(third) for first, second, third in zip(*batches)
    ]
    medallion.run_medallion(*combined_sources, full_load_lake, RUN)
    for spec in specs:
        expected_df = (
            full_load_lake.table(spec)
            .read()
            .drop("_processed_at", "_job_name", "_aggregated_at")
        )
        assert_same_rows(spark.table(lake.table(spec).catalog_name), expected_df)


def test_gold_catches_up_once_quality_gate_passes(spark, lake):
    def run_batch(job_name: str, *records: dict) -> list:
        sources = (flat(spark, *records), responses(spark), category_files(spark))
        medallion.run_medallion(*sources, lake, Run(job_name, at()))
        return values(
            lake.table(gold.TRENDING_ANALYTICS).read(), "trending_date", "total_views"
        )

    outlier = {"trending_date": "24.21.04", "views": str(10**11)}
    assert run_batch("first", *[{"video_id": f"v{i}"} for i in range(10)]) == [
        (BASE_DATE, 1000)
    ]
    assert run_batch("refused", {"video_id": "late"}, outlier) == [(BASE_DATE, 1000)]
    corrected = outlier | {"views": "5", "arrived_at": at(1)}
    assert run_batch("mended", corrected) == [(BASE_DATE, 1100), (day(1), 5)]
