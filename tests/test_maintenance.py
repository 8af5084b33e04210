"""Tests for upserts, compaction, backfills and repairs of an existing Silver table."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from chartlake.jobs import gold, maintenance, queries
from chartlake.jobs.purge import purge_videos
from chartlake.jobs.run import Run
from chartlake.jobs.silver import (
    BEST_OBSERVATIONS,
    QUARANTINE,
    SILVER,
    SILVER_BY_DAY,
    SILVER_BY_REGION_DAY,
    load_silver,
    merge_observations,
)
from chartlake.plans import silver as plan
from chartlake.plans.observations import build_observations
from chartlake.quality.faults import QualityError
from chartlake.sources.lake import Table
from chartlake.streaming.silver import APPENDED
from tests.files import crashing, get_data_file_mtimes
from tests.plans import capture_shuffle_bytes
from tests.rows import (
    BASE_DATE,
    at,
    day,
    flat,
    item,
    responses,
    stored,
    values,
    make_videos_with_descriptions,
)

RUN = Run("maintenance", at(30))
VERSIONS = [
    {"views": 1},
    {"views": 2, "_processed_at": at(1)},
    {"views": 1},
    {"region": "gb"},
]
WORDY = make_videos_with_descriptions(100, 10_000)
WORDY_BYTES = 1_000_000


def seed_table(lake, spec, *rows) -> Table:
    table = lake.table(spec)
    table.overwrite_partitions(plan.with_ratios(stored(lake.spark, *rows)))
    return table


def test_upsert_can_be_retried_and_rewrites_only_affected_partitions(spark, lake):
    table = seed_table(
        lake, SILVER_BY_DAY, {}, {"video_id": "kept"}, {"trending_date": day(-1)}
    )
    previous_day_mtimes = get_data_file_mtimes(table, f"trending_date={day(-1)}")
    batch_df = flat(
        spark, {"title": None}, {"video_id": "new"}, {"video_id": "kept", "views": "-1"}
    )
    with crashing(Table, "_publish"):
        maintenance.merge_bronze(batch_df, responses(spark), lake, RUN)
    maintenance.merge_bronze(batch_df, responses(spark), lake, RUN)
    assert values(table.read(), "trending_date", "video_id", "title", "_job_name") == [
        (day(-1), "v", "Title", "earlier"),
        (BASE_DATE, "kept", "Title", "earlier"),
        (BASE_DATE, "new", "Title", "maintenance"),
        (BASE_DATE, "v", None, "maintenance"),
    ]
    assert (
        get_data_file_mtimes(table, f"trending_date={day(-1)}") == previous_day_mtimes
    )
    assert values(lake.table(QUARANTINE).read(), "video_id") == ["kept"]


def test_upsert_shuffles_descriptions_once_and_only_for_affected_dates(spark, tmp_path):
    previous_day_rows = [row | {"trending_date": day(-1)} for row in WORDY]
    tables = {
        "stored_statistics": stored(spark, *WORDY, *previous_day_rows, *VERSIONS),
        "raw_statistics": flat(
            spark, {"video_id": "v0", "views": "7"}, {"video_id": "new"}
        ),
        "raw_responses": responses(spark),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with capture_shuffle_bytes(spark) as shuffle_bytes:
        actual = values(
            queries.silver_upsert(spark, str(tmp_path)), "merge_action", "views"
        )
    assert actual == [
        ("inserted", 100),
        ("kept", 2),
        *[("kept", 100)] * 200,
        ("updated", 7),
    ]
    assert sum(shuffle_bytes) < 1.5 * WORDY_BYTES


def test_upsert_keeps_latest_version_of_existing_rows(spark, lake):
    table = seed_table(lake, SILVER_BY_DAY, *VERSIONS)
    batch_df = flat(spark, {"region": "gb", "views": "7"})
    maintenance.merge_bronze(batch_df, responses(spark), lake, RUN)
    assert values(table.read(), "region", "views") == [("gb", 7), ("us", 2)]


def test_late_observation_shuffles_partition_descriptions_once(spark, lake):
    merge_observations(
        build_observations(flat(spark, *WORDY), responses(spark)), lake, RUN.batch(0)
    )
    late_df = flat(spark, {"video_id": "v0", "views": "7", "arrived_at": at(1)})
    with capture_shuffle_bytes(spark) as shuffle_bytes:
        merge_observations(
            build_observations(late_df, responses(spark)), lake, RUN.batch(1)
        )
    assert values(lake.table(BEST_OBSERVATIONS).read(), "views") == [7] + [100] * 99
    assert sum(shuffle_bytes) < 1.5 * WORDY_BYTES


def test_compaction_rewrites_only_partitions_with_duplicates_and_is_idempotent(lake):
    table = seed_table(lake, SILVER, *VERSIONS)
    gb_mtimes = get_data_file_mtimes(table, "region=gb")
    assert values(maintenance.compact(lake, RUN), "region", "rows_removed") == [
        ("us", 2)
    ]
    assert values(table.read(), "region", "views") == [("gb", 100), ("us", 2)]
    assert get_data_file_mtimes(table, "region=gb") == gb_mtimes
    compacted_mtimes = get_data_file_mtimes(table)
    assert maintenance.compact(lake, RUN).isEmpty()
    assert get_data_file_mtimes(table) == compacted_mtimes


def test_compaction_does_not_shuffle_descriptions_of_unique_keys(lake):
    null_date_rows = [row | {"trending_date": None} for row in VERSIONS]
    table = seed_table(lake, SILVER, *WORDY, *VERSIONS, *null_date_rows)
    with capture_shuffle_bytes(lake.spark) as shuffle_bytes:
        maintenance.compact(lake, RUN)
    assert values(table.read(), "views") == [2, 2] + [100] * 102
    assert sum(shuffle_bytes) < WORDY_BYTES / 4


def test_compaction_empties_superseded_batch_partitions(spark, lake):
    table = lake.table(APPENDED)
    for batch_id, rows in enumerate((VERSIONS[2:], VERSIONS[1:2])):
        table.overwrite_partitions(
            stored(spark, *rows).withColumn("batch", lit(batch_id))
        )
    maintenance.compact(lake, RUN, APPENDED)
    assert values(table.read(), "region", "batch", "views") == [
        ("gb", 0, 100),
        ("us", 1, 2),
    ]


def test_compaction_keeps_original_files_on_row_count_mismatch(lake):
    table = seed_table(lake, SILVER, *VERSIONS)
    mtimes_before = get_data_file_mtimes(table)
    data_loss_patch = mock.patch.object(plan, "latest_versions", lambda df: df.limit(0))
    with data_loss_patch, pytest.raises(
        QualityError, match="Of 3 rows, 0 were kept and 2 removed"
    ):
        maintenance.compact(lake, RUN)
    assert get_data_file_mtimes(table) == mtimes_before


def test_backfill_overwrites_only_partitions_with_valid_input_rows(spark, lake):
    rows = [{"video_id": "gone"}, {"region": "gb"}, {"trending_date": None}]
    table = seed_table(lake, SILVER_BY_REGION_DAY, *rows)
    gb_mtimes = get_data_file_mtimes(table, "region=gb")
    for _ in range(2):
        maintenance.backfill(
            flat(spark, {}, {"region": "gb", "views": "-1"}), lake, RUN
        )
    assert values(table.read(), "region", "trending_date", "video_id", "_job_name") == [
        ("gb", BASE_DATE, "v", "earlier"),
        ("us", None, "v", "earlier"),
        ("us", BASE_DATE, "v", "maintenance"),
    ]
    assert get_data_file_mtimes(table, "region=gb") == gb_mtimes


def test_backfill_rejects_table_not_partitioned_by_region_and_day(spark, lake):
    with pytest.raises(ValueError, match="region and day"):
        maintenance.backfill(flat(spark, {}), lake, RUN, SILVER)


def test_restore_quarantined_inserts_repaired_rows_without_overwriting(spark, lake):
    raw_df = flat(
        spark,
        {"video_id": "delivered", "views": "1"},
        {"video_id": "delivered", "views": "2", "trending_date": "2024-04-20"},
        {"video_id": "iso", "trending_date": " 2024-04-19 "},
        {"video_id": "negative", "views": "-1", "trending_date": "2024-04-20"},
        {"video_id": "hopeless", "trending_date": "24.31.04"},
    )
    responses_df = responses(
        spark, {"items": [item("polled")], "poll_date": "x", "polled_at": at(47)}
    )
    table = load_silver(
        raw_df, responses_df, lake, Run("nightly"), SILVER_BY_REGION_DAY
    )
    with pytest.raises(ValueError, match="its own job name"):
        maintenance.restore_quarantined("nightly", lake, Run("nightly"))
    maintenance.restore_quarantined("nightly", lake, RUN)
    actual = values(table.read(), "video_id", "trending_date", "views")
    assert actual == [
        ("delivered", BASE_DATE, 1),
        ("iso", day(-1), 100),
        ("polled", day(1), 100),
    ]
    assert values(lake.table(QUARANTINE).get(RUN.job_name), "video_id") == ["hopeless"]


def test_purge_can_be_retried_and_deletes_videos_from_silver_and_gold(
    spark, lake, caplog
):
    purged_row = {"video_id": "gone", "channel_title": "Gone", "views": 900}
    null_date_row = purged_row | {"region": "gb", "trending_date": None}
    previous_day_row = {"trending_date": day(-1)}
    table = seed_table(
        lake, SILVER_BY_DAY, purged_row, null_date_row, {}, {}, previous_day_row
    )
    deletes_df = stored(spark, purged_row, purged_row, {"video_id": None})
    gold.refresh_gold(table, None, lake, RUN)
    previous_day_mtimes = get_data_file_mtimes(table, f"trending_date={day(-1)}")
    with crashing(Table, "_publish"):
        purge_videos(deletes_df, None, lake, RUN)
    audit_df = purge_videos(deletes_df, None, lake, RUN)
    assert values(audit_df, *audit_df.columns) == [
        (table_name, *counts)
        for table_name, rows_before, rows_after in (
            ("category_analytics", 2, 2),
            ("channel_analytics", 2, 1),
            ("statistics", 4, 3),
            ("trending_analytics", 2, 2),
        )
        for counts in (("gb", 1, 0, 900, 0), ("us", rows_before, rows_after, 1200, 300))
    ]
    assert (
        get_data_file_mtimes(table, f"trending_date={day(-1)}") == previous_day_mtimes
    )
    all_files_df = spark.read.parquet(*map(str, Path(table.path).rglob("part-*")))
    assert set(values(all_files_df, "video_id")) == {"v"}
    assert values(spark.table(table.catalog_name), "video_id") == ["v"] * 3
    assert "a stopped run left it" in caplog.text
    assert values(lake.table(gold.CHANNEL_ANALYTICS).read(), "rank_in_region") == [1]


def test_purge_does_not_shuffle_descriptions_of_retained_videos(spark, tmp_path):
    silver_df = stored(spark, *WORDY, {"video_error_or_removed": True})
    silver_df.write.parquet(str(tmp_path / "stored_statistics.parquet"))
    with capture_shuffle_bytes(spark) as shuffle_bytes:
        audit_df = queries.removed_video_purge(spark, str(tmp_path))
    silver_audit_df = audit_df.filter("table_name = 'statistics'")
    assert values(silver_audit_df, "rows_before", "rows_after") == [(101, 100)]
    assert sum(shuffle_bytes) < WORDY_BYTES / 4
