"""Tests for the rules of the standard, strict and lenient Silver loads."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, rand

from chartlake.jobs import silver
from chartlake.jobs.run import Run
from chartlake.plans import silver as plan
from chartlake.plans.observations import build_observations
from chartlake.quality.faults import QualityError, require_no_faults
from chartlake.schemas import COUNT_COLUMNS, FLAG_COLUMNS
from chartlake.sources.dataset import Dataset
from tests.comparison import assert_same_rows
from tests.files import get_data_file_mtimes
from tests.plans import capture_shuffle_rows
from tests.rows import BASE_DATE, at, day, flat, item, responses, stored, values

RUN = Run("nightly", at(30))


def get_accepted_records(records_df, polls_df):
    return plan.get_accepted_rows(
        plan.deduplicate_and_validate(build_observations(records_df, polls_df))
    )


def test_deduplication_keeps_entire_top_ranked_row_per_key(spark):
    records_df = flat(
        spark,
        {"video_id": "both", "arrived_at": at(99), "tags": "lost"},
        {"video_id": "exported", "views": "1", "arrived_at": at(2)},
        {"video_id": "exported", "views": "2", "arrived_at": at(2), "region": " US "},
        {"video_id": "exported", "views": "3", "arrived_at": at(1)},
    )
    polls_df = responses(
        spark,
        {"items": [item("both", "4")], "polled_at": at(12)},
        {"items": [item("both", "5"), item("both", "6")], "polled_at": at(12)},
        {"items": [item("both", "7")], "polled_at": at(6), "arrived_at": at(99)},
    )
    actual = values(
        get_accepted_records(records_df, polls_df), "video_id", "views", "tags"
    )
    assert actual == [("both", 5, None), ("exported", 2, None)]


def test_missing_api_fields_get_default_values(spark):
    polls_df = responses(
        spark, {"items": [item(views="n/a"), None]}, {"items": []}, {"items": None}
    )
    actual = values(
        get_accepted_records(flat(spark), polls_df),
        *COUNT_COLUMNS,
        *FLAG_COLUMNS,
        "engagement_rate",
    )
    assert actual == [(0, 0, 0, 0, False, False, False, 0.0)]


def test_silver_is_independent_of_row_order_partitioning_and_duplicates(spark, folders):
    dataset = Dataset(spark, folders["awkward"])
    source_dfs = (dataset.raw_statistics, dataset.raw_responses)
    shuffled_dfs = [
        df.union(df).repartition(7).sortWithinPartitions(rand(1)) for df in source_dfs
    ]
    assert_same_rows(
        get_accepted_records(*shuffled_dfs), get_accepted_records(*source_dfs)
    )


def test_load_idempotently_writes_quarantine_profile_and_audit_columns(
    spark, lake, caplog
):
    records_df = flat(
        spark,
        {"video_id": "good", "title": None},
        {"video_id": None},
        {"video_id": "undated", "trending_date": "24.31.04"},
        {"video_id": "undated", "trending_date": "2024-04-20"},
        {"video_id": "negative", "views": "5"},
        {"video_id": "negative", "views": "-1"},
    )
    for _ in range(2):
        table = silver.load_silver(records_df, responses(spark), lake, RUN)
    catalog_rows = values(
        spark.table(table.catalog_name), "video_id", "_processed_at", "_job_name"
    )
    assert catalog_rows == [("good", at(30), "nightly")]
    assert {file.parent.name for file in get_data_file_mtimes(table)} == {"region=us"}
    assert values(lake.table(silver.QUARANTINE).read(), "reason", "raw_date") == [
        ("invalid_date", "2024-04-20"),
        ("invalid_date", "24.31.04"),
        ("negative_views", "24.20.04"),
    ]
    profile_columns = (
        "observations",
        "null_video_ids",
        "null_titles",
        "negative_views",
        "warn",
    )
    assert values(lake.table(silver.INPUT_PROFILE).read(), *profile_columns) == [
        (6, 1, 1, 1, True)
    ]
    assert "1 observations with null_video_ids" in caplog.text
    assert "1 observations with negative_views" in caplog.text


def test_merge_ranks_new_partition_rows_only_once(spark, lake):
    def merge(*records: dict) -> None:
        silver.merge_observations(
            build_observations(flat(spark, *records), responses(spark)), lake, RUN
        )

    merge({"video_id": "kept"}, {"video_id": "corrected"})
    next_day_records = [
        {"video_id": f"v{n}", "trending_date": "24.21.04"} for n in range(1000)
    ]
    with capture_shuffle_rows(spark) as shuffle_row_counts:
        merge(
            {"video_id": "corrected", "views": "7", "arrived_at": at(1)},
            *next_day_records,
        )
    # One shuffle ranks the rows; the other repartitions them by date to limit the file count.
    assert sum(count >= len(next_day_records) for count in shuffle_row_counts) == 2
    df = lake.table(silver.BEST_OBSERVATIONS).read()
    is_base_date = col("trending_date") == BASE_DATE
    assert values(df.filter(is_base_date), "video_id", "views") == [
        ("corrected", 7),
        ("kept", 100),
    ]
    assert df.filter(~is_base_date).count() == len(next_day_records)


def test_final_validation_reports_every_violation_type(spark):
    invalid_df = stored(
        spark, {"video_id": None}, {"trending_date": None}, {"views": -1}, {}
    )
    expected = "null_ids: 1, null_dates: 1, negative_views: 1, repeated_keys: 1"
    with pytest.raises(QualityError, match=expected):
        require_no_faults(invalid_df)
    require_no_faults(stored(spark))


def test_final_validation_aborts_load_when_rules_miss_invalid_row(spark, lake):
    disabled_rules = mock.patch.object(
        plan, "rejection_reason", lambda: lit(None).cast("string")
    )
    with disabled_rules, pytest.raises(QualityError, match="negative_views: 1"):
        silver.load_silver(flat(spark, {"views": "-1"}), responses(spark), lake, RUN)
    assert not get_data_file_mtimes(lake.table(silver.SILVER))


def test_strict_load_blocks_only_regions_that_fail_validation(spark, lake):
    records_df = flat(
        spark,
        {"region": "ca", "trending_date": "soon"},
        {"region": "ca"},
        {"region": "gb", "views": "-1"},
        {"region": "us", "views": "-1"},
        {"region": "us", "video_id": None, "trending_date": "soon"},
    )
    outcomes_df = silver.load_silver_strictly(
        records_df, responses(spark, {}), lake, RUN
    )
    expected = {"ca": "invalid_dates", "gb": "negative_views", "us": "published"}
    assert dict(values(outcomes_df, "region", "outcome")) == expected
    assert lake.table(silver.SILVER).partitions() == {("us",)}


def test_lenient_flat_load_keeps_invalid_rows_and_warns(spark, lake, caplog):
    records_df = flat(
        spark,
        {"video_id": "iso", "trending_date": "2024-04-20", "title": None},
        {"video_id": "negative", "views": "-1"},
        {"video_id": "undated", "trending_date": "soon"},
        {"video_id": "elsewhere", "region": "US"},
    )
    table = silver.load_single_source(records_df, lake, RUN)
    actual = values(
        spark.table(table.catalog_name), "video_id", "trending_date", "views"
    )
    assert actual == [
        ("iso", BASE_DATE, 100),
        ("negative", BASE_DATE, -1),
        ("undated", None, 100),
    ]
    assert "1 rows with null_titles" in caplog.text
    assert "1 rows with negative_views" in caplog.text
    assert "null_channels" not in caplog.text


def test_lenient_nested_load_keeps_tags_and_uses_run_date(spark, lake):
    tagged_item = item(
        "a", tags=["x", None, "Y z"], thumbnails={"default": {"url": "pic"}}
    )
    table = silver.load_single_source(
        responses(spark, {"items": [tagged_item, item("b")]}), lake, RUN
    )
    actual = values(table.read(), "video_id", "trending_date", "tags", "thumbnail_link")
    assert actual == [("a", day(1), "x, Y z", "pic"), ("b", day(1), "", None)]


def test_lenient_load_does_not_rewrite_unaffected_partitions(spark, lake):
    table = silver.load_single_source(
        flat(spark, {}, {"trending_date": "24.19.04"}), lake, RUN
    )
    unaffected_mtimes = get_data_file_mtimes(
        table, f"region=us/trending_date={day(-1)}"
    )
    silver.load_single_source(
        flat(spark, {"video_id": "new"}, {"trending_date": ""}), lake, RUN
    )
    actual = values(spark.table(table.catalog_name), "trending_date", "video_id")
    assert actual == [(None, "v"), (day(-1), "v"), (BASE_DATE, "new"), (BASE_DATE, "v")]
    assert (
        get_data_file_mtimes(table, f"region=us/trending_date={day(-1)}")
        == unaffected_mtimes
        != {}
    )


def test_lenient_load_without_matching_input_writes_nothing(spark, lake):
    silver.load_single_source(flat(spark, {"region": "de"}), lake, RUN)
    assert not Path(lake.root).exists()
