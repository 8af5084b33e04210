"""Tests that sketch and sample estimates match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from chartlake.analytics import queries
from chartlake.quality.queries import quality_gate_sampled
from chartlake.quality.sampling import sample_uniformly
from tests.comparison import run_sql
from tests.rows import values


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def tables(request, folders) -> str:
    return folders[request.param]


def compute_exact_results(data_dir: str, sql: str) -> dict[tuple, tuple]:
    """Run a SQL query and return its rows keyed by the first two columns."""
    rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    return {row[:2]: row[2:] for row in rows}


def test_approx_distinct_reach_is_within_five_percent(spark, tables):
    expected = compute_exact_results(
        tables,
        """
        SELECT region, date_trunc('month', trending_date)::DATE AS month_start,
            count(DISTINCT trending_date), count(DISTINCT video_id), count(DISTINCT channel_title)
        FROM stored_statistics
        WHERE trending_date IS NOT NULL
        GROUP BY CUBE (region, month_start)
        """,
    )
    actual = queries.approx_distinct_reach(spark, tables).collect()
    assert len(actual) == len(expected)
    for row in actual:
        days, *counts = expected[row.region, row.month_start]
        assert row.active_days == days
        assert [row.videos, row.channels] == pytest.approx(counts, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    expected = compute_exact_results(
        tables,
        "SELECT region, category_id, list_sort(list(views)) FROM stored_statistics GROUP BY ALL",
    )
    actual = queries.approx_view_quantiles(spark, tables).collect()
    assert len(actual) == len(expected)
    for row in actual:
        (views,) = expected[row.region, row.category_id]
        assert (row.row_count, row.min_views, row.max_views) == (
            len(views),
            views[0],
            views[-1],
        )
        for quantile, estimate in (
            (0.5, row.p50_views),
            (0.9, row.p90_views),
            (0.99, row.p99_views),
        ):
            assert estimate in views
            assert bisect_left(views, estimate) <= (quantile + 0.005) * len(views) + 1
            assert bisect_right(views, estimate) >= (quantile - 0.005) * len(views) - 1


def test_heavy_hitters_include_all_frequent_tags_and_exclude_rare_ones(spark, tables):
    expected = compute_exact_results(
        tables,
        """
        SELECT region, tag, count(*), (sum(count(*)) OVER (PARTITION BY region))::BIGINT
        FROM (
            SELECT region, unnest(list_distinct(
                [trim(piece, ' "') FOR piece IN string_split(lower(tags), '|')]
            )) AS tag
            FROM stored_statistics
        )
        WHERE tag NOT IN ('', '[none]')
        GROUP BY region, tag
        """,
    )
    actual = {
        row[:2]: row for row in queries.approx_heavy_tags(spark, tables).collect()
    }
    assert {
        key for key, (count, total) in expected.items() if count >= 0.002 * total
    } <= set(actual)
    for key, row in actual.items():
        count, total = expected[key]
        assert row.total_uses == total
        assert count >= 0.001 * total
        assert abs(row.estimated_uses - count) <= 0.0005 * total


def test_sampled_null_rates_are_within_four_standard_errors(spark, tables):
    actual = quality_gate_sampled(spark, tables).collect()
    assert len(actual) == 7
    for row in actual:
        ((row_count, non_null_count),) = compute_exact_results(
            tables, f"SELECT count(*), count({row.column_name}) FROM {row.table_name}"
        )
        null_pct = 100 * (row_count - non_null_count) / max(row_count, 1)
        margin = (
            4 * math.sqrt(null_pct * (100 - null_pct) / 10_000)
            if row_count > 10_000
            else 1e-9
        )
        assert row.sample_rows == min(row_count, 10_000)
        assert row.null_pct == pytest.approx(null_pct, abs=margin)
        assert row.passed == (row.null_pct <= 5)


def test_sample_of_sorted_duplicates_is_uniform_and_deterministic_per_seed(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    spark.range(40_000).select(
        (col("id") / 10_000).cast("int").alias("part")
    ).write.parquet(path)

    def get_sample_counts(seed: int) -> list[int]:
        sample_df = sample_uniformly(spark.read.parquet(path), ["part"], 2_000, seed)
        return [
            count
            for _, count in values(sample_df.groupBy("part").count(), "part", "count")
        ]

    counts = get_sample_counts(seed=1)
    assert sum(counts) == 2_000
    assert counts == pytest.approx([500] * 4, abs=80)
    assert get_sample_counts(seed=1) == counts != get_sample_counts(seed=2)


def test_sampling_ignores_file_names_and_samples_duplicate_files_independently(
    spark, tmp_path
):
    def write_and_sample(folder: str, *file_names: str) -> list[int]:
        (tmp_path / folder).mkdir()
        for file_name in file_names:
            pq.write_table(pa.table({"id": range(5000)}), tmp_path / folder / file_name)
        return values(
            sample_uniformly(spark.read.parquet(str(tmp_path / folder)), ["id"], 200),
            "id",
        )

    sampled_ids = write_and_sample("first", "a", "b")
    assert write_and_sample("second", "y", "x") == sampled_ids
    assert len(set(sampled_ids)) > 190
