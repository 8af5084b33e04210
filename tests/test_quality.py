"""Boundary tests for the data quality gate between Silver and Gold."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from chartlake.jobs.quality import QUALITY_ALERTS, QUALITY_REPORT, run_gate
from chartlake.jobs.run import Run
from chartlake.quality.faults import QualityError
from chartlake.quality.gate import CheckedTable, Thresholds, check_tables
from tests.rows import at, stored, values


def failures(df, as_of=at(1), **thresholds) -> set[tuple[str, str | None]]:
    table = CheckedTable.statistics("statistics", lambda: df)
    result = check_tables(df.sparkSession, [table], as_of, Thresholds(**thresholds))
    return {(check.check_name, check.column_name) for check in result.failures}


@pytest.mark.parametrize(
    ("sound_rows", "odd_row", "expected"),
    [
        (9, {}, set()),
        (8, {}, {("row_count", None)}),
        (19, {"title": None}, set()),
        (18, {"title": None}, {("null_pct", "title")}),
        (9, {"title": ""}, set()),
        (9, {"views": 0}, set()),
        (9, {"views": -1}, {("value_range", "views")}),
        (9, {"views": 50_000_000_000}, set()),
        (9, {"views": 50_000_000_001}, {("value_range", "views")}),
    ],
)
def test_checks_pass_at_threshold_and_fail_beyond_it(
    spark, sound_rows, odd_row, expected
):
    assert failures(stored(spark, odd_row, *[{}] * sound_rows)) == expected


def test_freshness_allows_up_to_48_hours(spark):
    df = stored(spark, {}, {"_processed_at": at(-500)})
    assert failures(df, at(48), min_rows=1) == set()
    assert failures(df, at(48) + timedelta(microseconds=1), min_rows=1) == {
        ("freshness", None)
    }


@pytest.mark.parametrize(
    ("written", "expected"),
    [
        ("2024-01-01T00:00:00Z", {("freshness", None)}),
        ("yesterday", set()),
        (None, set()),
    ],
)
def test_freshness_falls_back_to_ingestion_timestamp_or_is_skipped(
    spark, written, expected
):
    df = stored(spark, {}).drop("_processed_at")
    df = df.withColumn("_ingestion_timestamp", lit(written)) if written else df
    assert failures(df, min_rows=1) == expected


def test_empty_table_fails_only_row_count_and_freshness_checks(spark):
    assert failures(stored(spark)) == {("row_count", None), ("freshness", None)}


def test_missing_column_fails_null_and_schema_checks(spark):
    df = stored(spark, {}).drop("views")
    assert failures(df, min_rows=1) == {("null_pct", "views"), ("schema", None)}


def test_nan_fails_null_check_but_not_range_check(spark):
    df = stored(spark, {}).withColumn("views", lit(float("nan")))
    assert failures(df, min_rows=1) == {("null_pct", "views")}


def test_corrupt_table_fails_gate_without_stopping_other_checks(spark, lake, tmp_path):
    corrupt_path = tmp_path / "damaged.parquet"
    corrupt_path.write_text("made up for the test, and not Parquet")
    tables = [
        CheckedTable("damaged", lambda: spark.read.parquet(str(corrupt_path))),
        CheckedTable.statistics("statistics", lambda: stored(spark, *[{}] * 10)),
    ]
    result = run_gate(tables, lake, Run("gate", at(1)))
    with pytest.raises(QualityError, match="damaged"):
        result.require()
    report_df = lake.table(QUALITY_REPORT).read()
    alerts_df = lake.table(QUALITY_ALERTS).read()
    assert values(report_df, "checks_passed", "checks_total") == [(9, 10)] * 10
    assert values(alerts_df, "table_name", "check_name") == [("damaged", "read_table")]
