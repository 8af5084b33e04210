"""Assertions that compare a Spark result with its SQL definition or with another DataFrame."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chartlake.definitions import load_query_sql

SOURCE_TABLES = (
    "raw_statistics",
    "raw_responses",
    "fetch_results",
    "csv_uploads",
    "category_files",
    "stored_statistics",
    "stored_categories",
)
# Spark rounds a double's decimal representation and DuckDB its binary value, so halfway cases can
# differ by one rounding step. Allow that difference for the rounded columns and their averages.
_ROUNDING_TOLERANCES = {
    "like_ratio": 1e-4,
    "engagement_rate": 1e-4,
    "avg_like_ratio": 1e-4,
    "avg_engagement_rate": 1e-4,
    "view_share_pct": 1e-2,
}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result's columns, types and rows match the SQL definition `name`."""
    assert_matches_sql(result, load_query_sql(name), data_dir)


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the result's columns, types and rows match the output of a SQL statement."""
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    assert _get_column_types(actual) == _get_column_types(expected)
    _assert_equal_rows(actual, expected, _ROUNDING_TOLERANCES)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames match on the columns of `expected`, ignoring row order."""
    _assert_equal_rows(
        actual.select(*expected.columns).toArrow(), expected.toArrow(), {}
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"list of {normalize_type(arrow_type.value_type)}"
        return "instant" if getattr(arrow_type, "tz", None) else str(arrow_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[dict]:
    def normalize_value(value):
        return value.timestamp() if isinstance(value, datetime) else value

    def sort_key(row: dict) -> tuple:
        floats = [value for value in row.values() if isinstance(value, float)]
        return (
            repr(
                [normalize_value(v) for v in row.values() if not isinstance(v, float)]
            ),
            floats,
        )

    return sorted(table.to_pylist(), key=sort_key)


def _assert_equal_rows(
    actual: pa.Table, expected: pa.Table, tolerances: dict[str, float]
) -> None:
    def values_match(name: str, left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(
                left, right, rel_tol=1e-9, abs_tol=tolerances.get(name, 0) + 1e-11
            )
        return left == right

    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        mismatches = [
            name
            for name in expected_row
            if not values_match(name, actual_row[name], expected_row[name])
        ]
        assert (
            not mismatches
        ), f"{mismatches} differ:\n  got    {actual_row}\n  wanted {expected_row}"
    assert actual.num_rows == expected.num_rows
