"""Adapters for Bronze tables created by external tools, such as a crawler over the raw files.

These tables have inferred types, partition columns named `date` and `hour`, and no delivery
metadata. Missing IDs are generated by hashing row content, which keeps tie-breaking
deterministic across runs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    timestamp_seconds,
    xxhash64,
)

from chartlake.functions.parsing import read_instant
from chartlake.schemas import FLAT_COLUMNS, KEY, RAW_RESPONSES, RAW_STATISTICS


def to_raw_statistics(df: DataFrame) -> DataFrame:
    """Conform a table of flat records to the `raw_statistics` schema."""
    _require_columns(df, *KEY)
    defaults = {
        "record_id": xxhash64(*FLAT_COLUMNS),
        "arrived_at": timestamp_seconds(lit(0)),
    }
    return _with_defaults(df.to(RAW_STATISTICS), defaults, given=df.columns)


def to_raw_responses(df: DataFrame) -> DataFrame:
    """Conform a table of polled charts to the `raw_responses` schema."""
    df = df.withColumnsRenamed(
        {
            name: f"poll_{name}"
            for name in ("date", "hour")
            if f"poll_{name}" not in df.columns
        }
    )
    _require_columns(df, "items", "region", "poll_date")
    hour = lpad(coalesce("poll_hour", lit("")), 2, "0")
    partition_time = read_instant(concat("poll_date", lit("T"), hour, lit(":00:00Z")))
    defaults = {
        "polled_at": coalesce(partition_time, timestamp_seconds(lit(0))),
        "arrived_at": col("polled_at"),
        "response_id": xxhash64("region", "polled_at", "items"),
    }
    return _with_defaults(df.to(RAW_RESPONSES), defaults, given=df.columns)


def _require_columns(df: DataFrame, *names: str) -> None:
    if missing := [name for name in names if name not in df.columns]:
        raise ValueError(f"The Bronze table lacks the columns {', '.join(missing)}.")


def _with_defaults(
    df: DataFrame, defaults: dict[str, Column], given: list[str]
) -> DataFrame:
    for name, default in defaults.items():
        if name not in given:
            df = df.withColumn(name, default)
    return df
