"""Window operations over each key's ordered rows: lagged values and runs of equal values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from chartlake.operators.dedup import Columns


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Columns,
    values: Sequence[str],
    period: Column,
) -> DataFrame:
    """Add `previous`, a struct of `values` from the key's preceding row, or null for the first row.

    `period` must be non-decreasing in `order`, e.g. a timestamp truncated to the minute. The lag is
    computed within each period, and only each period's first and last rows go through the window
    over the entire key. This spreads a key with a long, dense history across many tasks.
    """
    lagged = lag(struct(*values))
    period_window = Window.partitionBy(*key, "_period").orderBy(*order)
    windowed = df.withColumn("_period", period).withColumns(
        {
            "previous": lagged.over(period_window),
            "_followed": lead(lit(True)).over(period_window),
        }
    )
    is_interior = isnotnull("previous") & isnotnull("_followed")
    cross_period_lag = lagged.over(Window.partitionBy(*key).orderBy(*order))
    boundary_rows = windowed.filter(~is_interior).withColumn(
        "previous", coalesce("previous", cross_period_lag)
    )
    return (
        windowed.filter(is_interior)
        .unionByName(boundary_rows)
        .drop("_period", "_followed")
    )


def collapse_runs(
    df: DataFrame,
    key: Columns,
    order: Columns,
    values: Sequence[str],
    weight_column: str,
) -> DataFrame:
    """Keep the first row of each run of equal `values`, summing `weight_column` over the run.

    The result can be collapsed again with a coarser key, so a long history can be reduced in
    stages. Values are compared with null-safe equality.
    """
    key_window = Window.partitionBy(*key).orderBy(*order)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    state = struct(*values)
    run_starts = df.withColumns(
        {
            "_starts": ~state.eqNullSafe(lag(state).over(key_window)),
            "_left": F.sum(weight_column).over(full_window)
            - F.sum(weight_column).over(running_window)
            + col(weight_column),
        }
    ).filter("_starts")
    run_weight = col("_left") - lead("_left", default=0).over(key_window)
    return run_starts.withColumn(weight_column, run_weight).drop("_starts", "_left")


def with_version_columns(
    runs: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add SCD Type 2 columns: `version_no`, plus `valid_from` and `valid_to` from `order[0]`."""
    key_window = Window.partitionBy(*key).orderBy(*order)
    return runs.withColumns(
        {
            "version_no": row_number().over(key_window),
            "valid_from": col(order[0]),
            "valid_to": lead(order[0]).over(key_window),
        }
    )
