"""Exact ranks and medians in groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    when,
)

from chartlake.operators.dedup import Columns
from chartlake.operators.joins import null_safe_join
from chartlake.sources.scratch import materialize

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Half-width of the quantile range around the median that is sorted exactly.
_QUANTILE_MARGIN = 3 / _QUANTILE_ACCURACY


def with_rank(
    df: DataFrame, group_by: Sequence[str], order: Columns, rank_column: str
) -> DataFrame:
    """Add a 1-based rank within each group. `order` must have no ties.

    A window function would sort each group in a single task. Instead, rows are range-partitioned,
    sorted and numbered within each partition, then offset by their group's row count in preceding
    partitions. If `group_by` is empty, rows are ranked globally.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order)
        .sortWithinPartitions(*group_by, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    running_count = F.sum("_size").over(Window.partitionBy(*group_by).orderBy("_slice"))
    offset = running_count - col("_last")
    offsets = (
        partitioned.groupBy(*group_by, "_slice")
        .agg(count("*").alias("_size"), F.max("_row").alias("_last"))
        .select(*group_by, "_slice", offset.alias("_shift"))
    )
    ranked = null_safe_join(partitioned, offsets, [*group_by, "_slice"])
    return ranked.select(*df.columns, (col("_row") + col("_shift")).alias(rank_column))


def compute_exact_medians(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Compute each group's `size` and the exact `median` of a non-null column. Reads `df` twice.

    Spark's built-in median collects all of a group's values in one task. Instead, a quantile sketch
    first finds bounds that are guaranteed to contain the median. Values outside the bounds are only
    counted, leaving less than 0.1% of a large group to be sorted.
    """
    value = col(value_column)
    bounds = percentile_approx(
        value, [0.5 - _QUANTILE_MARGIN, 0.5 + _QUANTILE_MARGIN], _QUANTILE_ACCURACY
    )
    is_large = count("*") >= _QUANTILE_ACCURACY
    group_bounds = materialize(
        df.groupBy(*group_by).agg(
            when(is_large, bounds[0]).alias("_low"),
            when(is_large, bounds[1]).alias("_high"),
        )
    )
    clamped = least(greatest(value, "_low"), "_high")
    counts = (
        null_safe_join(df, group_bounds, group_by)
        .groupBy(*group_by, clamped.alias(value_column))
        .count()
    )
    group_window = Window.partitionBy(*group_by)
    cumulative = counts.withColumns(
        {
            "size": F.sum("count").over(group_window),
            "_up_to": F.sum("count").over(group_window.orderBy(value_column)),
        }
    )
    size = col("size")
    running_count = col("_up_to")
    median_rows = cumulative.filter(
        (2 * running_count >= size) & (2 * (running_count - col("count")) <= size)
    )
    return median_rows.groupBy(*group_by).agg(
        F.max(size).alias("size"), avg(value).alias("median")
    )
