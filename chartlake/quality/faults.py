"""Final validation before rows are published to Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, when

from chartlake.schemas import KEY

VIOLATION_TYPES = ("null_ids", "null_dates", "negative_views", "repeated_keys")


class QualityError(RuntimeError):
    """Raised when a data quality gate fails, before any of the gated output is written."""


def count_violations(rows: DataFrame, *group_by: str) -> DataFrame:
    """Count Silver constraint violations, overall or grouped by a subset of the key columns."""
    key_counts = rows.groupBy(*KEY).agg(
        F.count("*").alias("rows"), count_if(col("views") < 0).alias("negative")
    )
    count_exprs = {
        "null_ids": when(isnull("video_id"), col("rows")),
        "null_dates": when(isnull("trending_date"), col("rows")),
        "negative_views": col("negative"),
        "repeated_keys": when(col("rows") > 1, 1),
    }
    return key_counts.groupBy(*group_by).agg(
        *[
            coalesce(F.sum(count_exprs[violation]), lit(0)).alias(violation)
            for violation in VIOLATION_TYPES
        ]
    )


def require_no_faults(
    rows: DataFrame, faults: tuple[str, ...] = VIOLATION_TYPES
) -> None:
    """Raise `QualityError` if any violation in `faults` occurs, listing each type and its count."""
    counts = count_violations(rows).select(*faults).first().asDict()
    summary = ", ".join(
        f"{violation}: {count}" for violation, count in counts.items() if count
    )
    if summary:
        raise QualityError(f"Refusing to publish rows with {summary}.")
