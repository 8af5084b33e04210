"""Ratios and percentages, computed in floating point to avoid integer overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, try_multiply, when


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null if `denominator` is 0."""
    return try_divide(numerator, denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def total_engagements() -> Column:
    """Return the sum of a row's likes, dislikes and comments."""
    return col("likes").cast("double") + col("dislikes") + col("comment_count")


def per_hundred_views(metric: Column | str) -> Column:
    """Return `metric` per 100 views, rounded to four decimals, or 0 unless views are positive."""
    return when(col("views") > 0, F.round(percent(metric, "views"), 4)).otherwise(0.0)
