"""Date and time helpers that always use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    lit,
    pmod,
    timestamp_add,
    trunc,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(instant).cast("date")


def format_partition_date(instant: Column | str) -> Column:
    """Format a timestamp as a date partition value (`yyyy-MM-dd`)."""
    return date_format(to_utc_ntz(instant), "yyyy-MM-dd")


def hour_text(instant: Column | str) -> Column:
    """Format a timestamp as an hour partition value (`HH`)."""
    return date_format(to_utc_ntz(instant), "HH")


def ingestion_id(run_at: Column | str) -> Column:
    """Build an ingestion run's ID from its start timestamp."""
    return date_format(to_utc_ntz(run_at), "yyyyMMdd_HHmmss")


def instant_text(instant: Column | str) -> Column:
    """Format a timestamp as a fixed-width ISO 8601 string, so that it sorts chronologically."""
    return date_format(to_utc_ntz(instant), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def period_start(micros: Column, period_micros: int) -> Column:
    """Round a time in microseconds down to a multiple of `period_micros`."""
    return micros - pmod(micros, lit(period_micros))


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")
