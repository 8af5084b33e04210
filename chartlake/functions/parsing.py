"""Parse typed values from raw strings. Unparseable input becomes null.

Spark's casts accept more than the source formats allow (tabs, partial dates, any time zone), so
each cast is guarded by a regex. Results are the same with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, regexp_replace, trim, when

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_TRUE_VALUES = ("true", "t", "yes", "y", "1")
_FALSE_VALUES = ("false", "f", "no", "n", "0")
_DOTTED_DATE_PATTERN = r"\A(\d\d)\.(\d\d)\.(\d\d)\z"
_DATE_PART_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_DATE_PATTERN = rf"\A{_DATE_PART_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PART_PATTERN}T\d\d:\d\d:\d\d(\.\d+)?(Z|\+00:00)\z"


def read_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign, ignoring surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def read_flag(text: Column) -> Column:
    """Parse a boolean, ignoring case and surrounding spaces."""
    normalized = lower(trim(text))
    return when(normalized.isin(*_FALSE_VALUES), False).when(
        normalized.isin(*_TRUE_VALUES), True
    )


def read_dotted_day(text: Column) -> Column:
    """Parse a date in the flat export's `yy.dd.MM` format, where the day precedes the month."""
    iso_text = regexp_replace(text, _DOTTED_DATE_PATTERN, "20$1-$3-$2")
    return when(text.rlike(_DOTTED_DATE_PATTERN), iso_text.try_cast("date"))


def read_iso_day(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def read_any_day(text: Column) -> Column:
    """Parse a date in either `yy.dd.MM` or `yyyy-MM-dd` format."""
    return coalesce(read_dotted_day(text), read_iso_day(text))


def read_instant(text: Column) -> Column:
    """Parse an ISO 8601 UTC timestamp. Seconds are required and may be fractional."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def normalize_region(region: Column | str = "region") -> Column:
    """Trim and lowercase a region code to match the format stored in Silver."""
    return lower(trim(region))
