"""Encode and decode object keys, and extract Hive-style `name=value` partition values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)

UNKNOWN_REGION = "unknown"
# Spark's placeholder in directory names for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# (pattern, replacement) pairs that escape paths Hadoop cannot address or treats as hidden, and
# prevent path traversal. Every file and no directory ends in `.csv`, so readers can filter on the
# extension and one key can be a prefix of another. A bare percent sign, which no other escape
# produces, marks inserted text.
_FILE_NAME_ESCAPES = (
    ("%", "%25"),
    (":", "%3A"),
    (r"(?<![^/])\.", "%2E"),
    (r"(?<![^/])_", "%5F"),
    (r"(?i)\.(?=csv/)", "%2E"),
    (r"(?i)(?<!\.csv)\z", "%.csv"),
    (r"(?<![^/])(?![^/])", "%"),
)


def decode_notice_key(key: Column) -> Column:
    """URL-decode a storage notification key. `+` becomes a space; malformed escapes are kept."""
    return url_decode(regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25"))


def decode_path(path: Column) -> Column:
    """Percent-decode a path, treating `+` as a literal character."""
    return decode_notice_key(replace(path, lit("+"), lit("%2B")))


def file_name_for(key: Column) -> Column:
    """Encode a CSV export's object key as a safe relative path. Ordinary keys are unchanged."""
    for pattern, replacement in _FILE_NAME_ESCAPES:
        key = regexp_replace(key, pattern, replacement)
    return key


def key_for(file_name: Column) -> Column:
    """Decode a path produced by `file_name_for` back to its object key."""
    return decode_path(regexp_replace(file_name, r"(?<![^/])%(?![^/])|%\.csv\z", ""))


def extract_partition_value(path: Column, name: str) -> Column:
    """Extract the value of the first `name=value` path segment, or null if missing or empty."""
    return nullif(regexp_extract(path, rf"(?:\A|/){name}=([^/]*)", 1), lit(""))


def extract_decoded_partition_value(file_name: Column, name: str) -> Column:
    """Extract and decode a partition value from a file path, as the writer may have escaped it."""
    return decode_path(
        regexp_replace(
            extract_partition_value(file_name, name),
            rf"\A{HIVE_DEFAULT_PARTITION}\z",
            "",
        )
    )


def region_of(key: Column) -> Column:
    """Return an object key's region partition value, preserving case, or `unknown` if missing."""
    return coalesce(extract_partition_value(key, "region"), lit(UNKNOWN_REGION))
