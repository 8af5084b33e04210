"""Extract tags, words and URL hosts from free text, and build label arrays."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    transform,
    when,
)

# Placeholder that the flat export uses for videos with no tags.
_NO_TAGS_PLACEHOLDER = "[none]"
# Matches one pipe-delimited tag, excluding surrounding spaces and quotes.
_TAG_PATTERN = r'[^| "](?:[^|]*[^| "])?'
_WORD_PATTERN = r"[\p{L}\p{M}]{2,}"
# Capture the host in a lookahead, because the next URL may start inside it.
_LINK_HOST_PATTERN = r"(?i)https?://(?=([a-z0-9.-]+))"


def tag_set(tags: Column | str) -> Column:
    """Split a pipe-delimited string into distinct, unquoted, lowercase tags."""
    parsed_tags = regexp_extract_all(lower(tags), lit(_TAG_PATTERN), 0)
    return array_except(parsed_tags, array(lit(_NO_TAGS_PLACEHOLDER)))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words of two or more letters in any script, preserving order."""
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def link_hosts(text: Column | str) -> Column:
    """Extract the distinct URL hosts from text, stripping trailing dots and a leading `www.`."""

    def normalize_host(host: Column) -> Column:
        return regexp_replace(rtrim(lower(host), lit(".")), r"\Awww\.", "")

    hosts = transform(
        regexp_extract_all(text, lit(_LINK_HOST_PATTERN), 1), normalize_host
    )
    return array_except(hosts, array(lit("")))


def get_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the labels whose condition is true."""
    labels = [when(conditions[label], label) for label in sorted(conditions)]
    return array_compact(array(*labels))
