"""Extract URL aliases declared by canonical links and meta refresh redirects."""

import html
import re
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, make_valid_utf8

from chartlake.llm.arrays import map_texts

# Also match comments, scripts and styles so that tags inside them are skipped.
_TAG_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1|\Z)|<(link|meta|base)\s([^<>]*)>",
    re.I | re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?"""
)
_REFRESH_TARGET_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.I
)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return the `source` and `target` URL of each canonical link and meta refresh in `pages`.

    Relative targets are resolved. Rows with null `url` or `html` and malformed targets are skipped.
    """
    targets = map_texts(
        _extract_targets_batch, "array<string>", col("html"), make_valid_utf8("url")
    )
    candidate_pages = pages.filter(
        isnotnull("url") & col("html").rlike("(?i)canonical|refresh")
    )
    return candidate_pages.select(
        col("url").alias("source"), explode(targets).alias("target")
    )


def _extract_targets_batch(pages: list[bytes], urls: pa.Array) -> pa.Array:
    targets_per_page = map(
        _extract_targets,
        (page.decode(errors="replace") for page in pages),
        urls.to_pylist(),
    )
    return pa.array(map(list, targets_per_page), pa.list_(pa.string()))


def _extract_targets(page: str, base: str) -> Iterator[str]:
    for _, tag, attr_text in _TAG_PATTERN.findall(page):
        attr_matches = reversed(_ATTRIBUTE_PATTERN.findall(attr_text))
        attrs = {
            name.lower(): html.unescape("".join(value)).strip()
            for name, *value in attr_matches
        }
        with suppress(ValueError):
            match tag.lower():
                case "base" if attrs.get("href"):
                    base = urljoin(base, attrs["href"])
                case "link" if "canonical" in attrs.get("rel", "").lower().split():
                    if attrs.get("href"):
                        yield urljoin(base, attrs["href"])
                case "meta" if attrs.get("http-equiv", "").lower() == "refresh":
                    if refresh_match := _REFRESH_TARGET_PATTERN.match(
                        attrs.get("content", "")
                    ):
                        yield urljoin(base, refresh_match[1].strip())
