"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Uses only built-in Spark functions. A text is shuffled only if its hash may be duplicated, and then
only once per task that contains it, so heavily duplicated texts do not cause skew.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    md5,
    struct,
    unhex,
)

from chartlake.llm.documents import pack_rows, text_or_empty
from chartlake.operators.dedup import first_per_key
from chartlake.operators.joins import split_by_key_bitmap
from chartlake.sources.scratch import materialize, staged

KeepStrategy = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]

_KEEP_ID_AGGREGATES = {"smallest": F.min, "largest": F.max}
_KEEP_SORT_ORDERS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}


def md5_bytes(text: Column) -> Column:
    """Return the MD5 digest of `text` as a 16-byte binary column."""
    return unhex(md5(text))


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    carry: Sequence[str] = (),
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `carry` columns for each document.

    Texts are compared byte for byte, with null treated as empty. `keep_id` is the smallest or
    largest id in the duplicate group, and is null only if all its ids are null. A row that appears
    twice counts twice in `group_size`, and both copies get the same result.
    """
    hashed = docs.select(
        struct("doc_id", *carry).alias("row"),
        content_hash(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )
    doc_digests = materialize(hashed.drop("text"))
    with staged(_find_duplicate_digests(doc_digests)) as duplicate_digests:
        groups = materialize(
            _group_identical_texts(
                split_by_key_bitmap(hashed, duplicate_digests, "digest")[0], keep
            ).drop("text")
        )
    collisions = _find_duplicate_digests(groups)
    if collisions.isEmpty():
        grouped = doc_digests.join(groups, "digest", "left")
    else:
        # Colliding digests map to several distinct texts, so the join key must include the text.
        ambiguous = hashed.join(collisions, "digest", "semi")
        by_text = ambiguous.join(
            materialize(_group_identical_texts(ambiguous, keep)), ["digest", "text"]
        )
        by_hash = doc_digests.join(collisions, "digest", "anti").join(
            groups, "digest", "left"
        )
        grouped = by_hash.unionByName(by_text.drop("text"))
    keep_id = coalesce("keep_id", "row.doc_id")
    return grouped.select(
        "row.doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("row.doc_id")).alias("kept"),
        *(col("row")[name].alias(name) for name in carry),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Deduplicate `docs` by text, retaining the row that `find_exact_duplicates` marks as kept.

    Retained rows are unchanged. Ties on both text and id are broken arbitrarily.
    """
    hashed = pack_rows(docs, digest=content_hash(text_or_empty()))
    candidates, unique = split_by_key_bitmap(
        hashed, materialize(_find_duplicate_digests(hashed)), "digest"
    )
    dedup_keys = ["digest", text_or_empty("row.text")]
    deduplicated = first_per_key(
        candidates, dedup_keys, [_KEEP_SORT_ORDERS[keep]("row.doc_id")]
    )
    return deduplicated.unionByName(unique).select("row.*")


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    return df.groupBy("digest").count().filter(col("count") > 1).select("digest")


def _group_identical_texts(df: DataFrame, keep: KeepStrategy) -> DataFrame:
    return df.groupBy("digest", "text").agg(
        _KEEP_ID_AGGREGATES[keep]("row.doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    )
