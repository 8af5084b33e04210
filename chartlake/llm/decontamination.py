"""Detect documents that contain exact or approximate matches of benchmark items.

Texts are normalized before comparison: they are case-folded, and each run of non-alphanumeric ASCII
characters is collapsed to one space. Edit distance is measured on the normalized UTF-8 bytes.
Distinct benchmark items are indexed in blocks of bounded size, and each block is sent to every task
to avoid shuffling documents. LSH over the CGK embeddings of item-sized windows generates candidate
positions, which are verified by exact edit distance.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    inline,
    isnotnull,
    lit,
    sha2,
    struct,
    unhex,
    zeroifnull,
)

from chartlake.llm.arrays import map_texts
from chartlake.llm.cgk import (
    MAX_PATTERN,
    MIN_PATTERN,
    STRIDE,
    CgkIndex,
    walks_for_recall,
)
from chartlake.llm.documents import select_key_and_text, exclude_documents
from chartlake.sources.scratch import materialize, staged

_SEPARATOR_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_MATCHES_DDL = "array<struct<digest binary, edit_distance int>>"
_MATCH_ARROW_TYPE = pa.struct([("digest", pa.binary()), ("edit_distance", pa.int32())])


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    A match is a substring within `edit_rate` edits per byte of the whole item. Exact matches are
    always found. The number of LSH repetitions is calibrated to reach `recall` on sampled items
    with the maximum number of edits applied. Null items and items shorter than `min_bytes` are
    ignored because they are not evidence of contamination. The corpus is scanned once per
    `block_bytes` of distinct items.
    """

    edit_rate: float = 0.05
    recall: float = 0.95
    min_bytes: int = 24
    block_bytes: int = 2**19

    def __post_init__(self) -> None:
        if self.min_bytes < MIN_PATTERN or not 0 <= self.edit_rate < 0.5:
            raise ValueError(
                f"Items need {MIN_PATTERN} bytes, and an edit rate under a half."
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `item_id` and minimum `edit_distance` per matching document and item row.

    `benchmark` must have `item_id` and `text` columns. Empty and null documents never match.
    """
    items = _items(benchmark, config)
    matches = _find_matches(docs, items, config).join(items, "digest")
    return matches.select("key.doc_id", "item_id", "edit_distance")


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the count of matched `items` per row of `docs`.

    `item_id` and `edit_distance` describe the closest match, with ties broken by smallest id, and
    are null if nothing matches. Items are distinct if their id or normalized text differs. Items
    with the same text are aggregated before the join, rather than each joined to the documents.
    """
    items = _items(benchmark, config)
    item_id = struct("item_id")
    item_counts = items.groupBy("digest").agg(
        F.min(item_id)["item_id"].alias("item_id"),
        count_distinct(item_id).alias("items"),
    )
    closest = F.min(struct("edit_distance", "item_id")).alias("closest")
    with staged(item_counts) as item_counts:
        matches = (
            _find_matches(docs, items, config).distinct().join(item_counts, "digest")
        )
        doc_stats = materialize(
            matches.groupBy("key").agg(closest, F.sum("items").alias("items"))
        )
    return (
        select_key_and_text(docs)
        .join(doc_stats, "key", "left")
        .select(
            "key.doc_id",
            isnotnull("items").alias("contaminated"),
            zeroifnull("items").alias("items"),
            "closest.item_id",
            "closest.edit_distance",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of `docs` that contain a benchmark item, leaving the rest unchanged."""
    return exclude_documents(
        docs, _find_matches(docs, _items(benchmark, config), config).select("key")
    )


def _items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return `item_id`, normalized `item` and its `digest` for items of at least `min_bytes`."""

    def normalize_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(map(normal_form, texts), pa.binary())

    item = map_texts(normalize_batch, "binary", col("text")).alias("item")
    items = materialize(benchmark.select(col("item_id").cast("long"), item))
    valid_items = items.filter(F.length("item") >= config.min_bytes)
    return valid_items.withColumn("digest", unhex(sha2("item", 256)))


def _find_matches(docs: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the document `key`, item `digest` and `edit_distance` of each match."""
    texts = select_key_and_text(docs)
    match_exprs = (
        map_texts(_ItemBlock(block, config).search, _MATCHES_DDL, col("text"))
        for block in _iter_item_blocks(items, config.block_bytes)
    )
    block_matches = [
        materialize(texts.select("key", inline(expr))) for expr in match_exprs
    ]
    empty_df = texts.limit(0).select("key", inline(lit(None).cast(_MATCHES_DDL)))
    return reduce(DataFrame.union, block_matches or [empty_df])


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[bytes, bytes]]]:
    """Stream distinct (digest, normalized text) pairs to the driver, one block at a time."""
    # Sort by length so that items in the same block share window sizes.
    sorted_items = (
        items.select("digest", "item").distinct().orderBy(F.length("item"), "item")
    )
    block, size = [], 0
    for digest, item in sorted_items.toLocalIterator():
        block.append((bytes(digest), bytes(item)))
        size += len(item)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def normal_form(text: bytes) -> bytes:
    """Normalize UTF-8 text for comparison by case-folding it and collapsing separators."""
    folded = text.decode(errors="replace").casefold().encode()
    return b" ".join(folded.translate(_SEPARATOR_TRANSLATION_TABLE).split())


class _ItemBlock:
    """A block of benchmark items and their CGK index.

    Long items are indexed in sections. By the pigeonhole principle, every match has a section with
    at most its proportional share of the edits. Candidates are verified against the whole item.
    """

    def __init__(self, items: list[tuple[bytes, bytes]], config: MatchConfig):
        self._items = items
        self._edit_rate = config.edit_rate
        self._sections, patterns = [], []
        for item_index, (_, item) in enumerate(items):
            bounds = np.linspace(
                0, len(item), (len(item) - 1) // MAX_PATTERN + 2
            ).astype(int)
            for start, end in pairwise(bounds.tolist()):
                self._sections.append((item_index, start))
                patterns.append(item[start:end])
        walks = walks_for_recall(patterns, config.edit_rate, config.recall)
        self._index = CgkIndex(patterns, config.edit_rate, walks)

    def search(self, texts: list[bytes]) -> pa.Array:
        texts, candidates = list(map(normal_form, texts)), defaultdict(set)
        for row, section, start in self._index.candidates(texts):
            item_index, offset = self._sections[section]
            candidates[row, item_index].add(start - offset)
        matches = [[] for _ in texts]
        for (row, item_index), starts in sorted(candidates.items()):
            digest, item = self._items[item_index]
            max_edits = int(len(item) * self._edit_rate)
            windows = _merge_candidate_windows(
                sorted(starts), len(item), max_edits + 4 * STRIDE
            )
            spans = [texts[row][window] for window in windows]
            if any(item in span for span in spans):
                matches[row].append((digest, 0))
            elif (
                edits := min(min_substring_edit_distance(item, span) for span in spans)
            ) <= max_edits:
                matches[row].append((digest, edits))
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))


def _merge_candidate_windows(starts: list[int], length: int, slack: int) -> list[slice]:
    """Pad each window by `slack` on both sides and merge overlaps. `starts` must be ascending."""
    windows = []
    for start in starts:
        overlaps = windows and start - slack <= windows[-1].stop
        window_start = windows.pop().start if overlaps else max(start - slack, 0)
        windows.append(slice(window_start, start + length + slack))
    return windows


def min_substring_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    Uses Myers's bit-vector algorithm (1999), which encodes each column of the distance matrix as
    two bit vectors: the rows with positive and with negative vertical deltas.
    """
    match_masks = [0] * 256
    for row, byte in enumerate(pattern):
        match_masks[byte] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) >> 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for byte in text:
        match_mask = match_masks[byte]
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_bit:
            distance += 1
        elif horiz_neg & last_row_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance
