"""Substring deduplication using relative Lempel-Ziv parsing against reference blocks.

The whole corpus is the reference. Parsing every document against every block would take quadratic
time, so the corpus is partitioned such that any given window can match in only one block:

1. A window's *seed* is its minimizer, the smallest hash among its word n-grams. Equal windows have
   equal seeds. Consecutive windows that share a seed form a *passage*.
2. Passages whose seed occurs only once cannot match and are filtered out. The rest are deduplicated
   on their 128-bit (seed, digest) key. Up to this point only numbers are shuffled.
3. The text of the remaining passages is partitioned by seed into blocks, and each block is parsed.
4. A skewed seed with too many distinct passages, such as boilerplate in many different contexts,
   would overflow its block. Its passages are reprocessed with whole windows as seeds.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, inline, lit, struct

from chartlake.llm.arrays import (
    expand_ranges,
    map_texts,
    find_run_starts,
    build_struct_lists,
    rebatch_by_key,
)
from chartlake.llm.documents import join_annotations, select_key_and_text
from chartlake.llm.relative_lz import ReferenceBlock
from chartlake.operators.dedup import drop_exact_duplicates
from chartlake.operators.joins import split_by_key_bitmap
from chartlake.sources.scratch import Workspace, materialize, staged

# An odd base for polynomial hashes modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_PASSAGE_KEY = ["seed", "digest"]
_SPAN_SCHEMA = "seed long, digest long, start long, length long"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for finding duplicates: sequences of `window` words that occur at least twice.

    Only `window` affects the result. A larger `seed_words` gives fewer chance seed matches but
    more passages. `block_passages` is the maximum number of passages per seed that a task handles.
    """

    window: int = 35
    seed_words: int = 8
    block_passages: int = 1000

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.window or self.block_passages < 1:
            raise ValueError(
                "A seed has from one word to a whole window, and a block a passage."
            )


def repeated_spans(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return duplicate word spans as `doc_id`, `start` (0-based) and `length`; spans may overlap.

    Every occurrence is reported, including the first and those within a single document.
    """
    return _spans_per_document(select_key_and_text(docs), repeats).select(
        "key.doc_id", inline("spans")
    )


def remove_duplicate_substrings(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove duplicate spans, returning `doc_id`, `n_words`, `n_removed` and `text` per document.

    Words are split on ASCII whitespace and compared without normalization; the remaining words are
    joined by single spaces. Duplicates are detected on the original input only. Null text has no
    words, texts shorter than the window lose none, and duplicate rows match each other.
    """
    texts = select_key_and_text(docs)
    annotated = join_annotations(texts, _spans_per_document(texts, repeats), "key")
    return_type = "n_words long, n_removed long, text binary"
    result = map_texts(_remove_spans, return_type, col("text"), col("spans"))
    cleaned = annotated.select("key.doc_id", result.alias("left")).select(
        "doc_id", "left.*"
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def _spans_per_document(texts: DataFrame, repeats: SubstringDedupConfig) -> DataFrame:
    with Workspace() as scratch:
        spans = _find_duplicate_spans(
            texts.withColumn("copies", lit(1)), repeats, scratch
        )
        span_set = collect_set(struct("start", "length")).alias("spans")
        return materialize(spans.groupBy("key").agg(span_set))


def _find_duplicate_spans(
    texts: DataFrame, repeats: SubstringDedupConfig, scratch: Workspace
) -> DataFrame:
    """Find duplicate spans (`key`, `start`, `length`) given `key`, `text` and a `copies` count."""
    occurrences = _find_shared_seed_passages(texts, repeats, scratch)
    first_occurrence = F.min(struct("key", "start", "length")).alias("place")
    deduplicated = occurrences.groupBy(*_PASSAGE_KEY).agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    passages = scratch.store(
        _with_passage_text(
            deduplicated.select(*_PASSAGE_KEY, "copies", "place.*"), texts
        )
    )
    passage_spans = _parse_in_blocks(passages, repeats, scratch).toDF(
        *_PASSAGE_KEY, "offset", "length"
    )
    text_spans = occurrences.drop("length").join(passage_spans, _PASSAGE_KEY)
    return text_spans.select(
        "key", (col("start") + col("offset")).alias("start"), "length"
    )


def _find_shared_seed_passages(
    texts: DataFrame, repeats: SubstringDedupConfig, scratch: Workspace
) -> DataFrame:
    return_type = "array<struct<seed long, digest long, start long, length long>>"
    passages = map_texts(partial(_split_passages, repeats), return_type, col("text"))
    with staged(texts.select("key", "copies", inline(passages))) as occurrences:
        seed_counts = occurrences.groupBy("seed").agg(F.sum("copies").alias("uses"))
        with staged(seed_counts.filter(col("uses") > 1).select("seed")) as shared_seeds:
            return scratch.store(
                split_by_key_bitmap(occurrences, shared_seeds, "seed")[0].join(
                    shared_seeds, "seed", "semi"
                )
            )


def _with_passage_text(passages: DataFrame, texts: DataFrame) -> DataFrame:
    passage_list = collect_list(
        struct(*_PASSAGE_KEY, "copies", "start", "length")
    ).alias("wanted")
    passages_by_key = materialize(passages.groupBy("key").agg(passage_list))
    source_texts = drop_exact_duplicates(
        split_by_key_bitmap(texts.select("key", "text"), passages_by_key, "key")[0],
        "key",
    )
    return_type = "array<struct<seed long, digest long, copies long, text binary>>"
    extracted = map_texts(
        _extract_passage_text, return_type, col("text"), col("wanted")
    )
    return source_texts.join(passages_by_key, "key").select(inline(extracted))


def _parse_in_blocks(
    passages: DataFrame, repeats: SubstringDedupConfig, scratch: Workspace
) -> DataFrame:
    def parse(df: DataFrame) -> DataFrame:
        blocks = df.repartition("seed").sortWithinPartitions("seed")
        return blocks.mapInArrow(partial(_parse_blocks, repeats.window), _SPAN_SCHEMA)

    if repeats.seed_words == repeats.window:
        return parse(passages)
    seed_counts = passages.groupBy("seed").count()
    skewed_seeds = scratch.store(
        seed_counts.filter(col("count") > repeats.block_passages).select("seed")
    )
    if skewed_seeds.isEmpty():
        return parse(passages)
    skewed_passages = passages.join(skewed_seeds, "seed", "semi")
    skewed_passages = scratch.store(
        skewed_passages.select(struct(*_PASSAGE_KEY).alias("key"), "text", "copies")
    )
    skewed_spans = _find_duplicate_spans(
        skewed_passages, replace(repeats, seed_words=repeats.window), scratch
    )
    regular_spans = parse(passages.join(skewed_seeds, "seed", "anti"))
    return regular_spans.unionByName(skewed_spans.select("key.*", "start", "length"))


class _SequenceHasher:
    """Computes the polynomial hash of any contiguous range of words in constant time."""

    def __init__(self, words: Iterator[bytes]):
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full_like(hashes, _HASH_BASE).cumprod(), out=self._sums[1:]
        )
        self._inverse_powers = np.full_like(
            hashes, pow(_HASH_BASE, -1, 2**64)
        ).cumprod()

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        range_sums = self._sums[starts + lengths] - self._sums[starts]
        return (range_sums * self._inverse_powers[starts]).view(np.int64)


def _split_passages(repeats: SubstringDedupConfig, texts: list[bytes]) -> pa.Array:
    words = [text.split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64)
    text_offsets = np.cumsum(counts) - counts
    hasher = _SequenceHasher(chain.from_iterable(words))
    ngram_hashes = hasher(
        np.arange(counts.sum() - repeats.seed_words + 1), repeats.seed_words
    )
    rows, window_starts = expand_ranges(
        text_offsets, np.maximum(counts - repeats.window + 1, 0)
    )
    seed_positions = _sliding_argmin(
        ngram_hashes, repeats.window - repeats.seed_words + 1
    )[window_starts]
    # Each window in a passage has the seed at a different offset, so no two of them are equal.
    run_starts = find_run_starts(seed_positions)
    lengths = np.diff(run_starts, append=len(window_starts)) + repeats.window - 1
    rows = rows[run_starts]
    starts = window_starts[run_starts]
    key_columns = {
        "seed": ngram_hashes[seed_positions[run_starts]],
        "digest": hasher(starts, lengths),
    }
    return build_struct_lists(
        len(texts),
        rows,
        **key_columns,
        start=starts - text_offsets[rows],
        length=lengths,
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` values."""
    indices, covered = np.arange(len(values)), 1
    while step := min(covered, width - covered):
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        covered = covered + step
    return indices


def _extract_passage_text(texts: list[bytes], wanted: pa.Array) -> pa.Array:
    words = [text.split() for text in texts]
    passages = wanted.flatten()
    rows = wanted.value_parent_indices().to_numpy()
    starts, lengths = (passages.field(name).to_numpy() for name in ("start", "length"))
    ranges = zip(rows.tolist(), starts.tolist(), (starts + lengths).tolist())
    passage_texts = pa.array(
        [b" ".join(words[row][start:end]) for row, start, end in ranges], pa.binary()
    )
    passthrough = {name: passages.field(name) for name in (*_PASSAGE_KEY, "copies")}
    return build_struct_lists(len(texts), rows, **passthrough, text=passage_texts)


def _parse_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, ["seed"]):
        block = ReferenceBlock(
            table["text"].combine_chunks(), table["copies"].to_numpy() > 1
        )
        passages, starts, lengths = block.repeated_spans(window)
        key_columns = {name: table[name].to_numpy()[passages] for name in _PASSAGE_KEY}
        yield pa.record_batch({**key_columns, "start": starts, "length": lengths})


def _remove_spans(texts: list[bytes], spans: pa.Array) -> pa.Array:
    words = [text.split() for text in texts]
    keep_masks = [bytearray(b"\1") * len(doc_words) for doc_words in words]
    span_columns = (spans.value_parent_indices(), *spans.flatten().flatten())
    for row, start, length in zip(
        *(column.to_numpy().tolist() for column in span_columns)
    ):
        keep_masks[row][start : start + length] = bytes(length)
    columns = {
        "n_words": pa.array(map(len, words), pa.int64()),
        "n_removed": pa.array([mask.count(0) for mask in keep_masks], pa.int64()),
        "text": pa.array(
            [b" ".join(compress(*pair)) for pair in zip(words, keep_masks)], pa.binary()
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
