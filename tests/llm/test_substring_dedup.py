"""Test substring deduplication against pure Python sliding-window counts and reference SQL."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from chartlake.definitions import load_query_sql
from chartlake.llm import queries
from chartlake.llm.relative_lz import ReferenceBlock
from chartlake.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
    repeated_spans,
)
from tests.llm.corpora import sort_rows, documents, generate_text


def find_duplicate_positions(texts: list[list], window: int) -> list[set[int]]:
    ngrams_by_doc = [
        list(zip(*(words[offset:] for offset in range(window)))) for words in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in ngrams_by_doc
    ]


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    return [
        (
            doc_id,
            len(words),
            len(removed),
            " ".join(w for i, w in enumerate(words) if i not in removed),
        )
        for (doc_id, _), words, removed in zip(
            rows, texts, find_duplicate_positions(texts, window)
        )
    ]


def make_reference_block(*passages: str, twins=()) -> ReferenceBlock:
    texts = pa.array([" ".join(letters).encode() for letters in passages])
    return ReferenceBlock(texts, np.isin(np.arange(len(passages)), twins))


@settings(max_examples=300, deadline=None, database=None)
@for_all(
    passages=st.lists(st.text("ab", min_size=1, max_size=33), min_size=1, max_size=5),
    window=st.integers(1, 8),
    first_has_duplicate=st.booleans(),
)
def test_block_parsing_finds_exactly_the_repeated_windows(
    passages, window, first_has_duplicate
):
    actual = [set() for _ in passages]
    block = make_reference_block(*passages, twins=[0] * first_has_duplicate)
    for passage_idx, start, length in zip(*block.repeated_spans(window)):
        actual[passage_idx] |= set(range(start, start + length))
    expected = find_duplicate_positions(
        passages + passages[:first_has_duplicate], window
    )
    assert actual == expected[: len(passages)]


def test_finds_repeated_span_across_short_factor_boundary():
    block = make_reference_block("abcdef", "abc", "def", "bcde")
    starts, ends = block.factors()
    assert list(zip(starts, ends))[:2] == [(0, 3), (3, 6)]
    assert list(zip(*block.repeated_spans(4))) == [(0, 1, 4), (3, 0, 4)]


def test_removes_only_duplicate_substrings_from_edge_case_documents(spark):
    shared = generate_text(1, 35)
    too_short = generate_text(2, 34)
    repeated = generate_text(3, 60)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, too_short),
            (5, too_short),
            (6, "la " * 36),
            (7, "lo " * 35),
        ],
        (8, f"{generate_text(4)} {shared} {generate_text(5)}"),
        (9, shared.replace(" ", "\t\r\n") + f" {generate_text(6, 50_000)}"),
        (10, shared.upper()),
        (11, f"{repeated} between\xa0them {repeated}"),
        *[
            (12, generate_text(7)),
            (12, generate_text(7)),
            (13, generate_text(8)),
            (13, f"x {shared}"),
            (None, repeated),
        ],
    ]
    assert sort_rows(remove_duplicate_substrings(documents(spark, rows))) == sort_rows(
        reference_substring_dedup(rows, 35)
    )


def test_splitting_skewed_seeds_preserves_result(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(120)]
    rows = list(enumerate(texts + texts[:5] * 8))
    result_df = remove_duplicate_substrings(
        documents(spark, rows), SubstringDedupConfig(8, seed_words=3, block_passages=40)
    )
    assert sort_rows(result_df) == sort_rows(reference_substring_dedup(rows, 8))


def test_repeated_spans_returns_word_offsets_and_lengths(spark):
    docs = documents(spark, [(1, "x a b c y"), (2, "a b c z")])
    assert sort_rows(repeated_spans(docs, SubstringDedupConfig(3, seed_words=3))) == [
        (1, 1, 3),
        (2, 0, 3),
    ]
    with pytest.raises(ValueError, match="whole window"):
        SubstringDedupConfig(3, seed_words=4)


def test_empty_input_returns_no_rows(spark):
    assert sort_rows(remove_duplicate_substrings(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, folders):
    source = duckdb.read_parquet(f"{folders['sf0.01']}/documents.parquet")
    expected = source.query(
        "documents", load_query_sql("repeated_passage_removal")
    ).fetchall()
    assert sort_rows(
        queries.repeated_passage_removal(spark, folders["sf0.01"])
    ) == sort_rows(expected)
