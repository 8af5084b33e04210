"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from chartlake.llm import bpe, queries
from chartlake.llm.bpe_merges import MergeTable, RankQueue
from tests.llm.corpora import sort_rows, documents, read_input_columns

SINGLE_BYTES = [bytes([value]) for value in range(256)]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    options = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("expected", special_tokens={}, **options).encode_ordinary


def merge_by_rescanning(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([value]) for value in piece]
    while True:
        pairs = map(bytes.__add__, parts, parts[1:])
        merges = [
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        ]
        if not merges:
            return [ranks[part] for part in parts]
        _, index = min(merges)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]


@settings(max_examples=500, deadline=None, database=None)
@for_all(
    tokens=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=30),
    pieces=st.lists(st.text("ab", min_size=1, max_size=40), max_size=5),
)
def test_queue_merge_matches_full_rescan_for_any_rank_order(tokens, pieces):
    ordered_tokens = [*SINGLE_BYTES, *map(str.encode, tokens)]
    ranks = {token: 37 * index for index, token in enumerate(ordered_tokens)}
    pieces = list(map(str.encode, pieces))
    expected = [merge_by_rescanning(piece, ranks) for piece in pieces]
    assert MergeTable(ranks).apply(pieces).to_pylist() == expected


def test_rank_queue_pops_buckets_in_ascending_rank_order():
    queue = RankQueue(300_000)
    ranks = [4096, 63, 300_000, 0, 64, 4095, 63]
    queue.push(np.array(ranks), np.arange(len(ranks)))
    popped = [queue.pop() for _ in set(ranks)]
    assert [(rank, sorted(positions)) for rank, positions in popped] == [
        (
            rank,
            [position for position, item_rank in enumerate(ranks) if item_rank == rank],
        )
        for rank in sorted(set(ranks))
    ]
    assert not queue


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    rng = random.Random(1)
    alphabet = "aZ é'sll 12٣\t\n\r\x0b\x1c\x85\xa0\u2028\u3000\u0301.😀中\0"
    texts = [
        None,
        "",
        " ",
        "It's <|endoftext|>  \n\n x ",
        "a" * 20_001,
        "Twice",
        "Twice",
    ]
    texts += [
        "".join(rng.choices(alphabet, k=3000)),
        "".join(rng.choices("aeht", k=20_000)),
    ]
    docs = documents(spark, [(index or None, text) for index, text in enumerate(texts)])
    encoded = bpe.tokenize(docs, vocabulary)
    decoded = bpe.decode(col("token_ids"), vocabulary).cast("string")
    actual = encoded.select(
        "doc_id", "token_ids", "n_tokens", decoded, "score"
    ).collect()
    assert len(actual) == len(texts)
    for doc_id, *row in actual:
        text = texts[doc_id or 0] or ""
        assert row == [expected_ids(text), len(expected_ids(text)), text, "score"]
    assert sort_rows(bpe.tokenize(documents(spark, []), vocabulary)) == []


def test_long_pre_token_is_fully_merged(vocabulary):
    piece = bytes(random.Random(2).choices(b"etaoin", k=200_000))
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    merged = [
        tokens_by_rank[rank] for rank in vocabulary.merges.apply([piece])[0].as_py()
    ]
    assert b"".join(merged) == piece
    assert not any(
        left + right in vocabulary.ranks for left, right in zip(merged, merged[1:])
    )


def test_lists_with_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = spark.sql(
        "VALUES (array(64)), (array()), (array(64, -1)), (array(99999)), (NULL)"
    )
    decoded = id_lists.select(bpe.decode(col("col1"), vocabulary).cast("string"))
    assert [text for (text,) in decoded.collect()] == ["a", "", None, None, None]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})


def test_token_digests_query_matches_tiktoken(spark, folders, expected_ids):
    expected = []
    for doc_id, text in read_input_columns(
        folders["sf0.01"], "documents", "doc_id", "text"
    ):
        ids = expected_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sort_rows(queries.token_digests(spark, folders["sf0.01"])) == sort_rows(
        expected
    )
