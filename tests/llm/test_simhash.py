"""Test SimHash clustering against a brute-force pairwise comparison in pure Python."""

import random
import re
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
import xxhash

from chartlake.llm import hamming_trie, queries, simhash
from chartlake.llm.simhash import SimHashConfig
from chartlake.schemas import LONG, record
from chartlake.sources.scratch import Workspace
from tests.llm.corpora import (
    assert_filter_result,
    sort_rows,
    documents,
    read_input_columns,
    generate_text,
    table,
)


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int(bits or "0", 2)


def reference_connected_components(
    fingerprints: list[int], max_distance: int = 3
) -> list[int]:
    """Return the lowest index in each fingerprint's connected component."""
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and labels[
            a
        ] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate a few dense clusters by flipping up to five bits of earlier fingerprints."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return fingerprints


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_trie_join_finds_each_close_pair_once_per_trie(budget):
    tries = [sorted(set(generate_clustered_fingerprints(seed, 150))) for seed in (1, 2)]
    fingerprints = tries[0] + tries[1]
    split = len(tries[0])
    with mock.patch.object(hamming_trie, "_FRONTIER", 200):
        pairs = hamming_trie.find_close_pairs(
            np.array(fingerprints, np.uint64), np.array([0, split]), budget
        )
        pairs = sorted(pair for left, right in pairs for pair in zip(left, right))
    assert pairs == [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (a < split) == (b < split)
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= budget
    ]


def test_splitting_oversized_tries_preserves_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(3, 500)
    config = SimHashConfig(trie_size=16)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = table(spark, record(doc_id=LONG, fingerprint=LONG), list(enumerate(signed)))
    with Workspace() as workspace:
        tries_df = simhash._partition_into_tries(
            df.select("fingerprint").distinct(), config, workspace
        )
        trie_sizes = tries_df.groupBy("mask", "root").count().collect()
    assert max(size for _, _, size in trie_sizes) <= 16
    assert len({mask for mask, _, _ in trie_sizes}) > 4
    components_df = simhash.cluster_fingerprints(df, config).select(
        "fingerprint", "component_id"
    )
    component_ids = dict(components_df.collect())
    assert [
        component_ids.get(fp, doc_id) for doc_id, fp in enumerate(signed)
    ] == reference_connected_components(fingerprints)


def test_groups_edge_case_documents_and_keeps_one_per_group(spark):
    long_text = generate_text(1, 70_000)
    retained = [
        (1, None),
        (4, "Two WORDS"),
        (6, "É x"),
        (7, "é x"),
        (8, long_text),
        (10, "again"),
    ]
    retained += [(None, "no id"), (11, "one id"), (11, "but two texts")]
    duplicates = [
        (2, ""),
        (3, " \t\n"),
        (5, "two\x0bwords "),
        (9, f"{long_text} and more"),
        (10, "again"),
    ]
    duplicates += [(None, "two words")]
    docs = documents(spark, retained + duplicates)
    group_ids = [1, 4, 6, 7, 8, 10, None, 11, 11, 1, 1, 4, 8, 10, 4]
    group_sizes = [3, 3, 1, 1, 2, 2, 1, 1, 1, 3, 3, 3, 2, 2, 3]
    fingerprints = [
        (doc_id, plain_fingerprint(text)) for doc_id, text in retained + duplicates
    ]
    actual = [
        (row[0], row[1] % 2**64, *row[2:])
        for row in simhash.find_near_duplicates(docs).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (*doc, *group) for doc, *group in zip(fingerprints, group_ids, group_sizes)
    )
    assert_filter_result(simhash.drop_near_duplicates(docs), docs, retained)


def test_empty_input_returns_no_rows(spark):
    assert sort_rows(simhash.find_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force_reference(spark, folders):
    doc_ids, texts = zip(
        *sorted(read_input_columns(folders["sf0.01"], "documents", "doc_id", "text"))
    )
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = [
        doc_ids[index] for index in reference_connected_components(fingerprints)
    ]
    result_df = queries.near_copy_groups(spark, folders["sf0.01"]).drop(
        "component_size"
    )
    assert sort_rows(result_df) == sort_rows(
        zip(doc_ids, (f"{fp:016x}" for fp in fingerprints), component_ids)
    )
