"""Test benchmark decontamination using a reference edit distance and injected benchmark items."""

import random

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from chartlake.llm import cgk, decontamination, queries
from chartlake.llm.decontamination import (
    MatchConfig,
    build_contamination_report,
    drop_contaminated,
    find_contamination,
    min_substring_edit_distance,
    normal_form,
)
from chartlake.llm.tables import BENCHMARK_SCHEMA
from tests.llm.corpora import (
    assert_filter_result,
    sort_rows,
    add_conflicting_columns,
    documents,
    read_input_columns,
    generate_text,
    table,
)


def reference_edit_distance(pattern: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for pattern_byte in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, byte in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (byte != pattern_byte),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def inject_typos(text: str, count: int, rng: random.Random) -> str:
    """Randomly insert, delete or substitute ASCII letters in the text."""
    chars = list(text)
    for pos in rng.sample(
        [i for i, char in enumerate(text) if "a" <= char <= "z"], count
    ):
        chars[pos] = rng.choice(["", "x", chars[pos] + "x"])
    return "".join(chars)


@settings(max_examples=300, deadline=None, database=None)
@for_all(
    pattern=st.text("abc", min_size=1, max_size=70), text=st.text("abc", max_size=90)
)
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    pattern, text = pattern.encode(), text.encode()
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_early_edit_keeps_median_embedding_distance_small():
    text = generate_text(1, 60).encode()
    data = np.frombuffer(text.ljust(600) + (text[:5] + text[6:]).ljust(600), np.uint8)
    random_bits = np.random.default_rng(1).integers(
        2, size=(500, 40 * 256), dtype=np.uint8
    )
    symbols, _ = cgk.embed(data, np.array([0, 600]), random_bits)
    assert np.median((symbols[..., 0] != symbols[..., 1]).mean(axis=0)) < 0.05


def test_exact_match_is_candidate_at_any_offset_with_one_walk():
    patterns = [
        generate_text(size, 200).encode()[:size] for size in (16, 17, 40, 99, 300, 512)
    ]
    index = cgk.CgkIndex(patterns, 0.05, walks=1)
    for pattern_id, pattern in enumerate(patterns):
        texts = [b"-" * offset + pattern + b"+" * (offset % 2) for offset in range(20)]
        assert {(offset, pattern_id, offset) for offset in range(20)} <= set(
            index.candidates(texts)
        )


def test_fuzzy_matches_meet_target_recall_with_exact_distances(spark):
    rng = random.Random(2)
    items = [generate_text(seed, 15 + seed) for seed in range(40)]
    contaminated = []
    for i in range(400):
        item = items[i % 40]
        edited = inject_typos(item, len(item.encode()) // 20, rng)
        contaminated.append(
            (i, f"{generate_text(1000 + i, 3)} {edited} {generate_text(2000 + i, 3)}")
        )
    heavily_edited = [
        (500 + n, inject_typos(item, len(item) // 5, rng))
        for n, item in enumerate(items)
    ]
    truncated = [(600 + n, item[: len(item) // 2]) for n, item in enumerate(items)]
    docs = documents(spark, contaminated + heavily_edited + truncated)
    benchmark = list(enumerate(items))
    two_block_config = MatchConfig(block_bytes=5000)
    matches = sort_rows(
        find_contamination(
            docs, table(spark, BENCHMARK_SCHEMA, benchmark), two_block_config
        )
    )
    assert all(
        doc_id < 400 and item_id == doc_id % 40 for doc_id, item_id, _ in matches
    )
    assert len(matches) >= 0.93 * len(contaminated)
    for doc_id, item_id, distance in matches[::20]:
        text = normal_form(contaminated[doc_id][1].encode())
        assert distance == reference_edit_distance(items[item_id].encode(), text)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text(1, 30)
    long_item = generate_text(2, 900)
    cjk_item = "".join(map(chr, range(0x4E00, 0x4E30)))
    items = [
        (1, item),
        (1, item),
        (2, long_item),
        (None, cjk_item),
        (4, None),
        (5, ""),
        (6, "Yes"),
    ]
    clean = [
        (1, None),
        (2, ""),
        (3, "Yes"),
        (None, generate_text(3)),
        (7, generate_text(4)),
        (9, long_item[:2000]),
    ]
    contaminated = [
        (4, f"{generate_text(5, 60_000)} {item}"),
        (5, item.upper().replace(" ", ",\n")),
        (5, item.upper().replace(" ", ",\n")),
        (7, f"{inject_typos(long_item, 30, random.Random(3))} {item}"),
        (None, f"前文{cjk_item}後文"),
    ]
    docs = documents(spark, clean + contaminated)
    benchmark = add_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items))
    flagged = [(4, 1, 1), (5, 1, 1), (5, 1, 1), (7, 2, 1), (None, 1, None)]
    assert sort_rows(build_contamination_report(docs, benchmark)) == sort_rows(
        [(doc_id, False, 0, None, None) for doc_id, _ in clean]
        + [
            (doc_id, True, count, closest_id, 0)
            for doc_id, count, closest_id in flagged
        ]
    )
    assert_filter_result(drop_contaminated(docs, benchmark), docs, clean)
    assert_filter_result(
        drop_contaminated(docs, table(spark, BENCHMARK_SCHEMA, [])),
        docs,
        clean + contaminated,
    )
    assert sort_rows(build_contamination_report(documents(spark, []), benchmark)) == []


def test_deduplicates_benchmark_items_before_indexing(spark, monkeypatch):
    indexed_patterns = []

    def spy_walks_for_recall(patterns: list[bytes], *args: float) -> int:
        indexed_patterns.extend(patterns)
        return cgk.walks_for_recall(patterns, *args)

    monkeypatch.setattr(decontamination, "walks_for_recall", spy_walks_for_recall)
    item = generate_text(1, 30)
    duplicates = [
        (item_id, item.upper() if item_id % 2 else item) for item_id in range(5, 5005)
    ]
    docs = documents(spark, [(doc_id, f"So {item}") for doc_id in range(2000)])
    report_df = build_contamination_report(
        docs, table(spark, BENCHMARK_SCHEMA, duplicates)
    )
    assert sort_rows(report_df) == sort_rows(
        (doc_id, True, 5000, 5, 0) for doc_id in range(2000)
    )
    assert indexed_patterns == [item.encode()]


def test_unreachable_recall_target_raises(monkeypatch):
    monkeypatch.setattr(cgk, "_WALKS_TRIED", (1,))
    with pytest.raises(ValueError, match="recall ends at"):
        cgk.walks_for_recall(
            [generate_text(1, 20).encode()], edit_rate=0.3, recall=0.99
        )


def test_query_flags_documents_containing_benchmark_items(spark, folders):
    def read_normalized(table_name: str, id_col: str) -> list[tuple[int, bytes]]:
        rows = read_input_columns(folders["sf0.01"], table_name, id_col, "text")
        return [(row_id, normal_form(text.encode())) for row_id, text in rows]

    items = [item for _, item in read_normalized("benchmark", "item_id")]
    texts = read_normalized("documents", "doc_id")
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    result_df = queries.benchmark_contamination(spark, folders["sf0.01"])
    assert sort_rows(result_df.select("doc_id", "contaminated")) == sort_rows(expected)
    assert any(is_contaminated for _, is_contaminated in expected)
