"""Test exact deduplication against pure Python and SQL reference implementations."""

import duckdb
import pytest
from pyspark.sql.functions import length

from chartlake.definitions import load_query_sql
from chartlake.llm import queries
from chartlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.llm.corpora import assert_filter_result, sort_rows, documents
from tests.plans import executed_plans

ROWS = [
    *[
        (1, "same"),
        (2, "Same"),
        (3, "same"),
        (4, "same "),
        (5, None),
        (6, ""),
        (7, "é" * 300_000),
    ],
    *[
        (8, "twice"),
        (8, "twice"),
        (None, "same"),
        (None, "no id"),
        (9, "one id"),
        (9, "two texts"),
    ],
    *[(100 + i, "hot") for i in range(50)],
]
# The weak hash forces collisions between distinct texts.
HASHES = {"md5": md5_bytes, "weak": lambda text: length(text) % 2}


@pytest.mark.parametrize(
    ("keep", "hash_name"), [("smallest", "md5"), ("largest", "weak")]
)
def test_groups_identical_texts_regardless_of_hash_collisions(spark, keep, hash_name):
    select_id = {"smallest": min, "largest": max}[keep]
    expected = []
    deduplicated = {}
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = select_id(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id, "size"))
        if doc_id == keep_id:
            deduplicated[text] = (doc_id, text)
    docs = documents(spark, ROWS)
    content_hash = HASHES[hash_name]
    assert sort_rows(
        find_exact_duplicates(docs, keep, ["size"], content_hash)
    ) == sort_rows(expected)
    assert_filter_result(
        drop_exact_duplicates(docs, keep, content_hash),
        docs,
        list(deduplicated.values()),
    )


def test_empty_input_returns_no_rows(spark):
    assert sort_rows(find_exact_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql_without_python_operators(spark, folders):
    with executed_plans(spark) as plans:
        actual = sort_rows(queries.exact_copy_groups(spark, folders["sf0.01"]))
    assert plans
    assert not any(
        op in plan for plan in plans for op in ("Python", "Arrow", "ExistingRDD")
    )
    source = duckdb.read_parquet(f"{folders['sf0.01']}/documents.parquet")
    assert actual == sort_rows(
        source.query("documents", load_query_sql("exact_copy_groups")).fetchall()
    )
