"""Test consistent hashing with bounded loads against a pure Python hash ring traversal."""

import zlib
from bisect import bisect_left
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, shiftrightunsigned, xxhash64

from chartlake.llm import queries
from chartlake.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
    write_shards,
)
from tests.llm.corpora import sort_rows, documents, read_input_columns
from tests.plans import executed_plans


def make_doc_ids_df(spark, num_docs: int):
    return spark.range(num_docs).toDF("doc_id")


def assert_contiguous(rows) -> Counter:
    loads = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, load in loads.items() for slot in range(load)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected_slots)
    return loads


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_clockwise_probing_skips_only_full_shards(spark, slack):
    ring = build_hash_ring(spark, 7, 3)
    capacities = compute_shard_capacities(3000, 7, slack)
    sharded_df = assign_shards(
        make_doc_ids_df(spark, 3000), 7, slack=slack, virtual_nodes=3
    )
    rows = sharded_df.withColumn(
        "at", shiftrightunsigned(xxhash64("doc_id"), 2)
    ).collect()
    loads = assert_contiguous(rows)
    assert all(loads[shard] <= capacities[shard] for shard in range(7))
    assert any(row.hops for row in rows)
    for row in rows:
        start = bisect_left(ring, (row.at,))
        *skipped, assigned = [
            ring[(start + hop) % len(ring)].shard for hop in range(row.hops + 1)
        ]
        assert assigned == row.shard
        assert all(loads[shard] == capacities[shard] for shard in skipped)


def test_adding_shard_reassigns_few_rows_and_input_order_has_no_effect(spark):
    def get_assignments(df, num_shards: int) -> dict[int, int]:
        return dict(assign_shards(df, num_shards).select("doc_id", "shard").collect())

    df = make_doc_ids_df(spark, 20_000)
    before = get_assignments(df, 20)
    after = get_assignments(df, 21)
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 2.5 * 20_000 / 21
    assert (
        get_assignments(df.repartition(5).sortWithinPartitions(desc("doc_id")), 20)
        == before
    )


def test_balances_null_and_hot_keys_and_preserves_other_columns(spark):
    rows = [(None, None), (None, ""), *[(7, "hot")] * 40, (1, "x" * 300_000)]
    sharded_rows = assign_shards(documents(spark, rows), 5).collect()
    assert sort_rows((row.doc_id, row.text) for row in sharded_rows) == sort_rows(rows)
    assert sorted(assert_contiguous(sharded_rows).values()) == [8, 8, 9, 9, 9]
    assert {(row.position, row["a.b"]) for row in sharded_rows} == {("position", "a.b")}


def test_accepts_empty_input_but_rejects_zero_shards(spark):
    assert sort_rows(assign_shards(documents(spark, []), 3)) == []
    with pytest.raises(ValueError, match="ring needs"):
        assign_shards(documents(spark, []), 0)


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(make_doc_ids_df(spark, 90), 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("part-*"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_query_balances_all_documents_without_python_operators(spark, folders):
    with executed_plans(spark) as plans:
        rows = queries.document_shards(spark, folders["sf0.01"]).collect()
    forbidden_operators = ("Python", "Arrow", "ExistingRDD", "NestedLoop")
    assert plans
    assert not any(op in plan for plan in plans for op in forbidden_operators)
    texts = read_input_columns(folders["sf0.01"], "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert sort_rows(row[:3] for row in rows) == sort_rows(expected)
    assert assert_contiguous(rows) == dict.fromkeys(range(40), len(texts) // 40)
