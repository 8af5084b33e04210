"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A row's home node is the first node clockwise
from its key's hash. If that node's shard is full, later nodes are probed until one has capacity.

Rows with the same home node share a probe sequence, so slots are allocated from per-node row
counts, whose size is bounded by the ring size. All per-row work uses built-in Spark functions.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from chartlake.llm.documents import pack_rows
from chartlake.operators.ranking import with_rank
from chartlake.sources.scratch import staged

# The ring and the slot allocations are broadcast, and each has about one row per node.
MAX_NODES = 2**19
_RING_BITS = 62


class Node(NamedTuple):
    """A virtual node: its position on the ring and the shard that owns it."""

    position: int
    shard: int


class _HashRange(NamedTuple):
    """The ring positions from `low` to `high`, inclusive, that map to node `home`."""

    low: int
    high: int
    home: int


class _SlotAllocation(NamedTuple):
    """Assigns a node's rows `first` to `last` to `shard`, `hops` nodes away, starting at `slot`."""

    node: int
    first: int
    last: int
    shard: int
    slot: int
    hops: int


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> list[Node]:
    """Return the nodes in clockwise order. A shard's positions do not depend on `num_shards`."""
    if min(num_shards, virtual_nodes) < 1 or num_shards * virtual_nodes > MAX_NODES:
        raise ValueError(f"A ring needs from 1 to {MAX_NODES} nodes.")
    shard = floor(col("id") / virtual_nodes)
    replica = col("id") % virtual_nodes
    position = shiftrightunsigned(xxhash64(shard, replica), 64 - _RING_BITS)
    nodes = spark.range(num_shards * virtual_nodes).select(position, shard)
    return sorted(Node(*node) for node in nodes.collect())


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Split a total capacity of `1 + slack` times the row count evenly across the shards."""
    base, remainder = divmod(num_rows + math.ceil(num_rows * slack), num_shards)
    return [base + (shard < remainder) for shard in range(num_shards)]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add `shard`, `slot` (contiguous from 0 per shard) and `hops` (distance from the home node).

    With zero slack, shard row counts differ by at most one. More slack keeps more rows on their
    home node, so fewer are reassigned when rows or shards are added.

    Existing columns with these three names are replaced. Null keys are treated like any other.
    Rows with duplicate keys each get a slot, in arbitrary order, and overflow as usual; otherwise
    the result does not depend on the order or partitioning of the input.
    """
    if slack < 0:
        raise ValueError("The slack must not be negative.")
    spark = df.sparkSession
    ring = build_hash_ring(spark, num_shards, virtual_nodes)
    position = shiftrightunsigned(xxhash64(key), 64 - _RING_BITS)
    # `ticket` is a unique tiebreaker that lets the sort split a skewed key across tasks.
    hashed = pack_rows(
        df, position=position, key=col(key), ticket=monotonically_increasing_id()
    )
    with staged(_with_home_node(hashed, ring)) as with_home:
        node_counts = dict(with_home.groupBy("home").count().collect())
        ranked = with_rank(with_home, ["home"], ["position", "key", "ticket"], "number")
    allocations = _allocate_slots(
        ring,
        node_counts,
        compute_shard_capacities(sum(node_counts.values()), num_shards, slack),
    )
    rank, first = col("number"), col("first")
    in_allocation = (col("home") == col("node")) & rank.between(first, col("last"))
    assigned = ranked.join(
        broadcast(_literal_table(spark, _SlotAllocation._fields, allocations)),
        in_allocation,
    )
    result = (
        col("row")
        .withField("shard", col("shard").cast("int"))
        .withField("slot", col("slot") + rank - first)
        .withField("hops", col("hops").cast("int"))
    )
    return assigned.select(result.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by `shard`.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _with_home_node(df: DataFrame, ring: Sequence[Node]) -> DataFrame:
    """Add each position's `home` node, using an equi-join on bins about one hash range wide."""
    lows = [0, *(node.position + 1 for node in ring)]
    highs = [*(node.position for node in ring), 2**_RING_BITS]
    ranges = [
        _HashRange(*bounds, index % len(ring))
        for index, bounds in enumerate(zip(lows, highs))
    ]
    shift = _RING_BITS - len(ring).bit_length()
    bin_ids = sequence(shiftright("low", shift), shiftright("high", shift))
    bins = _literal_table(df.sparkSession, _HashRange._fields, ranges)
    bins = bins.withColumn("cell", explode(bin_ids))
    in_bin = shiftright("position", shift) == col("cell")
    in_range = col("position").between(col("low"), col("high"))
    return df.join(broadcast(bins), in_bin & in_range).select(*df.columns, "home")


def _allocate_slots(
    ring: Sequence[Node], node_counts: dict[int, int], capacities: list[int]
) -> Iterator[_SlotAllocation]:
    """Allocate slots in rounds, starting at each home node and moving overflow to the next node.

    Each allocation either assigns all of a node's remaining rows or fills a shard.
    """
    loads, pending, hops = [0] * len(capacities), dict(sorted(node_counts.items())), 0
    while pending:
        for node, remaining in pending.items():
            shard = ring[(node + hops) % len(ring)].shard
            if count := min(remaining, capacities[shard] - loads[shard]):
                offset = node_counts[node] - remaining
                yield _SlotAllocation(
                    node, offset + 1, offset + count, shard, loads[shard], hops
                )
                loads[shard] += count
                pending[node] -= count
        pending, hops = {
            node: remaining for node, remaining in pending.items() if remaining
        }, hops + 1


def _literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from rows of integers embedded as a literal in the query plan."""
    values = explode(from_json(lit(json.dumps(list(rows))), "array<array<long>>"))
    table = spark.range(0, 1, 1, 1).select(values.alias("values"))
    return table.select(
        *(col("values")[i].alias(name) for i, name in enumerate(columns))
    )
