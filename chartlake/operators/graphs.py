"""Graph algorithms implemented with joins and aggregations.

Each iteration is checkpointed to shared storage, which truncates lineage and limits recomputation
after an executor loss to one iteration. A node's neighbours are never collected into a single row
or task.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from chartlake.operators.pairs import with_default_weight
from chartlake.sources.scratch import Workspace, materialize

# Nodes with more memberships than this are salted across several buckets (the `lane` join key).
SALT_BUCKET_SIZE = 100_000
_MEMBERS_PER_TASK = 1_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand edges `a`, `b` into a `node`, `neighbour` row per direction, keeping other columns."""
    directions = [
        struct(col(x).alias("node"), col(y).alias("neighbour")) for x, y in ("ab", "ba")
    ]
    return edges.select("*", inline(array(*directions))).drop("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of undirected edges `a`, `b` with its `component`, the ID of one member.

    Uses randomised contraction (Bögeholz et al., "In-database connected component analysis"): each
    node merges into whichever of itself and its neighbours has the lowest hash, until no edges
    remain. The graph shrinks geometrically, so even a long chain converges in a logarithmic number
    of steps. The first step orders by node ID instead, which immediately contracts a star centred
    on its smallest node.

    `edges` is read twice.
    """
    with Workspace() as scratch:
        mappings = []
        for step in count():
            priorities = [
                _random_priority(endpoint, step) for endpoint in ("node", "neighbour")
            ]
            representative = F.min(least(*priorities))["name"].alias("component")
            mapping = scratch.store(
                symmetrize_edges(edges).groupBy("node").agg(representative)
            )
            mappings.append(mapping)
            relabelled = edges.join(mapping.toDF("a", "x"), "a").join(
                mapping.toDF("b", "y"), "b"
            )
            contracted_edges = scratch.store(
                relabelled.filter(col("x") != col("y"))
                .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
                .distinct()
            )
            if contracted_edges.isEmpty():
                return materialize(reduce(_compose_mappings, reversed(mappings)))
            scratch.release(edges)
            edges = contracted_edges


def _random_priority(node_column: str, step: int) -> Column:
    node_hash = xxhash64(lit(step), node_column) if step else lit(0)
    return struct(node_hash.alias("lot"), col(node_column).alias("name"))


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Resolve each node in the `earlier` mapping to its final component using the `later` one."""
    joined = earlier.join(later.toDF("component", "final"), "component", "left")
    return joined.select("node", coalesce("final", "component").alias("component"))


def shared_owner_pagerank(
    members: DataFrame,
    iterations: int,
    damping: float = 0.85,
    lane_size: int = SALT_BUCKET_SIZE,
) -> DataFrame:
    """Compute PageRank over items, weighting each edge by the number of shared owners.

    `members` has one row per `owner` and `item`, with an optional owner `weight`. Returns each
    connected `item` with its `strength` (weighted degree) and `score`.

    Item-to-item edges are never materialized. An item receives from each owner the sum of the
    per-edge contributions of that owner's items, minus its own, so an iteration is two aggregations
    over `members`. The memberships are given numeric IDs and partitioned once per aggregation, so
    only scores and partial sums are shuffled after that.
    """
    members = with_default_weight(members)
    weight = col("weight")
    salt_count = ceil(F.count("*") / lane_size).alias("lanes")
    with Workspace() as scratch:

        def assign_node_ids(nodes: DataFrame) -> DataFrame:
            return scratch.store(
                nodes.withColumn("node", monotonically_increasing_id())
            )

        owner_stats = members.groupBy("owner").agg(
            (F.count("*") - 1).alias("links"), salt_count
        )
        owners = assign_node_ids(owner_stats.filter(col("links") > 0))
        owners = owners.withColumnsRenamed({"node": "pool", "lanes": "pool_lanes"})
        linked = scratch.store(members.join(owners, "owner").drop("owner"))
        strength = F.sum(weight * col("links")).alias("strength")
        items = assign_node_ids(
            linked.groupBy("item").agg(
                strength, F.sum(weight).alias("owners"), salt_count
            )
        )
        edges = scratch.store(
            linked.join(items, "item").select(
                "node", "lanes", "pool", "pool_lanes", "weight"
            )
        )
        item_to_owner = edges.select("node", "lanes", "pool", "pool_lanes", lit(1))
        owner_to_item = edges.select("pool", "pool_lanes", "node", "lanes", weight)
        uniform_score = 1 / max(items.count(), 1)
        ranks = items.drop("item").withColumn("score", lit(uniform_score))
        contribution = col("score") / col("strength")
        score = (1 - damping) * uniform_score + damping * (
            col("value") - col("owners") * contribution
        )
        with _message_aggregator(item_to_owner) as send_to_owners, _message_aggregator(
            owner_to_item
        ) as send_to_items:
            for _ in range(iterations):
                received = send_to_items(
                    send_to_owners(ranks.withColumn("value", contribution))
                ).drop("lanes")
                new_ranks, previous_ranks = (
                    ranks.join(received, "node").withColumn("score", score),
                    ranks,
                )
                ranks = scratch.store(new_ranks.drop("value"))
                scratch.release(previous_ranks)
        item_scores = items.join(ranks.select("node", "score"), "node")
        return materialize(item_scores.select("item", "strength", "score"))


@contextmanager
def _message_aggregator(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that sends node values along weighted edges and sums them per target.

    `edges` must be materialized, with columns for the source node, its salt bucket count, the
    target node, its salt bucket count and the weight. The function takes and returns `node`,
    `lanes` (the salt bucket count) and `value`. The edges are shuffled once and cached for the
    duration of the `with` block; partitions lost with an executor are recomputed from the files.
    """
    edges = edges.toDF("node", "lanes", "target", "target_lanes", "weight")
    join_key = ["node", "lane"]
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, edges.count() // _MEMBERS_PER_TASK)
    salted_edges = edges.withColumn("lane", pmod(xxhash64("target"), "lanes")).drop(
        "lanes"
    )
    cached_edges = salted_edges.repartition(num_partitions, *join_key).persist()

    def aggregate_messages(values: DataFrame) -> DataFrame:
        salt = explode(sequence(lit(0), col("lanes") - 1)).alias("lane")
        messages = values.select("node", salt, "value").repartition(
            num_partitions, *join_key
        )
        by_target = cached_edges.join(messages.hint("shuffle_hash"), join_key).groupBy(
            "target", "target_lanes"
        )
        return by_target.agg(F.sum(col("weight") * col("value"))).toDF(
            "node", "lanes", "value"
        )

    try:
        # Populate the cache first: Spark only uses its partitioning once it is materialized.
        cached_edges.count()
        yield aggregate_messages
    finally:
        cached_edges.unpersist()


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Run label propagation on undirected edges `a`, `b`, `weight`, returning `node` and `label`.

    Each node starts with its own ID as its label. Nodes then synchronously adopt the label with the
    highest total weight among their neighbours, breaking ties by the smallest label. Each node also
    has a self-loop with its maximum edge weight, which prevents two neighbours from oscillating.
    Stops early once the labels converge.
    """
    is_own_label = bool_or(col("node") == col("neighbour")).alias("is_own")
    winner = F.min(struct(-col("votes"), "label", "is_own")).alias("winner")
    with Workspace() as scratch:
        directed_edges = symmetrize_edges(
            scratch.store(edges.select("a", "b", "weight"))
        )
        self_weights = directed_edges.groupBy("node").agg(
            F.max("weight").alias("weight")
        )
        adjacency = scratch.store(
            directed_edges.unionByName(
                self_weights.withColumn("neighbour", col("node"))
            )
        )
        labels = winners = self_weights.select("node", col("node").alias("label"))
        for _ in range(iterations):
            messages, previous_winners = (
                adjacency.join(labels.toDF("neighbour", "label"), "neighbour"),
                winners,
            )
            votes = messages.groupBy("node", "label").agg(
                F.sum("weight").alias("votes"), is_own_label
            )
            winners = scratch.store(votes.groupBy("node").agg(winner))
            scratch.release(previous_winners)
            labels = winners.select("node", "winner.label")
            if winners.filter(~col("winner.is_own")).isEmpty():
                break
        return materialize(labels)
