"""Near-duplicate detection using SimHash fingerprints and a self-join of binary tries.

If two fingerprints within Hamming distance d are split into d + 1 bands, at least one band matches
exactly. Distinct fingerprints are therefore partitioned into one trie per band and value, so every
near-duplicate pair shares a trie. A trie too large for a task is split again in the same way on its
remaining bits. Tasks self-join each trie and emit one edge per fingerprint rather than all pairs;
the connected components of these edges are the clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
)

from chartlake.llm.arrays import map_texts, find_run_starts, rebatch_by_key
from chartlake.llm.documents import pack_rows
from chartlake.llm.hamming_trie import find_connected_components
from chartlake.operators.dedup import first_per_key
from chartlake.operators.graphs import connected_components
from chartlake.operators.joins import split_by_key_bitmap
from chartlake.sources.scratch import Workspace, materialize

_HASH_SEED = 42
# Number of shingle hashes whose bits are counted per batch.
_SHINGLE_BATCH_SIZE = 2**15
# A trie holds the fingerprints for which `fingerprint & mask` equals `root`.
_TRIE_KEY = ["mask", "root"]


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate settings. `trie_size` limits the work per task without affecting results."""

    shingle_words: int = 3
    max_distance: int = 3
    trie_size: int = 4096

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < self.trie_size.bit_length()
        ):
            raise ValueError(
                "A shingle needs a word, and a trie room for 2**max_distance leaves."
            )


def fingerprint(
    text: Column, shingle_words: int = SimHashConfig.shingle_words
) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on
    ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. Null text or text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(fingerprint_batch, "long", text)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each document.

    `component_id` is the smallest id in the document's connected component of near duplicates, or
    null if no member has an id. Texts with no words are clustered like any others. Duplicate input
    rows are each returned and counted.
    """
    fingerprints = _fingerprint_documents(docs, config)
    clustered = fingerprints.join(
        cluster_fingerprints(fingerprints, config), "fingerprint", "left"
    )
    return clustered.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate cluster, unchanged.

    Null ids sort last, and ties are broken arbitrarily.
    """
    fingerprints = _fingerprint_documents(docs, config)
    clusters = cluster_fingerprints(fingerprints, config)
    clustered_ids = materialize(
        fingerprints.join(clusters, "fingerprint", "semi").select("doc_id")
    )
    candidates, unique = split_by_key_bitmap(
        pack_rows(docs, doc_id=col("doc_id")), clustered_ids, "doc_id"
    )
    # Ids may be null or duplicated, so recompute the fingerprint to find each row's cluster.
    row_fingerprint = fingerprint(col("row.text"), config.shingle_words)
    clustered = candidates.withColumn("fingerprint", row_fingerprint).join(
        clusters, "fingerprint", "left"
    )
    cluster_key = coalesce("component", "fingerprint")
    deduplicated = first_per_key(clustered, [cluster_key], [asc_nulls_last("doc_id")])
    return deduplicated.select("row").unionByName(unique.select("row")).select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Cluster materialized `doc_id` and `fingerprint` rows transitively by Hamming distance.

    Returns each `fingerprint` in a cluster of two or more rows, with the cluster's `component` (a
    representative fingerprint), `component_id` and `component_size`.
    """
    with Workspace() as scratch:
        aggregations = [F.min("doc_id").alias("doc_id"), count("*").alias("size")]
        fingerprint_stats = scratch.store(
            fingerprints.groupBy("fingerprint").agg(*aggregations)
        )
        tries = _partition_into_tries(
            fingerprint_stats.select("fingerprint"), config, scratch
        )
        edges = tries.repartition(*_TRIE_KEY).sortWithinPartitions(*_TRIE_KEY)
        edges = edges.mapInArrow(
            partial(_link_near_duplicates, config.max_distance), "a long, b long"
        )
        components = connected_components(scratch.store(edges)).toDF(
            "fingerprint", "component"
        )
        members = fingerprint_stats.join(components, "fingerprint", "left")
        members = members.filter(isnotnull("component") | (col("size") > 1))
        members = members.withColumn("component", coalesce("component", "fingerprint"))
        component_stats = members.groupBy("component").agg(
            F.min("doc_id").alias("component_id"), F.sum("size").alias("component_size")
        )
        members = members.select("fingerprint", "component")
        return materialize(members.join(scratch.store(component_stats), "component"))


def _fingerprint_documents(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    simhash = fingerprint(col("text"), config.shingle_words)
    return materialize(docs.select("doc_id", simhash.alias("fingerprint")))


def _partition_into_tries(
    fingerprints: DataFrame, config: SimHashConfig, scratch: Workspace
) -> DataFrame:
    """Replicate fingerprints into tries of at most `trie_size`, co-locating each matching pair."""
    partitioned, masks = [], [0]
    pending = fingerprints.withColumn("mask", lit(0).cast("long"))
    while masks:
        extended_masks = [
            lit(_extend_mask(mask, config.max_distance + 1)) for mask in masks
        ]
        mask_lookup = map_from_arrays(lit(masks), array(*extended_masks)).cast(
            "map<long, array<long>>"
        )
        replicas = pending.select(
            "fingerprint", explode(mask_lookup[col("mask")]).alias("mask")
        )
        replicas = replicas.withColumn(
            "root", col("fingerprint").bitwiseAND(col("mask"))
        )
        if partitioned:
            # Deduplicate, since different masks can extend to the same mask.
            replicas = scratch.store(replicas.distinct())
        sizes = replicas.groupBy(*_TRIE_KEY).count()
        oversized = scratch.store(sizes.filter(col("count") > config.trie_size))
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        partitioned.append(replicas.join(oversized, _TRIE_KEY, "anti"))
        pending = replicas.join(oversized, _TRIE_KEY, "semi")
    return reduce(DataFrame.unionByName, partitioned)


def _extend_mask(mask: int, num_bands: int) -> list[int]:
    """Split the unset bits evenly into bands and return `mask` plus each band, as signed longs."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[band::num_bands]) for band in range(num_bands)]


def _link_near_duplicates(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, _TRIE_KEY):
        mask, root, fingerprints = (
            table[name].to_numpy() for name in (*_TRIE_KEY, "fingerprint")
        )
        fingerprints = fingerprints[
            np.lexsort((fingerprints.view(np.uint64), root, mask))
        ]
        representatives = fingerprints[
            find_connected_components(
                fingerprints.view(np.uint64), find_run_starts(mask, root), budget
            )
        ]
        has_edge = representatives != fingerprints
        yield pa.record_batch(
            {"a": representatives[has_edge], "b": fingerprints[has_edge]}
        )
