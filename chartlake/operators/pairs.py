"""Frequent pair mining and set similarity joins.

Both algorithms are exact. They prune rows that provably cannot contribute to the result, then
generate pairs from the rest in tiles of bounded size. Tiles always use a shuffle join: Spark's size
estimates ignore tile replication, and a broadcast join would not distribute the work.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from chartlake.operators.ranking import with_rank
from chartlake.session import run_concurrently
from chartlake.sources.scratch import Workspace, materialize

TILE_SIZE = 128
# Owner tiles are never collected into a row, and each one replicates all of the item's owners.
OWNER_TILE_SIZE = 2048
# The 64-bit words of a set's bitmap signature. Each item in the set toggles one bit.
_SIGNATURE_COLUMNS = tuple(f"word_{number}" for number in range(8))
# Limited by the bits available in a positive 32-bit integer.
_MAX_OVERSIZED_SETS = 31


def explode_pairs(df: DataFrame, array_column: str, *extra_columns: str) -> DataFrame:
    """Pair each element `a` of a short array with each later one `b`, keeping `extra_columns`."""
    later_items = F.slice(array_column, col("index") + 2, size(array_column))
    indexed = df.select(
        array_column, *extra_columns, posexplode(array_column).alias("index", "a")
    )
    return indexed.select("a", explode(later_items).alias("b"), *extra_columns)


def deduplicate_sets(members: DataFrame) -> DataFrame:
    """Keep one owner per distinct item set, with the number of owners of that set as `weight`.

    `members` has one row per `owner` and `item`, and is read twice. Sets are compared by size and a
    128-bit hash, so they are never collected into a row.
    """
    checksums = [
        bit_xor(xxhash64(lit(salt), "item")).alias(f"sum_{salt}") for salt in range(2)
    ]
    fingerprints = members.groupBy("owner").agg(count("*").alias("size"), *checksums)
    representatives = fingerprints.groupBy(*fingerprints.columns[1:]).agg(
        F.min("owner").alias("owner"), count("*").alias("weight")
    )
    return materialize(members.join(representatives.select("owner", "weight"), "owner"))


def with_default_weight(members: DataFrame) -> DataFrame:
    """Add a `weight` of 1 unless the column already exists, e.g. from `deduplicate_sets`."""
    return (
        members if "weight" in members.columns else members.withColumn("weight", lit(1))
    )


def find_frequent_pairs(
    members: DataFrame, min_together: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find the item pairs that co-occur for at least `min_together` owners.

    `members` has one row per `owner` and `item`, with an optional owner `weight`, and is read
    several times. Returns the items `a < b`, the pair's support `together`, and each item's own
    support, `owners_a` and `owners_b`.

    Items below the minimum support are pruned before pairs are generated. The few largest owners
    are also excluded from pair generation, since there are too few of them to make a pair frequent
    on their own. Instead they are tracked in a per-item bitmask and added to the counts of the
    pairs generated from the other owners.
    """
    members = with_default_weight(members)
    tile_counts = members.groupBy("owner", "weight").agg(_tile_count(tile_size))
    with Workspace() as scratch:
        large_owners = scratch.store(tile_counts.filter(col("tile_count") > 1))
        largest_first = large_owners.filter(col("weight") == 1).orderBy(
            desc("tile_count"), "owner"
        )
        oversized_owners = largest_first.take(
            min(min_together - 1, _MAX_OVERSIZED_SETS)
        )
        owner_bits = [
            when(col("owner") == row.owner, 1 << i)
            for i, row in enumerate(oversized_owners)
        ]
        oversized_bit = coalesce(*owner_bits, lit(0))
        support = members.groupBy("item").agg(
            F.sum("weight").alias("owners"), bit_or(oversized_bit)
        )
        frequent_items = materialize(support.filter(col("owners") >= min_together))
        pruned_members = members.filter(oversized_bit == 0).join(
            frequent_items, "item", "semi"
        )
        pairs = _generate_item_pairs(pruned_members, large_owners.drop("weight"))
    pair_counts = pairs.groupBy("a", "b").agg(F.sum("weight").alias("count"))
    pair_support = col("count") + bit_count(col("giants_a").bitwiseAND(col("giants_b")))
    return (
        pair_counts.filter(col("count") >= min_together - len(oversized_owners))
        .join(frequent_items.toDF("a", "owners_a", "giants_a"), "a")
        .join(frequent_items.toDF("b", "owners_b", "giants_b"), "b")
        .select("a", "b", pair_support.alias("together"), "owners_a", "owners_b")
        .filter(col("together") >= min_together)
    )


def _generate_item_pairs(members: DataFrame, large_owners: DataFrame) -> DataFrame:
    """Generate all pairs `a < b` of each owner's items, with the owner's `weight`.

    For `large_owners`, items are hashed into `tile_count` tiles and each pair of tiles gets its own
    join key. This limits arrays to one tile and distributes the owner's work across tasks.
    """
    tile = col("tile")
    tile_count = col("tile_count")
    tiles = materialize(
        members.join(large_owners, "owner", "left")
        .fillna({"tile_count": 1})
        .withColumn("tile", pmod(xxhash64("item"), tile_count))
        .groupBy("owner", "weight", tile_count, tile)
        .agg(collect_list("item").alias("items"))
    )
    lower_tiles = tiles.filter(tile < tile_count - 1).select(
        "owner",
        tile.alias("low"),
        explode(sequence(tile + 1, tile_count - 1)).alias("high"),
        "items",
        "weight",
    )
    upper_tiles = tiles.filter(tile > 0).select(
        "owner",
        explode(sequence(lit(0), tile - 1)).alias("low"),
        tile.alias("high"),
        col("items").alias("others"),
    )
    cross_tile_pairs = (
        lower_tiles.join(upper_tiles.hint("merge"), ["owner", "low", "high"])
        .select(explode("items").alias("a"), "others", "weight")
        .select("a", explode("others").alias("b"), "weight")
    )
    same_tile_pairs = explode_pairs(tiles, "items", "weight")
    return same_tile_pairs.unionByName(cross_tile_pairs).select(
        *_ordered_pair(), "weight"
    )


def find_similar_sets(
    members: DataFrame,
    min_jaccard: Fraction,
    min_size: int = 1,
    tile_size: int = OWNER_TILE_SIZE,
) -> DataFrame:
    """Find owner pairs `a < b` whose item sets reach `min_jaccard`, with `shared` and `jaccard`.

    `members` has one row per `owner` and `item`, and is read several times. Uses prefix and
    positional filtering (Xiao et al., "Efficient similarity joins for near duplicate detection"):
    with items sorted by ascending frequency, two similar sets must share an item in their prefixes.
    Common items sort last and so generate no candidates. Sets that share a rare item by chance are
    pruned by signature before the candidates are shuffled. The remaining candidates are verified
    with joins that count the exact overlap.
    """
    numerator, denominator = min_jaccard.as_integer_ratio()
    summaries = members.groupBy("owner").agg(
        count("*").alias("size"), *_signature_aggregates()
    )
    sets, item_frequencies = run_concurrently(
        members.sparkSession,
        lambda: materialize(summaries.filter(col("size") >= min_size)),
        lambda: materialize(members.groupBy("item").agg(count("*").alias("owners"))),
    )
    enriched = members.join(sets.select("owner", "size"), "owner").join(
        item_frequencies, "item"
    )
    # Ranked by descending frequency, an item's rank bounds the overlap possible from that item on.
    shared_items = enriched.filter(col("owners") > 1)
    ranked = with_rank(shared_items, ["owner"], [desc("owners"), "item"], "left")
    prefixes = ranked.filter(denominator * col("left") >= numerator * col("size")).drop(
        "owners"
    )
    prefixes_with_signatures = materialize(prefixes.join(sets.drop("size"), "owner"))
    overlaps = (
        _generate_candidate_pairs(prefixes_with_signatures, min_jaccard, tile_size)
        .join(members.select("owner", "item").toDF("a", "item"), "a")
        .join(members.select("owner", "item").toDF("b", "item"), ["b", "item"], "semi")
        .groupBy("a", "b", "sizes")
        .agg(count("*").alias("shared"))
    )
    overlap_size = col("shared")
    union_size = col("sizes") - col("shared")
    similar = overlaps.filter(denominator * overlap_size >= numerator * union_size)
    return similar.select(
        *_ordered_pair(), overlap_size, (overlap_size / union_size).alias("jaccard")
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, min_jaccard: Fraction, tile_size: int
) -> DataFrame:
    """Generate candidate owner pairs `a` (smaller set) and `b` (larger), with their summed `sizes`.

    Most of the smaller set's items must sort at or after the first shared item. An item therefore
    generates no candidates, however frequent it is, unless it appears that early in some set. Those
    sets are hashed into tiles, and each tile joins to the item's owners on its own join key.

    Each bit that differs between two signatures implies an item found in only one of the sets,
    which gives an upper bound on their overlap (Sandes et al., "Bitmap filter"). The bound has no
    false negatives, and is tight enough to prune unrelated sets of up to about 200 items.
    """
    numerator, denominator = min_jaccard.as_integer_ratio()

    def can_meet_threshold(max_overlap: Column, combined_size: Column) -> Column:
        return (numerator + denominator) * max_overlap >= numerator * combined_size

    owner_struct = struct("size", "owner", "left", *_SIGNATURE_COLUMNS)
    tile_count = col("tile_count")
    index_prefixes = prefixes.filter(can_meet_threshold(col("left"), 2 * col("size")))
    tile_counts = materialize(
        index_prefixes.groupBy("item").agg(_tile_count(tile_size))
    )
    smaller_sets = index_prefixes.join(tile_counts, "item").select(
        "item",
        pmod(xxhash64("owner"), tile_count).alias("tile"),
        owner_struct.alias("a"),
    )
    larger_sets = prefixes.join(tile_counts, "item").select(
        "item",
        explode(sequence(lit(0), tile_count - 1)).alias("tile"),
        owner_struct.alias("b"),
    )
    total_size = col("a.size") + col("b.size")
    hamming_distance = sum(
        bit_count(col("a")[word].bitwiseXOR(col("b")[word]))
        for word in _SIGNATURE_COLUMNS
    )
    return (
        smaller_sets.join(larger_sets.hint("merge"), ["item", "tile"])
        .filter(
            can_meet_threshold(least("a.left", "b.left"), total_size)
            & can_meet_threshold(
                shiftright(total_size - hamming_distance, 1), total_size
            )
            & (col("a") < col("b"))
        )
        .select(
            col("a.owner").alias("a"),
            col("b.owner").alias("b"),
            total_size.alias("sizes"),
        )
        .distinct()
    )


def _signature_aggregates() -> list[Column]:
    item_hash = xxhash64("item")
    word_index = pmod(shiftright(item_hash, 6), lit(len(_SIGNATURE_COLUMNS)))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), item_hash.bitwiseAND(63).cast("int")
    )
    return [
        bit_xor(when(word_index == i, mask).otherwise(0)).alias(name)
        for i, name in enumerate(_SIGNATURE_COLUMNS)
    ]


def _tile_count(tile_size: int) -> Column:
    return ceil(count("*") / tile_size).alias("tile_count")


def _ordered_pair() -> list[Column]:
    return [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
