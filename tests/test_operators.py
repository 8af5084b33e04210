"""Tests comparing generic operators with plain Python on random data with skew, ties and nulls."""

import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql.functions import array, col, desc, explode, floor, lit, sequence

from chartlake.operators import graphs, pairs
from chartlake.operators.dedup import split_duplicate_candidates, top_per_key
from chartlake.operators.joins import match_as_of, split_by_key_bitmap
from chartlake.operators.ranking import compute_exact_medians, with_rank
from chartlake.operators.sequences import collapse_runs, with_previous
from chartlake.schemas import LONG, STRING, TIMESTAMP, record
from chartlake.session import new_session_with_defaults
from chartlake.sources.dataset import create_local_dataframe
from tests.plans import capture_shuffle_rows
from tests.rows import at, values

GROUPS = ["hot", "hot", "hot", "a", "b", "", None]


def table(spark, rows, **columns):
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return create_local_dataframe(spark, record(**columns), records)


def group_rows(rows) -> dict:
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


def make_membership_df(spark, sets: dict):
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    return table(spark, rows, owner=LONG, item=LONG)


def generate_random_sets(seed: int, giants: int) -> dict[int, set[int]]:
    """Generate small skewed sets, including duplicates, plus `giants` sets containing most items."""
    rng = Random(seed)
    sets = [
        {int(60 ** rng.random()) for _ in range(rng.randrange(1, 9))} for _ in range(80)
    ]
    sets += sets[:5] + [set(rng.sample(range(90), 70)) for _ in range(giants)]
    return dict(enumerate(sets))


def test_top_per_key_returns_top_n_rows(spark):
    rng = Random(0)
    rows = [(rng.choice(GROUPS), rng.randrange(50)) for _ in range(300)]
    top_df = top_per_key(
        table(spark, rows, g=STRING, v=LONG), ["g"], [desc("v")], 3, "place"
    )
    actual = group_rows(
        (group, value) for group, _, value in values(top_df, "g", "place", "v")
    )
    assert actual == {
        group: sorted(vals, reverse=True)[:3]
        for group, vals in group_rows(rows).items()
    }


@pytest.mark.parametrize("group", [["g"], []])
def test_ranks_are_consecutive_across_partitions(spark, group):
    rng = Random(1)
    rows = [
        (rng.choice(GROUPS) if group else "", v) for v in rng.sample(range(10**6), 5000)
    ]
    no_aqe_session = new_session_with_defaults(
        spark, {"spark.sql.adaptive.enabled": "false"}
    )
    ranked_df = with_rank(
        table(no_aqe_session, rows, g=STRING, v=LONG), group, [desc("v")], "rank"
    )
    assert len(ranked_df.inputFiles()) > len(set(GROUPS))
    expected = [
        (value, rank)
        for vals in group_rows(rows).values()
        for rank, value in enumerate(sorted(vals, reverse=True), 1)
    ]
    assert values(ranked_df, "v", "rank") == sorted(expected)


def test_medians_are_exact_in_large_and_small_groups(spark):
    rng = Random(2)
    rows = [("even", rng.randrange(10**9)) for _ in range(30_000)]
    rows += [(None, rng.randrange(5)) for _ in range(12_001)]
    rows += [("split", value) for value in (0, 1000) * 6_000]
    rows += [("one", 7), ("two", 1), ("two", 2)]
    actual = compute_exact_medians(
        table(spark, rows, g=STRING, v=LONG), ["g"], "v"
    ).collect()
    assert {row.g: (row.size, row.median) for row in actual} == {
        group: (len(vals), statistics.median(vals))
        for group, vals in group_rows(rows).items()
    }


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_event(spark, forward):
    rng, sign = Random(3), -1 if forward else 1
    probes = [(rng.choice("aaabc"), at(rng.randrange(90) / 20)) for _ in range(200)]
    events = [(rng.choice("aab"), at(rng.randrange(90) / 20), n) for n in range(40)]

    def find_nearest_event(key, time):
        candidates = [
            (sign * event_time.timestamp(), event_id)
            for event_key, event_time, event_id in events
            if event_key == key
            and sign * event_time.timestamp() <= sign * time.timestamp()
        ]
        return max(candidates, default=(None, None))[1]

    probes_df = table(spark, probes, k=STRING, t=TIMESTAMP)
    events_df = table(spark, events, k=STRING, t=TIMESTAMP, n=LONG)
    matched_df = match_as_of(
        probes_df, events_df, ["k"], "t", col("n"), col("n"), forward
    )
    expected = [(*probe, find_nearest_event(*probe)) for probe in sorted(set(probes))]
    assert values(matched_df, "k", "t", "match") == expected


def test_bitmap_split_preserves_all_rows_with_few_false_positives(spark):
    splits = split_by_key_bitmap(spark.range(20_000), spark.range(0, 20_000, 10), "id")
    candidate_ids, unmatched_ids = (values(df, "id") for df in splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert set(range(0, 20_000, 10)) <= set(candidate_ids)
    assert len(candidate_ids) < 2010


def test_with_previous_crosses_period_boundaries(spark):
    rng = Random(4)
    rows = [(rng.choice("aaab"), time) for time in rng.sample(range(600), 200)]
    period = floor(col("t") / 20)
    lagged_df = with_previous(
        table(spark, rows, k=STRING, t=LONG), ["k"], ["t"], ["t"], period
    )
    expected = {
        b: a
        for times in group_rows(rows).values()
        for a, b in pairwise([None, *sorted(times)])
    }
    assert dict(lagged_df.select("t", "previous.t").collect()) == expected


def test_collapse_runs_gives_same_result_in_one_or_two_passes(spark):
    rng = Random(5)
    rows = [
        ("k", time, rng.choice(["x", "x", "x", None, "y"]), 1) for time in range(200)
    ]
    runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
    history_df = table(spark, rows, k=STRING, t=LONG, v=STRING, w=LONG)
    partial_df = collapse_runs(
        history_df, ["k", floor(col("t") / 7)], ["t"], ["v"], "w"
    )
    for source_df in (history_df, partial_df):
        collapsed_df = collapse_runs(source_df, ["k"], ["t"], ["v"], "w")
        assert values(collapsed_df, "t", "v", "w") == [
            (*run[0][1:3], len(run)) for run in runs
        ]


def test_connected_components_of_chain_star_and_pair(spark):
    chain = list(range(200))
    star = list(range(1000, 1100))
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        (-1, -2),
        (-2, -1),
    ]
    components_df = graphs.connected_components(table(spark, edges, a=LONG, b=LONG))
    assert sorted(group_rows(values(components_df, "component", "node")).values()) == [
        [-2, -1],
        chain,
        star,
    ]


def test_shared_owner_pagerank_matches_pagerank_on_explicit_edges(spark):
    sets = generate_random_sets(6, giants=1) | {-1: {999}}
    weights = Counter(
        (a, b) for items in sets.values() for a in items for b in items if a != b
    )
    strength = Counter(a for a, _ in weights.elements())
    scores = dict.fromkeys(strength, 1 / len(strength))
    for _ in range(3):
        previous_scores = scores
        scores = dict.fromkeys(strength, 0.15 / len(strength))
        for (a, b), weight in weights.items():
            scores[b] += 0.85 * previous_scores[a] * weight / strength[a]
    ranks_df = graphs.shared_owner_pagerank(
        pairs.deduplicate_sets(make_membership_df(spark, sets)), iterations=3
    )
    assert dict(values(ranks_df, "item", "strength")) == strength
    assert dict(values(ranks_df, "item", "score")) == pytest.approx(scores)


def test_extra_pagerank_iterations_do_not_reshuffle_memberships(spark):
    no_broadcast_session = new_session_with_defaults(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    size = 20 * spark.sparkContext.defaultParallelism
    all_items = explode(sequence(lit(1), lit(size)))
    membership_df = (
        no_broadcast_session.range(size).select("id", all_items).toDF("owner", "item")
    )

    def count_shuffled_rows(iterations: int) -> int:
        with capture_shuffle_rows(spark) as shuffle_rows:
            ranks_df = graphs.shared_owner_pagerank(membership_df, iterations)
        assert values(ranks_df, "score") == pytest.approx([1 / size] * size)
        return sum(shuffle_rows)

    assert count_shuffled_rows(3) - count_shuffled_rows(1) < size * size


def test_pagerank_is_unchanged_by_salting_high_degree_nodes(spark):
    membership_df = pairs.deduplicate_sets(
        make_membership_df(spark, generate_random_sets(5, giants=2))
    )
    unsalted, salted = (
        dict(
            values(
                graphs.shared_owner_pagerank(membership_df, 2, lane_size=size),
                "item",
                "score",
            )
        )
        for size in (1000, 3)
    )
    assert salted == pytest.approx(unsalted)


def test_label_propagation_converges_within_cliques_without_crossing_weak_edge(spark):
    clique_edges = [
        (a, b, 5) for nodes in ("abc", "xyz", "pq") for a, b in combinations(nodes, 2)
    ]
    edges_df = table(
        spark, [*clique_edges, ("c", "x", 1)], a=STRING, b=STRING, weight=LONG
    )
    communities = group_rows(
        values(graphs.propagate_labels(edges_df, iterations=3), "label", "node")
    )
    assert communities == {"a": list("abc"), "p": list("pq"), "x": list("xyz")}


@pytest.mark.parametrize(("giants", "min_together"), [(0, 1), (1, 2), (2, 3), (5, 3)])
def test_frequent_pairs_are_exact_with_tiling_and_large_sets(
    spark, giants, min_together
):
    sets = generate_random_sets(7, giants)
    owner_counts = Counter(item for items in sets.values() for item in items)
    pair_counts = Counter(
        pair for items in sets.values() for pair in combinations(sorted(items), 2)
    )
    membership_df = pairs.deduplicate_sets(make_membership_df(spark, sets))
    pairs_df = pairs.find_frequent_pairs(membership_df, min_together, tile_size=4)
    assert values(pairs_df, "a", "b", "together", "owners_a", "owners_b") == sorted(
        (a, b, count, owner_counts[a], owner_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_together
    )


def test_identical_sets_are_deduplicated_before_pairing(spark):
    membership_df = pairs.deduplicate_sets(
        make_membership_df(spark, dict.fromkeys(range(40), range(30)))
    )
    assert values(membership_df, "owner", "item", "weight") == [
        (0, item, 40) for item in range(30)
    ]
    pairs_df = pairs.find_frequent_pairs(membership_df, min_together=2, tile_size=8)
    assert values(pairs_df, "together") == [40] * (30 * 29 // 2)


def test_owner_of_all_items_does_not_cause_pair_explosion(spark):
    size = 100_000
    two_item_sets_df = spark.range(size).select((col("id") / 2).cast("bigint"), "id")
    membership_df = two_item_sets_df.union(
        spark.range(size).select(lit(-1), "id")
    ).toDF("owner", "item")
    assert pairs.find_frequent_pairs(membership_df, min_together=2).count() == size // 2


@pytest.mark.parametrize("least", [Fraction(2, 5), Fraction(3, 4)])
def test_find_similar_sets_returns_all_pairs_meeting_jaccard_threshold(spark, least):
    sets = generate_random_sets(8, giants=3)
    eligible_sets = {owner: items for owner, items in sets.items() if len(items) >= 2}
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible_sets.items(), 2)
        if Fraction(len(x & y), len(x | y)) >= least
    ]
    pairs_df = pairs.find_similar_sets(
        make_membership_df(spark, sets), least, min_size=2, tile_size=4
    )
    assert expected
    assert values(pairs_df, "a", "b", "shared", "jaccard") == expected


def test_sets_sharing_only_a_few_frequent_items_are_not_paired(spark):
    unique_items = [col("id") * 3 + offset for offset in range(3)]
    membership_df = spark.range(100_000).select(
        "id", explode(array(lit(-1), lit(-2), *unique_items))
    )
    duplicate_df = make_membership_df(spark, {-1: [-1, -2, 0, 1, 2]})
    pairs_df = pairs.find_similar_sets(
        duplicate_df.union(membership_df), Fraction(2, 5)
    )
    assert values(pairs_df, "a", "b", "jaccard") == [(-1, 0, 1.0)]


def test_false_positive_candidate_pairs_are_not_shuffled(spark):
    rng = Random(11)
    sets = {owner: set(rng.sample(range(200), 12)) for owner in range(600)}
    sets |= {
        600: sets[0] | {200},
        601: set(range(300, 1000)),
        602: set(range(600, 1300)),
    }
    with capture_shuffle_rows(spark) as shuffle_rows:
        actual = values(
            pairs.find_similar_sets(make_membership_df(spark, sets), Fraction(2, 5)),
            "a",
            "b",
        )
    assert {(0, 600), (601, 602)} <= set(actual)
    assert actual == [
        (a, b)
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if 5 * len(x & y) >= 2 * len(x | y)
    ]
    assert max(shuffle_rows) <= sum(map(len, sets.values()))


def test_duplicate_candidates_are_split_from_unique_rows(spark):
    duplicate_rows = [
        (None, None),
        (None, None),
        (None, 1),
        (None, 1),
        ("a", 1),
        ("a", 1),
    ]
    unique_rows = [("a", None), *(("b", i) for i in range(50))]
    candidates_df, unique_df = split_duplicate_candidates(
        table(spark, duplicate_rows + unique_rows, x=STRING, y=LONG), ["x", "y"]
    )
    assert (values(candidates_df, "x", "y"), values(unique_df, "x", "y")) == (
        duplicate_rows,
        unique_rows,
    )
