"""Compare generic operators with brute-force results, forcing their large-data code paths."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from reelmart.operators.cooccurrence import FrequentItemsets, tiled_pairs
from reelmart.operators.graphs import bipartite_core, connected_components, page_rank
from reelmart.operators.joins import skew_join
from reelmart.operators.ordering import (
    assign_dense_keys,
    with_preceding_max,
    with_preceding_sum,
)
from reelmart.operators.propagation import PartitionedEdges
from reelmart.operators.ranking import (
    max_row_per_id,
    max_row_per_key,
    hot_values,
    top_k_per_group,
)
from reelmart.operators.sequences import as_of_join, consecutive_pairs
from reelmart.operators.similar_sets import SimilarSets, bands_needed
from reelmart.session import overridden
from tests.odd_site import TEXTS
from tests.support import assert_same_rows, make_dataframe, physical_plan, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def chance():
    return random.Random(5)


def random_timestamp(rng: random.Random) -> datetime:
    return datetime(1969, 12, 31, 20) + timedelta(minutes=20 * rng.randrange(30))


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def to_membership_rows(sets: dict) -> list[tuple]:
    return [(set_id, item) for set_id, items in sets.items() for item in items]


def test_skew_join_splits_hot_key_unlike_plain_join(spark):
    facts_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "id", "if(id & 3 > 0, 0, id) AS key"
    )
    counts_df = spark.range(1000).groupBy(col("id").alias("key")).count()

    def get_executed_plan(join_fn) -> str:
        result_df = (
            join_fn(facts_df, counts_df, "key")
            .groupBy("key")
            .agg(F.sum(col("id") * col("count")))
        )
        result_df.collect()
        return physical_plan(result_df)

    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with overridden(spark, skew_conf):
        assert "skew=true" in get_executed_plan(skew_join)
        assert "skew=true" not in get_executed_plan(
            lambda left, right, on: left.join(right, on)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_skew_join_matches_plain_join(spark, how):
    left_df = make_dataframe(spark, "key a", [(1, 1), (1, 1), (None, 2), (2, 3)])
    right_df = make_dataframe(spark, "key b", [(1, 4), (1, 5), (None, 6), (3, 7)])
    assert_same_rows(
        skew_join(left_df, right_df, "key", how),
        collect_rows(left_df.join(right_df, "key", how)),
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


@pytest.mark.parametrize("max_broadcast_values", [0, 10_000])
@pytest.mark.parametrize("per_task", [50, 10_000])
def test_edge_sums_match_for_salted_and_broadcast_joins(
    spark, per_task, max_broadcast_values
):
    edges_df = spark.range(3000).selectExpr(
        "if(id < 2000, 0, id) AS a", "id DIV 1500 AS b"
    )
    values_df = spark.range(2500).selectExpr("id AS a", "id + 1 AS value")
    sum_expr = F.sum("value")
    with PartitionedEdges(edges_df, per_task, max_broadcast_values) as edges:
        sums_df = edges.send(values_df, sum_expr)
        expected = collect_rows(
            edges_df.join(values_df, "a").groupBy("b").agg(sum_expr)
        )
        assert_same_rows(sums_df, expected)
        assert ("BroadcastHashJoin" in physical_plan(sums_df)) == bool(
            max_broadcast_values
        )
        assert ("_salt" in physical_plan(sums_df)) == (per_task == 50)
        # Cache loss (e.g. after executor failure) may slow the job but must not change its result.
        spark.catalog.clearCache()
        assert_same_rows(edges.send(values_df, sum_expr), expected)


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id DIV 50 AS half", "id")
    top_df = top_k_per_group(df, ["half"], [desc("id")], 2)
    assert_same_rows(top_df, [(0, 49, 1), (0, 48, 2), (1, 99, 1), (1, 98, 2)])
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_max_row_per_key_ranks_nulls_lowest(spark):
    rows = [
        (1, None, "z"),
        (1, -5, None),
        (1, -5, "a"),
        (None, None, None),
        (None, None, "b"),
    ]
    result_df = max_row_per_key(make_dataframe(spark, "key x y", rows), ["key"], ["x"])
    assert_same_rows(result_df, [(1, -5, "a"), (None, None, "b")])


@pytest.mark.parametrize("partitions", ["1", "7", "64"])
def test_dense_keys_follow_byte_order_for_any_partitioning(spark, partitions):
    df = make_dataframe(
        spark, "text", [(text,) for text in [None, *TEXTS, *TEXTS, None]]
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": partitions}):
        keyed_df = assign_dense_keys(df, "key", start=5)
    assert_same_rows(
        keyed_df, enumerate([*sorted(TEXTS, key=str.encode), None], start=5)
    )
    assert "SinglePartition" not in physical_plan(keyed_df)


def test_preceding_max_spans_range_partitions(spark, chance):
    values = [None] * 40 + [chance.randrange(-1000, i) for i in range(200)]
    expected = [
        (i, value, max((v for v in values[:i] if v is not None), default=None))
        for i, value in enumerate(values)
    ]
    df = make_dataframe(spark, "at value", enumerate(values))
    assert_same_rows(with_preceding_max(df, "at", "value", "before"), expected)


def test_preceding_sum_spans_range_partitions(spark, chance):
    values = [chance.choice([None, -3, 0, 5, 2**40]) for _ in range(200)]
    expected = [
        (i, value, sum(filter(None, values[:i]))) for i, value in enumerate(values)
    ]
    df = make_dataframe(spark, "at value", enumerate(values))
    assert_same_rows(with_preceding_sum(df, ["at"], "value", "before"), expected)


def test_max_row_per_id_is_independent_of_hot_ids(spark, chance):
    choices = ([7] * 100 + [*range(100)], [1, 2, None], ["a", "b", None])
    df = make_dataframe(
        spark, "id rank rest", [tuple(map(chance.choice, choices)) for _ in range(400)]
    )
    assert hot_values(df, "id", min_rows=100) == [7]
    for hot_ids in ([], [7]):
        expected = collect_rows(max_row_per_key(df, ["id"], ["rank"]))
        assert_same_rows(max_row_per_id(df, "id", ["rank"], hot_ids), expected)


def test_consecutive_pairs_span_hour_boundaries(spark, chance):
    events = sorted(
        (chance.choice([1, 1, 1, 2, i]), random_timestamp(chance), i)
        for i in range(150)
    )
    expected = [(a[0], a[2], b[2]) for a, b in pairwise(events) if a[0] == b[0]]
    df = make_dataframe(spark, "key time value", events)
    assert_same_rows(consecutive_pairs(df, "key", "time", "value"), expected)


def test_as_of_join_finds_latest_state(spark, chance):
    def make_row(value):
        timestamp = random_timestamp(chance) if chance.random() > 0.1 else None
        return chance.choice([1, 1, 1, 2, 3, None]), timestamp, value

    states = [make_row(chance.choice([1, 2, 3, None])) for _ in range(50)]
    probes = [make_row(i) for i in range(100)] * 2

    def get_value_as_of(key, time):
        candidates = [
            state for state in states if None not in (*state, time) and state[0] == key
        ]
        return max((state for state in candidates if state[1] <= time), default=[None])[
            -1
        ]

    joined_df = as_of_join(
        make_dataframe(spark, "key time no", probes),
        make_dataframe(spark, "key time value", states),
        ["key"],
        "time",
        "value",
    )
    assert_same_rows(
        joined_df, [(*probe, get_value_as_of(*probe[:2])) for probe in probes]
    )


def test_tiled_pairs_distribute_large_group_across_partitions(spark):
    groups = {1: range(120), 2: [5, 3], 3: [9]}
    pairs_df = tiled_pairs(
        make_dataframe(spark, "group item", to_membership_rows(groups)),
        ["group"],
        "item",
        8,
    )
    assert_same_rows(
        pairs_df, [(g, *p) for g in groups for p in combinations(sorted(groups[g]), 2)]
    )
    assert largest_partition_share(pairs_df) < 0.25


@pytest.mark.parametrize("giants, copies", [(0, 0), (2, 0), (5, 13)])
def test_frequent_itemsets_are_exact_with_large_and_duplicate_baskets(
    spark, chance, giants, copies
):
    baskets = {i: chance.sample(range(25), chance.randrange(1, 7)) for i in range(80)}
    baskets |= {-i: chance.sample(range(30), 22) for i in range(1, giants + 1)}
    baskets |= {100 + i: baskets[(-1, -1, -2, 0, 1)[i % 5]] for i in range(copies)}
    counts = Counter(
        itemset
        for items in baskets.values()
        for size in (1, 2, 3)
        for itemset in combinations(sorted(items), size)
    )
    frequent = [(*itemset, count) for itemset, count in counts.items() if count >= 3]
    df = make_dataframe(
        spark, "basket thing", to_membership_rows(baskets) * 2 + [(None, 1), (1, None)]
    )

    itemsets = FrequentItemsets(df, ["basket"], "thing", min_support=3, tile_side=2)
    expected_pairs = [
        (*row, counts[row[:1]], counts[row[1:2]]) for row in frequent if len(row) == 3
    ]
    assert_same_rows(itemsets.pairs(), expected_pairs)
    pairs_df = make_dataframe(
        spark, "item_1 item_2 support support_1 support_2", expected_pairs
    )
    assert_same_rows(
        itemsets.triples(pairs_df), [row for row in frequent if len(row) == 4]
    )


def test_basket_with_all_items_is_not_expanded(spark):
    full_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets_df = spark.range(400_000).selectExpr(
        "id DIV 2 AS basket", "pmod(id, 200000) AS item"
    )
    pairs_df = FrequentItemsets(
        full_basket_df.union(small_baskets_df), ["basket"], "item", min_support=3
    ).pairs()
    assert collect_rows(pairs_df.groupBy("support").count()) == [(3, 100_000)]


def test_large_baskets_with_low_overlap_are_not_expanded(spark):
    """Ten large baskets share five items; each has 5,000 more that recur in two-item baskets."""
    disjoint_df = spark.range(50_000).selectExpr(
        "-1 - id DIV 5000 AS basket", "id AS item"
    )
    shared_df = spark.range(50).selectExpr(
        "-1 - id DIV 5 AS basket", "-1 - pmod(id, 5) AS item"
    )
    small_baskets_df = spark.range(100_000).selectExpr(
        "id DIV 2 AS basket", "pmod(id, 50000) AS item"
    )
    itemsets = FrequentItemsets(
        disjoint_df.union(shared_df).union(small_baskets_df),
        ["basket"],
        "item",
        min_support=3,
    )
    assert tiled_pairs(itemsets.expanded, ["basket"], "item").count() == 50_000 + 8 * 10
    assert_same_rows(
        itemsets.pairs().groupBy("support").count(), [(3, 25_000), (10, 10)]
    )


def test_duplicate_basket_expansion_is_capped_at_min_support(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        "id DIV 400 AS basket", "pmod(id, 400) AS item"
    )
    itemsets = FrequentItemsets(duplicates_df, ["basket"], "item", min_support=3)
    assert itemsets.expanded.count() == 3 * 400
    supports_df = itemsets.pairs().groupBy("support", "support_1", "support_2").count()
    assert collect_rows(supports_df) == [(500, 500, 500, 400 * 399 // 2)]


@pytest.mark.parametrize("crowded_from", [1, 1000])
def test_similar_sets_are_exact_and_include_all_duplicates(
    spark, chance, monkeypatch, crowded_from
):
    monkeypatch.setattr("reelmart.operators.similar_sets.CROWDED_BUCKET", crowded_from)
    sets = {
        i: {0, *chance.sample(range(300), chance.randrange(5, 40))} for i in range(60)
    }
    sets |= {100 + i: set(list(sets[i])[i % 9 :]) | {-i} for i in range(40)}
    sets |= {200 + i: sets[100 + i % 2] for i in range(30)}
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if min(len(x), len(y)) >= 10 and len(x & y) >= len(x | y) / 2
    ]
    df = make_dataframe(
        spark, "user movie", to_membership_rows(sets) * 2 + [(None, 1), (1, None)]
    )
    similar_sets = SimilarSets(
        df, "user", "movie", 0.5, 10, miss_rate=1e-6, chunk_size=16
    )
    assert len(expected) > 200
    assert_same_rows(similar_sets.pairs(), expected)
    assert_same_rows(
        similar_sets.owners_with_a_match(),
        {(set_id,) for pair in expected for set_id in pair[:2]},
    )


def test_near_duplicate_cluster_is_found_without_enumerating_pairs(spark):
    """Each of the 1,000 sets has 30 shared items and one unique item."""
    df = spark.range(31_000).selectExpr(
        "id DIV 31 AS owner", "if(pmod(id, 31) = 0, id, -pmod(id, 31)) AS item"
    )
    assert (
        SimilarSets(df, "owner", "item", 0.8, 10).owners_with_a_match().count() == 1000
    )


def test_popular_items_do_not_make_every_set_a_candidate(spark):
    """All 3,000 sets share six of their ten items; each shares a seventh with one other set."""
    item_expr = "CASE WHEN place < 6 THEN -place - 1 WHEN place = 6 THEN owner DIV 2 * 20 ELSE id END"
    positions_df = spark.range(30_000).selectExpr(
        "id", "id DIV 10 AS owner", "pmod(id, 10) AS place"
    )
    similar_sets = SimilarSets(
        positions_df.selectExpr("owner", f"{item_expr} AS item"),
        "owner",
        "item",
        0.5,
        10,
    )
    assert similar_sets.candidates.count() < 10 * 3000
    pairs = collect_rows(similar_sets.pairs())
    assert set(pairs) <= {(a, a + 1, 7, 7 / 13) for a in range(0, 3000, 2)}
    assert len(set(pairs)) == len(pairs) >= 0.99 * 1500


def test_similar_sets_require_minimum_overlap():
    assert bands_needed(1.0, 10, 0.01) == 1
    with pytest.raises(ValueError):
        bands_needed(0.5, 2, 0.01)


def test_connected_components_on_path_and_star_graphs(spark, chance):
    path = chance.sample(range(100, 160), 60)
    edges = [
        *pairwise(path),
        *((50, leaf) for leaf in range(20, 50)),
        (1, 2),
        (2, 1),
        (9, 9),
    ]
    expected = {
        **dict.fromkeys(path, 100),
        **dict.fromkeys(range(20, 51), 20),
        1: 1,
        2: 1,
    }
    assert_same_rows(
        connected_components(make_dataframe(spark, "a b", edges)), expected.items()
    )


def test_page_rank_matches_power_iteration(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 3, 1), (4, 1, 2)]
    nodes = [1, 2, 3, 4, 5]
    out_weights = {
        node: sum(w for source, _, w in edges if source == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / 5)
    for _ in range(4):
        contributions = defaultdict(
            lambda: sum(scores[n] for n in nodes if not out_weights[n]) / 5
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.15 / 5 + 0.85 * contributions[node] for node in nodes}
    ranks_df = page_rank(
        make_dataframe(spark, "node", zip(nodes)),
        make_dataframe(spark, "source target weight", edges),
        iterations=4,
    )
    assert_same_rows(ranks_df, scores.items())


def test_bipartite_core_prunes_low_degree_nodes_and_separates_ids_by_side(spark):
    core_edges = [(1, 1), (1, 2), (2, 1), (2, 2)]
    path_edges = [(3, 2), (3, 3), (4, 3), (4, 4), (5, 4)]
    core_df = bipartite_core(
        make_dataframe(spark, "user movie", core_edges + path_edges), min_degree=2
    )
    assert_same_rows(core_df, [(side, node, 2) for side in (0, 1) for node in (1, 2)])
