"""Test the generic operators against brute-force references on random, multi-partition data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadline.operators import edit_distance, graphs, joins, ordering, quantiles
from loadline.operators.allocation import allocate
from loadline.operators.cosine import find_nearest_neighbours
from loadline.operators.linear import conjugate_gradient
from loadline.quality.spellings import cluster_task_names
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_matches_left_join_with_mixed_key_types(spark, match_nulls):
    df = create_df(spark, "key bigint, a string", [(1, "x"), (2, "y"), (None, "z")])
    lookup_df = create_df(
        spark, "key int, b string", [(1, "p"), (1, "q"), (None, "r"), (3, "s")]
    )
    null_key_value = "r" if match_nulls else None
    expected = [
        (1, "x", "p"),
        (1, "x", "q"),
        (2, "y", None),
        (None, "z", null_key_value),
    ]
    assert_same_rows(
        joins.lookup(df, lookup_df, ["key"], match_nulls=match_nulls), expected
    )


def test_left_join_children_matches_chained_left_joins(spark, dice):
    parent_rows, b_rows, c_rows = (
        [(dice.choice([None, "", *"abcdefghij"]), dice.randrange(3)) for _ in range(15)]
        for _ in range(3)
    )

    def get_matching_values(child_rows, key):
        return [value for child_key, value in child_rows if child_key == key] or [None]

    expected = [
        (key, a, b, c)
        for key, a in parent_rows
        for b in get_matching_values(b_rows, key)
        for c in get_matching_values(c_rows, key)
    ]
    child_dfs = create_df(spark, "key string, b int", b_rows), create_df(
        spark, "key string, c int", c_rows
    )
    result = joins.left_join_children(
        create_df(spark, "key string, a int", parent_rows), ["key"], *child_dfs
    )
    assert_same_rows(result, expected)


def test_salted_join_emits_each_pair_once_and_distributes_hot_key(spark, dice):
    left, right = (
        [(dice.choice("hhhhhhab"), n % 50) for n in range(60)] for _ in range(2)
    )
    result = joins.salted_inner_join(
        create_df(spark, "key string, a int", [*left, (None, 0), ("left only", 0)]),
        create_df(spark, "key string, b int", [*right, (None, 0), ("right only", 0)]),
        ["key"],
        tile_rows=8,
    )
    actual = collect_rows(result.withColumn("task", F.spark_partition_id()))
    expected = [
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(Counter(row[3] for row in actual).values()) < 0.6 * len(actual)


def test_finds_common_members_regardless_of_group_size(spark, dice):
    clubs, towns = (
        {(dice.choice(names), dice.randrange(30)) for _ in range(60)}
        for names in ("aaabc", "xxxyz")
    )
    pairs = [(club, town) for club in "abcd" for town in "wxyz"]
    result = joins.find_common_members(
        create_df(spark, "club string, town string", pairs),
        "person",
        club=create_df(spark, "club string, person int", clubs),
        town=create_df(spark, "town string, person int", towns),
    )
    assert_same_rows(result, [(c, t, p) for c, p in clubs for t, q in towns if p == q])


def test_offsets_accumulate_across_partitions(spark, dice):
    rows = [
        (dice.choice(["hot"] * 8 + ["cold", None]), n, dice.randrange(4))
        for n in range(200)
    ]
    expected = [
        (group, n, size, sum(s for g, m, s in rows if g == group and m < n))
        for group, n, size in rows
    ]
    df = create_df(spark, "team string, n int, size int", dice.sample(rows, len(rows)))
    assert_same_rows(
        ordering.with_offsets(df, ["team"], ["n"], F.col("size")), expected
    )


def test_finds_gaps_and_islands(spark, dice):
    rows = [(dice.choice(["a", None]), dice.randrange(-20, 20)) for _ in range(60)]
    expected = []
    for group in ("a", None):
        occupied = {n for g, n in rows if g == group}
        for is_island, run in groupby(
            range(min(occupied), max(occupied) + 1), occupied.__contains__
        ):
            positions = list(run)
            expected.append((group, positions[0], positions[-1] + 1, is_island))
    df = create_df(spark, "team string, n int", [*rows, ("a", None)])
    assert_same_rows(ordering.find_gaps_and_islands(df, ["team"], F.col("n")), expected)


def test_quantiles_are_exact(spark, dice):
    sizes = (1, 2, 3, 10, 101)
    groups = {size: [dice.randrange(-4, 12) / 4 for _ in range(size)] for size in sizes}
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    probabilities = (0.0, 0.25, 0.5, 0.9, 1.0)
    result = (
        quantiles.build_histogram(
            create_df(spark, "n int, x double", rows), ["n"], F.col("x")
        )
        .groupBy("n")
        .agg(*map(quantiles.quantile, probabilities), quantiles.sample_stddev())
    )
    expected = [
        (
            size,
            *np.quantile(values, probabilities),
            np.std(values, ddof=1) if size > 1 else None,
        )
        for size, values in groups.items()
    ]
    assert_same_rows(result, expected)


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark, dice):
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(200, 260)]
    edges += [(dice.randrange(300, 400), dice.randrange(300, 400)) for _ in range(50)]
    nodes_df = create_df(spark, "node int", [(n,) for n in range(420)])
    actual = defaultdict(set)
    edges_df = create_df(spark, "a int, b int", [*edges, *edges, (5, None)])
    for node, component in collect_rows(
        graphs.with_connected_components(nodes_df, "node", edges_df)
    ):
        actual[component].add(node)
    expected = brute_force.connected_components(range(420), edges)
    assert set(map(frozenset, actual.values())) == set(expected.values())


@pytest.mark.parametrize("slice_rows", [5, 100_000])
def test_greedy_matching_equals_sequential_reference(spark, dice, slice_rows):
    pairs = {
        (dice.randrange(40), dice.choice([0, dice.randrange(25)])) for _ in range(120)
    }
    edges = [(dice.randrange(4), slot, person) for slot, person in pairs]
    # Each edge in this chain can only be resolved after the previous one.
    edges += [(n, 100 + n // 2, 100 + (n + 1) // 2) for n in range(8)]
    edges_df = create_df(spark, "cost int, slot int, person int", edges)
    result = graphs.greedy_matching(
        edges_df, ["slot"], ["person"], edges_df.columns, slice_rows
    )
    expected = brute_force.greedy_match(sorted(edges), itemgetter(1), itemgetter(2))
    assert_same_rows(result.select(*edges_df.columns), expected)


def test_greedy_matching_skips_loop_for_mutual_best_edges(spark, monkeypatch):
    monkeypatch.setattr(
        graphs, "_through_slices", lambda *args: pytest.fail("the loop was used")
    )
    best_edges, competing_edges = (
        [(step, n, n + step) for n in range(50)] for step in (0, 1)
    )
    edges_df = create_df(
        spark, "cost int, slot int, person int", best_edges + competing_edges
    )
    result = graphs.greedy_matching(edges_df, ["slot"], ["person"], edges_df.columns)
    assert_same_rows(result.select(*edges_df.columns), best_edges)


def test_greedy_matching_resolves_long_chain_without_one_pass_per_edge(spark):
    chain_edges = [(n, n // 2, (n + 1) // 2) for n in range(400)]
    # This component's edges span several partitions, with dependencies between the partitions.
    dense_edges = [
        (person, 1000 + slot, 1000 + person)
        for slot in range(450)
        for person in range(3)
    ]
    edges_df = create_df(
        spark, "cost int, slot int, person int", chain_edges + dense_edges
    )
    result = graphs.greedy_matching(
        edges_df, ["slot"], ["person"], edges_df.columns, slice_rows=400
    )
    expected = brute_force.greedy_match(
        sorted(chain_edges + dense_edges), itemgetter(1), itemgetter(2)
    )
    assert_same_rows(result.select(*edges_df.columns), expected)


def random_texts(rng, count, max_length):
    """Generate strings from a small alphabet of mixed byte widths, so many are near matches."""
    return {
        "".join(rng.choices("aAé字🎬 ", k=rng.randrange(max_length + 1)))
        for _ in range(count)
    }


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(0, 50), (1, 50), (2, 50), (1, 1), (2, 1)]
)
def test_fuzzy_join_finds_all_pairs_within_max_distance(
    spark, dice, max_distance, crowd
):
    queries, candidates = (
        [(dice.choice("xy"), t) for t in random_texts(dice, 250, 8)] for _ in range(2)
    )
    result = edit_distance.fuzzy_join(
        create_df(spark, "owner string, text string", queries),
        create_df(spark, "owner string, known_text string", candidates),
        ["owner"],
        max_distance,
        crowd,
    )
    pair_distances = [
        (a, b, brute_force.edit_distance(a, b))
        for x, a in queries
        for y, b in candidates
        if x == y
    ]
    expected = [pair for pair in pair_distances if pair[2] <= max_distance]
    assert_same_rows(
        result.select("text", "known_text", "distance").distinct(), expected
    )


@pytest.mark.parametrize("window", [2, edit_distance.WINDOW])
def test_task_names_are_clustered_transitively_by_single_edits(
    spark, dice, monkeypatch, window
):
    monkeypatch.setattr(edit_distance, "WINDOW", window)
    names = sorted(name for name in random_texts(dice, 300, 6) if len(name.strip()) > 3)
    edge_case_names = ["", " ", "q", "long " * 200, "lonG " * 200]
    name_counts = Counter([*names, *dice.choices(names, k=100), *edge_case_names])
    normalized = {name: brute_force.normalize_name(name) for name in name_counts}
    edges = [
        (a, b)
        for a, b in combinations(name_counts, 2)
        if abs(len(normalized[a]) - len(normalized[b])) <= 1
        and brute_force.edit_distance(normalized[a], normalized[b]) <= 1
    ]
    expected = [
        (
            name,
            name_counts[name],
            min(cluster, key=lambda member: (-name_counts[member], member)),
            len(cluster),
        )
        for name, cluster in brute_force.connected_components(
            name_counts, edges
        ).items()
    ]
    df = create_df(
        spark, "task_name string", [(name,) for name in [*name_counts.elements(), None]]
    )
    assert_same_rows(cluster_task_names(df), expected)


def test_allocation_matches_unit_by_unit_fifo(spark, dice):
    demand = [
        (dice.choice(["a", "a", "b", "c", None]), n, dice.randint(1, 25))
        for n in range(40)
    ]
    supply = [
        (dice.choice(["a", "b", "b", "d", None]), n, dice.randint(1, 10))
        for n in range(70)
    ]
    supply_queues = {
        pool: [n for p, n, units in supply if p == pool for _ in range(units)]
        for pool in "ab"
    }
    expected = Counter(
        (pool, n, supply_queues[pool].pop(0) if supply_queues.get(pool) else None)
        for pool, n, units in demand
        for _ in range(units)
    )

    def create_input_df(name, rows):
        df = create_df(spark, "pool string, n int, units bigint", rows)
        return df.select("pool", F.struct("n").alias(name), "units")

    result = allocate(
        create_input_df("demand", demand),
        create_input_df("supply", supply),
        ["pool"],
        largest_supply=10,
    )
    assert_same_rows(
        result.selectExpr("pool", "demand.n AS wanted", "supply.n AS given", "units"),
        [(*key, units) for key, units in expected.items()],
    )


def test_nearest_neighbours_have_high_recall_with_small_blocks(spark, dice):
    vectors = []
    for person in range(1200):
        common_features = [f"task {(person % 12) * 3 + n}" for n in range(8)]
        features = {*dice.sample(common_features, 4), f"rare {dice.randrange(3000)}"}
        vectors += [
            (f"p{person}", feature, dice.expovariate(1)) for feature in features
        ]
    vectors += [(f"twin {n}", "task 0", 2.0) for n in range(300)]
    vectors += [
        ("faint", "shared", 0.01),
        ("faint", "own", 9.0),
        ("p1", "shared", 0.01),
    ]
    df = create_df(
        spark,
        "id string, feature string, weight double",
        [*vectors, ("loner", "", 1.0)],
    )
    actual = collect_rows(find_nearest_neighbours(df, 5, block_rows=128))
    assert (
        brute_force.neighbour_recall(
            actual, brute_force.cosine_similarities(vectors), 5
        )
        > 0.95
    )
    assert max(Counter(row[0] for row in actual).values()) == 5
    assert [row[:2] for row in actual if row[0] in ("faint", "loner")] == [
        ("faint", "p1")
    ]


def test_conjugate_gradient_solves_a_small_system(spark):
    factor = np.random.default_rng(3).normal(size=(5, 5))
    matrix = factor @ factor.T + np.eye(5)
    target = np.arange(5.0)
    entries = [(*index, x) for index, x in np.ndenumerate(matrix)]
    matrix_df = create_df(spark, "row int, key int, x double", entries)

    def multiply(vector_df):
        by_row = matrix_df.join(vector_df, "key").groupBy(F.col("row").alias("key"))
        return by_row.agg(F.sum(F.col("x") * F.col("value")).alias("value"))

    equations = zip(range(5), target, np.diag(matrix))
    system_df = create_df(spark, "key int, target double, diagonal double", equations)
    solution = [
        value
        for _, value in sorted(
            collect_rows(conjugate_gradient(system_df, multiply, 1e-8))
        )
    ]
    assert solution == pytest.approx(np.linalg.solve(matrix, target))
