"""Tests that compare the generic operators with brute-force implementations on random data with key skew."""

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from race_lake.operators import graph, linear
from race_lake.operators.ordered import MIN_SLICE_ROWS_SETTING, OrderedGroups
from race_lake.session import session_settings
from race_lake.storage.scratch import materialize
from race_lake.storage.scratch import materialize
from tests.builders import frame
from tests.compare import assert_same_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 10 + [f"k{i}" for i in range(30)]
    rows = [
        (rng.choice(keys), rng.randrange(3), step, rng.randrange(-5, 9))
        for step in range(6000)
    ]
    return materialize(frame(spark, rows, "key string, day int, step int, amount long"))


@pytest.mark.parametrize("partitions", ["3", "300"])
def test_sliced_windows_match_native_windows(spark, skewed, partitions):
    def build_lookback_columns(window):
        return {
            "before": F.lag("amount").over(window),
            "recent": F.sum("amount").over(window.rowsBetween(-4, 0)),
        }

    with session_settings(
        spark, {MIN_SLICE_ROWS_SETTING: "4", "spark.sql.shuffle.partitions": partitions}
    ):
        groups = OrderedGroups.of(skewed, ["key"], ["day", "step"])
        assert groups.sliced
        actual = (
            groups.look_back(4, build_lookback_columns)
            .running_sum("total", F.col("recent"))
            .running_sum("alike", F.lit(1), per=["amount"])
            .rows.toArrow()
        )

    key_window = Window.partitionBy("key").orderBy("day", "step")
    totals = {
        "total": F.sum("recent").over(key_window),
        "alike": F.count("*").over(key_window.partitionBy("key", "amount")),
    }
    assert_same_rows(
        actual,
        skewed.withColumns(build_lookback_columns(key_window)).withColumns(totals),
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_are_split_into_small_slices(skewed):
    slice_counts_df = (
        OrderedGroups.of(skewed, ["key"], ["day", "step"])
        .frame.groupBy("key", "_slice")
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < skewed.count() / 7


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        diagonal, costs[0] = costs[0], row
        for column, target_char in enumerate(target, 1):
            min_cost = min(
                costs[column] + 1,
                costs[column - 1] + 1,
                diagonal + (source_char != target_char),
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


def create_memberships_df(spark, cliques):
    rows = [
        (clique_id, node) for clique_id, clique in enumerate(cliques) for node in clique
    ]
    return graph.deduplicate_cliques(frame(spark, rows, "clique int, node string"))


def build_adjacency(cliques):
    neighbours = defaultdict(set)
    for clique in cliques:
        for node in clique:
            neighbours[node] |= set(clique) - {node}
    return neighbours


def paths_from(source, neighbours):
    paths, frontier = {source: (0, None)}, {source}
    while (
        next_frontier := {
            neighbour for node in frontier for neighbour in neighbours[node]
        }
        - paths.keys()
    ):
        hops = paths[min(frontier)][0] + 1
        paths |= {
            node: (hops, min(neighbours[node] & frontier)) for node in next_frontier
        }
        frontier = next_frontier
    return paths


@pytest.fixture(scope="module")
def cliques():
    rng = random.Random(3)
    nodes = [f"n{i}" for i in range(400)]
    small_cliques = [rng.sample(nodes, rng.choice([1, 2, 2, 3])) for _ in range(190)]
    return [
        *small_cliques,
        *small_cliques[:20],
        nodes[:60],
        nodes[:60],
        nodes[40:90],
        nodes[80:95],
    ]


def test_neighbours_are_counted_once_across_overlapping_cliques(spark, cliques):
    degrees_df = graph.count_neighbours(create_memberships_df(spark, cliques))
    assert dict(degrees_df.collect()) == {
        node: len(neighbours) for node, neighbours in build_adjacency(cliques).items()
    }


def test_neighbour_count_handles_large_overlapping_cliques_without_enumerating_pairs(
    spark,
):
    size, overlap = 100_000, 50_000
    memberships_df = spark.range(2 * size).selectExpr(
        f"id div {size} AS clique", f"id - clique * {overlap} AS node"
    )
    degree_counts_df = (
        graph.count_neighbours(graph.deduplicate_cliques(memberships_df))
        .groupBy("neighbours")
        .count()
    )
    assert to_sorted_tuples(degree_counts_df) == [
        (size - 1, 2 * (size - overlap)),
        (2 * size - overlap - 1, overlap),
    ]


def test_neighbour_count_is_exact_for_nodes_in_many_large_cliques(spark, cliques):
    rng = random.Random(8)
    all_cliques = cliques + [
        [f"n{i}" for i in rng.sample(range(120), rng.randint(17, 40))]
        for _ in range(20)
    ]
    degrees_df = graph.count_neighbours(create_memberships_df(spark, all_cliques))
    assert dict(degrees_df.collect()) == {
        node: len(neighbours)
        for node, neighbours in build_adjacency(all_cliques).items()
    }


def test_materialized_rows_scale_linearly_when_each_member_has_another_large_clique(
    spark, monkeypatch
):
    def count_materialized_rows(size):
        captured_dfs = []
        monkeypatch.setattr(
            graph,
            "materialize",
            lambda df: captured_dfs.append(materialize(df)) or captured_dfs[-1],
        )
        shared_clique_df = spark.range(size).selectExpr(
            "-1L AS clique", "id * 17 AS node"
        )
        member_cliques_df = spark.range(size * 17).selectExpr(
            "id div 17 AS clique", "id AS node"
        )
        degree_counts_df = (
            graph.count_neighbours(
                graph.deduplicate_cliques(shared_clique_df.union(member_cliques_df))
            )
            .groupBy("neighbours")
            .count()
        )
        assert to_sorted_tuples(degree_counts_df) == [
            (16, 16 * size),
            (size + 15, size),
        ]
        return sum(df.count() for df in captured_dfs)

    assert count_materialized_rows(1000) < 2.1 * count_materialized_rows(500)


@pytest.mark.parametrize("edges_per_chunk", ["3", "10000"])
def test_connected_components_handles_long_chains(
    spark, cliques, monkeypatch, edges_per_chunk
):
    monkeypatch.setattr(graph, "_BATCHES_PER_CHUNK", 1)
    chain = [[f"c{i:04}", f"c{i + 1:04}"] for i in range(600)]
    neighbours = build_adjacency(cliques + chain)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_chunk}
    ):
        labels_df = graph.connected_components(
            create_memberships_df(spark, cliques + chain)
        )
    components = [
        set(row[1])
        for row in labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    ]

    assert sum(map(len, components)) == len(neighbours)
    assert all(
        component == paths_from(min(component), neighbours).keys()
        for component in components
    )


def test_shortest_paths_break_ties_by_smallest_predecessor(spark, cliques, monkeypatch):
    monkeypatch.setattr(graph, "_LEVELS_PER_PLAN", 3)
    paths_df = graph.shortest_paths(
        create_memberships_df(spark, cliques), frame(spark, [("n0",)], "node string")
    )
    assert to_sorted_tuples(paths_df) == sorted(
        (node, *path)
        for node, path in paths_from("n0", build_adjacency(cliques)).items()
    )


@pytest.mark.parametrize("symmetric_under", [None, "weight"])
def test_linear_systems_are_solved_with_sharded_nodes(
    spark, monkeypatch, symmetric_under
):
    monkeypatch.setattr(linear, "_TERMS_PER_SHARD", 4)
    rng = np.random.default_rng(4)
    num_nodes = 40
    adjacency = np.triu(rng.random((num_nodes, num_nodes)) < 0.1, 1).astype(float)
    adjacency[0, 1:] = 1
    adjacency += adjacency.T
    weights = adjacency.sum(axis=1) + 4
    coefficients = -adjacency / weights[:, None]
    constants = rng.normal(size=num_nodes)
    terms = [
        (source, target, coefficients[target, source])
        for target, source in zip(*coefficients.nonzero())
    ]

    solution_df = linear.solve_fixed_point(
        frame(
            spark,
            [
                (node, constants[node], 0.0, 1e-5, weights[node])
                for node in range(num_nodes)
            ],
            "node long, constant double, guess double, tolerance double, weight double",
        ),
        frame(spark, terms, "source long, target long, factor double"),
        F.col("factor"),
        F.col("tolerance"),
        symmetric_under,
    )
    values = [
        value for _, value in to_sorted_tuples(solution_df.select("node", "value"))
    ]
    assert values == pytest.approx(
        np.linalg.solve(np.eye(num_nodes) - coefficients, constants), abs=1e-4
    )
