"""Algorithms on graphs in which ``node`` values are neighbours if they share a ``clique``.

The input has one row per clique membership. A clique of n nodes implies n squared edges, which are never
materialized for large cliques. Every step of an iteration is materialized, so losing an executor
requires recomputing at most that step.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from race_lake.operators.joins import lookup
from race_lake.operators.latest import top_n_per_key
from race_lake.storage.scratch import materialize

_MAX_SMALL_CLIQUE_SIZE = 16
_HEAD_CLIQUES = 3
_LEVELS_PER_PLAN = 32
# Arrow batches have 10,000 rows by default, so a task holds about a million edges at a time.
_BATCHES_PER_CHUNK = 100

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deduplicate_cliques(memberships: DataFrame) -> DataFrame:
    """Deduplicate cliques with identical node sets and materialize them with their ``size`` and ``least_node``.

    Nodes must be unique within each clique.
    """
    clique_stats = memberships.groupBy("clique").agg(
        _fingerprint("node").alias("fingerprint"),
        F.count("*").alias("size"),
        F.min("node").alias("least_node"),
    )
    fingerprinted = lookup(memberships, clique_stats, "clique", "inner")
    return materialize(
        fingerprinted.select(
            F.col("fingerprint").alias("clique"), "node", "size", "least_node"
        ).distinct()
    )


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Count the distinct ``neighbours`` of each node in the output of ``deduplicate_cliques``.

    Neighbours are counted in three tiers, each excluding those found in earlier tiers:

    1. The node's three largest cliques (``head``). The neighbours each adds to the larger ones are
       counted once for all nodes with the same ``head`` prefix.
    2. The full set of its large cliques (``circle``). The remaining neighbours are enumerated once
       for all nodes with the same set.
    3. Its small cliques. Only these neighbours are enumerated per node.
    """
    large_cliques = memberships.filter(F.col("size") > _MAX_SMALL_CLIQUE_SIZE)
    small_cliques = memberships.filter(F.col("size") <= _MAX_SMALL_CLIQUE_SIZE)
    small_clique_pairs = (
        small_cliques.join(_as_neighbours(small_cliques), "clique")
        .select("node", "neighbour")
        .distinct()
    )
    counts = (
        small_clique_pairs.select("node", F.lit(1).alias("count"))
        if large_cliques.isEmpty()
        else _count_neighbours_by_tier(large_cliques, small_clique_pairs)
    )
    # Subtract 1 because every node was counted as its own neighbour.
    return counts.groupBy("node").agg((F.sum("count") - 1).alias("neighbours"))


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each node in the output of ``deduplicate_cliques`` with its connected ``component``."""
    return _contract_graph(
        memberships.select("node"),
        _materialize_edges(memberships, "node", "least_node"),
    )


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an (``a``, ``b``) edge list with its connected ``component``, ignoring self-loops."""
    distinct_edges = _materialize_edges(edges, "a", "b")
    return _contract_graph(
        distinct_edges.select(F.explode(F.array("a", "b")).alias("node")),
        distinct_edges,
    )


def merge_trees(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Run task-local union-find over the 2 x n edge array ``pairs`` and return each node's smallest connected node."""
    while (endpoint_roots := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        # Attach the larger root of each edge to the smaller one, then apply path compression.
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_graph(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label components by randomised contraction (Boegeholz, Brand and Todor, 2020).

    Each node gets a random hash and merges into the lowest-hash node that any single task finds it
    connected to. Each round shrinks the graph by a constant factor in expectation, so even a long
    chain needs only O(log n) rounds.
    """
    mappings = [nodes.select("node", F.col("node").alias("component")).distinct()]
    while not edges.isEmpty():
        representatives = _choose_representatives(edges, seed=len(mappings))
        mapping = materialize(
            representatives.groupBy("node").agg(
                F.min(F.struct("lot", "choice"))["choice"].alias("component")
            )
        )
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = _materialize_edges(relabelled, "new_a", "new_b")
        mappings.append(mapping)

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = lookup(earlier, later.toDF("component", "merged_into"), "component")
        return joined.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )

    return reduce(compose_mappings, reversed(mappings))


def shortest_paths(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each node reachable from ``sources`` with its distance (``hops``) and smallest predecessor (``via``).

    Runs a breadth-first search with no depth limit. New nodes are checked only against the last two
    levels, since no edge in an undirected graph reaches further back. Both halves of each step are
    materialized, so memberships are scanned without a shuffle as long as the frontier is small.
    Visited cliques are pruned whenever they account for half of the remaining memberships.
    """
    frontier = materialize(
        sources.select(
            "node", F.lit(0).alias("hops"), F.lit(None).cast("string").alias("via")
        )
    )
    levels, recent_nodes = [frontier], frontier
    visited_cliques = []
    visited_rows = 0
    total_rows = memberships.count()
    for hops in count(1):
        grouped = memberships.join(frontier, "node", "left_semi").groupBy(
            "clique", "size"
        )
        observation = Observation()
        frontier_cliques = materialize(
            grouped.agg(F.min("node").alias("via")).observe(
                observation, F.sum("size").alias("rows")
            )
        )
        reached = (
            memberships.join(frontier_cliques, "clique")
            .groupBy("node")
            .agg(F.min("via").alias("via"))
        )
        level = materialize(
            reached.join(recent_nodes, "node", "left_anti").select(
                "node", F.lit(hops).alias("hops"), "via"
            )
        )
        if level.isEmpty():
            break
        frontier, recent_nodes = level, level.union(frontier)
        levels = _append_and_compact(levels, level)
        visited_cliques = _append_and_compact(visited_cliques, frontier_cliques)
        visited_rows = visited_rows + observation.get["rows"]
        if 2 * visited_rows >= total_rows:
            memberships = materialize(
                memberships.join(
                    reduce(DataFrame.union, visited_cliques), "clique", "left_anti"
                )
            )
            visited_cliques = []
            visited_rows = 0
            total_rows = memberships.count()
    return reduce(DataFrame.union, levels)


def _append_and_compact(tables: list[DataFrame], table: DataFrame) -> list[DataFrame]:
    """Return ``tables`` plus ``table``, compacted into one materialized union if the query plan would get too large."""
    tables = [*tables, table]
    return (
        [materialize(reduce(DataFrame.union, tables))]
        if len(tables) > _LEVELS_PER_PLAN
        else tables
    )


def _count_neighbours_by_tier(
    large_cliques: DataFrame, small_clique_pairs: DataFrame
) -> DataFrame:
    """Return partial ``count`` rows per ``node`` that sum to its neighbour count across large and small cliques."""
    clique_neighbours = _as_neighbours(large_cliques)

    def exclude_top_clique_neighbours(
        rows: DataFrame, num_cliques: int = _HEAD_CLIQUES
    ) -> DataFrame:
        for index in range(num_cliques):
            rows = rows.withColumn("clique", F.get("head", index)).join(
                clique_neighbours, ["clique", "neighbour"], "left_anti"
            )
        return rows

    top_cliques = top_n_per_key(
        large_cliques, ["node"], [F.desc("size"), "clique"], _HEAD_CLIQUES
    )
    top_clique_lists = top_cliques.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("place", "clique"))).clique.alias("head")
    )
    nodes = materialize(
        top_clique_lists.join(
            large_cliques.groupBy("node").agg(_fingerprint("clique").alias("circle")),
            "node",
        )
    )

    prefixes = nodes.select("node", "head", F.posexplode("head").alias("place", "last"))
    prefixes = prefixes.select(
        "node", "last", F.slice("head", 1, F.col("place")).alias("head")
    )
    prefix_neighbours = materialize(prefixes.drop("node").distinct()).join(
        clique_neighbours.toDF("last", "neighbour"), "last"
    )
    top_counts = lookup(
        prefixes,
        exclude_top_clique_neighbours(prefix_neighbours, _HEAD_CLIQUES - 1)
        .groupBy("last", "head")
        .count(),
        ["last", "head"],
    )

    other_cliques = large_cliques.join(nodes, "node").filter(
        ~F.array_contains("head", F.col("clique"))
    )
    candidates = materialize(
        other_cliques.select("circle", "head", "clique").distinct()
    ).join(clique_neighbours, "clique")
    other_neighbours = materialize(
        exclude_top_clique_neighbours(candidates.drop("clique").distinct()).select(
            "circle", "neighbour"
        )
    )
    other_counts = lookup(nodes, other_neighbours.groupBy("circle").count(), "circle")

    small_only_pairs = exclude_top_clique_neighbours(
        small_clique_pairs.join(nodes, "node", "left")
    ).join(other_neighbours, ["circle", "neighbour"], "left_anti")
    tiers = (top_counts, other_counts, small_only_pairs.withColumn("count", F.lit(1)))
    return reduce(DataFrame.union, (tier.select("node", "count") for tier in tiers))


def _fingerprint(col_name: str) -> Column:
    """Aggregate a set of distinct values into an order-independent 128-bit hash."""
    return F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), col_name)).alias(half)
            for half in ("high", "low")
        )
    )


def _as_neighbours(memberships: DataFrame) -> DataFrame:
    return memberships.select("clique", F.col("node").alias("neighbour"))


def _materialize_edges(rows: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = [
        F.least(src_col, dst_col).alias("a"),
        F.greatest(src_col, dst_col).alias("b"),
    ]
    return materialize(
        rows.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` in a bounded chunk of edges to its lowest-hash connected node (``choice``) and that hash (``lot``)."""
    batches_per_chunk = _BATCHES_PER_CHUNK

    def choose_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            a, b, hash_a, hash_b = pa.concat_batches(chunk).columns
            endpoints = pa.concat_arrays([a, b])
            hashes = pa.concat_arrays([hash_a, hash_b])
            nodes = endpoints.take(pc.sort_indices(hashes)).unique()
            pairs = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            representatives = nodes.take(merge_trees(np.arange(len(nodes)), pairs))
            yield pa.record_batch(
                {
                    "node": nodes,
                    "choice": representatives,
                    "lot": hashes.take(pc.index_in(representatives, endpoints)),
                }
            )

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(F.lit(seed), endpoint).alias(f"lot_{endpoint}")
            for endpoint in "ab"
        ),
    )
    return hashed_edges.mapInArrow(
        choose_per_chunk, f"node {node_type}, choice {node_type}, lot long"
    )
