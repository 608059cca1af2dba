"""Teammate comparisons and graph analytics. A lineup is the set of drivers for one team in one race."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake.functions.conditions import all_not_null
from race_lake.functions.results import score_results
from race_lake.operators import graph
from race_lake.operators.joins import lookup
from race_lake.session import run_concurrently
from race_lake.storage.scratch import materialize, materialize_result

_LINEUP_KEY = ["race_Id", "team_Id"]
_DRIVERS_PER_TILE = 256


def head_to_head(facts: DataFrame) -> DataFrame:
    """Return the shared race count, head-to-head record and points in those races for each teammate pair.

    The output requires every pair, so the self-join is unavoidable. Large lineups are hash-bucketed
    into tiles, and the tile pair is part of the join key, which bounds the work per task.
    """
    entries = materialize(
        score_results(facts, *_LINEUP_KEY, "driver_Id").select(
            *_LINEUP_KEY, "driver_Id", "rank", "points"
        )
    )
    large_lineups = (
        entries.groupBy(*_LINEUP_KEY)
        .agg(F.ceil(F.count("*") / _DRIVERS_PER_TILE).alias("tiles"))
        .filter("tiles > 1")
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    tiled_entries = lookup(entries, large_lineups, _LINEUP_KEY).select(
        *entries.columns,
        F.pmod(F.xxhash64("driver_Id"), num_tiles),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)),
    )
    left = tiled_entries.toDF(
        *_LINEUP_KEY, "driver_a", "rank_a", "points_a", "tile_a", "tile_b"
    )
    right = tiled_entries.toDF(
        *_LINEUP_KEY, "driver_b", "rank_b", "points_b", "tile_b", "tile_a"
    )
    rank_a, rank_b = F.col("rank_a"), F.col("rank_b")
    return (
        left.join(right, [*_LINEUP_KEY, "tile_a", "tile_b"])
        .filter(F.col("driver_a") < F.col("driver_b"))
        .groupBy("team_Id", "driver_a", "driver_b")
        .agg(
            F.count("*").alias("races"),
            F.count_if(F.coalesce(rank_a < rank_b, rank_a.isNotNull())).alias(
                "a_ahead"
            ),
            F.count_if(F.coalesce(rank_b < rank_a, rank_b.isNotNull())).alias(
                "b_ahead"
            ),
            F.sum("points_a").alias("a_points"),
            F.sum("points_b").alias("b_points"),
        )
    )


def groups(facts: DataFrame) -> DataFrame:
    """Return each driver's connected component in the teammate graph and their number of direct teammates."""
    spark = facts.sparkSession
    cliques = _teammate_cliques(facts)
    components, teammate_counts = run_concurrently(
        spark,
        [
            lambda: materialize_result(
                spark, lambda: graph.connected_components(cliques)
            ),
            lambda: materialize_result(spark, lambda: graph.count_neighbours(cliques)),
        ],
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("group_Id"), F.count("*").alias("group_size")
    )
    return lookup(
        components.join(teammate_counts, "node"), component_stats, "component"
    ).select(
        F.col("node").alias("driver_Id"),
        "group_Id",
        "group_size",
        F.col("neighbours").alias("teammates"),
    )


def degrees_of_separation(facts: DataFrame) -> DataFrame:
    """Return each driver's hop count and predecessor on the shortest path from the driver with the most teammates."""
    cliques = _teammate_cliques(facts)
    most_connected = (
        graph.count_neighbours(cliques).orderBy(F.desc("neighbours"), "node").first()
    )
    origin = F.lit(most_connected and most_connected.node).cast("string")
    drivers = cliques.select("node").distinct()
    paths = graph.shortest_paths(cliques, drivers.filter(F.col("node") == origin))
    return drivers.join(paths, "node", "left").select(
        F.col("node").alias("driver_Id"),
        origin.alias("origin_Id"),
        "hops",
        F.col("via").alias("via_Id"),
    )


def _teammate_cliques(facts: DataFrame) -> DataFrame:
    entries = facts.filter(all_not_null(*_LINEUP_KEY, "driver_Id"))
    return graph.deduplicate_cliques(
        entries.select(
            F.struct(*_LINEUP_KEY).alias("clique"), F.col("driver_Id").alias("node")
        )
    )
