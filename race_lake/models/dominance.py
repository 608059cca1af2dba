"""PageRank-style dominance scores that reward finishing directly ahead of strong drivers."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from race_lake.functions.conditions import all_not_null
from race_lake.functions.results import score_results
from race_lake.operators.linear import solve_fixed_point
from race_lake.storage.scratch import materialize

DAMPING = 0.85
_BASE_SCORE = 1 - DAMPING
_MAX_PAIRED_TIE = 8


def compute_dominance_scores(
    facts: DataFrame, relative_error: float = 0.004
) -> DataFrame:
    """Return each ranked driver's vote counts and score. Scores average 1 and are accurate to ``relative_error``.

    In each race, a driver votes for the drivers ranked directly ahead, and scores propagate in
    proportion to those votes. Dangling nodes (drivers who never voted) distribute their score uniformly.
    This only rescales the solution, so it is omitted from the iteration and restored by normalisation.

    The iteration stops once every residual is within ``_residual_tolerance``.
    """
    ranked = materialize(
        score_results(facts, "race_Id", "driver_Id")
        .filter(all_not_null("rank"))
        .select("race_Id", F.col("rank").cast("long"), "driver_Id")
    ).withColumn("node", F.concat(F.lit("driver "), "driver_Id"))
    vote_edges = materialize(
        _build_vote_edges(ranked, materialize(_find_large_adjacent_ties(ranked)))
    )

    is_driver = all_not_null("driver_Id")
    nodes = (
        ranked.select("node", "driver_Id")
        .unionByName(
            vote_edges.selectExpr("target AS node", "votes AS received"),
            allowMissingColumns=True,
        )
        .unionByName(
            vote_edges.selectExpr("source AS node", "votes AS given"),
            allowMissingColumns=True,
        )
        .fillna(0)
        .groupBy("node")
        .agg(
            F.max("driver_Id").alias("driver_Id"),
            F.sum("received").alias("votes_received"),
            F.sum("given").alias("votes_given"),
        )
        .withColumns(
            {
                "constant": F.when(is_driver, _BASE_SCORE).otherwise(0.0),
                "guess": F.lit(1.0),
            }
        )
    )
    vote_share = F.col("votes") / F.col("sender.votes_given")
    solution = solve_fixed_point(
        nodes,
        vote_edges,
        factor=F.when(all_not_null("sender.driver_Id"), DAMPING * vote_share).otherwise(
            vote_share
        ),
        tolerance=_residual_tolerance(relative_error, ranked.count()),
    ).filter(is_driver)
    mean_score = solution.agg(F.avg("value")).first()[0]
    return solution.select(
        "driver_Id",
        "votes_received",
        "votes_given",
        (F.col("value") / F.lit(mean_score)).alias("score"),
    )


def _residual_tolerance(relative_error: float, max_drivers: int) -> Column:
    """Return the maximum residual per equation. Uses half the error budget, as normalising can double the error.

    A score is a sum of non-negative multiples of the base score, so a residual of some fraction of the
    base causes a relative error of at most that fraction. Most of the budget goes to this absolute term.
    The rest is relative to the score, so that very high scores also converge. Relative residuals
    accumulate (twice per vote routed through a pool node) over ``max_hops`` hops, after which damping
    leaves less than one base score.
    """
    max_hops = 2 + log((max_drivers + 1) / _BASE_SCORE**2, 1 / DAMPING)
    return (
        relative_error
        / 2
        * (0.75 * _BASE_SCORE + 0.25 * F.abs("value") / (2 * max_hops))
    )


def _find_large_adjacent_ties(ranked: DataFrame) -> DataFrame:
    """Find ranks in each race where both that rank and the one ahead have more than ``_MAX_PAIRED_TIE`` drivers."""
    ties = (
        ranked.groupBy("race_Id", "rank")
        .agg(F.count("*").alias("voters"))
        .filter(F.col("voters") > _MAX_PAIRED_TIE)
    )
    ties_ahead = ties.select(
        "race_Id",
        (F.col("rank") + 1).alias("rank"),
        F.col("voters").alias("candidates"),
    )
    return ties.join(ties_ahead, ["race_Id", "rank"]).withColumn(
        "pool", F.concat_ws(" ", F.lit("pool"), "rank", "race_Id")
    )


def _build_vote_edges(ranked: DataFrame, large_ties: DataFrame) -> DataFrame:
    """Build edges from ``source`` to ``target``, weighted by the number of ``votes``.

    Votes between two large ties are routed through an intermediate pool node instead of pairwise edges.
    This keeps the edge count linear in the number of results without changing any driver's votes or score.
    """
    join_keys = ["race_Id", "rank"]
    voters = ranked.select(*join_keys, F.col("node").alias("source"))
    candidates = ranked.select(
        "race_Id", (F.col("rank") + 1).alias("rank"), F.col("node").alias("target")
    )
    direct_edges = (
        voters.join(large_ties, join_keys, "left_anti")
        .join(candidates, join_keys)
        .selectExpr("source", "target", "1L AS votes")
    )
    pool_in_edges = voters.join(large_ties, join_keys).select(
        "source", "pool", "candidates"
    )
    pool_out_edges = candidates.join(large_ties, join_keys).select(
        "pool", "target", "voters"
    )
    return (
        direct_edges.union(pool_in_edges)
        .union(pool_out_edges)
        .groupBy("source", "target")
        .agg(F.sum("votes").alias("votes"))
    )
