"""Joint estimation of driver skill and car strength by ridge regression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake.functions.conditions import all_not_null
from race_lake.functions.results import score_results
from race_lake.operators.linear import solve_fixed_point
from race_lake.operators.ranking import with_share_beaten
from race_lake.storage.scratch import materialize

L2_PENALTY = 5.0


def fit_driver_and_team_effects(
    facts: DataFrame, absolute_error: float = 0.002
) -> DataFrame:
    """Return a ``rating`` for each driver and team: 1 plus its fitted effect, accurate to ``absolute_error``.

    Each result is scored by the fraction of opponents beaten. The model is the mean score plus a driver
    effect plus a team effect, with an L2 penalty that shrinks effects with few observations towards zero.

    With one coefficient per driver and team, the system is too large for one machine, so the normal
    equations are solved as DataFrames. The matrix is diagonally dominant by a margin equal to the penalty,
    so keeping each residual within the penalty times ``absolute_error`` bounds the error of every effect.
    """
    id_cols = ["race_Id", "driver_Id", "team_Id"]
    ranked = materialize(
        score_results(facts, *id_cols)
        .filter(all_not_null("rank"))
        .select(*id_cols, "rank")
    )
    scores = with_share_beaten(ranked, ["race_Id"], "rank")
    driver_node, team_node = (
        F.struct(
            F.lit(kind).alias("kind"), F.col(f"{kind}_Id").alias("entity_id")
        ).alias(kind)
        for kind in ("driver", "team")
    )
    pair_stats = materialize(
        scores.groupBy("driver_Id", "team_Id")
        .agg(F.count("*").alias("shared"), F.sum("share_beaten").alias("score"))
        .select(driver_node, team_node, "shared", "score")
    )
    mean_score = pair_stats.agg(F.try_divide(F.sum("score"), F.sum("shared"))).first()[
        0
    ]

    terms = pair_stats.toDF("target", "source", "shared", "score").union(
        pair_stats.select("team", "driver", "shared", "score")
    )
    result_count = F.col("results")
    diagonal = F.col("diagonal")
    nodes = (
        terms.groupBy(F.col("target").alias("node"))
        .agg(F.sum("shared").alias("results"), F.sum("score").alias("total"))
        .withColumn("diagonal", result_count + L2_PENALTY)
        .withColumns(
            {
                "constant": (F.col("total") - result_count * F.lit(mean_score))
                / diagonal,
                "guess": F.lit(0.0),
            }
        )
    )
    solution = solve_fixed_point(
        nodes,
        terms,
        factor=-F.col("shared") / F.col("receiver.diagonal"),
        tolerance=L2_PENALTY * absolute_error / diagonal,
        symmetric_under="diagonal",
    )
    return solution.select(
        "node.kind", "node.entity_id", "results", (1 + F.col("value")).alias("rating")
    )
