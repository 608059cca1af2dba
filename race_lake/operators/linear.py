"""Join-based solver for sparse linear systems with one unknown per row."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from race_lake.session import create_iteration_session
from race_lake.storage.scratch import materialize

_STEPS_PER_PASS = 12
_EXTRAPOLATION_STEPS = 9
_MAX_PASSES = 2_000
_TERMS_PER_SHARD = 500_000


def solve_fixed_point(
    unknowns: DataFrame,
    terms: DataFrame,
    factor: Column,
    tolerance: Column,
    symmetric_under: str | None = None,
) -> DataFrame:
    """Solve ``value = constant + sum(factor * source value)`` for each unknown by fixed-point iteration.

    ``unknowns`` has ``node``, ``constant`` and an initial ``guess``. ``terms`` has ``source`` and
    ``target`` nodes and should be materialized. ``factor`` may reference a term's columns and its two
    unknowns, as the ``sender`` and ``receiver`` structs. ``tolerance`` is the maximum absolute residual
    per equation, and may reference the unknown's columns and its ``value``. The iteration must converge.

    Values are never collected to the driver. Each pass runs several iterations, at one shuffle each,
    and materializes the result.

    If weighting each equation by a column of ``unknowns`` makes the system symmetric, pass its name as
    ``symmetric_under``. Each pass then ends with the linear combination of recent iterates that minimizes
    the residual (reduced rank extrapolation), which converges in far fewer passes.
    """
    nodes = _index_nodes(unknowns, terms)
    link_count, max_shards = (
        nodes.agg(F.sum(F.col("_terms") + 1), F.max("shards")).fillna(0).first()
    )
    join_keys = ["id", "shard"] if max_shards > 1 else ["id"]
    # Columns holding the most recent iterates, oldest first.
    recent = [
        f"x{step}"
        for step in range((_EXTRAPOLATION_STEPS if symmetric_under else 1) + 1)
    ]

    iteration_session = create_iteration_session(unknowns.sparkSession, link_count)
    links = (
        materialize(_index_links(nodes, terms, factor), into=iteration_session)
        .repartition(*join_keys)
        .persist()
    )
    try:
        nodes = materialize(nodes, into=iteration_session)
        estimates = nodes.withColumn("substituted", F.col("guess").cast("double"))
        for _ in range(_MAX_PASSES):
            state = estimates.selectExpr(
                "id", "shards", *(f"substituted AS {name}" for name in recent)
            )
            for _ in range(_STEPS_PER_PASS):
                state = _iterate_once(state, links, join_keys, recent)
            iterates = materialize(
                state.join(nodes.drop("shards").hint("shuffle_hash"), "id")
            )

            weights = (
                _solve_extrapolation_weights(iterates, symmetric_under)
                if symmetric_under
                else [1.0]
            )
            value, next_value = _linear_combination(
                weights, recent[:-1]
            ), _linear_combination(weights, recent[1:])
            estimates = iterates.withColumns(
                {"value": value, "substituted": next_value}
            )
            if (
                estimates.agg(
                    F.count_if(F.abs(next_value - value) > tolerance)
                ).first()[0]
                == 0
            ):
                return materialize(
                    estimates.select(*unknowns.columns, "value"),
                    into=unknowns.sparkSession,
                )
    finally:
        links.unpersist()
    raise ArithmeticError(f"no convergence in {_MAX_PASSES * _STEPS_PER_PASS} steps")


def _index_nodes(unknowns: DataFrame, terms: DataFrame) -> DataFrame:
    """Assign each unknown an ``id`` and a ``shards`` count, used to salt source nodes with very many terms."""
    term_counts = terms.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("_terms")
    )
    index_cols = {
        "id": F.monotonically_increasing_id(),
        "shards": F.floor(F.col("_terms") / _TERMS_PER_SHARD) + 1,
    }
    return materialize(
        unknowns.join(term_counts, "node", "left")
        .fillna({"_terms": 0})
        .withColumns(index_cols)
    )


def _index_links(nodes: DataFrame, terms: DataFrame, factor: Column) -> DataFrame:
    """Map terms to links between ids. An ``own`` self-link carries each node's constant and previous iterates."""
    sender, receiver = (
        nodes.select(F.struct("*").alias(endpoint))
        for endpoint in ("sender", "receiver")
    )
    term_links = (
        terms.join(sender, F.col("source") == F.col("sender.node"))
        .join(receiver, F.col("target") == F.col("receiver.node"))
        .withColumn("factor", factor)
        .selectExpr(
            "sender.id",
            "pmod(xxhash64(receiver.id), sender.shards) AS shard",
            "receiver.id AS target_id",
            "factor",
            "0D AS constant",
            "false AS own",
        )
    )
    self_links = nodes.selectExpr(
        "id",
        "0L AS shard",
        "id AS target_id",
        "0D AS factor",
        "constant",
        "true AS own",
    )
    return term_links.unionByName(self_links)


def _iterate_once(
    state: DataFrame, links: DataFrame, join_keys: list[str], recent: list[str]
) -> DataFrame:
    """Compute the next iterate from the latest one and drop the oldest."""
    if "shard" in join_keys:
        state = state.selectExpr("*", "explode(sequence(0, shards - 1)) AS shard")
    carried_cols = {"shards": "shards", **dict(zip(recent, recent[1:]))}
    aggs = [
        f"max({source_col}) FILTER (WHERE own) AS {name}"
        for name, source_col in carried_cols.items()
    ]
    aggs.append(f"sum(constant + factor * {recent[-1]}) AS {recent[-1]}")
    return (
        links.join(state.hint("shuffle_hash"), join_keys)
        .groupBy(F.expr("target_id AS id"))
        .agg(*map(F.expr, aggs))
    )


def _linear_combination(shares: list[float], columns: list[str]) -> Column:
    return F.expr(
        " + ".join(
            f"{coefficient:.17e} * {name}" for coefficient, name in zip(shares, columns)
        )
    )


def _solve_extrapolation_weights(iterates: DataFrame, weight: str) -> list[float]:
    """Return the iterate coefficients, summing to one, that minimize the weighted sum of squared residuals.

    Spark aggregates the Gram matrix, leaving a small least-squares problem to solve on the driver.
    """
    last = _EXTRAPOLATION_STEPS - 1
    residuals = [f"(x{step + 1} - x{step})" for step in range(last + 1)]
    vectors = [f"{residual} - {residuals[last]}" for residual in residuals[:last]] + [
        residuals[last]
    ]
    pairs = list(combinations_with_replacement(range(last + 1), 2))
    inner_products = (
        iterates.selectExpr(
            weight, *(f"{vector} AS v{index}" for index, vector in enumerate(vectors))
        )
        .selectExpr(*(f"coalesce(sum({weight} * v{i} * v{j}), 0D)" for i, j in pairs))
        .first()
    )
    gram = np.zeros((last + 1, last + 1))
    for (i, j), product in zip(pairs, inner_products):
        gram[i, j] = gram[j, i] = product

    scale = np.sqrt(np.diag(gram)[:last])
    scale[scale == 0] = 1
    scaled_gram = gram[:last, :last] / np.outer(scale, scale)
    coefficients = (
        np.linalg.lstsq(scaled_gram, -gram[:last, last] / scale, rcond=1e-12)[0] / scale
    )
    return [*coefficients, 1 - coefficients.sum()]
