"""Elo ratings, updated once per season."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from race_lake.functions.conditions import all_not_null
from race_lake.functions.results import score_results
from race_lake.operators.joins import lookup
from race_lake.operators.ordered import rows_per_slice
from race_lake.operators.ranking import with_share_beaten
from race_lake.storage.scratch import materialize
from race_lake.storage.warehouse import Warehouse, create_empty_df

INITIAL_RATING = 1500.0
ELO_SCALE = 400.0
K_FACTOR = 400.0

_GRID_SPACING = 10.0
_GRID_OFFSETS = range(-3, 5)
_RATINGS_SCHEMA = "season_year int, driver_Id string, contests bigint, rating_before double, rating_after double"


def compute_elo_ratings(facts: DataFrame) -> DataFrame:
    """Return each driver's rating before and after every season in which they were ranked against an opponent.

    The residual (``surprise``) for a race is the actual minus the expected fraction of opponents beaten.
    Each season updates the rating in proportion to the mean residual. Seasons depend on earlier ones and
    run sequentially, each reading only its own partition of entries; work within a season is parallel.
    """
    spark = facts.sparkSession
    race_keys = ["season_year", "race_Id"]
    entry_keys = [*race_keys, "driver_Id"]
    ranked = materialize(
        score_results(facts, *entry_keys)
        .filter(all_not_null("rank"))
        .select(*entry_keys, "rank")
    )
    entries = Warehouse(spark).replace(
        "entries", with_share_beaten(ranked, race_keys, "rank"), split_by="season_year"
    )

    compute_residuals = _make_residual_transform(
        crowded=rows_per_slice(ranked, race_keys) is not None
    )
    season_ratings = [create_empty_df(spark, StructType.fromDDL(_RATINGS_SCHEMA))]
    for (season,) in sorted(entries.select("season_year").distinct().collect()):
        ratings = season_ratings[-1].select(
            "driver_Id", F.col("rating_after").alias("rating")
        )
        rated_entries = entries.filter(F.col("season_year") == season).join(
            ratings, "driver_Id", "left"
        )
        residuals = compute_residuals(rated_entries.fillna({"rating": INITIAL_RATING}))
        season_ratings.append(
            materialize(
                _update_ratings(
                    season, residuals.unionByName(ratings, allowMissingColumns=True)
                )
            )
        )
    return reduce(DataFrame.union, season_ratings).filter(F.col("contests") > 0)


def _update_ratings(season: int, residuals: DataFrame) -> DataFrame:
    """Update the rating of every driver seen so far. Absent drivers have a null residual and keep their rating."""
    rating_delta = K_FACTOR * F.coalesce(F.avg("surprise"), F.lit(0.0))
    return (
        residuals.groupBy("driver_Id")
        .agg(
            F.count("surprise").alias("contests"),
            F.max("rating").alias("rating_before"),
            (F.max("rating") + rating_delta).alias("rating_after"),
        )
        .select(F.lit(season).alias("season_year"), "*")
    )


def _make_residual_transform(crowded: bool) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that computes the residual of each rated entry in a season without a pairwise self-join.

    The expected score is a smooth function of the opponent's rating, so each opponent can be replaced
    by Lagrange interpolation weights on the eight nearest grid points, with an error below 1e-12.
    The weights are additive, so a race of any size reduces to at most a few hundred grid points.

    Set ``crowded`` if any race is too large for one task: weights are then pre-aggregated before the shuffle.
    Otherwise entries are repartitioned by race, which avoids shuffling the far more numerous weights.
    """
    grid_position = F.col("rating") / _GRID_SPACING

    def build_grid_point(offset: int) -> Column:
        other_offsets = [other for other in _GRID_OFFSETS if other != offset]
        weight = F.expr(
            " * ".join(f"(within - {other})" for other in other_offsets)
        ) / prod(offset - other for other in other_offsets)
        return F.struct(
            ((F.col("cell") + offset) * _GRID_SPACING).alias("point"),
            weight.alias("share"),
        )

    cell_cols = {
        "cell": F.floor(grid_position),
        "within": grid_position - F.floor(grid_position),
    }
    grid_weights = F.inline(F.array(*map(build_grid_point, _GRID_OFFSETS)))
    expected_total = F.aggregate(
        "grid",
        F.lit(0.0),
        lambda acc, x: acc + x["weight"] * _expected_score(x["point"]),
    )
    # The total includes the driver's own rating, so subtract the 0.5 expected from that self-comparison.
    residual = F.col("share_beaten") - (expected_total - 0.5) / (F.col("field") - 1)

    def compute_residuals(entries: DataFrame) -> DataFrame:
        entries = entries if crowded else entries.repartition("race_Id")
        grids = (
            entries.withColumns(cell_cols)
            .select("race_Id", grid_weights)
            .groupBy("race_Id", "point")
            .agg(F.sum("share").alias("weight"))
            .groupBy("race_Id")
            .agg(F.collect_list(F.struct("point", "weight")).alias("grid"))
        )
        with_grids = (
            lookup(entries, grids, "race_Id", "inner")
            if crowded
            else entries.join(grids.hint("merge"), "race_Id")
        )
        return with_grids.select("driver_Id", "rating", residual.alias("surprise"))

    return compute_residuals


def _expected_score(opponent_rating: Column) -> Column:
    return 1 / (1 + F.pow(10.0, (opponent_rating - F.col("rating")) / ELO_SCALE))
