"""Reports by team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake.analytics.circuits import with_track_type
from race_lake.functions.conditions import all_not_null
from race_lake.functions.results import score_results
from race_lake.layers.summaries import team_names
from race_lake.sources.track_types import TRACK_TYPES

# Sketches have 2 ** 14 registers: at most 16 KB each, with a standard error below 1%.
_SKETCH_PRECISION = 14
_SKETCHED_IDS = {"races": "race_Id", "drivers": "driver_Id"}


def points_by_track_type(
    facts: DataFrame, teams: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Pivot each team's starts and average points by track type: street, permanent, hybrid and other."""
    track_type = F.col("track_type")
    type_conditions = {name: track_type == name for name in TRACK_TYPES}
    type_conditions["other"] = track_type.isNull() | ~track_type.isin(*TRACK_TYPES)
    totals = (
        with_track_type(score_results(facts, "team_Id"), circuits)
        .groupBy("team_Id")
        .agg(
            *(
                F.count_if(condition).alias(f"{name}_starts")
                for name, condition in type_conditions.items()
            ),
            *(
                F.avg(F.when(condition, F.col("points"))).alias(f"{name}_avg")
                for name, condition in type_conditions.items()
            ),
        )
    )
    return totals.join(team_names(teams), "team_Id", "left").select(
        "team_Id", "team_name", *totals.columns[1:]
    )


def reliability(results: DataFrame) -> DataFrame:
    """Return each team's retirement rate and most common retirement reason per season.

    Expects current results that include the ``retired`` column.
    """
    reason = F.nullif(F.lower(F.trim("retired")), F.lit(""))
    reason_counts = (
        results.filter(all_not_null("team_Id"))
        .groupBy("season_year", "team_Id", reason.alias("reason"))
        .count()
    )
    retirement_count = F.when(all_not_null("reason"), F.col("count")).otherwise(0)
    return reason_counts.groupBy("season_year", "team_Id").agg(
        F.sum("count").alias("starts"),
        F.sum(retirement_count).alias("retirements"),
        (F.sum(retirement_count) / F.sum("count")).alias("retirement_rate"),
        F.min(F.struct(-retirement_count, "reason"))["reason"].alias("top_reason"),
        F.max(retirement_count).alias("top_reason_count"),
    )


def season_sketches(facts: DataFrame) -> DataFrame:
    """Count starts and build HyperLogLog sketches of race and driver ids per team and season."""
    # Hash the ids first: sketches ignore empty strings, which are valid ids here.
    sketches = [
        F.hll_sketch_agg(
            F.when(all_not_null(column), F.xxhash64(column)), _SKETCH_PRECISION
        ).alias(name)
        for name, column in _SKETCHED_IDS.items()
    ]
    keys = ["team_Id", "season_year"]
    return (
        facts.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("starts"), *sketches)
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct races and drivers per team and season, plus a team total with a null ``season_year``.

    The total covers all input seasons. Filter the sketches first to estimate a different range.
    """
    return sketches.groupingSets(
        [["team_Id", "season_year"], ["team_Id"]], "team_Id", "season_year"
    ).agg(
        F.sum("starts").alias("starts"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_estimate")
            for name in _SKETCHED_IDS
        ),
    )
