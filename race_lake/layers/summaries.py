"""Driver, team and circuit summary tables.

Each summary aggregates the facts by ID before joining the dimensions, so the join processes one row
per group instead of one per result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.functions.conditions import all_not_null
from race_lake.functions.results import score_results, wins_and_podiums
from race_lake.operators.joins import lookup

DRIVER_SEASON_KEY = ("season_year", "driver_Id", "team_Id")


def team_names(teams: DataFrame) -> DataFrame:
    """Project the team dimension to ``team_Id`` and ``team_name``."""
    return teams.select(
        F.col("team_id").alias("team_Id"), F.col("name").alias("team_name")
    )


def driver_performance(
    facts: DataFrame, drivers: DataFrame, teams: DataFrame
) -> DataFrame:
    """Summarise races, wins, podiums, points and finishing positions by driver, season and team."""
    return describe_drivers(driver_metrics(facts), drivers, teams)


def team_performance(facts: DataFrame, teams: DataFrame) -> DataFrame:
    """Summarise all-time races, wins, podiums, points and driver count by team."""
    return describe_teams(team_metrics(facts), teams)


def circuit_summary(facts: DataFrame, circuits: DataFrame) -> DataFrame:
    """Summarise race count, first and last race dates, lap record and track type for each circuit with results."""
    return describe_circuits(circuit_metrics(facts), circuits)


def driver_metrics(facts: DataFrame) -> DataFrame:
    """Aggregate the metrics for the driver summary.

    ``best_finish_position`` is the lexicographic minimum (``10`` sorts before ``2``) and is kept for
    compatibility with existing queries. ``best_finish_rank`` is the numeric minimum.
    """
    return (
        score_results(facts, "driver_Id", "team_Id")
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(
            # There is one fact row per driver and race, so a distinct count is unnecessary.
            F.count("race_Id").alias("races_entered"),
            *wins_and_podiums(),
            F.sum("driver_Race_Points").alias("total_points"),
            F.avg("rank").alias("avg_finish_position"),
            F.min("driver_Race_Final_Position").alias("best_finish_position"),
            F.min("rank").alias("best_finish_rank"),
        )
    )


def team_metrics(facts: DataFrame) -> DataFrame:
    """Aggregate the metrics for the team summary.

    Grouping sets aggregate by (team, driver) and by race in a single pass. Each race is shuffled as one
    row with an array of its teams, whereas a distinct count would shuffle it once per team.
    """
    grouped_df = (
        score_results(facts, "team_Id")
        .groupingSets(
            [["team_Id", "driver_Id"], ["race_Id"]], "team_Id", "driver_Id", "race_Id"
        )
        .agg(
            F.collect_set("team_Id").alias("teams"),
            *wins_and_podiums(),
            F.sum("driver_Race_Points").alias("total_points"),
        )
    )
    return (
        grouped_df.withColumn("of_team", all_not_null("team_Id"))
        .withColumn("team_Id", F.explode("teams"))
        .groupBy("team_Id")
        .agg(
            F.count("race_Id").alias("races_entered"),
            *(
                F.sum(F.when(F.col("of_team"), F.col(name))).alias(name)
                for name in ("wins", "podiums", "total_points")
            ),
            F.count("driver_Id").alias("drivers_used"),
        )
    )


def circuit_metrics(facts: DataFrame) -> DataFrame:
    """Aggregate the metrics for the circuit summary."""
    return (
        facts.filter(all_not_null("circuit_Id"))
        .groupBy("circuit_Id")
        .agg(
            F.count_distinct("race_Id").alias("total_races_held"),
            F.min("race_Date").alias("first_race_date"),
            F.max("race_Date").alias("last_race_date"),
        )
    )


def describe_drivers(
    figures: DataFrame, drivers: DataFrame, teams: DataFrame
) -> DataFrame:
    """Enrich driver metrics with driver and team names. Current names are used even for past seasons."""
    enriched_df = lookup(
        figures,
        drivers.select("driver_Id", F.col("name").alias("driver_name")),
        "driver_Id",
        "inner",
    )
    enriched_df = lookup(enriched_df, team_names(teams), "team_Id", "inner")
    return _with_refreshed_at(enriched_df).select(
        *schemas.DRIVER_PERFORMANCE_SUMMARY.names
    )


def describe_teams(figures: DataFrame, teams: DataFrame) -> DataFrame:
    """Enrich team metrics with team names."""
    return _with_refreshed_at(figures.join(team_names(teams), "team_Id")).select(
        *schemas.TEAM_PERFORMANCE_SUMMARY.names
    )


def describe_circuits(figures: DataFrame, circuits: DataFrame) -> DataFrame:
    """Enrich circuit metrics with attributes from the circuit dimension."""
    circuit_dim_df = circuits.withColumnsRenamed(
        {
            "name": "circuit_name",
            "lap_Record": "lap_record_time",
            "fastest_Lap_Driver_Id": "fastest_lap_driver_id",
        }
    )
    return _with_refreshed_at(figures.join(circuit_dim_df, "circuit_Id")).select(
        *schemas.CIRCUIT_SUMMARY.names
    )


def top_driver_seasons(driver_summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` driver summary rows with the most wins, ranked in the ``place`` column."""
    order_by = [F.desc("wins"), F.asc_nulls_last("season_year"), "driver_Id", "team_Id"]
    top_df = driver_summary.drop("refreshed_at").orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def track_type_coverage(circuits: DataFrame) -> DataFrame:
    """Count circuits by country and track type to show the coverage of the track type files."""
    counts_df = (
        circuits.filter(all_not_null("circuit_Id"))
        .groupBy("country", "track_type")
        .agg(F.count("*").alias("circuits"), F.max("race_Date").alias("last_race_date"))
    )
    country_share = F.col("circuits") / F.sum("circuits").over(
        Window.partitionBy("country")
    )
    return counts_df.select(
        "country",
        "track_type",
        "circuits",
        country_share.alias("country_share"),
        "last_race_date",
    )


def _with_refreshed_at(summary: DataFrame) -> DataFrame:
    return summary.withColumn("refreshed_at", F.current_timestamp())
