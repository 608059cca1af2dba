"""Job entry points that run each report on the load history in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from race_lake.analytics import (
    as_of,
    careers,
    circuits,
    identity,
    races,
    standings,
    teammates,
    teams,
)
from race_lake.layers import curated, prepared
from race_lake.layers.history import LayerReader
from race_lake.storage.warehouse import Warehouse


def driver_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver standings for each season."""
    return standings.driver_standings(LayerReader(spark, data_dir).facts)


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team standings for each season, compared with the previous season."""
    reader = LayerReader(spark, data_dir)
    return standings.team_standings(reader.facts, reader.teams)


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season leader after each race day."""
    return standings.season_leaders(LayerReader(spark, data_dir).facts)


def driver_points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's cumulative season points and recent form after each race."""
    return careers.points_progression(LayerReader(spark, data_dir).facts)


def driver_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's continuous stints with a team."""
    return careers.team_stints(LayerReader(spark, data_dir).facts)


def podium_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's longest and current podium streaks."""
    return careers.podium_streaks(LayerReader(spark, data_dir).facts)


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head statistics for teammates over their shared races."""
    return teammates.head_to_head(LayerReader(spark, data_dir).facts)


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the teammate graph."""
    return teammates.groups(LayerReader(spark, data_dir).facts)


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's degrees of separation from the driver with the most teammates."""
    return teammates.degrees_of_separation(LayerReader(spark, data_dir).facts)


def youngest_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three youngest winners at each circuit."""
    reader = LayerReader(spark, data_dir)
    return circuits.youngest_winners(reader.facts, reader.drivers)


def grid_to_finish_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finishing statistics by track type and grid slot."""
    reader = LayerReader(spark, data_dir)
    return circuits.grid_to_finish(reader.facts, reader.circuits)


def lap_record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of the race lap record at each circuit."""
    return circuits.lap_records(LayerReader(spark, data_dir).facts)


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of fastest lap times per circuit."""
    return circuits.lap_time_quantiles(LayerReader(spark, data_dir).facts)


def team_points_by_track_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's starts and average points by track type."""
    reader = LayerReader(spark, data_dir)
    return teams.points_by_track_type(reader.facts, reader.teams, reader.circuits)


def team_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's retirement rate and most common retirement reason per season."""
    return teams.reliability(
        curated.current_results(
            prepared.results(LayerReader(spark, data_dir).payloads, "retired")
        )
    )


def approx_team_distinct_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per team and season, and use them to estimate distinct races and drivers."""
    sketches = teams.season_sketches(LayerReader(spark, data_dir).facts)
    return teams.distinct_estimates(
        Warehouse(spark, warehouse_dir).replace("team_season_sketches", sketches)
    )


def race_finish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's finish time, gap or laps down as numeric columns."""
    return races.finish_times(LayerReader(spark, data_dir).facts)


def results_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dashboard totals by season, country and track type, including all subtotals."""
    reader = LayerReader(spark, data_dir)
    return races.rollup(reader.facts, reader.circuits)


def duplicate_driver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers with multiple ids in the feed and assign each a canonical id."""
    return identity.duplicate_drivers(LayerReader(spark, data_dir).drivers)


def match_misspelt_circuit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unknown circuit ids in the track type data to the most likely circuit."""
    reader = LayerReader(spark, data_dir)
    return identity.misspelt_circuits(reader.track_types, reader.circuits)


def track_type_as_of_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's track type as of race day, along with the current track type."""
    reader = LayerReader(spark, data_dir)
    return as_of.get_track_types_as_of_race(reader.payloads, reader.track_types)


def team_summary_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team summary as of the end of each year."""
    return as_of.team_summary_by_year(LayerReader(spark, data_dir).payloads)
