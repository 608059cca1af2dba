"""Curated layer: the current state of results, drivers, teams and circuits, derived from their full history.

Later loads supersede earlier results. Driver, team and circuit attributes come from the most
recent race, so backfilling an old season does not restore stale names. Ties are broken
deterministically, which makes the output independent of how the history was batched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.operators.latest import latest_per_key

RESULT_KEY = ("race_Id", "driver_Id")
PAYLOAD_ORDER = tuple(schemas.ARRIVAL.names)
RESULT_ORDER = tuple(schemas.RESULT_ARRIVAL.names)
FACT_ORDER = ("refreshed_at", *schemas.RESULT_LINEAGE.names)
ENTRANT_ORDER = ("race_Date", *RESULT_ORDER)
CIRCUIT_ORDER = ("race_Date", *PAYLOAD_ORDER)


def current_results(results: DataFrame) -> DataFrame:
    """Return the most recently loaded result per race and driver, with fact table column names and lineage."""
    return latest_per_key(results, RESULT_KEY, RESULT_ORDER).withColumnRenamed(
        "load_date_time", "refreshed_at"
    )


def current_drivers(race_drivers: DataFrame) -> DataFrame:
    """Return each driver's row from their most recent race, with lineage columns."""
    return latest_per_key(race_drivers, ["driver_Id"], ENTRANT_ORDER)


def current_teams(race_teams: DataFrame) -> DataFrame:
    """Return each team's row from its most recent race, with lineage columns."""
    return latest_per_key(race_teams, ["team_id"], ENTRANT_ORDER)


def current_circuits(race_circuits: DataFrame, track_types: DataFrame) -> DataFrame:
    """Return each circuit's row from its most recent race, with lineage columns and its latest track type."""
    return with_latest_track_type(
        latest_per_key(race_circuits, ["circuit_Id"], CIRCUIT_ORDER), track_types
    )


def fact_race_results(results: DataFrame) -> DataFrame:
    """Build the fact table: one row per race and driver. Drivers missing from a later payload keep their previous row."""
    return current_results(results).select(*schemas.FACT_RACE_RESULTS.names)


def dim_drivers(race_drivers: DataFrame) -> DataFrame:
    """Build the driver dimension: one row per driver, from their most recent race."""
    return current_drivers(race_drivers).select(*schemas.DIM_DRIVERS.names)


def dim_teams(race_teams: DataFrame) -> DataFrame:
    """Build the team dimension: one row per team, from its most recent race."""
    return current_teams(race_teams).select(*schemas.DIM_TEAMS.names)


def track_type_precedence() -> Column:
    """Return the sort key for track type rows: load time, then track type. The maximum takes precedence."""
    return F.struct("load_date_time", "track_type")


def latest_track_types(track_types: DataFrame) -> DataFrame:
    """Return the latest track type per circuit, with a ``versions`` count and a ``conflicting`` flag for its latest load."""
    load_time_desc = -F.unix_micros("load_date_time")
    type_stats = track_types.groupBy("circuit_Id").agg(
        F.max(track_type_precedence()).alias("winner"),
        F.min(
            F.when(
                F.col("track_type").isNotNull(), F.struct(load_time_desc, "track_type")
            )
        ).alias("rival"),
        F.count("*").alias("versions"),
    )
    has_conflict = F.coalesce(
        F.col("winner.track_type") != F.col("rival.track_type"), F.lit(False)
    )
    return type_stats.select(
        "circuit_Id",
        "winner.track_type",
        "winner.load_date_time",
        "versions",
        has_conflict.alias("conflicting"),
    )


def dim_circuits(race_circuits: DataFrame, track_types: DataFrame) -> DataFrame:
    """Build the circuit dimension: one row per circuit, from its most recent race, with its latest track type if any."""
    return current_circuits(race_circuits, track_types).select(
        *schemas.DIM_CIRCUITS.names
    )


def with_latest_track_type(circuits: DataFrame, track_types: DataFrame) -> DataFrame:
    """Set each circuit's ``track_type`` to its latest value. The join never adds or drops rows."""
    latest_types = latest_track_types(track_types).select("circuit_Id", "track_type")
    return circuits.drop("track_type").join(latest_types, "circuit_Id", "left")
