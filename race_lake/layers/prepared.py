"""Flatten nested payloads into typed rows. All transformations support both batch and streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.functions.parsing import parse_birthday, parse_date, parse_int


def race_date() -> Column:
    """Parse the race date from a payload."""
    return parse_date(F.col("races.date"))


def result_count() -> Column:
    """Return the size of a payload's results array, or null if it is missing. Reads only one nested column."""
    return F.array_size("races.results.points")


def first_circuit(field: str) -> Column:
    """Return a field of the payload's first circuit, or null if there is no circuit."""
    return F.get(f"races.circuit.{field}", 0)


def race_headers(payloads: DataFrame) -> DataFrame:
    """Return one typed race header row per payload, including malformed and reloaded payloads."""
    return payloads.select(
        "payload_id",
        F.col("url").alias("api_url"),
        F.col("season").alias("season_year"),
        parse_int(F.col("races.round")).alias("race_Round"),
        race_date().alias("race_Date"),
        F.col("races.time").alias("race_Time"),
        F.col("races.raceId").alias("race_Id"),
        F.col("races.raceName").alias("race_Name"),
        F.array_size("races.circuit.circuitId").alias("circuit_count"),
        result_count().alias("result_count"),
        "load_date_time",
    )


def results(payloads: DataFrame, *more_fields: str) -> DataFrame:
    """Return one row per race result. Extra result fields in ``more_fields`` keep their source names."""
    race_columns = {
        "season_year": F.col("season").try_cast("int"),
        "race_Id": F.col("races.raceId"),
        "circuit_Id": first_circuit("circuitId"),
        "race_Name": F.col("races.raceName"),
        "race_Round": parse_int(F.col("races.round")),
        "race_Date": race_date(),
        "race_Time": F.col("races.time"),
    }
    field_paths = {
        "driver_Id": "driver.driverId",
        "team_Id": "team.teamId",
        "driver_Race_Grid_Position": "grid",
        "driver_Race_Final_Position": "position",
        "driver_Race_Points": "points",
        "driver_Race_Fast_Lap": "fastLap",
        "driver_Race_Gap_With_Win_Time": "time",
        **{field: field for field in more_fields},
    }
    return (
        _explode_results(payloads, race_columns, field_paths)
        .withColumn("driver_Race_Points", F.col("driver_Race_Points").cast("float"))
        .select(*schemas.RACE_RESULTS_UNNESTED.names, *more_fields)
    )


def drivers(payloads: DataFrame) -> DataFrame:
    """Extract the driver attributes of each race result, as recorded in its payload."""
    field_paths = {
        "driver_Id": "driver.driverId",
        **{name: f"driver.{name}" for name in schemas.DRIVER_ATTRIBUTES.names},
    }
    return (
        _explode_results(payloads, {"race_Date": race_date()}, field_paths)
        .withColumns(
            {
                "birthday": parse_birthday(F.col("birthday")),
                "number": F.col("number").try_cast("int"),
            }
        )
        .select(*schemas.RACE_DRIVERS.names)
    )


def teams(payloads: DataFrame, *more_fields: str) -> DataFrame:
    """Extract each result's team attributes, as recorded in its payload. ``more_fields`` keep their source names."""
    string_fields = {
        "team_id": "team.teamId",
        "name": "team.teamName",
        "nationality": "team.nationality",
    }
    int_fields = {
        "first_Appearance": "team.firstAppareance",
        "constructors_championships": "team.constructorsChampionships",
        "drivers_championships": "team.driversChampionships",
    }
    extra_fields = {field: f"team.{field}" for field in more_fields}
    return (
        _explode_results(
            payloads,
            {"race_Date": race_date()},
            string_fields | int_fields | extra_fields,
        )
        .withColumns({name: F.col(name).try_cast("int") for name in int_fields})
        .select(*schemas.RACE_TEAMS.names, *more_fields)
    )


def circuits(payloads: DataFrame) -> DataFrame:
    """Extract the circuit from each payload, including payloads with no results."""
    string_fields = {
        "circuit_Id": "circuitId",
        "name": "circuitName",
        "city": "city",
        "country": "country",
        "length": "circuitLength",
        "lap_Record": "lapRecord",
        "fastest_Lap_Driver_Id": "fastestLapDriverId",
        "fastest_Lap_Team_Id": "fastestLapTeamId",
    }
    int_fields = {
        "corners": "corners",
        "first_Participation_Year": "firstParticipationYear",
        "fastest_Lap_Year": "fastestLapYear",
    }
    columns = {name: first_circuit(field) for name, field in string_fields.items()}
    columns |= {
        name: first_circuit(field).try_cast("int") for name, field in int_fields.items()
    }
    return payloads.withColumns(columns | {"race_Date": race_date()}).select(
        *schemas.RACE_CIRCUITS.names
    )


def _explode_results(
    payloads: DataFrame, race_columns: dict[str, Column], field_paths: dict[str, str]
) -> DataFrame:
    """Explode the results array into one row per result, with ``race_columns`` and the fields in ``field_paths``.

    Exploding the array of structs directly would decode all of its nested Parquet columns. Selecting one
    array per field and indexing into it lets Spark prune the fields that are not used downstream.
    """
    field_arrays = {
        name: F.col(f"races.results.{path}") for name, path in field_paths.items()
    }
    return (
        payloads.select(
            *schemas.ARRIVAL.names,
            *(
                column.alias(name)
                for name, column in (race_columns | field_arrays).items()
            ),
        )
        .select(
            "*",
            F.posexplode(next(iter(field_arrays))).alias("result_index", "_element"),
        )
        .withColumns({name: F.get(name, "result_index") for name in field_arrays})
    )
