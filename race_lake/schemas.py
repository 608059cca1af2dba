"""Explicit schemas for the feed's documents, the input tables and the thirteen datasets.

Schemas are never inferred from data. Field names keep the spelling and mixed case used by the feed
and existing queries, including ``firstAppareance`` and both ``team_id`` and ``team_Id``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def _optional(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _required(**fields: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, nullable=False)
            for name, data_type in fields.items()
        ]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


# Feed payloads: one document per race.

CIRCUIT = _optional(
    circuitId=STRING,
    circuitLength=STRING,
    circuitName=STRING,
    city=STRING,
    corners=LONG,
    country=STRING,
    fastestLapDriverId=STRING,
    fastestLapTeamId=STRING,
    fastestLapYear=LONG,
    firstParticipationYear=LONG,
    lapRecord=STRING,
    url=STRING,
)
DRIVER = _optional(
    birthday=STRING,
    driverId=STRING,
    name=STRING,
    nationality=STRING,
    number=LONG,
    shortName=STRING,
    surname=STRING,
    url=STRING,
)
TEAM = _optional(
    constructorsChampionships=LONG,
    driversChampionships=LONG,
    firstAppareance=LONG,
    nationality=STRING,
    teamId=STRING,
    teamName=STRING,
    url=STRING,
)
RESULT = _optional(
    driver=DRIVER,
    fastLap=STRING,
    grid=STRING,
    points=LONG,
    position=STRING,
    retired=STRING,
    team=TEAM,
    time=STRING,
)
RACE = _optional(
    circuit=ArrayType(CIRCUIT),
    date=STRING,
    raceId=STRING,
    raceName=STRING,
    results=ArrayType(RESULT),
    round=STRING,
    time=STRING,
    url=STRING,
)
PAYLOAD = _optional(
    api=STRING, limit=LONG, offset=LONG, races=RACE, season=LONG, total=LONG, url=STRING
)

# Maps each top-level key to its column name; ``limit`` and ``offset`` are prefixed because they are SQL keywords.
PAYLOAD_COLUMNS = {
    key: f"page_{key}" if key in ("limit", "offset") else key for key in PAYLOAD.names
}

TRACK_TYPE_LINE = _optional(circuit_Id=STRING, track_type=STRING)

# Inputs that are not datasets.

FILES = _required(file_name=STRING, landed_at=TIMESTAMP, body=STRING)
FILE_LINES = _required(
    file_name=STRING,
    landed_at=TIMESTAMP,
    line_index=LONG,
    is_first=BOOLEAN,
    line=STRING,
)
RUN_REQUESTS = _concat_schemas(
    _required(request_id=LONG, requested_at=TIMESTAMP),
    _optional(
        season_requested=STRING,
        round_requested=STRING,
        job_mode=STRING,
        full_refresh=STRING,
        full_refresh_all=BOOLEAN,
    ),
)

# Bronze: append-only tables.
#
# These three columns identify a payload and, in this order, form the sort key for recency. A landed payload
# has its source file name and an ID that increases with the line number. A payload from the imported history
# has its landing sequence number and a null file name, so a landed payload takes precedence when load times tie.
ARRIVAL = _concat_schemas(
    _required(load_date_time=TIMESTAMP),
    _optional(file_name=STRING),
    _required(payload_id=LONG),
)
RESULT_ARRIVAL = _concat_schemas(ARRIVAL, _required(result_index=INT))

RAW_RACE = _concat_schemas(
    _optional(**{PAYLOAD_COLUMNS[field.name]: field.dataType for field in PAYLOAD}),
    _required(source_url=STRING, season_requested=STRING, round_requested=STRING),
    ARRIVAL,
)
CIRCUIT_TRACK_TYPE = _concat_schemas(
    _optional(file_name=STRING), TRACK_TYPE_LINE, _required(load_date_time=TIMESTAMP)
)

RESULT_VALUES = _optional(
    season_year=INT,
    race_Id=STRING,
    driver_Id=STRING,
    team_Id=STRING,
    circuit_Id=STRING,
    race_Name=STRING,
    race_Round=INT,
    race_Date=DATE,
    race_Time=STRING,
    driver_Race_Grid_Position=STRING,
    driver_Race_Final_Position=STRING,
    driver_Race_Points=FLOAT,
    driver_Race_Fast_Lap=STRING,
    driver_Race_Gap_With_Win_Time=STRING,
)
DRIVER_ATTRIBUTES = _optional(
    name=STRING,
    surname=STRING,
    shortName=STRING,
    nationality=STRING,
    birthday=DATE,
    number=INT,
)
TEAM_ATTRIBUTES = _optional(
    name=STRING,
    nationality=STRING,
    first_Appearance=INT,
    constructors_championships=INT,
    drivers_championships=INT,
)
_DRIVER_VALUES = _concat_schemas(
    _optional(driver_Id=STRING), DRIVER_ATTRIBUTES, _optional(race_Date=DATE)
)
_TEAM_VALUES = _concat_schemas(
    _optional(team_id=STRING), TEAM_ATTRIBUTES, _optional(race_Date=DATE)
)
_CIRCUIT_LOCATION = _optional(
    circuit_Id=STRING, name=STRING, city=STRING, country=STRING
)
_CIRCUIT_STATS = _optional(
    length=STRING,
    corners=INT,
    first_Participation_Year=INT,
    lap_Record=STRING,
    fastest_Lap_Driver_Id=STRING,
    fastest_Lap_Team_Id=STRING,
    fastest_Lap_Year=INT,
    race_Date=DATE,
)

RACE_RESULTS_UNNESTED = _concat_schemas(RESULT_VALUES, RESULT_ARRIVAL)
RACE_DRIVERS = _concat_schemas(_DRIVER_VALUES, RESULT_ARRIVAL)
RACE_TEAMS = _concat_schemas(_TEAM_VALUES, RESULT_ARRIVAL)
RACE_CIRCUITS = _concat_schemas(_CIRCUIT_LOCATION, _CIRCUIT_STATS, ARRIVAL)

# Curated: the latest state per key.

_LOADED = _required(load_date_time=TIMESTAMP)
_REFRESHED = _required(refreshed_at=TIMESTAMP)

# Lineage columns stored in these tables but hidden from readers, so a merge breaks ties the same way as a full rebuild.
PAYLOAD_LINEAGE = StructType(ARRIVAL.fields[1:])
RESULT_LINEAGE = StructType(RESULT_ARRIVAL.fields[1:])

FACT_RACE_RESULTS = _concat_schemas(RESULT_VALUES, _REFRESHED)
DIM_DRIVERS = _concat_schemas(_DRIVER_VALUES, _LOADED)
DIM_TEAMS = _concat_schemas(_TEAM_VALUES, _LOADED)
DIM_CIRCUITS = _concat_schemas(
    _CIRCUIT_LOCATION, _optional(track_type=STRING), _CIRCUIT_STATS, _LOADED
)

# Gold: summaries.

_SCORES = _optional(races_entered=LONG, wins=LONG, podiums=LONG, total_points=DOUBLE)

DRIVER_PERFORMANCE_SUMMARY = _concat_schemas(
    _optional(
        season_year=INT,
        driver_Id=STRING,
        driver_name=STRING,
        team_Id=STRING,
        team_name=STRING,
    ),
    _SCORES,
    _optional(
        avg_finish_position=DOUBLE, best_finish_position=STRING, best_finish_rank=INT
    ),
    _REFRESHED,
)
TEAM_PERFORMANCE_SUMMARY = _concat_schemas(
    _optional(team_Id=STRING, team_name=STRING),
    _SCORES,
    _optional(drivers_used=LONG),
    _REFRESHED,
)
CIRCUIT_SUMMARY = _concat_schemas(
    _optional(
        circuit_Id=STRING,
        circuit_name=STRING,
        city=STRING,
        country=STRING,
        track_type=STRING,
        total_races_held=LONG,
        first_race_date=DATE,
        last_race_date=DATE,
        lap_record_time=STRING,
        fastest_lap_driver_id=STRING,
    ),
    _REFRESHED,
)
