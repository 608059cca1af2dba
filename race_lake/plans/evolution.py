"""Schema evolution: dataset definitions for the feed's widened schema, and schema version detection.

The feed now sends fractional points, a pit stop count and a correctly spelled ``firstAppearance``.
A full refresh of ``raw_race`` with these definitions reprocesses the landed files and backfills those
values. History registered in place no longer has its source files, so it is converted on read.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from race_lake import schemas
from race_lake.layers import prepared
from race_lake.operators.conform import build_widening_exprs
from race_lake.plans.datasets import DATASETS, Dataset, SourceConfig
from race_lake.sources.payloads import parse_payload_lines
from race_lake.storage.warehouse import Snapshot


def get_dataset_definitions(snapshot: Snapshot) -> Mapping[str, Dataset]:
    """Return the definitions the raw table was last built with, or the original ones for a new warehouse."""
    is_widened = (
        "raw_race" in snapshot
        and snapshot.tables["raw_race"].schema == WIDE_DATASETS["raw_race"].schema
    )
    return WIDE_DATASETS if is_widened else DATASETS


def get_payload_schema(snapshot: Snapshot) -> StructType:
    """Return the schema the warehouse uses to parse landed payloads."""
    return (
        _PAYLOAD
        if get_dataset_definitions(snapshot) is WIDE_DATASETS
        else schemas.PAYLOAD
    )


def widen_payloads_if_needed(snapshot: Snapshot, payloads: DataFrame) -> DataFrame:
    """Convert raw payloads to the widened schema if the warehouse uses it."""
    if get_dataset_definitions(snapshot) is not WIDE_DATASETS:
        return payloads
    return payloads.selectExpr(
        *build_widening_exprs(payloads.schema, WIDE_DATASETS["raw_race"].schema)
    )


def _widen_schema(declared: StructType, **field_types: DataType) -> StructType:
    """Return a copy of the schema with the given fields retyped in position, or appended if new."""
    overrides = {
        name: StructField(name, data_type) for name, data_type in field_types.items()
    }
    return StructType(
        list(({field.name: field for field in declared} | overrides).values())
    )


_TEAM = _widen_schema(schemas.TEAM, firstAppearance=schemas.INT)
_RESULT = _widen_schema(
    schemas.RESULT, points=schemas.DOUBLE, team=_TEAM, pitStops=schemas.INT
)
_RACE = _widen_schema(schemas.RACE, results=ArrayType(_RESULT))
_PAYLOAD = _widen_schema(schemas.PAYLOAD, races=_RACE)
_RESULT_COLUMNS = {"driver_Race_Points": schemas.DOUBLE, "pitStops": schemas.INT}


def _parse_wide_payloads(lines: DataFrame, sources: SourceConfig) -> DataFrame:
    return parse_payload_lines(lines, sources.base_url, sources.strict, _PAYLOAD)


def _build_wide_results(payloads: DataFrame) -> DataFrame:
    results = prepared.results(payloads, "points", "pitStops")
    return results.drop("driver_Race_Points").withColumnRenamed(
        "points", "driver_Race_Points"
    )


def _build_wide_teams(payloads: DataFrame) -> DataFrame:
    year = F.coalesce("firstAppareance", "firstAppearance").try_cast("int")
    teams = prepared.teams(payloads, "firstAppareance", "firstAppearance")
    return teams.withColumn("first_Appearance", year).select(*schemas.RACE_TEAMS.names)


_DATASET_OVERRIDES = {
    "raw_race": {
        "build": _parse_wide_payloads,
        "schema": _widen_schema(schemas.RAW_RACE, races=_RACE),
    },
    "race_results_unnested": {
        "build": _build_wide_results,
        "schema": _widen_schema(schemas.RACE_RESULTS_UNNESTED, **_RESULT_COLUMNS),
    },
    "race_teams": {"build": _build_wide_teams},
    "fact_race_results": {
        "schema": _widen_schema(schemas.FACT_RACE_RESULTS, **_RESULT_COLUMNS)
    },
}

WIDE_DATASETS: Mapping[str, Dataset] = {
    name: replace(dataset, **_DATASET_OVERRIDES.get(name, {}))
    for name, dataset in DATASETS.items()
}
