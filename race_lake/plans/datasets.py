"""Definitions of the thirteen datasets: upstream dependencies, build functions and schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from enum import IntEnum
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from race_lake import schemas
from race_lake.layers import curated, prepared, summaries
from race_lake.operators.conform import enforce_schema
from race_lake.operators.dealing import repartition_by_group
from race_lake.operators.latest import prefilter_latest_candidates
from race_lake.sources.folders import WatchedFolder
from race_lake.sources.payloads import JSON_SUFFIX, parse_payload_lines
from race_lake.sources.track_types import CSV_SUFFIX, parse_track_type_lines
from race_lake.storage.warehouse import Update, bucket_count


class Stage(IntEnum):
    """Pipeline stages. Datasets depend only on earlier stages, so those in the same stage run concurrently."""

    INGESTED = 1
    PREPARED = 2
    CURATED = 3
    GOLD = 4


class SourceConfig(Protocol):
    """The subset of the run configuration needed by ingested datasets."""

    landing: WatchedFolder
    track_types: WatchedFolder
    base_url: str
    strict: bool


@dataclass(frozen=True)
class Dataset:
    """Definition of a warehouse table.

    ``build`` takes the ``upstream`` datasets in order, as streams for a prepared dataset. For an
    ingested dataset it takes the input file lines and the source config. A derived dataset has one row
    per ``key``. A curated dataset is deduplicated by keeping the row with the greatest ``order``, and is
    stored with its ``lineage`` columns so that incremental merges can resume after any rebuild.
    """

    name: str
    stage: Stage
    upstream: tuple[str, ...]
    build: Callable[..., DataFrame]
    schema: StructType
    comment: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    lineage: StructType = field(default_factory=StructType)
    split_by: str | None = None
    bucket_by: str | None = None

    @property
    def stored_schema(self) -> StructType:
        """The schema that ``build`` must produce, including lineage columns."""
        return StructType([*self.schema, *self.lineage])

    def store(
        self, update: Update, source: DataFrame, *other_upstream: DataFrame
    ) -> DataFrame:
        """Overwrite a derived dataset with the output of ``build`` and return the stored table.

        A bucketed dataset uses a single shuffle on ``bucket_by`` for both deduplication and file layout.
        Rows of the same race stay adjacent, so their repeated values compress well.
        """
        bucketed = self.bucket_by is not None
        if self.order and not bucketed:
            source = prefilter_latest_candidates(source, self.key, self.order[0])
        parts = (
            repartition_by_group(source, self.bucket_by, bucket_count(update.spark))
            if bucketed
            else [source]
        )
        df, *skewed_dfs = (
            enforce_schema(self.build(part, *other_upstream), self.stored_schema)
            for part in parts
        )
        stored = update.replace(
            self.name,
            df,
            self.split_by,
            self.bucket_by,
            self.lineage.names,
            arranged=bucketed,
        )
        for skewed_df in skewed_dfs:
            update.append(self.name, skewed_df)
        return update.read(self.name) if skewed_dfs else stored

    @property
    def streamed(self) -> bool:
        """Whether runs append to the dataset rather than recompute it."""
        return self.stage <= Stage.PREPARED

    @property
    def kind(self) -> str:
        """The materialization type: ``streaming_table`` or ``materialized_view``."""
        return "streaming_table" if self.streamed else "materialized_view"

    @property
    def layer(self) -> str:
        """The warehouse layer: ``bronze``, ``curated`` or ``gold``."""
        return "bronze" if self.streamed else self.stage.name.lower()


def get_watched_folders(sources: SourceConfig) -> dict[str, tuple[WatchedFolder, str]]:
    """Return the source folder and file suffix for each ingested dataset."""
    return {
        "raw_race": (sources.landing, JSON_SUFFIX),
        "circuit_track_type": (sources.track_types, CSV_SUFFIX),
    }


def _parse_landed_payloads(lines: DataFrame, sources: SourceConfig) -> DataFrame:
    return parse_payload_lines(lines, sources.base_url, sources.strict)


def _parse_uploaded_track_types(lines: DataFrame, _: SourceConfig) -> DataFrame:
    return parse_track_type_lines(lines)


_DEFINITIONS = (
    Dataset(
        "raw_race",
        Stage.INGESTED,
        (),
        _parse_landed_payloads,
        schemas.RAW_RACE,
        "Every answer of the results feed that was loaded, with where and when it came from.",
    ),
    Dataset(
        "circuit_track_type",
        Stage.INGESTED,
        (),
        _parse_uploaded_track_types,
        schemas.CIRCUIT_TRACK_TYPE,
        "Every uploaded track type line. A correction is a later row.",
    ),
    Dataset(
        "race_results_unnested",
        Stage.PREPARED,
        ("raw_race",),
        prepared.results,
        schemas.RACE_RESULTS_UNNESTED,
        "Every result of every payload, reloads included.",
    ),
    Dataset(
        "race_drivers",
        Stage.PREPARED,
        ("raw_race",),
        prepared.drivers,
        schemas.RACE_DRIVERS,
        "The driver of every loaded result.",
    ),
    Dataset(
        "race_teams",
        Stage.PREPARED,
        ("raw_race",),
        prepared.teams,
        schemas.RACE_TEAMS,
        "The team of every loaded result.",
    ),
    Dataset(
        "race_circuits",
        Stage.PREPARED,
        ("raw_race",),
        prepared.circuits,
        schemas.RACE_CIRCUITS,
        "The circuit of every loaded payload.",
    ),
    Dataset(
        "fact_race_results",
        Stage.CURATED,
        ("race_results_unnested",),
        curated.current_results,
        schemas.FACT_RACE_RESULTS,
        "The current result of each driver in each race.",
        key=curated.RESULT_KEY,
        order=curated.FACT_ORDER,
        lineage=schemas.RESULT_LINEAGE,
        split_by="season_year",
        bucket_by="race_Id",
    ),
    Dataset(
        "dim_drivers",
        Stage.CURATED,
        ("race_drivers",),
        curated.current_drivers,
        schemas.DIM_DRIVERS,
        "Each driver as of their most recent race.",
        key=("driver_Id",),
        order=curated.ENTRANT_ORDER,
        lineage=schemas.RESULT_LINEAGE,
    ),
    Dataset(
        "dim_teams",
        Stage.CURATED,
        ("race_teams",),
        curated.current_teams,
        schemas.DIM_TEAMS,
        "Each team as of its most recent race.",
        key=("team_id",),
        order=curated.ENTRANT_ORDER,
        lineage=schemas.RESULT_LINEAGE,
    ),
    Dataset(
        "dim_circuits",
        Stage.CURATED,
        ("race_circuits", "circuit_track_type"),
        curated.current_circuits,
        schemas.DIM_CIRCUITS,
        "Each circuit as of its most recent race, with its latest track type.",
        key=("circuit_Id",),
        order=curated.CIRCUIT_ORDER,
        lineage=schemas.PAYLOAD_LINEAGE,
    ),
    Dataset(
        "driver_performance_summary",
        Stage.GOLD,
        ("fact_race_results", "dim_drivers", "dim_teams"),
        summaries.driver_performance,
        schemas.DRIVER_PERFORMANCE_SUMMARY,
        "Races, wins, podiums and points of each driver per season and team.",
        key=summaries.DRIVER_SEASON_KEY,
    ),
    Dataset(
        "team_performance_summary",
        Stage.GOLD,
        ("fact_race_results", "dim_teams"),
        summaries.team_performance,
        schemas.TEAM_PERFORMANCE_SUMMARY,
        "All-time races, wins, podiums, points and drivers of each team.",
        key=("team_Id",),
    ),
    Dataset(
        "circuit_summary",
        Stage.GOLD,
        ("fact_race_results", "dim_circuits"),
        summaries.circuit_summary,
        schemas.CIRCUIT_SUMMARY,
        "Races held, lap record and track type of each circuit.",
        key=("circuit_Id",),
    ),
)

DATASETS: Mapping[str, Dataset] = {dataset.name: dataset for dataset in _DEFINITIONS}


def resolve_dependencies(
    datasets: Mapping[str, Dataset], names: Iterable[str]
) -> list[Dataset]:
    """Return the named datasets and their transitive dependencies, sorted by stage."""
    visited, pending = set(), list(names)
    while pending:
        name = pending.pop()
        if name not in datasets:
            raise ValueError(f"unknown dataset {name!r}")
        if name not in visited:
            visited.add(name)
            pending.extend(datasets[name].upstream)
    return sorted(
        (dataset for dataset in datasets.values() if dataset.name in visited),
        key=lambda ds: ds.stage,
    )
