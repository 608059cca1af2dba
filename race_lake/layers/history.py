"""Read access to a data directory's load history and the layers derived from it."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from race_lake.layers import curated, prepared
from race_lake.operators.dealing import repartition_by_group
from race_lake.sources.tables import read_table
from race_lake.storage.warehouse import Warehouse


class LayerReader:
    """Reader for the tables that reports use as input.

    If the directory is a warehouse, materialized layers are read from its latest release. Any other
    layer is derived lazily from its upstream layer, so a report reads only the columns it uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._stored = Warehouse(spark, data_dir).snapshot()

    @cached_property
    def payloads(self) -> DataFrame:
        """All loaded payloads."""
        return read_table(self._spark, self._data_dir, "raw_race")

    @cached_property
    def track_types(self) -> DataFrame:
        """All loaded track type records."""
        return read_table(self._spark, self._data_dir, "circuit_track_type")

    @cached_property
    def results(self) -> DataFrame:
        """All loaded results, including superseded versions."""
        return self._layer(
            "race_results_unnested", lambda: prepared.results(self.payloads)
        )

    @cached_property
    def race_drivers(self) -> DataFrame:
        """The driver record for each loaded result."""
        return self._layer("race_drivers", lambda: prepared.drivers(self.payloads))

    @cached_property
    def race_teams(self) -> DataFrame:
        """The team record for each loaded result."""
        return self._layer("race_teams", lambda: prepared.teams(self.payloads))

    @cached_property
    def race_circuits(self) -> DataFrame:
        """The circuit record for each loaded payload."""
        return self._layer("race_circuits", lambda: prepared.circuits(self.payloads))

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table, with the current result per race and driver."""
        return self._layer(
            "fact_race_results", lambda: curated.fact_race_results(self.results)
        )

    @cached_property
    def drivers(self) -> DataFrame:
        """The driver dimension."""
        return self._layer(
            "dim_drivers", lambda: curated.dim_drivers(self.race_drivers)
        )

    @cached_property
    def teams(self) -> DataFrame:
        """The team dimension."""
        return self._layer("dim_teams", lambda: curated.dim_teams(self.race_teams))

    @cached_property
    def circuits(self) -> DataFrame:
        """The circuit dimension."""
        return self._layer(
            "dim_circuits",
            lambda: curated.dim_circuits(self.race_circuits, self.track_types),
        )

    def facts_by(self, partition_key: str) -> list[DataFrame]:
        """Return the facts as one or two DataFrames, deduplicated in a shuffle on ``race_Id`` or ``driver_Id`` alone.

        A join or window on that key needs no further shuffle of the first DataFrame. A materialized fact
        table is returned without repartitioning.
        """
        if "fact_race_results" in self._stored:
            return [self.facts]
        return [
            curated.fact_race_results(df)
            for df in repartition_by_group(self.results, partition_key)
        ]

    def _layer(self, table_name: str, derive: Callable[[], DataFrame]) -> DataFrame:
        return self._stored.read(table_name) if table_name in self._stored else derive()
