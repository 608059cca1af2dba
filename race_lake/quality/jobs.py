"""Job entry points that run the data quality checks against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from race_lake.layers import summaries
from race_lake.layers.history import LayerReader
from race_lake.quality import (
    completeness,
    drift,
    payloads,
    quarantine,
    references,
    track_files,
)
from race_lake.sources.folders import WatchedFolder
from race_lake.sources.tables import ensure_parallelism, read_table, table_path
from race_lake.sources.track_types import parse_track_types
from race_lake.storage.scratch import materialize
from race_lake.storage.warehouse import Warehouse


def check_track_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each uploaded CSV file has the expected columns, in order, and at least one data row."""
    return track_files.check_headers(read_table(spark, data_dir, "track_type_files"))


def check_track_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate circuit IDs in the uploaded CSV files."""
    return track_files.duplicate_ids(
        parse_track_types(read_table(spark, data_dir, "track_type_files"))
    )


def check_track_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded CSV rows with a blank value or an unknown track type."""
    return track_files.bad_values(
        parse_track_types(read_table(spark, data_dir, "track_type_files"))
    )


def quarantine_bad_payloads(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest valid landed files, quarantine invalid ones, and return each file's validation status."""
    warehouse = Warehouse(spark, warehouse_dir)
    quarantine.ingest_with_quarantine(
        warehouse,
        WatchedFolder(table_path(data_dir, "landed_files"), bundled=True),
        strict,
    )
    return warehouse.read(quarantine.VERDICT_TABLE)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and values in landed documents that ingestion drops or coerces."""
    return drift.detect_schema_drift(
        ensure_parallelism(read_table(spark, data_dir, "landed_files"))
    )


def strict_conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that cannot be cast to their declared types."""
    return payloads.find_conversion_failures(LayerReader(spark, data_dir).payloads)


def lineage_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payloads tagged with another run's season and round, and recover the correct values."""
    return payloads.find_lineage_mismatches(LayerReader(spark, data_dir).payloads)


def race_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the integrity of each race's latest results."""
    return payloads.check_race_integrity(LayerReader(spark, data_dir).payloads)


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile result counts and points across layers for each season."""
    reader = LayerReader(spark, data_dir)
    id_columns = [f"{entity}_Id" for entity in ("race", "driver", "team", "circuit")]
    facts_df = materialize(
        reader.facts.select(
            "season_year",
            *id_columns,
            "driver_Race_Final_Position",
            "driver_Race_Points",
        )
    )
    driver_summary_df = summaries.driver_performance(
        facts_df, reader.drivers, reader.teams
    )
    return completeness.reconcile(reader.results, facts_df, driver_summary_df)


def missing_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of rounds to backfill for each season."""
    return completeness.find_missing_rounds(LayerReader(spark, data_dir).results)


def load_delay_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per season, the delay from race date to first results load."""
    return completeness.compute_load_delays(LayerReader(spark, data_dir).payloads)


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lap record holder IDs and track type circuit IDs with no matching dimension row."""
    reader = LayerReader(spark, data_dir)
    return references.find_dangling_references(
        reader.circuits, reader.drivers, reader.teams, reader.track_types
    )
