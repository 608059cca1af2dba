"""Maintenance jobs that run against a data directory.

A merge job updates the warehouse tables in a single release. It first brings them up to date with the
loaded history, creating them if needed, and then applies the landed files. Both sources are read
incrementally, skipping Parquet files already processed by an earlier call or pipeline run.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from race_lake.layers import curated
from race_lake.layers.history import LayerReader
from race_lake.maintenance import current, export, reloads, running_summaries, versions
from race_lake.maintenance.current import FACT_TABLE, PayloadFiles, merge_new_files
from race_lake.operators.joins import join_null_safe
from race_lake.operators.sieve import left_join_prefiltered
from race_lake.plans.evolution import get_payload_schema
from race_lake.session import run_concurrently
from race_lake.sources.payloads import parse_payloads
from race_lake.sources.tables import ensure_parallelism, read_table
from race_lake.storage import catalog
from race_lake.storage.ledger import mark_files_processed, filter_unprocessed_files
from race_lake.storage.scratch import materialize
from race_lake.storage.warehouse import Update, Warehouse


def upsert_fact_results(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the landed files into the fact table, and return every row with its merge action."""
    with _update_with_history(spark, data_dir, warehouse_dir, FACT_TABLE) as update:
        merge_result = merge_new_files(
            update, FACT_TABLE, _scan_landed_payloads(update, data_dir)
        )
    actions = merge_result.added.select(*curated.RESULT_KEY, "action")
    return left_join_prefiltered(
        update.read(FACT_TABLE), actions, curated.RESULT_KEY, ["race_Id"]
    ).fillna({"action": "kept"})


def upsert_dim_drivers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the landed files into the driver dimension, and return every row with its merge action."""
    with _update_with_history(spark, data_dir, warehouse_dir, "dim_drivers") as update:
        merge_result = merge_new_files(
            update, "dim_drivers", _scan_landed_payloads(update, data_dir)
        )
    actions = merge_result.outcomes.select("driver_Id", "action")
    return join_null_safe(
        update.read("dim_drivers"), actions, ["driver_Id"], "left"
    ).fillna({"action": "kept"})


def upsert_summaries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update all seven derived tables from the landed files, and return the driver summary."""
    history = LayerReader(spark, data_dir)
    extra_inputs = {
        FACT_TABLE: [],
        "dim_drivers": [],
        "dim_teams": [],
        "dim_circuits": [history.track_types],
    }

    def merge_table(table_name: str, landed_payloads: PayloadFiles) -> None:
        for source in (PayloadFiles(history.payloads), landed_payloads):
            merge_new_files(update, table_name, source, *extra_inputs[table_name])

    with _update_with_history(spark, data_dir, warehouse_dir) as update:
        shared_payloads = _scan_landed_payloads(update, data_dir).shared()
        run_concurrently(
            spark,
            [
                partial(merge_table, table_name, shared_payloads)
                for table_name in extra_inputs
            ],
        )
        current.apply_track_types(update, history.track_types)
        running_summaries.update_summaries(update)
    return update.read("driver_performance_summary").drop("refreshed_at")


def backfill_season_partitions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the landed files into the fact table, and report which season partitions were rewritten."""
    with _update_with_history(spark, data_dir, warehouse_dir, FACT_TABLE) as update:
        facts_before = update.read(FACT_TABLE)
        merge_result = merge_new_files(
            update, FACT_TABLE, _scan_landed_payloads(update, data_dir)
        )
    return current.build_season_report(
        facts_before, update.read(FACT_TABLE), merge_result
    )


def withdrawn_results(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete fact rows for drivers missing from a corrected payload, and return the deleted rows."""
    with _update_with_history(spark, data_dir, warehouse_dir, FACT_TABLE) as update:
        return current.delete_withdrawn_facts(update)


def merge_team_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the landed files into the team history table, and return every version with its merge action."""
    snapshots = []
    with _update_with_history(spark, data_dir, warehouse_dir) as update:
        for source in (
            PayloadFiles(LayerReader(spark, data_dir).payloads),
            _scan_landed_payloads(update, data_dir),
        ):
            if (
                unprocessed := filter_unprocessed_files(
                    update, versions.TEAM_HISTORY_TABLE, source.scan
                )
            ) is not None:
                versions.merge_team_versions(update, source.parse(unprocessed))
                mark_files_processed(
                    update, versions.TEAM_HISTORY_TABLE, source.scan.inputFiles()
                )
            snapshots.append(update.read(versions.TEAM_HISTORY_TABLE))
    return versions.compare_team_versions(*snapshots)


def driver_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the driver history table, which holds every version of each driver's attributes."""
    race_drivers = LayerReader(spark, data_dir).race_drivers
    return Warehouse(spark, warehouse_dir).replace(
        "driver_history", versions.build_driver_versions(race_drivers)
    )


def result_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of the results modified by each reload of a race."""
    return reloads.build_change_feed(LayerReader(spark, data_dir).payloads)


def compact_raw_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a copy of the raw table without consecutive duplicates, and summarize each run of identical payloads."""
    payloads = LayerReader(spark, data_dir).payloads
    duplicate_runs = materialize(reloads.find_duplicate_runs(payloads))
    Warehouse(spark, warehouse_dir).replace(
        "compacted_raw_race",
        reloads.deduplicate_consecutive_payloads(payloads, duplicate_runs),
    )
    return duplicate_runs.select(
        "last.payload_id", "race_Id", "last.load_date_time", "first_loaded", "copies"
    )


def export_results_wide(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the wide results table, and read it back by catalog name as an external tool would."""
    history = LayerReader(spark, data_dir)
    dimensions = (history.drivers, history.teams, history.circuits)
    wide_results = reduce(
        DataFrame.union,
        (
            export.build_wide_results(facts, *dimensions)
            for facts in history.facts_by("driver_Id")
        ),
    )
    return spark.table(
        export.publish_export(Warehouse(spark, warehouse_dir), wide_results)
    ).select(*wide_results.columns)


def _scan_landed_payloads(update: Update, data_dir: str) -> PayloadFiles:
    scan = read_table(update.spark, data_dir, "landed_files")
    payload_schema = get_payload_schema(update)
    return PayloadFiles(
        scan,
        lambda new_files: parse_payloads(
            ensure_parallelism(new_files), declared=payload_schema
        ),
    )


@contextmanager
def _update_with_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *names: str
) -> Iterator[Update]:
    """Yield an update with all loaded history merged into the named tables. Refresh catalog views after publishing."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.update() as update:
        for table_name in names:
            merge_new_files(
                update, table_name, PayloadFiles(LayerReader(spark, data_dir).payloads)
            )
        yield update
    catalog.refresh_views(warehouse)
