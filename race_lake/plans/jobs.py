"""Jobs that build warehouse datasets from a data folder.

Each job returns the data it wrote. Rerunning with the same ``warehouse_dir`` resumes from the previous
run; without one, the job writes to scratch space.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from race_lake.layers import prepared, summaries
from race_lake.layers.history import LayerReader
from race_lake.plans.config import SETTING_PREFIX, RunConfig
from race_lake.plans.datasets import DATASETS, Stage
from race_lake.plans.evolution import WIDE_DATASETS, get_dataset_definitions
from race_lake.plans.pipeline import Pipeline
from race_lake.plans.requests import validate_requests
from race_lake.quality.release import AUDIT_TABLE
from race_lake.sources.feed import ArchivedFeed
from race_lake.sources.folders import WatchedFolder
from race_lake.sources.payloads import DEFAULT_BASE_URL, line_number, to_payload_files
from race_lake.sources.tables import read_table, stream_table, table_path
from race_lake.sources.track_types import track_type_files
from race_lake.storage import catalog
from race_lake.storage.ledger import mark_files_processed
from race_lake.storage.warehouse import Warehouse
from race_lake.streaming.flows import append_stream


def build_warehouse_config(
    spark: SparkSession, warehouse_dir: str | None = None, **overrides: object
) -> RunConfig:
    """Build a run config whose watched folders default to bundled folders inside the warehouse."""
    root = Warehouse(spark, warehouse_dir).root
    folders = {
        name: WatchedFolder(f"{root}/incoming/{name}", bundled=True)
        for name in ("landing", "track_types")
    }
    base_url = spark.conf.get(f"{SETTING_PREFIX}base_url", DEFAULT_BASE_URL)
    return RunConfig(root, **(folders | {"base_url": base_url} | overrides))


def run_all_datasets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest all pending files, rebuild the derived tables and report the size of all thirteen datasets."""
    return Pipeline(
        spark, _pending_files_config(spark, data_dir, warehouse_dir)
    ).execute()


def run_validate_only(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the thirteen dataset definitions against their declared schemas without loading data."""
    return Pipeline(
        spark,
        replace(_pending_files_config(spark, data_dir, warehouse_dir), mode="validate"),
    ).execute()


def run_one_race(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the most recently landed race to the loaded history and return the updated team summary."""
    feed = ArchivedFeed(read_table(spark, data_dir, "landed_files"))
    season, race_round = feed.newest_race() or (None, None)
    config = build_warehouse_config(
        spark, warehouse_dir, history_dir=data_dir, season=season, race_round=race_round
    )
    pipeline = Pipeline(spark, config)
    if season is None:
        pipeline.run()
    else:
        pipeline.execute_race(feed)
    return pipeline.warehouse.read("team_performance_summary").drop("refreshed_at")


def run_reference_increment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Propagate newly uploaded track types to the circuit summary and return it with the previous track types."""
    config = build_warehouse_config(spark, warehouse_dir, history_dir=data_dir)
    pipeline = Pipeline(spark, config)
    before = pipeline.warehouse.snapshot()
    if "dim_circuits" not in before or "fact_race_results" not in before:
        before = pipeline.run("dim_circuits", "fact_race_results")

    config.track_types.add_bundle(read_table(spark, data_dir, "track_type_files"))
    pipeline.run("circuit_track_type")
    summary = (
        pipeline.refresh("dim_circuits", "circuit_summary")
        .read("circuit_summary")
        .drop("refreshed_at")
    )
    previous_types = before.read("dim_circuits").select(
        "circuit_Id", F.col("track_type").alias("previous_track_type")
    )
    return summary.join(previous_types, "circuit_Id", "left")


def publish_consistent_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage, audit and atomically publish a rebuild of the seven derived tables (write-audit-publish).

    Readers keep the snapshot they opened, and nothing is published if the refresh or the audit
    fails. Returns one audit row per table.
    """
    config = build_warehouse_config(
        spark, warehouse_dir, history_dir=data_dir, audit=True
    )
    return Pipeline(spark, config).run().read(AUDIT_TABLE)


def rebuild_from_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the loaded history into a new warehouse as JSON and CSV files, and return its circuit summary.

    Rows are landed in bundles with their original load timestamps. Unlike a warehouse that registers the
    history in place, this one can be fully refreshed from its own folders.
    """
    config = build_warehouse_config(spark, warehouse_dir)
    history = LayerReader(spark, data_dir)
    if "raw_race" not in Warehouse(spark, config.warehouse_dir).snapshot():
        config.landing.add_bundle(to_payload_files(history.payloads))
        config.track_types.add_bundle(track_type_files(history.track_types))
    return Pipeline(spark, config).run().read("circuit_summary").drop("refreshed_at")


def evolve_payload_schema(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Migrate a warehouse to the feed's widened schema and return the team summary with the backfilled values.

    The warehouse is first updated under its current schema. The landed files are then reprocessed and all
    downstream datasets are refreshed. Subsequent runs use the widened definitions.
    """
    config = build_warehouse_config(
        spark,
        warehouse_dir,
        history_dir=data_dir,
        landing=_bundled_folder(data_dir, "landed_files"),
    )
    before = after = Pipeline(spark, config).run()
    if get_dataset_definitions(before) is not WIDE_DATASETS:
        after = Pipeline(
            spark, replace(config, full_refresh="raw_race"), WIDE_DATASETS
        ).run()

    table_name = "team_performance_summary"
    return (
        after.read(table_name)
        .drop("refreshed_at")
        .join(
            before.read(table_name).select(
                "team_Id", F.col("total_points").alias("points_before")
            ),
            "team_Id",
            "left",
        )
        .join(
            after.read("fact_race_results")
            .groupBy("team_Id")
            .agg(F.sum("pitStops").alias("pit_stops")),
            "team_Id",
        )
        .join(
            after.read("dim_teams").select(
                F.col("team_id").alias("team_Id"), "first_Appearance"
            ),
            "team_Id",
        )
    )


def check_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each queued run request and report the URL that each accepted request would fetch."""
    return validate_requests(read_table(spark, data_dir, "run_requests"))


def ingest_race_payloads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each landed JSON file to the raw table exactly once and return the table's rows with their lineage."""
    config = build_warehouse_config(
        spark, warehouse_dir, landing=_bundled_folder(data_dir, "landed_files")
    )
    return (
        Pipeline(spark, config)
        .run("raw_race")
        .read("raw_race")
        .select(
            "file_name",
            line_number().alias("line_number"),
            "source_url",
            "season_requested",
            "round_requested",
            "load_date_time",
            "url",
            "season",
            F.col("races.raceId").alias("race_Id"),
            prepared.race_date().alias("race_Date"),
            prepared.result_count().alias("result_count"),
        )
    )


def ingest_track_types(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each uploaded CSV file to the track type table exactly once."""
    config = build_warehouse_config(
        spark, warehouse_dir, track_types=_bundled_folder(data_dir, "track_type_files")
    )
    return Pipeline(spark, config).run("circuit_track_type").read("circuit_track_type")


def unnest_race_results(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append a row for every result in the raw payloads."""
    return _load_prepared_table(
        Warehouse(spark, warehouse_dir), "race_results_unnested", data_dir
    )


def extract_race_drivers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append a row for every occurrence of a driver in the raw payloads."""
    return _load_prepared_table(
        Warehouse(spark, warehouse_dir), "race_drivers", data_dir
    )


def extract_race_teams(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append a row for every occurrence of a team in the raw payloads."""
    return _load_prepared_table(Warehouse(spark, warehouse_dir), "race_teams", data_dir)


def extract_race_circuits(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append a row for the circuit of every raw payload."""
    return _load_prepared_table(
        Warehouse(spark, warehouse_dir), "race_circuits", data_dir
    )


def fact_race_results(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the fact table with the current result for each driver and race."""
    return _rebuild_table(
        Warehouse(spark, warehouse_dir),
        "fact_race_results",
        LayerReader(spark, data_dir).results,
    )


def dim_drivers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the driver dimension from each driver's most recent race."""
    return _rebuild_table(
        Warehouse(spark, warehouse_dir),
        "dim_drivers",
        LayerReader(spark, data_dir).race_drivers,
    )


def dim_teams(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the team dimension from each team's most recent race."""
    return _rebuild_table(
        Warehouse(spark, warehouse_dir),
        "dim_teams",
        LayerReader(spark, data_dir).race_teams,
    )


def dim_circuits(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the circuit dimension from each circuit's most recent race and its track type."""
    history = LayerReader(spark, data_dir)
    return _rebuild_table(
        Warehouse(spark, warehouse_dir),
        "dim_circuits",
        history.race_circuits,
        history.track_types,
    )


def driver_performance_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the performance summary by driver, season and team."""
    history = LayerReader(spark, data_dir)
    inputs = (history.facts, history.drivers, history.teams)
    return _rebuild_table(
        Warehouse(spark, warehouse_dir), "driver_performance_summary", *inputs
    ).drop("refreshed_at")


def team_performance_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the all-time team performance summary."""
    history = LayerReader(spark, data_dir)
    inputs = (history.facts, history.teams)
    return _rebuild_table(
        Warehouse(spark, warehouse_dir), "team_performance_summary", *inputs
    ).drop("refreshed_at")


def circuit_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the circuit summary."""
    history = LayerReader(spark, data_dir)
    inputs = (history.facts, history.circuits)
    return _rebuild_table(
        Warehouse(spark, warehouse_dir), "circuit_summary", *inputs
    ).drop("refreshed_at")


def top_drivers_by_wins(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the driver summary and query it through the catalog for the top ten driver seasons by wins."""
    warehouse = Warehouse(spark, warehouse_dir)
    dataset = DATASETS["driver_performance_summary"]
    driver_performance_summary(spark, data_dir, warehouse.root)
    table_name = catalog.register_table(
        warehouse.snapshot(), dataset.name, dataset.comment
    )
    return summaries.top_driver_seasons(spark.table(table_name))


def _bundled_folder(data_dir: str, table: str) -> WatchedFolder:
    return WatchedFolder(table_path(data_dir, table), bundled=True)


def _pending_files_config(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> RunConfig:
    landing = _bundled_folder(data_dir, "landed_files")
    track_types = _bundled_folder(data_dir, "track_type_files")
    return build_warehouse_config(
        spark, warehouse_dir, landing=landing, track_types=track_types
    )


def _load_prepared_table(warehouse: Warehouse, name: str, data_dir: str) -> DataFrame:
    dataset = DATASETS[name]
    append_stream(
        warehouse,
        name,
        dataset.build(stream_table(warehouse.spark, data_dir, "raw_race")),
        dataset.schema,
    )
    return warehouse.read(name).drop("file_name")


def _rebuild_table(warehouse: Warehouse, name: str, *upstream: DataFrame) -> DataFrame:
    with warehouse.update() as update:
        stored = DATASETS[name].store(update, *upstream)
        if DATASETS[name].stage is Stage.CURATED:
            mark_files_processed(update, name, upstream[0].inputFiles())
    catalog.refresh_views(warehouse)
    return stored
