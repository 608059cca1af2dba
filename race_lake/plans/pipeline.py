"""Incremental pipeline that updates the warehouse from the two watched folders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.maintenance.current import reset_withdrawals, with_withdrawal_filter
from race_lake.operators.conform import diff_schemas
from race_lake.plans.config import RunConfig
from race_lake.plans.datasets import (
    Dataset,
    Stage,
    get_watched_folders,
    resolve_dependencies,
)
from race_lake.plans.evolution import get_dataset_definitions
from race_lake.quality.release import audit_release
from race_lake.session import run_concurrently
from race_lake.sources.feed import Feed, LiveFeed
from race_lake.sources.ingest import ingest_files
from race_lake.sources.tables import table_path
from race_lake.storage import catalog, files
from race_lake.storage.ledger import mark_files_processed
from race_lake.storage.warehouse import Snapshot, Update, Warehouse, create_empty_df
from race_lake.streaming.flows import append_stream


class Pipeline:
    """Orchestrates pipeline runs against a single warehouse.

    A run appends new files to the two ingested tables, appends their new rows to the four prepared
    tables, and publishes the seven derived tables in one release. Each append-only table is
    checkpointed independently, so a run interrupted at any point can safely be restarted.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: RunConfig,
        datasets: Mapping[str, Dataset] | None = None,
    ):
        self.spark = spark
        self.config = config
        self.warehouse = Warehouse(spark, config.warehouse_dir)
        self.datasets = datasets or get_dataset_definitions(self.warehouse.snapshot())

    def execute(self) -> DataFrame:
        """Validate or run the pipeline, depending on the configured mode, and return a per-dataset report."""
        if self.config.mode == "validate":
            return self.validate()
        return describe_tables(self.run(), self.datasets.values())

    def execute_race(self, feed: Feed | None = None) -> DataFrame:
        """Land the configured season and round, then call ``execute``. Validate mode skips the fetch."""
        config = self.config
        config.check(needs_race=True)
        if config.mode == "run":
            (feed or LiveFeed(config.base_url)).land(
                self.spark, config.season, config.race_round, config.landing
            )
        return self.execute()

    def run(self, *targets: str) -> Snapshot:
        """Update all datasets, or only ``targets`` and their upstream dependencies."""
        self.config.check()
        if self.config.mode != "run":
            raise ValueError("nothing may be written in validate mode")
        selected = resolve_dependencies(self.datasets, targets or self.datasets)
        streamed = [dataset for dataset in selected if dataset.streamed]
        self._create_folders()
        self._open_tables(streamed)
        consumed = []
        for stage in _group_by_stage(streamed):
            consumed += self._payload_files(stage[0].stage)
            run_concurrently(
                self.spark, [partial(self._append, dataset) for dataset in stage]
            )
        self._publish(
            [dataset for dataset in selected if not dataset.streamed], consumed
        )
        return self._register(selected)

    def refresh(self, *names: str) -> Snapshot:
        """Recompute only the named derived datasets from their stored upstream tables."""
        selected = [
            dataset
            for dataset in resolve_dependencies(self.datasets, names)
            if dataset.name in names
        ]
        if append_only_names := [
            dataset.name for dataset in selected if dataset.streamed
        ]:
            raise ValueError(
                f"append-only datasets are filled by a run, not recomputed: {append_only_names}"
            )
        self._publish(selected)
        return self._register(selected)

    def validate(self) -> DataFrame:
        """Resolve every dataset definition without loading or writing rows.

        Each dataset is built on empty DataFrames with the declared upstream schemas, so an unknown dataset
        or column raises here. ``schema_ok`` indicates whether the output matches its declared schema.
        """
        self.config.check()
        self._create_folders()
        for folder, suffix in get_watched_folders(self.config).values():
            folder.arrivals(self.spark, suffix)
        snapshot = self.warehouse.snapshot()
        report_dfs = []
        for dataset in resolve_dependencies(self.datasets, self.datasets):
            upstream_dfs = [
                create_empty_df(self.spark, self.datasets[name].schema)
                for name in dataset.upstream
            ]
            output_df = dataset.build(
                *upstream_dfs
                or (create_empty_df(self.spark, schemas.FILE_LINES), self.config)
            )
            stored_df = (
                snapshot.read(dataset.name)
                if dataset.name in snapshot
                else self.spark.range(0)
            )
            report_dfs.append(
                stored_df.select(
                    F.lit(dataset.name).alias("dataset"),
                    F.lit(dataset.kind).alias("kind"),
                    F.lit(",".join(sorted(dataset.upstream))).alias("upstream"),
                    F.lit(
                        not diff_schemas(output_df.schema, dataset.stored_schema)
                    ).alias("schema_ok"),
                    F.count("*").alias("rows_written"),
                )
            )
        return reduce(DataFrame.union, report_dfs)

    def _create_folders(self) -> None:
        self.config.landing.create(self.spark)
        self.config.track_types.create(self.spark)

    def _open_tables(self, selected: Sequence[Dataset]) -> None:
        """Create missing append-only tables and reset those marked for a full refresh."""
        with self.warehouse.update() as update:
            for dataset in self.datasets.values():
                if (
                    self._is_reset(dataset)
                    if dataset.name in update
                    else dataset in selected
                ):
                    update.reset_streamed(
                        dataset.name, dataset.schema, self._history(dataset)
                    )
                if dataset.name == "raw_race" and self._is_reset(dataset):
                    reset_withdrawals(update)

    def _is_reset(self, dataset: Dataset) -> bool:
        """Return whether to reset the dataset. Resets cascade to downstream streams to avoid duplicate rows."""
        refresh_requested = (
            self.config.full_refresh_all
            or self.config.full_refresh in (dataset.name, *dataset.upstream)
        )
        return dataset.streamed and refresh_requested

    def _history(self, dataset: Dataset) -> str | None:
        if dataset.stage is not Stage.INGESTED or self.config.history_dir is None:
            return None
        path = table_path(self.config.history_dir, dataset.name)
        if not files.exists(self.spark, path):
            raise FileNotFoundError(path)
        return path

    def _payload_files(self, stage: Stage) -> list[str]:
        """List the payload Parquet files a stage is about to consume, so later merges can skip them."""
        if stage is Stage.PREPARED:
            return self.warehouse.read("raw_race").inputFiles()
        return (
            self.config.landing.read(self.spark).inputFiles()
            if self.config.landing.bundled
            else []
        )

    def _append(self, dataset: Dataset) -> None:
        snapshot = self.warehouse.snapshot()
        if dataset.stage is Stage.INGESTED:
            folder, suffix = get_watched_folders(self.config)[dataset.name]
            ingest_files(
                snapshot,
                dataset.name,
                folder,
                suffix,
                lambda lines_df: dataset.build(lines_df, self.config),
            )
        else:
            append_stream(
                self.warehouse,
                dataset.name,
                dataset.build(*map(snapshot.stream, dataset.upstream)),
            )

    def _publish(
        self, derived: Sequence[Dataset], consumed: Sequence[str] = ()
    ) -> None:
        with self.warehouse.update() as update:
            for stage in _group_by_stage(derived):
                run_concurrently(
                    self.spark,
                    [
                        partial(_recompute_dataset, update, dataset, consumed)
                        for dataset in stage
                    ],
                )
            if derived and self.config.audit:
                audit_release(
                    update, {dataset.name: dataset.key for dataset in derived}
                )

    def _register(self, datasets: Sequence[Dataset]) -> Snapshot:
        snapshot = self.warehouse.snapshot()
        catalog.register_tables(
            snapshot,
            {dataset.name: dataset.comment for dataset in datasets},
            self.config.database,
        )
        return snapshot


def describe_tables(snapshot: Snapshot, datasets: Iterable[Dataset]) -> DataFrame:
    """Return the layer, row count and total points of each stored dataset."""
    report_dfs = []
    for dataset in datasets:
        point_columns = {"driver_Race_Points", "total_points"}.intersection(
            dataset.schema.names
        )
        report_dfs.append(
            snapshot.read(dataset.name).select(
                F.lit(dataset.name).alias("dataset"),
                F.lit(dataset.layer).alias("layer"),
                F.count("*").alias("row_count"),
                (
                    F.sum(*point_columns)
                    if point_columns
                    else F.lit(None).cast("double")
                ).alias("points"),
            )
        )
    return reduce(DataFrame.union, report_dfs)


def _group_by_stage(datasets: Sequence[Dataset]) -> list[list[Dataset]]:
    return [
        list(stage) for _, stage in groupby(datasets, key=lambda dataset: dataset.stage)
    ]


def _recompute_dataset(
    update: Update, dataset: Dataset, consumed: Sequence[str]
) -> None:
    with_withdrawal_filter(update, dataset).store(
        update, *map(update.read, dataset.upstream)
    )
    if dataset.stage is Stage.CURATED:
        mark_files_processed(update, dataset.name, consumed)
