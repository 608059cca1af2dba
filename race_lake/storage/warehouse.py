"""A directory of Parquet tables with atomic multi-table commits.

Files are never overwritten or deleted. An update writes new folders and then commits a release:
a numbered manifest that lists the folders belonging to each table::

    _releases/0000000007.json
    dim_teams/version=3f9c.../part-....parquet
    fact_race_results/version=81aa.../season_year=2024/bucket=17/part-....parquet
    raw_race/version=c07e.../rows/part-....parquet     streaming sink output
    raw_race/version=c07e.../progress/                 streaming checkpoint

Readers therefore see either all of an update or none of it, and a failed update leaves every
table unchanged.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from race_lake.operators.conform import build_widening_exprs
from race_lake.operators.dealing import min_sort_partitions
from race_lake.session import clone_session
from race_lake.storage import files
from race_lake.storage.parquet import stream_parquet, write_parquet
from race_lake.storage.scratch import scratch_path

BUCKETS_SETTING = "spark.race_lake.buckets"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BUCKET_COLUMN = "bucket"
_publish_lock = Lock()
_log = logging.getLogger(__name__)

# Spark's default open cost adds 4 MB per file, so splits of large files get many times more rows than the others.
_EVEN_SPLIT_CONF = {"spark.sql.files.openCostInBytes": "128k"}


class ConcurrentUpdateError(RuntimeError):
    """Raised when another writer has committed a change to the same table first."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(F.lit(None).cast(schema).alias("row")).select("row.*")


@dataclass(frozen=True)
class Table:
    """Metadata describing a table's schema and storage layout.

    ``folders`` are relative to the table's own directory, or to that of the table named by ``files_of``.
    ``split_by`` names an integer partition column, and rows are hashed on ``bucket_by`` into ``buckets``
    folders. ``hidden`` columns are stored for merges but not exposed to readers; the ``ledger`` lists
    the input files that have already been processed.

    ``bucket_hash`` names the SQL hash function used for bucketing. New tables use Spark's own partitioning
    hash, so that a shuffle into a multiple of ``buckets`` partitions gives each task a single bucket.

    A ``streamed`` table is a streaming sink. Its ``history`` path holds rows loaded before the warehouse
    existed, which are read in place with the schema they had when the path was registered.
    """

    schema_json: str
    folders: list[str]
    split_by: str | None = None
    bucket_by: str | None = None
    buckets: int = 1
    hidden: list[str] = field(default_factory=list)
    ledger: str | None = None
    files_of: str | None = None
    streamed: bool = False
    history: str | None = None
    history_schema_json: str | None = None
    bucket_hash: str = "xxhash64"

    @property
    def schema(self) -> StructType:
        """The table schema, including hidden columns."""
        return StructType.fromJson(json.loads(self.schema_json))

    @property
    def history_schema(self) -> StructType:
        """The schema of the historical data."""
        return StructType.fromJson(
            json.loads(self.history_schema_json or self.schema_json)
        )

    def with_history(
        self, rows: DataFrame, read_fn: Callable[[str, StructType], DataFrame]
    ) -> DataFrame:
        """Union ``rows`` with any historical data, widening the latter to the current schema if needed."""
        if self.history is None:
            return rows
        history_df = read_fn(self.history, self.history_schema)
        return rows.union(
            history_df.selectExpr(
                *build_widening_exprs(self.history_schema, self.schema)
            )
        )

    @property
    def levels(self) -> list[str]:
        """The partition columns within a version folder, outermost first."""
        return [
            column
            for column in (self.split_by, self.bucket_by and _BUCKET_COLUMN)
            if column
        ]

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        """Add the bucket column if the table is bucketed."""
        if not self.bucket_by:
            return rows
        return rows.withColumn(
            _BUCKET_COLUMN,
            F.pmod(
                F.call_function(self.bucket_hash, F.col(self.bucket_by)), self.buckets
            ),
        )

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that each partition gets few, evenly sized files and large partitions span many tasks."""
        return (
            self.with_bucket(rows).hint("rebalance", *self.levels).select(*rows.columns)
            if self.levels
            else rows
        )

    def folders_for(self, rows: DataFrame) -> list[str]:
        """Return the folders that may match ``rows``, pruning on whichever of ``split_by`` and ``bucket_by`` is present."""
        source_cols = {self.split_by: self.split_by, _BUCKET_COLUMN: self.bucket_by}
        if not self.folders or not (
            partition_cols := [
                column for column in self.levels if source_cols[column] in rows.columns
            ]
        ):
            return self.folders
        partition_rows = (
            (self.with_bucket(rows) if _BUCKET_COLUMN in partition_cols else rows)
            .select(*partition_cols)
            .distinct()
            .collect()
        )
        partition_keys = {
            tuple(NULL_PARTITION if value is None else str(value) for value in row)
            for row in partition_rows
        }
        return [
            folder
            for folder in self.folders
            if tuple(map(parse_partition_values(folder).get, partition_cols))
            in partition_keys
        ]


def parse_partition_values(folder: str) -> dict[str, str]:
    """Parse a Hive-style partition path into a mapping of column names to values."""
    return dict(segment.split("=") for segment in folder.split("/"))


class Snapshot:
    """A view of the tables as of one release. Only streamed tables continue to receive new rows."""

    def __init__(
        self,
        warehouse: Warehouse,
        release: int,
        tables: Mapping[str, Table],
        batches: Mapping[str, int],
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.release = release
        self.tables = dict(tables)
        self.batches = dict(batches)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def home(self, name: str) -> str:
        """Return the base directory that holds all versions of a table."""
        return f"{self.warehouse.root}/{self.tables[name].files_of or name}"

    def locations(self, name: str, folders: Collection[str] | None = None) -> list[str]:
        """Return a table's Parquet paths, optionally limited to ``folders``. Historical data is excluded."""
        table = self.tables[name]
        suffix = "/rows" if table.streamed else ""
        return [
            f"{self.home(name)}/{folder}{suffix}"
            for folder in (table.folders if folders is None else folders)
        ]

    def progress(self, name: str) -> str:
        """Return the checkpoint location of the query that writes a streamed table."""
        return f"{self.home(name)}/{self.tables[name].folders[0]}/progress"

    def read(self, name: str) -> DataFrame:
        """Read a table without its hidden columns."""
        return self.read_stored(name).drop(*self.tables[name].hidden)

    def read_stored(
        self, name: str, folders: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table including its hidden columns, optionally limited to ``folders``."""
        table = self.tables[name]
        locations = self.locations(name, folders)
        if not locations or (
            table.streamed and not files.exists(self.spark, locations[0])
        ):
            df = create_empty_df(self.spark, table.schema)
        elif table.split_by:
            reader = self.spark.read.schema(table.schema).option(
                "basePath", self.home(name)
            )
            df = reader.parquet(*locations).select(*table.schema.names)
        else:
            df = self.spark.read.schema(table.schema).parquet(*locations)
        return table.with_history(
            df, lambda path, schema: self.spark.read.schema(schema).parquet(path)
        )

    def read_for_rewrite(self, name: str, folders: Collection[str]) -> DataFrame:
        """Read ``folders`` in splits small enough to be written back without a shuffle or a spill.

        Each task sorts its rows by partition before writing. Rows can decompress to ten or more times
        their size on disk, so splits are sized by row count instead of bytes.
        """
        table = self.tables[name]
        df = self.read_stored(name, folders)
        min_partitions = (
            min_sort_partitions(df.count()) if table.levels and folders else 1
        )
        if min_partitions == 1 or min_partitions <= df.rdd.getNumPartitions():
            return df
        read_session = clone_session(
            self.spark,
            {
                "spark.sql.files.minPartitionNum": str(min_partitions),
                **_EVEN_SPLIT_CONF,
            },
        )
        snapshot = Snapshot(
            Warehouse(read_session, self.warehouse.root),
            self.release,
            {name: table},
            {},
        )
        return snapshot.read_stored(name, folders)

    def read_near(self, name: str, rows: DataFrame) -> DataFrame:
        """Read only the partitions that may contain matches for ``rows``, including hidden columns."""
        return self.read_stored(name, self.tables[name].folders_for(rows))

    def changes_since(
        self, bookmark: str, name: str
    ) -> tuple[DataFrame, DataFrame] | None:
        """Return the old and new rows of buckets changed since ``bookmark``, or None if no bookmarked file is still in use."""
        previous = self.tables.get(bookmark)
        current = self.tables[name]
        if previous is None or set(previous.folders).isdisjoint(current.folders):
            return None
        changed_buckets = {
            parse_partition_values(folder)[_BUCKET_COLUMN]
            for folder in set(previous.folders) ^ set(current.folders)
        }

        def read_changed_buckets(table_name: str) -> DataFrame:
            return self.read_stored(
                table_name,
                [
                    path
                    for path in self.tables[table_name].folders
                    if parse_partition_values(path)[_BUCKET_COLUMN] in changed_buckets
                ],
            )

        return read_changed_buckets(bookmark), read_changed_buckets(name)

    def stream(self, name: str) -> DataFrame:
        """Read a streamed table as a streaming source."""
        table = self.tables[name]
        if not table.streamed:
            raise ValueError(
                f"{name} is replaced as a whole, so no stream can follow it"
            )
        stream_df = stream_parquet(self.spark, self.locations(name)[0], table.schema)
        return table.with_history(stream_df, partial(stream_parquet, self.spark))

    def attach(self, *names: str) -> None:
        """Register tables as temporary views, so that all SQL in the session reads the same release."""
        for name in names or self.tables:
            self.read(name).createOrReplaceTempView(name)


class Update(Snapshot):
    """A transaction on top of a release. Changes are visible here immediately and to other readers on commit."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        split_by: str | None = None,
        bucket_by: str | None = None,
        hidden_cols: Sequence[str] = (),
        arranged: bool = False,
    ) -> DataFrame:
        """Replace a table's data and layout, and return the table as readers will see it.

        Set ``arranged`` if the rows are already partitioned for writing, to avoid another shuffle.
        """
        num_buckets = bucket_count(self.spark) if bucket_by else 1
        table = Table(
            rows.schema.json(),
            [],
            split_by,
            bucket_by,
            num_buckets,
            list(hidden_cols),
            bucket_hash="hash",
        )
        self.tables[name] = table
        self.rewrite(name, rows if arranged else table.arranged(rows), [])
        return self.read(name)

    def rewrite(self, name: str, rows: DataFrame, folders: Collection[str]) -> None:
        """Replace the given ``folders`` of a table with ``rows``, leaving its other folders untouched."""
        table, new_folders = self.tables[name], [files.unique_name("version=v")]
        write_parquet(
            table.with_bucket(rows),
            f"{self.home(name)}/{new_folders[0]}",
            *table.levels,
        )
        for partition_col in table.levels:
            subfolders = (
                (parent, child)
                for parent in new_folders
                for child in files.list_subfolders(
                    self.spark, f"{self.home(name)}/{parent}"
                )
            )
            new_folders = [
                f"{parent}/{child}"
                for parent, child in subfolders
                if child.startswith(partition_col)
            ]
        replaced_folders = set(folders)
        self.tables[name] = replace(
            table,
            folders=[
                folder for folder in table.folders if folder not in replaced_folders
            ]
            + new_folders,
        )

    def append(self, name: str, rows: DataFrame, split_by: str | None = None) -> None:
        """Append rows to a table, creating it if it does not exist."""
        table = self.tables.setdefault(name, Table(rows.schema.json(), [], split_by))
        self.rewrite(name, table.arranged(rows), [])

    def bookmark(self, bookmark: str, name: str) -> None:
        """Record the current state of a bucketed table for ``changes_since``. No files are copied."""
        self.tables[bookmark] = replace(self.tables[name], files_of=name, ledger=None)

    def reset_streamed(
        self, name: str, schema: StructType, history_path: str | None = None
    ) -> None:
        """Create or reset a streamed table, with no appended rows and no checkpoint. Historical data is retained."""
        table = self.tables.get(name) or Table(schema.json(), [], streamed=True)
        if (
            history_path
            and (qualified_path := files.qualify_path(self.spark, history_path))
            != table.history
        ):
            table = replace(
                table, history=qualified_path, history_schema_json=schema.json()
            )
        self.tables[name] = replace(
            table, schema_json=schema.json(), folders=[files.unique_name("version=v")]
        )


def bucket_count(spark: SparkSession) -> int:
    """Return the configured bucket count, or one bucket per two cores, using cluster size as a proxy for data size."""
    return int(
        spark.conf.get(BUCKETS_SETTING, None)
        or min(max(4, spark.sparkContext.defaultParallelism // 2), 1024)
    )


class Warehouse:
    """The versioned tables under ``root``, which defaults to scratch space that lasts as long as the application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root or scratch_path(spark, "warehouse"))

    def snapshot(self, release: int | None = None) -> Snapshot:
        """Return a snapshot of the given release, or of the latest by default. Release 0 has no tables."""
        release = self._newest_release() if release is None else release
        if release == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(files.read_text(self.spark, self._release_path(release)))
        tables = {name: Table(**entry) for name, entry in manifest["tables"].items()}
        return Snapshot(self, release, tables, manifest["batches"])

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.snapshot().read(name)

    def replace(
        self, name: str, rows: DataFrame, split_by: str | None = None
    ) -> DataFrame:
        """Replace a single table's data, commit the change and return the stored table."""
        with self.update() as update:
            return update.replace(name, rows, split_by)

    def compact(self, name: str) -> None:
        """Compact a table fragmented by appends or merges into a single version with evenly sized files."""
        with self.update() as update:
            table = update.tables[name]
            df = update.read_stored(name)
            if table.streamed:
                raise ValueError(
                    f"the files of {name} belong to its stream; a full refresh rewrites them"
                )
            update.rewrite(
                name,
                table.arranged(df) if table.levels else df.hint("rebalance"),
                table.folders,
            )

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Stage changes and commit them atomically as one release, unless the block raises."""
        base = self.snapshot()
        update = Update(self, base.release, base.tables, base.batches)
        yield update
        changed_tables = {
            name: table
            for name, table in update.tables.items()
            if table != base.tables.get(name)
        }
        changed_batches = {
            name: batch_id
            for name, batch_id in update.batches.items()
            if batch_id != base.batches.get(name)
        }
        if changed_tables or changed_batches:
            self._publish(base, changed_tables, changed_batches)

    def superseded_folders(self, keep_releases: int) -> list[str]:
        """List folders that the last ``keep_releases`` releases no longer use, for an operator or lifecycle rule to expire."""
        if keep_releases < 1:
            raise ValueError("at least the newest release must be kept")
        latest_release = self._newest_release()
        old_folders, retained_folders = set(), set()
        for release in range(1, latest_release + 1):
            for name, table in self.snapshot(release).tables.items():
                folders = (
                    f"{self.root}/{table.files_of or name}/{folder}"
                    for folder in table.folders
                )
                (
                    retained_folders
                    if release > latest_release - keep_releases
                    else old_folders
                ).update(folders)
        return sorted(old_folders - retained_folders)

    def _publish(
        self, base: Snapshot, tables: dict[str, Table], batches: dict[str, int]
    ) -> None:
        with _publish_lock:
            latest = self.snapshot()
            if conflicts := [
                name
                for name in tables
                if latest.tables.get(name) != base.tables.get(name)
            ]:
                raise ConcurrentUpdateError(
                    f"changed by another writer since release {base.release}: {conflicts}"
                )
            manifest = {
                "tables": {
                    name: asdict(table)
                    for name, table in (latest.tables | tables).items()
                },
                "batches": latest.batches | batches,
            }
            files.write_text_atomic(
                self.spark,
                self._release_path(latest.release + 1),
                json.dumps(manifest, indent=1),
            )
        _log.info(
            "published release %d of %s: %s",
            latest.release + 1,
            self.root,
            ", ".join(sorted(tables)),
        )

    def _release_path(self, release: int) -> str:
        return f"{self.root}/_releases/{release:010d}.json"

    def _newest_release(self) -> int:
        """Find the latest release by exponential search. Numbers are consecutive, so no directory listing is needed."""

        def is_missing(release: int) -> bool:
            return not files.exists(self.spark, self._release_path(release))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
