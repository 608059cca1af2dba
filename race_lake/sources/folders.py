"""Watched folders, read as one row per file: ``file_name``, ``landed_at`` and ``body``."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.storage import files
from race_lake.storage.parquet import ANY_FILE_AGE, compression, to_stream_path
from race_lake.storage.warehouse import create_empty_df

MARKER_FILE = ".keep"
_DELIVERY_PATH_PATTERN = r"/delivery_(\d{1,15})_[0-9a-f]+/[^/]+\z"
_FILES_PER_BATCH = 50_000
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Keep row groups small: one task parses a whole row group, and documents decompress to about 10x their size.
_ROW_GROUP_BYTES = 4 << 20


def epoch_ms() -> int:
    """Return the current time in epoch milliseconds, as used in landed file names."""
    return time.time_ns() // 1_000_000


@dataclass(frozen=True)
class WatchedFolder:
    """A landing folder monitored for new files.

    Files are stored either individually (loose) or ``bundled`` as rows of Parquet files. Use bundles
    for large volumes: listing and opening billions of 10 KB files costs far more than reading them.
    A loose file's ``landed_at`` is its modification time, unless it is in a delivery subfolder, where
    all files share the delivery timestamp.
    """

    path: str
    bundled: bool = False

    def create(self, spark: SparkSession) -> None:
        """Create the folder if missing, with a marker file because object stores have no empty folders."""
        if not files.exists(spark, self.path):
            files.write_text_atomic(spark, f"{self.path}/{MARKER_FILE}", "")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files currently in the folder. Spark skips loose files that are hidden or empty."""
        return self._whole_files(spark, [self.path])

    def arrivals(self, spark: SparkSession, suffix: str = "") -> DataFrame:
        """Stream the ``path`` of each new bundle, or loose file ending in ``suffix``, without reading its content."""
        options = (
            {}
            if self.bundled
            else {"pathGlobFilter": f"*{suffix}", "recursiveFileLookup": True}
        )
        reader = spark.readStream.options(
            maxFilesPerTrigger=_FILES_PER_BATCH, **ANY_FILE_AGE, **options
        )
        return reader.load(
            to_stream_path(spark, self.path), "binaryFile", _LISTING_SCHEMA
        ).select("path")

    def files_of(self, spark: SparkSession, arrivals_df: DataFrame) -> DataFrame:
        """Read the files listed in a micro-batch of arrivals, one row per file."""
        return self._whole_files(spark, collect_arrival_paths(arrivals_df))

    def add_bundle(self, files_df: DataFrame) -> None:
        """Append files as a Parquet bundle, leaving existing files unchanged."""
        if not self.bundled:
            raise ValueError(f"{self.path} holds loose files, not bundles")
        writer = (
            files_df.select(*schemas.FILES.names)
            .write.mode("append")
            .option("parquet.block.size", _ROW_GROUP_BYTES)
        )
        writer.parquet(self.path, compression=compression(files_df.sparkSession))

    def add_file(self, spark: SparkSession, file_name: str, body: str) -> None:
        """Write a single file with the current time as its landing time."""
        if self.bundled:
            columns = {
                "file_name": F.lit(file_name),
                "landed_at": F.current_timestamp(),
                "body": F.lit(body),
            }
            self.add_bundle(spark.range(1, numPartitions=1).withColumns(columns))
        else:
            files.write_text_atomic(spark, f"{self.path}/{file_name}", body)

    def new_delivery(self) -> str:
        """Return a unique subfolder path for loose files that are delivered together."""
        if self.bundled:
            raise ValueError(f"{self.path} holds bundles, not loose files")
        return f"{self.path}/{files.unique_name(f'delivery_{epoch_ms()}_')}"

    def _whole_files(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(spark, schemas.FILES)
        if self.bundled:
            return spark.read.schema(schemas.FILES).parquet(*paths)
        text_df = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
        return text_df.select(*loose_file_columns(), F.col("value").alias("body"))


def collect_arrival_paths(arrivals_df: DataFrame) -> list[str]:
    """Collect a micro-batch's paths, sorted and glob-escaped for Spark readers. The batch size is bounded."""
    return sorted(files.escape_glob(row.path) for row in arrivals_df.collect())


def loose_file_columns() -> tuple[Column, Column]:
    """Derive the ``file_name`` and ``landed_at`` columns from a loose file's metadata."""
    delivered_ms = F.regexp_extract(
        "_metadata.file_path", _DELIVERY_PATH_PATTERN, 1
    ).try_cast("long")
    encoded_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return (
        F.url_decode(encoded_name).alias("file_name"),
        F.coalesce(
            F.timestamp_millis(delivered_ms), "_metadata.file_modification_time"
        ).alias("landed_at"),
    )
