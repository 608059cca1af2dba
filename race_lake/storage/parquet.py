"""Helpers for Parquet writes and streaming file reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from race_lake.storage import files

# By default a file stream silently skips files that are a week older than the newest it has seen,
# which would drop backfills. The per-trigger size limit checkpoints progress through a large backlog.
ANY_FILE_AGE = {"maxFileAge": "36500d"}
FILE_STREAM_OPTIONS = {**ANY_FILE_AGE, "maxBytesPerTrigger": str(1 << 40)}


def compression(spark: SparkSession) -> str:
    """Return the session's Parquet codec, defaulting to Zstandard, which compresses the feed's text better."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def write_parquet(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Write a DataFrame to a new Parquet folder, partitioned by the given columns."""
    df.write.partitionBy(*partition_columns).parquet(
        path, compression=compression(df.sparkSession)
    )


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, because file streams accept only folders or glob patterns."""
    if not files.is_file(spark, path):
        return path
    folder, _, name = files.qualify_path(spark, path).rpartition("/")
    return f"{folder}/{{{name}}}"


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder as a stream."""
    return (
        spark.readStream.schema(schema)
        .options(**FILE_STREAM_OPTIONS)
        .parquet(to_stream_path(spark, path))
    )
