"""Read and write binary files from Spark tasks in a directory shared by all executors.

Each task attempt writes to a unique file name and emits that name as a row. Spark commits the rows of
only one attempt per task, and these form the directory's manifest. Readers use the manifest, so they
never see orphaned files from failed or duplicate attempts.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from race_lake.storage import files

BYTES_PER_TASK = 128 << 20


def write_with_manifest(
    spark: SparkSession, directory: str, write_files: Callable[[str], DataFrame]
) -> None:
    """Write files and their manifest to a new directory.

    ``write_files`` receives the fully qualified path and returns rows with a ``file`` name and its size in ``bytes``.
    """
    if files.exists(spark, directory):
        raise FileExistsError(directory)
    directory = files.qualify_path(spark, directory)
    write_files(directory).write.parquet(f"{directory}/manifest")


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's manifest and add the fully qualified ``path`` of each file."""
    directory = files.qualify_path(spark, directory)
    return spark.read.parquet(f"{directory}/manifest").withColumn(
        "path", F.concat(F.lit(f"{directory}/"), "file")
    )


def task_count(spark: SparkSession, total_bytes: int | None) -> int:
    """Return a task count targeting ``BYTES_PER_TASK``, rounded to full waves so the last leaves no core idle."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, round((total_bytes or 0) / BYTES_PER_TASK / cores))


def repartition_by_bytes(df: DataFrame, *order_cols: str) -> DataFrame:
    """Range-partition rows, deriving the partition count from their total ``bytes`` as a file scan would."""
    row_count, total_bytes = df.agg(F.count("*"), F.sum("bytes")).first()
    return df.repartitionByRange(
        max(1, min(row_count, task_count(df.sparkSession, total_bytes))), *order_cols
    )


def create_task_file(directory: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file and return its name and output stream. Must be called inside a task."""
    filesystem, fs_path = _resolve_filesystem(directory)
    filesystem.create_dir(fs_path)
    name = f"part-{TaskContext.get().partitionId():07d}-{uuid4().hex[:16]}{suffix}"
    return name, filesystem.open_output_stream(
        f"{fs_path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path.

    Unlike Arrow, Hadoop leaves paths unescaped and uses ``s3a`` as the S3 scheme.
    """
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
