"""Read input tables from a data directory.

Each table is stored as ``NAME.parquet``, either a single file or a folder of files. A warehouse can
also serve as the data directory for the tables it contains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.storage.parquet import stream_parquet
from race_lake.storage.warehouse import Warehouse

INPUT_SCHEMAS = {
    "raw_race": schemas.RAW_RACE,
    "circuit_track_type": schemas.CIRCUIT_TRACK_TYPE,
    "landed_files": schemas.FILES,
    "track_type_files": schemas.FILES,
    "run_requests": schemas.RUN_REQUESTS,
}
_MAX_SCANS = 6


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. ``file_name`` is null for historical data that lacks it."""
    if name in (snapshot := Warehouse(spark, data_dir).snapshot()):
        return snapshot.read(name)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that processes each file once."""
    if name in (snapshot := Warehouse(spark, data_dir).snapshot()):
        return snapshot.stream(name)
    return stream_parquet(spark, table_path(data_dir, name), INPUT_SCHEMAS[name])


def ensure_parallelism(files_df: DataFrame) -> DataFrame:
    """Spread a scan of landed files across the available cores without a shuffle.

    The text compresses so well that a few input splits can take minutes to parse. If cores would be
    idle, several tasks scan each split and each keeps one hash bucket of the file names.
    """
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    num_splits = files_df.rdd.getNumPartitions()
    if not num_splits or (num_buckets := min(num_cores // num_splits, _MAX_SCANS)) < 2:
        return files_df
    bucket = F.pmod(F.hash("file_name"), num_buckets)
    return reduce(
        DataFrame.union,
        (files_df.filter(bucket == bucket_id) for bucket_id in range(num_buckets)),
    )
