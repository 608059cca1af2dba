"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from race_lake.storage import files
from race_lake.storage.parquet import write_parquet

_SCOPE_KEY = "race_lake.scratch_scope"
_application_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be configured unless running in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    return f"{_get_scratch_dir(spark)}/{files.unique_name(f'{prefix}-')}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data written inside the block by this thread and its concurrent actions."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    with files.temporary_folder(spark, _get_scratch_dir(spark), "scope-") as scope_dir:
        sc.setLocalProperty(_SCOPE_KEY, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_KEY, outer_scope)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and delete its intermediate scratch tables."""
    path = scratch_path(spark, "rows")
    with scratch_scope(spark):
        result_df = compute()
        write_parquet(result_df, path)
    return spark.read.schema(result_df.schema).parquet(path)


def materialize(df: DataFrame, into: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, using the session ``into`` if given.

    This truncates the lineage in a way that survives executor loss. Downstream joins are also planned
    from the table's actual size instead of an estimate, and read only the columns they need.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    write_parquet(df, path)
    return (into or spark).read.schema(df.schema).parquet(path)


def _get_scratch_dir(spark: SparkSession) -> str:
    if scope_dir := spark.sparkContext.getLocalProperty(_SCOPE_KEY):
        return scope_dir
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = files.create_temporary_folder(
            spark, checkpoint_dir, "race_lake-"
        )
    return _application_folders[cache_key]
