"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results. They optimize skewed joins even at the cost of an extra
# shuffle, list the partitions of a small fact table without launching a job, and keep streaming state
# off-heap with changelog checkpointing.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Disable the Spark UI and the JVM call that records the call site of every column expression. A run
# generates more classes than the default codegen cache holds, and with artifact isolation each
# streaming query would recompile them under its own class loader.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_MIN_ROWS_PER_PARTITION = 40_000
_MAX_ROWS_PER_PARTITION = 2_000_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings, unless overridden by ``settings`` or spark-submit."""
    builder_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("race_lake")
        .config(map=builder_settings)
        .getOrCreate()
    )
    submitted_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in builder_settings and not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_iteration_session(spark: SparkSession, rows: int) -> SparkSession:
    """Create a session for an iterative job that repeatedly shuffles about ``rows`` evenly distributed rows.

    The row count is known, so shuffle partitions are sized once. Adaptive query execution would measure
    them and replan the whole query after every shuffle. Identical stages also reuse their generated code.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_PARTITION
    )
    num_partitions = max(parallelism, rows // _MAX_ROWS_PER_PARTITION + 1)
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return clone_session(spark, settings)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the runtime settings of ``spark``, overridden by ``settings``."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - new_session.conf.getAll.items():
        # Settings outside Spark's namespace, such as credentials, are meant for the file system.
        if new_session.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave executors idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
