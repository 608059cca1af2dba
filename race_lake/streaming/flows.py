"""Exactly-once streaming writes to the warehouse.

Each function processes all available data, checkpoints its progress and returns. The next call
resumes from the checkpoint, even after a crash.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from race_lake.operators.conform import enforce_schema
from race_lake.storage.parquet import compression
from race_lake.storage.scratch import scratch_scope
from race_lake.storage.warehouse import Update, Warehouse, create_empty_df

_log = logging.getLogger(__name__)
# PySpark initializes its callback server on first use, which is not thread-safe.
_registration_lock = Lock()


def append_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    schema: StructType | None = None,
) -> None:
    """Append a stream to a streamed table, which is created with ``schema`` if it does not exist.

    The stream must match the table's schema. Spark's file sink exposes a batch only once it is committed.
    """
    with warehouse.update() as update:
        if name not in update:
            update.reset_streamed(name, schema or stream_df.schema)
    writer = enforce_schema(stream_df, update.tables[name].schema).writeStream.format(
        "parquet"
    )
    writer = writer.options(
        path=update.locations(name)[0], compression=compression(warehouse.spark)
    )
    _run_until_complete(name, writer, update.progress(name))


def merge_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame, Update], None],
    output_mode: str = "append",
) -> None:
    """Merge each micro-batch into the table ``name``, and any others, using ``merge_fn``.

    The batch ID is committed in the same release as the changes, so a batch that Spark replays after
    a crash is not applied twice. Exceptions from ``merge_fn`` are re-raised unwrapped. If no data has
    arrived yet, ``merge_fn`` is called with an empty DataFrame so that its tables are created.
    """
    errors: list[Exception] = []

    def merge_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with warehouse.update() as update:
                if batch_id > update.batches.get(name, -1):
                    merge_fn(batch_df, update)
                    update.batches[name] = batch_id
                else:
                    # Stateful operators only commit their state if the batch is fully consumed.
                    batch_df.write.format("noop").mode("append").save()
        except Exception as error:
            errors.append(error)
            raise

    try:
        writer = stream_df.writeStream.outputMode(output_mode)
        for_each_batch(
            name, writer, merge_batch_once, f"{warehouse.root}/_progress/{name}"
        )
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    with warehouse.update() as update:
        if name not in update:
            merge_fn(create_empty_df(warehouse.spark, stream_df.schema), update)


def for_each_batch(
    name: str,
    writer: DataStreamWriter,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> None:
    """Call ``batch_fn`` with each available micro-batch and its ID. The last batch may be replayed after a crash."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    with _registration_lock:
        writer = writer.foreachBatch(process_batch)
    _run_until_complete(name, writer, checkpoint_path)


def _run_until_complete(
    name: str, writer: DataStreamWriter, checkpoint_path: str
) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if _log.isEnabledFor(logging.INFO):
        _log.info(
            "%s is up to date, rows read: %d",
            name,
            sum(progress.numInputRows for progress in query.recentProgress),
        )
