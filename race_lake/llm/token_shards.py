"""Store a corpus as a single stream of token ids in grammar-compressed shards.

Each write task processes a range of documents and appends shards to one ``.repair`` file. A shard is
eight consecutive NPY arrays: the five ``Grammar`` fields, then the document ids, their null mask, and
the document end offsets. The manifest records each shard's offset in its file and in the stream, so
any token range can be decoded independently.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, fields
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from race_lake.llm.batches import (
    BATCH_BYTES,
    TextFunction,
    byte_lengths,
    release_memory,
    slice_by_size,
    use_small_batches,
)
from race_lake.llm.grammar import Grammar
from race_lake.llm.shared_files import (
    create_task_file,
    open_file,
    read_manifest,
    repartition_by_bytes,
    task_count,
    write_with_manifest,
)
from race_lake.llm.tokenizing import build_text_encoder
from race_lake.storage import files
from race_lake.storage.scratch import materialize

_MANIFEST_SCHEMA = "file string, offset long, bytes long, task long, start_in_task long, n_tokens long, n_documents long"


@dataclass(frozen=True)
class _Shard:
    grammar: Grammar
    doc_ids: pa.Array
    ends: np.ndarray

    def to_bytes(self) -> bytes:
        grammar_fields = [
            getattr(self.grammar, field.name) for field in fields(Grammar)
        ]
        buffer = io.BytesIO()
        for array in (
            *grammar_fields,
            self.doc_ids.fill_null(0),
            self.doc_ids.is_null(),
            self.ends,
        ):
            np.save(buffer, array, allow_pickle=False)
        return buffer.getvalue()

    @classmethod
    def read(cls, entry: dict) -> _Shard:
        with open_file(entry["path"]) as file:
            buffer = io.BytesIO(file.read_at(entry["bytes"], entry["offset"]))
        terminals, *grammar_fields, doc_ids, null_mask, ends = (
            np.load(buffer) for _ in range(len(fields(Grammar)) + 3)
        )
        return cls(
            Grammar(int(terminals), *grammar_fields),
            pa.array(doc_ids, mask=null_mask),
            ends,
        )


def write_token_shards(
    documents: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 2_000_000,
    max_rules: int = 16_000,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write to a new directory in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Null ids sort last, ties are broken by text hash, and
    duplicate rows are preserved. Shards are split at document boundaries, so a very long text can make
    its shard exceed ``shard_tokens``. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        files.read_text(spark, tokenizer_file)
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    num_partitions = task_count(
        spark, texts.agg(F.sum(F.octet_length("text"))).first()[0]
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_df = texts.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)

    def write_files(target_dir: str) -> DataFrame:
        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoded = _tokenize_batches(
                batches, build_text_encoder(tokenizer_json.value)
            )
            shards = (
                _compress_shard(rows, end_id, max_rules)
                for rows in _split_into_shards(encoded, shard_tokens)
            )
            yield from _write_task_shards(shards, target_dir)
            release_memory()

        return sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)

    use_small_batches(spark)
    write_with_manifest(spark, output_dir, write_files)


def list_shards(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Return the manifest with each shard's global ``start`` offset. Only per-task totals go to a single partition."""
    manifest = read_manifest(spark, shard_dir)
    totals = manifest.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select(
        "task",
        (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias("start"),
    )
    return materialize(
        manifest.join(offsets, "task").withColumn(
            "start", F.col("start") + F.col("start_in_task")
        )
    )


def read_documents(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read each ``doc_id`` with its ``start`` offset in the stream and its ``ids`` as little-endian 32-bit integers."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry, shard in _read_shards(batches):
            offsets = np.insert(shard.ends, 0, 0)
            buffers = [
                None,
                pa.py_buffer(4 * offsets),
                pa.py_buffer(shard.grammar.decode(0, entry["n_tokens"])),
            ]
            ids = pa.Array.from_buffers(
                pa.large_binary(), len(shard.ends), buffers
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids,
                    "start": entry["start"] + offsets[:-1],
                    "ids": ids,
                }
            )
        release_memory()

    shards = repartition_by_bytes(list_shards(spark, shard_dir), "start")
    return shards.mapInArrow(read_partition, "doc_id long, start long, ids binary")


def read_span(spark: SparkSession, shard_dir: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as one row of ``start`` and packed ``ids`` per overlapping shard."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry, shard in _read_shards(batches):
            overlap_start = max(start, entry["start"])
            ids = shard.grammar.decode(
                overlap_start - entry["start"], stop - entry["start"]
            )
            yield pa.record_batch({"start": [overlap_start], "ids": [ids.tobytes()]})

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    shards = repartition_by_bytes(
        list_shards(spark, shard_dir).filter(overlaps), "start"
    )
    return shards.mapInArrow(read_partition, "start long, ids binary")


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encode: TextFunction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), BATCH_BYTES):
            ids = encode(batch["text"][row_slice])
            # Arrow's pool would otherwise retain freed memory, which the grammar's arrays cannot reuse.
            pa.default_memory_pool().release_unused()
            yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], "ids": ids})


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        *full_slices, last_slice = slice_by_size(
            rows["ids"].value_lengths().to_numpy() + 1, shard_tokens
        )
        yield from (rows[row_slice] for row_slice in full_slices)
        remainder = [rows[last_slice]]
    yield from remainder


def _compress_shard(rows: pa.RecordBatch, end_id: int, max_rules: int) -> _Shard:
    lengths = rows["ids"].value_lengths().to_numpy()
    ids = np.insert(rows["ids"].flatten().to_numpy(), np.cumsum(lengths), end_id)
    return _Shard(
        Grammar.of(ids, max_rules), rows["doc_id"], np.cumsum(lengths + 1, dtype="<i8")
    )


def _write_task_shards(
    shards: Iterator[_Shard], output_dir: str
) -> Iterator[pa.RecordBatch]:
    """Write one task's shards and yield their manifest rows."""
    if (first_shard := next(shards, None)) is None:
        return
    file_name, file = create_task_file(output_dir, ".repair")
    partition_id = TaskContext.get().partitionId()
    start = 0
    with file:
        for shard in chain([first_shard], shards):
            offset, n_tokens = file.tell(), int(shard.ends[-1])
            location = {
                "file": file_name,
                "offset": offset,
                "bytes": file.write(shard.to_bytes()),
            }
            stats = {
                "task": partition_id,
                "start_in_task": start,
                "n_tokens": n_tokens,
                "n_documents": len(shard.ends),
            }
            yield pa.RecordBatch.from_pylist([location | stats])
            start += n_tokens


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, _Shard]]:
    return (
        (entry, _Shard.read(entry)) for batch in batches for entry in batch.to_pylist()
    )
