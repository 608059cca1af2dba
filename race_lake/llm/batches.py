"""Utilities for processing text within a Spark task in Arrow batches of a few megabytes."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_BYTES = 2 << 20

TextFunction = Callable[[pa.Array], pa.Array]


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices whose total size may exceed ``limit``, but by less than their last element."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
        )
    ]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in UTF-8 bytes."""
    return pc.binary_length(texts).to_numpy()


def use_small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to 4 MB unless it is already configured.

    Spark's default 64 MB batches are held in memory several times, in both the JVM and the Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory after a task, since its Python worker is reused."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    text: Column, func_factory: Callable[[], TextFunction], return_type: str
) -> Column:
    """Map texts with an Arrow UDF, treating null as empty. Each task calls ``func_factory`` once for its function."""

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.concat_arrays(
                [
                    func(texts[chunk])
                    for chunk in slice_by_size(byte_lengths(texts), _CHUNK_BYTES)
                ]
            )
        release_memory()

    use_small_batches(SparkSession.active())
    return map_batches(F.coalesce(text, F.lit("")))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


@dataclass(frozen=True)
class WordBatch:
    """Flattened words of a text batch, each with a ``vocabulary`` index (``ids``) and a text index (``owners``).

    Words are delimited by ASCII whitespace.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Tokenise ``texts``, which must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), tokens.value_lengths().to_numpy()
        )
        # Drop the empty tokens produced by leading or trailing whitespace.
        non_empty = word_ids != encoded.dictionary.index("").as_py()
        word_ids = word_ids[non_empty]
        text_indices = text_indices[non_empty]
        return cls(
            encoded.dictionary,
            word_ids,
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.int64)

    def repeated_windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets of word n-grams that repeat within a text, and of their next occurrences."""
        starts = np.flatnonzero(
            self.owners[n - 1 :] == self.owners[: max(0, len(self.ids) - n + 1)]
        )
        keys = self.ids[starts].astype(np.int64)
        for offset in range(1, n):
            if len(self.vocabulary) ** (offset + 1) >= 1 << 63:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys * len(self.vocabulary) + self.ids[starts + offset]
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        is_repeat = (keys[1:] == keys[:-1]) & (np.diff(self.owners[starts]) == 0)
        return starts[:-1][is_repeat], starts[1:][is_repeat]
