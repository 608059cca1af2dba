"""Near-duplicate document detection with SimHash, using Golay-code bucket keys.

A fingerprint is split into three segments. Up to three differing bits can be distributed in two ways:

- One segment is equal and the next differs by at most two bits.
- Each differs by one bit. Then one half of the second and one half of the third are equal.

These cases need seven hash tables, each keyed by some exact-match bits and by the codewords near one
segment. Near-duplicate fingerprints always share one of their roughly 37 keys. A key has about 33 bits,
so unrelated fingerprints rarely collide, even among billions. Fingerprints are deduplicated before
matching, and each task emits only the edges needed to preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from race_lake.llm import golay
from race_lake.llm.batches import map_texts
from race_lake.llm.columns import document_key, unique_column_name
from race_lake.operators.graph import connected_components_from_edges, merge_trees
from race_lake.operators.joins import lookup
from race_lake.storage.scratch import materialize

MAX_DISTANCE = 3
_SEED = 42
_SHINGLES_PER_BATCH = 50_000
_ROWS_PER_CHUNK = 200_000
_PROBES_PER_SLICE = 32
# Bit range of each segment: start inclusive, end exclusive.
_SEGMENTS = ((0, 22), (22, 43), (43, 64))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time.
    A text with fewer than ``shingle_words`` words is one shingle. A null or blank text hashes to zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, lambda: hash_batch, "long")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the minimum id in its component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts
    have fingerprint zero and are matched like any other. There is one output row per input row, including
    duplicates. ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = materialize(
        documents.select(
            "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    labeled = lookup(
        fingerprints,
        _find_representatives(fingerprints, F.col("doc_id"), max_distance),
        "fingerprint",
    )
    return labeled.select(
        "doc_id", "fingerprint", F.col("leader").alias("component_id")
    )


def deduplicate_by_simhash(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, choosing the minimum id with nulls last."""
    rank = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), document_key("text").alias("key")
    ).alias("rank")
    fingerprints = materialize(
        documents.select(
            rank, fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    key_col = unique_column_name(documents, "key")
    representatives = _find_representatives(fingerprints, F.col("rank"), max_distance)
    retained_keys = representatives.filter(F.col("leader") == F.col("least")).select(
        F.col("leader.key").alias(key_col)
    )
    keyed = documents.withColumn(key_col, document_key("text"))
    return (
        keyed.dropDuplicates([key_col])
        .join(materialize(retained_keys), key_col)
        .drop(key_col)
    )


def spanning_links(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, slice_rows: int = 2048
) -> DataFrame:
    """Return edges ``a``, ``b`` that span each connected component of the given distinct fingerprints.

    A bucket with more than about ``slice_rows`` fingerprints is split into slices, and each pair of slices
    gets its own salted key. This spreads a skewed bucket over many tasks without losing any match.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find links of up to {MAX_DISTANCE} bits")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_forest(keys, hashes, max_distance)
            for keys, hashes in _iter_bucket_aligned_chunks(batches)
        )

    bucketed = _split_skewed_buckets(fingerprints, slice_rows)
    return (
        bucketed.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(verify_candidates, "a long, b long")
    )


def fuzzy_keys(fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucket keys and their corresponding fingerprints for each hash table."""
    bits = fingerprints.view(np.uint64)
    for table_index, ((start, end), exact_mask) in enumerate(_iter_table_specs()):
        positions, codewords = golay.nearby_codewords(
            ((bits & _bit_mask(start, end)) >> start).astype(np.int64)
        )
        # Replace the decoded segment with the table index and the codeword.
        fuzzy_bits = (table_index << golay.INDEX_BITS | codewords).astype(
            np.uint64
        ) << start
        yield (bits[positions] & exact_mask | fuzzy_bits).view(np.int64), fingerprints[
            positions
        ]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _find_representatives(
    fingerprints: DataFrame, rank: Column, max_distance: int
) -> DataFrame:
    """Return each ``fingerprint`` with the minimum rank of its rows (``least``) and of its component (``leader``)."""
    min_ranks = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("least"))
    )
    edges = spanning_links(min_ranks.select("fingerprint"), max_distance)
    components = materialize(
        connected_components_from_edges(edges).toDF("fingerprint", "component")
    )
    representatives = (
        components.join(min_ranks, "fingerprint")
        .groupBy("component")
        .agg(F.min("least").alias("leader"))
    )
    labeled = min_ranks.join(
        materialize(lookup(components, representatives, "component")),
        "fingerprint",
        "left",
    )
    return labeled.select(
        "fingerprint", "least", F.coalesce("leader", "least").alias("leader")
    )


def _bit_mask(start: int, end: int) -> int:
    return (1 << end) - (1 << start)


def _iter_table_specs() -> Iterator[tuple[tuple[int, int], int]]:
    """Yield the segment to decode and the exact-match bit mask for each hash table."""
    for index, segment in enumerate(_SEGMENTS):
        yield segment, _bit_mask(*_SEGMENTS[index - 1])
    half_masks = [
        (_bit_mask(low, (low + high) // 2), _bit_mask((low + high) // 2, high))
        for low, high in _SEGMENTS[1:]
    ]
    for second_mask, third_mask in product(*half_masks):
        yield _SEGMENTS[0], second_mask | third_mask


def _with_bucket_keys(fingerprints: DataFrame) -> DataFrame:
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, hashes in fuzzy_keys(batch["fingerprint"].to_numpy()):
                yield pa.record_batch({"key": keys, "fingerprint": hashes})

    return fingerprints.mapInArrow(add_keys, "key long, fingerprint long")


def _split_skewed_buckets(fingerprints: DataFrame, slice_rows: int) -> DataFrame:
    """Assign bucket keys, salting skewed ones. Sampling affects only the slice count, not the matches found."""
    stride = max(1, slice_rows // _PROBES_PER_SLICE)
    sample = _with_bucket_keys(
        fingerprints.filter(F.pmod(F.hash("fingerprint"), stride) == 0)
    )
    slice_counts = sample.groupBy("key").agg(
        F.ceil(F.count("*") * stride / slice_rows).alias("slices")
    )
    skewed_keys = materialize(slice_counts.filter(F.col("slices") > 2))
    if skewed_keys.isEmpty():
        return _with_bucket_keys(fingerprints)
    slice_id = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    other_slices = F.array_remove(F.sequence(F.lit(0), F.col("slices") - 1), slice_id)
    salted_keys = F.transform(
        other_slices,
        lambda other: F.xxhash64(
            "key", F.least(slice_id, other), F.greatest(slice_id, other)
        ),
    )
    bucketed = _with_bucket_keys(fingerprints).join(skewed_keys, "key", "left")
    return bucketed.select(
        F.explode(F.coalesce(salted_keys, F.array("key"))).alias("key"), "fingerprint"
    )


def _iter_bucket_aligned_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Regroup key-sorted batches into chunks of keys and fingerprints without splitting a bucket."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if (
            split_index := np.searchsorted(buffer[0], buffer[0, -1])
        ) >= _ROWS_PER_CHUNK:
            yield buffer[:, :split_index]
            buffer = buffer[:, split_index:]
    yield buffer


def _spanning_forest(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs in each bucket, merge matches into trees, and return an edge from each root to its members."""
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    remaining_in_bucket = (
        np.searchsorted(keys, keys, "right") - np.arange(len(keys)) - 1
    )
    rows = np.arange(len(keys))
    pending_edges = []
    pending_count = 0
    for offset in range(1, (max_offset := remaining_in_bucket.max(initial=0)) + 1):
        rows = rows[remaining_in_bucket[rows] >= offset]
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        pending_edges.append(row_to_node[np.stack([matches, matches + offset])])
        pending_count += len(matches)
        if pending_count >= _ROWS_PER_CHUNK or offset == max_offset:
            roots = merge_trees(roots, np.hstack(pending_edges))
            pending_edges = []
            pending_count = 0
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})
