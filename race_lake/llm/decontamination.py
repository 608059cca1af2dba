"""Detect benchmark contamination in documents with approximate substring matching.

Candidates come from a pigeonhole filter: an item with an edit budget of k is split into k + 1 segments,
at least one of which must match exactly. An Aho-Corasick automaton finds all segments in a single pass,
and the text around each match is verified by edit distance. There are no false negatives within the
budget, and the search needs no shuffle.

Documents and items are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from race_lake.llm.batches import map_texts, slice_by_size
from race_lake.llm.columns import document_key, unique_column_name
from race_lake.llm.edit_distance import (
    LANE_BITS,
    batch_substring_distances,
    build_position_masks,
    substring_distance,
)
from race_lake.storage.scratch import materialize

_SPACE = ord(" ")
_PIECES_PER_GROUP = 3
_LANES = 8192
# Groups are compared on code points modulo this value. Collisions can only lower a distance, so no match is lost.
_SYMBOLS = 128
# Scripts written without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
_UNSPACED_SCRIPTS = r"\u0e00-\u109f\u1780-\u17ff\u3005-\u312f\u31a0-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_INSIDE_WORD = re.compile(f"(?<=[^ {_UNSPACED_SCRIPTS}])[^ {_UNSPACED_SCRIPTS}]")
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "budget": pa.int32()})
)
_LEAKS_DDL = "array<struct<item_id: long, distance: int, budget: int>>"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    An item's edit budget is ``error_percent`` of its length, rounded down. Items shorter than ``min_chars``
    would cause false positives if edits were allowed, so they must match exactly and on word boundaries;
    in scripts without spaces, each character counts as a word. The benchmark is broadcast in blocks of
    about ``block_chars`` characters, and each block requires one scan of the documents.
    """

    error_percent: int = 10
    min_chars: int = 20
    block_chars: int = 4_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100 or self.min_chars < 1:
            raise ValueError(
                "error_percent must be from 0 to 99, and min_chars at least 1"
            )


def list_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with a ``leaks`` array of the benchmark items found in its text.

    Each leak has an ``item_id``, the minimum edit ``distance`` and the edit ``budget``. Null or empty texts
    on either side produce no matches, nor does an empty table. Texts are never truncated. Each input row
    produces one output row for its own text, even if its id is null or duplicated. Benchmark items are
    deduplicated.
    """
    first_block, *other_blocks = _leaks_by_block(benchmark, config)
    if not other_blocks:
        return documents.select("doc_id", F.sort_array(first_block).alias("leaks"))
    other_leaks_df = (
        _find_leaks_by_key(documents, other_blocks)
        .groupBy("key")
        .agg(F.collect_set("leak").alias("more"))
    )
    joined_df = documents.select(
        document_key("text").alias("key"), first_block.alias("leaks")
    ).join(other_leaks_df, "key", "left")
    return joined_df.select(
        "key.doc_id",
        F.sort_array(F.coalesce(F.concat("leaks", "more"), "leaks")).alias("leaks"),
    )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Explode the result of ``list_leaks`` into one row per document and matched item."""
    return (
        list_leaks(documents, benchmark, config)
        .select("doc_id", F.inline_outer("leaks"))
        .dropna(subset="budget")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Filter out documents in which ``list_leaks`` finds a match, preserving all columns."""
    first_block, *other_blocks = _leaks_by_block(benchmark, config)
    clean_df = documents.filter(F.size(first_block) == 0)
    if not other_blocks:
        return clean_df
    join_key = unique_column_name(documents, "key")
    contaminated_df = materialize(
        _find_leaks_by_key(documents, other_blocks)
        .select(F.col("key").alias(join_key))
        .distinct()
    )
    return clean_df.join(
        contaminated_df, document_key("text") == F.col(join_key), "left_anti"
    )


def _find_leaks_by_key(
    documents: DataFrame, block_exprs: Sequence[Column]
) -> DataFrame:
    """Return ``(key, leak)`` rows, scanning once per block so that no task holds more than one block in memory."""
    leak_dfs = (
        documents.select(
            document_key("text").alias("key"), F.explode(expr).alias("leak")
        )
        for expr in block_exprs
    )
    return reduce(DataFrame.union, leak_dfs)


def _leaks_by_block(benchmark: DataFrame, config: MatchConfig) -> Iterator[Column]:
    """Broadcast each benchmark block and yield an expression listing its matches in the ``text`` column."""
    items_df = (
        benchmark.filter(F.col("text").isNotNull()).select("item_id", "text").distinct()
    )
    n_blocks = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(F.length("text"))).first()[0] or 0) / config.block_chars
        ),
    )
    for block_idx in range(n_blocks):
        rows = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_idx
        ).collect()
        items_bc = benchmark.sparkSession.sparkContext.broadcast(
            [tuple(row) for row in rows]
        )
        yield map_texts(
            F.col("text"),
            lambda items_bc=items_bc: _PieceIndex(items_bc.value, config).search,
            _LEAKS_DDL,
        )


class _PieceIndex:
    """Search index over the item segments of one benchmark block.

    Most matches of a short segment are false positives, so the pigeonhole filter is applied twice:
    adjacent segments form groups, and some group of n segments must match with fewer than n edits. Groups
    fit in a machine word and are checked in vectorized batches. The full item is verified only where a
    group matches. Short items are not split and use a separate automaton.
    """

    def __init__(
        self, items: Sequence[tuple[int | None, str]], config: MatchConfig
    ) -> None:
        _, joined, starts, ends = _normalise([text for _, text in items])
        self.items, short_items = [], defaultdict(list)
        for (item_id, _), start, end in zip(items, starts.tolist(), ends.tolist()):
            if end - start >= config.min_chars:
                self.items.append(
                    (
                        item_id,
                        joined[start:end],
                        (end - start) * config.error_percent // 100,
                    )
                )
            elif end > start:
                short_items[joined[start:end]].append(item_id)
        self.short = ahocorasick.Automaton()
        for text, item_ids in short_items.items():
            self.short.add_word(text, (text, item_ids))
        self.short.make_automaton()

        groups, postings = [], defaultdict(list)
        for item_idx, (_, text, budget) in enumerate(self.items):
            segments = _split_evenly(len(text), budget + 1)
            for group_start, group_end in _split_evenly(
                len(segments), max(1, len(segments) // _PIECES_PER_GROUP)
            ):
                for start, end in segments[group_start:group_end]:
                    postings[text[start:end]].append((len(groups), end - 1))
                start, end = segments[group_start][0], segments[group_end - 1][1]
                groups.append(
                    (
                        item_idx,
                        start,
                        min(end - start, LANE_BITS),
                        group_end - group_start - 1,
                    )
                )

        self.masks = np.zeros((len(groups), _SYMBOLS), np.uint64)
        for row, (item_idx, start, length, _) in zip(self.masks, groups):
            masks = build_position_masks(
                ord(char) % _SYMBOLS
                for char in self.items[item_idx][1][start : start + length]
            )
            row[list(masks)] = np.fromiter(masks.values(), np.uint64)
        self.groups = np.array(groups, np.int64).reshape(-1, 4)
        self.uses = np.array(
            list(chain.from_iterable(postings.values())), np.int64
        ).reshape(-1, 2)
        self.use_counts = np.array(
            [len(posting_list) for posting_list in postings.values()], np.int64
        )
        self.use_ends = np.cumsum(self.use_counts)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for segment_id, segment in enumerate(postings):
            self.automaton.add_word(segment, segment_id)
        self.automaton.make_automaton()

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the ``(item_id, distance, budget)`` matches for each text."""
        code_points, joined, starts, ends = _normalise(texts.to_pylist())
        symbols = (code_points % _SYMBOLS).astype(np.uint8)
        candidates = defaultdict(set)
        for hit_ends, group_ids, item_starts in self._hits(joined):
            is_match = self._groups_fit(symbols, group_ids, item_starts)
            doc_indices = np.searchsorted(starts, hit_ends[is_match], "right") - 1
            for doc_idx, item_idx, offset in zip(
                doc_indices.tolist(),
                self.groups[group_ids[is_match], 0].tolist(),
                item_starts[is_match].tolist(),
            ):
                candidates[doc_idx, item_idx].add(offset)

        leaks = [[] for _ in range(len(texts))]
        for (doc_idx, item_idx), offsets in candidates.items():
            item_id, text, budget = self.items[item_idx]
            distance = min(
                substring_distance(
                    text, joined[max(start, starts[doc_idx]) : min(end, ends[doc_idx])]
                )
                for start, end in _merge_windows(
                    (offset - budget, offset + len(text) + budget)
                    for offset in sorted(offsets)
                )
            )
            if distance <= budget:
                leaks[doc_idx].append((item_id, distance, budget))
        if len(self.short):
            for doc_leaks, start, end in zip(leaks, starts.tolist(), ends.tolist()):
                doc_leaks.extend(
                    (item_id, 0, 0) for item_id in self._short_items(joined[start:end])
                )
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _short_items(self, text: str) -> Iterator[int | None]:
        """Return the ids of short items that match ``text`` on word boundaries."""
        matches = {
            item: item_ids
            for last_idx, (item, item_ids) in self.short.iter(text)
            if not (
                _INSIDE_WORD.match(text, last_idx + 1 - len(item))
                or _INSIDE_WORD.match(text, last_idx + 1)
            )
        }
        return chain.from_iterable(matches.values())

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of exact segment matches as (end offsets, group ids, implied item start offsets)."""
        matches = chain.from_iterable(self.automaton.iter(text) if self.items else ())
        while len(batch := np.fromiter(islice(matches, 2 * _LANES), np.int64)):
            segment_ends = batch[::2]
            segment_ids = batch[1::2]
            for chunk in slice_by_size(self.use_counts[segment_ids], _LANES):
                counts = self.use_counts[segment_ids[chunk]]
                posting_indices = np.repeat(
                    self.use_ends[segment_ids[chunk]] - np.cumsum(counts), counts
                ) + np.arange(counts.sum())
                hit_ends = np.repeat(segment_ends[chunk], counts)
                yield hit_ends, self.uses[posting_indices, 0], hit_ends - self.uses[
                    posting_indices, 1
                ]

    def _groups_fit(
        self, symbols: np.ndarray, group_ids: np.ndarray, item_starts: np.ndarray
    ) -> np.ndarray:
        _, group_offsets, lengths, max_edits = self.groups[group_ids].T
        row_offsets = group_ids * _SYMBOLS
        window_starts = item_starts + group_offsets - max_edits
        steps = range((lengths + 2 * max_edits).max())
        match_masks = (
            self.masks.take(
                row_offsets + symbols.take(window_starts + step, mode="clip")
            )
            for step in steps
        )
        return batch_substring_distances(lengths, match_masks) <= max_edits


def _normalise(texts: Sequence[str]) -> tuple[np.ndarray, str, np.ndarray, np.ndarray]:
    """Normalise and concatenate texts, returning (code points, joined string, start offsets, end offsets)."""
    code_points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    alphabet = np.flatnonzero(np.bincount(code_points))
    char_map = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    char_map[alphabet] = [
        ord(char.lower()[0]) if char.isalnum() else _SPACE
        for char in map(chr, alphabet)
    ]
    code_points = char_map[code_points]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    offsets -= np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    code_points = code_points[keep_mask]
    return (
        code_points,
        code_points.tobytes().decode("utf-32-le"),
        offsets[:-1],
        np.maximum(offsets[:-1], offsets[1:] - 1),
    )


def _split_evenly(length: int, n_parts: int) -> list[tuple[int, int]]:
    return list(pairwise(length * i // n_parts for i in range(n_parts + 1)))


def _merge_windows(windows: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Merge overlapping windows. The input windows must be equal in length and sorted ascending."""
    start, end = next(windows)
    for next_start, next_end in windows:
        if next_start > end:
            yield start, end
            start = next_start
        end = next_end
    yield start, end
