"""Re-Pair compression of token ids (Larsson and Moffat, 1999), with random access.

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces a batch
of the most frequent pairs, and the batch size doubles every pass, so a shard needs about ten vectorized
passes instead of one per rule.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A rule is stored as two symbols and a length, so replacing a less frequent pair would not save space.
_MIN_COUNT = 5
_FIRST_PASS_RULES = 256
_SYMBOLS_PER_CHECKPOINT = 1024
_SPARE_SLOT_BITS = 5
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Symbols below ``terminals`` are token ids. Nonterminal ``terminals + n`` represents the pair ``rules[n]``
    and expands to ``lengths[n]`` tokens. ``marks`` holds checkpoints: the token offset of every 1,024th symbol.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    marks: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray, max_rules: int) -> Grammar:
        """Compress token ids, using 16-bit symbols if the largest id and ``max_rules`` allow it, otherwise 32-bit."""
        n_terminals = int(token_ids.max(initial=0)) + 1
        sequence = token_ids.astype(
            "<u2" if n_terminals + max_rules <= 1 << 16 else "<u4"
        )
        rules = np.empty((0, 2), sequence.dtype)
        lengths = np.ones(n_terminals, np.int64)
        batch_size = _FIRST_PASS_RULES
        while max_pairs := min(batch_size, max_rules - len(rules)):
            sequence, pairs = _replace_frequent_pairs(
                sequence, max_pairs, first_symbol=len(lengths)
            )
            if not len(pairs):
                break
            rules = np.vstack([rules, pairs])
            lengths = np.append(lengths, lengths[pairs].sum(axis=1))
            if max_pairs < batch_size:
                break
            batch_size *= 2
        expanded_lengths = lengths[sequence]
        checkpoints = (np.cumsum(expanded_lengths) - expanded_lengths)[
            ::_SYMBOLS_PER_CHECKPOINT
        ]
        return cls(
            n_terminals,
            rules,
            lengths[n_terminals:].astype("<u4"),
            checkpoints.astype("<i8"),
            sequence,
        )

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the checkpoint blocks that cover the range."""
        start_block = max(0, np.searchsorted(self.marks, start, "right") - 1)
        stop_block = np.searchsorted(self.marks, stop)
        symbols = self.sequence[
            start_block * _SYMBOLS_PER_CHECKPOINT : stop_block * _SYMBOLS_PER_CHECKPOINT
        ].astype(np.int64)
        if not len(symbols):
            return np.empty(0, "<u4")
        lengths = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        left, right = self.rules.T.astype(np.int64)
        ends = np.cumsum(lengths[symbols])
        token_ids = np.empty(ends[-1], "<u4")
        offsets = ends - lengths[symbols]
        while len(symbols):
            # Each nonterminal is overwritten by its left child until only a terminal remains at that offset.
            token_ids[offsets] = symbols
            unexpanded = np.flatnonzero(symbols >= self.terminals)
            rule_ids = symbols[unexpanded] - self.terminals
            offsets = offsets[unexpanded]
            symbols = np.concatenate([left[rule_ids], right[rule_ids]])
            offsets = np.concatenate(
                [offsets, offsets + lengths[symbols[: len(rule_ids)]]]
            )
        return token_ids[
            start - self.marks[start_block] : stop - self.marks[start_block]
        ]


def _replace_frequent_pairs(
    sequence: np.ndarray, max_pairs: int, first_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass and return the compressed sequence and its new rules, numbered from ``first_symbol``."""
    symbol_bits = 8 * sequence.itemsize
    pair_keys = (
        sequence[:-1].astype(f"u{2 * sequence.itemsize}") << symbol_bits | sequence[1:]
    )
    top_keys = _most_frequent_keys(pair_keys, max_pairs)
    ranks = _lookup_ranks(pair_keys, top_keys)

    # When two pairs overlap, replace the more frequent one.
    replace_mask = ranks > 0
    replace_mask[1:] &= ranks[1:] >= ranks[:-1]
    replace_mask[:-1] &= ranks[:-1] >= ranks[1:]
    # Selected pairs still overlap within a run of the same symbol, so skip every second pair.
    overlaps = np.flatnonzero(replace_mask[1:] & replace_mask[:-1]) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(overlaps, prepend=-1) > 1, overlaps, 0)
    )
    replace_mask[overlaps[(overlaps - run_starts) % 2 == 0]] = False

    positions = np.flatnonzero(replace_mask)
    key_indices = ranks[positions] - 1
    is_used = np.bincount(key_indices, minlength=len(top_keys)) > 0
    sequence[positions] = (first_symbol + np.cumsum(is_used) - 1).astype(
        sequence.dtype
    )[key_indices]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[1:] = ~replace_mask
    pairs = np.column_stack(
        [top_keys[is_used] >> symbol_bits, top_keys[is_used]]
    ).astype(sequence.dtype)
    return sequence.compress(keep_mask), pairs


def _most_frequent_keys(keys: np.ndarray, limit: int) -> np.ndarray:
    """Return the top ``limit`` keys that occur at least ``_MIN_COUNT`` times, in ascending order of frequency."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    is_frequent = counts >= _MIN_COUNT
    return unique_keys[is_frequent][
        np.argsort(counts[is_frequent], kind="stable")[-limit:]
    ]


def _lookup_ranks(keys: np.ndarray, top_keys: np.ndarray) -> np.ndarray:
    """Return each key's 1-based position in ``top_keys``, or 0 if it is not found.

    Lookups use a sparse hash table without probing. On a collision, the more frequent key is stored
    and the other is deferred to a later pass.
    """
    key_bits = 8 * keys.itemsize
    slot_bits = len(top_keys).bit_length() + _SPARE_SLOT_BITS

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return values * (_GOLDEN_RATIO >> (64 - key_bits)) >> (key_bits - slot_bits)

    table = np.zeros(1 << slot_bits, np.min_scalar_type(len(top_keys)))
    np.maximum.at(
        table,
        hash_to_slots(top_keys),
        np.arange(1, len(top_keys) + 1, dtype=table.dtype),
    )
    ranks = table.take(hash_to_slots(keys))
    return ranks * (np.insert(top_keys, 0, 0).take(ranks) == keys)
