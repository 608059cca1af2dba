"""Bit-parallel minimum edit distance between a pattern and any substring of a text (Myers, 1999).

Each column of the dynamic programming (DP) matrix is encoded as two bit vectors, ``vp`` and ``vn``,
which mark the rows with a vertical delta of +1 and -1. ``hp`` and ``hn`` mark the horizontal deltas.
Each text character advances the whole column in about a dozen word operations.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from typing import TypeVar

import numpy as np

LANE_BITS = 64

Bits = TypeVar("Bits", int, np.ndarray)


def build_position_masks(pattern: Iterable[Hashable]) -> dict[Hashable, int]:
    """Map each symbol to a bitmask of its positions in the pattern."""
    masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    return masks


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum substring edit distance for a non-empty pattern of any length."""
    masks = build_position_masks(pattern)
    all_rows_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vp, vn = all_rows_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        vp, vn, hp, hn = _advance_column(vp, vn, masks.get(char, 0))
        vp &= all_rows_mask
        distance += (hp >> last_row & 1) - (hn >> last_row & 1)
        min_distance = min(min_distance, distance)
    return min_distance


def batch_substring_distances(
    pattern_lengths: np.ndarray, match_masks: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the minimum substring edit distances for a batch of patterns, each against its own text.

    Patterns are limited to ``LANE_BITS`` symbols. ``match_masks`` yields one array per text position,
    holding each pattern's bitmask for the symbol at that position.
    """
    distances = pattern_lengths.astype(np.uint64)
    last_row = distances - 1
    min_distances = distances.copy()
    vn = np.zeros_like(distances)
    vp = ~vn
    for match_mask in match_masks:
        vp, vn, hp, hn = _advance_column(vp, vn, match_mask)
        distances += hp >> last_row & 1
        distances -= hn >> last_row & 1
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances.astype(np.int64)


def _advance_column(
    vp: Bits, vn: Bits, match_mask: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the vertical and horizontal deltas of the next DP column as ``(vp, vn, hp, hn)``."""
    diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
    hp = vn | ~(diagonal_zero | vp)
    hn = vp & diagonal_zero
    hp_shifted = hp << 1
    return (
        hn << 1 | ~(diagonal_zero | hp_shifted),
        hp_shifted & (match_mask | vn),
        hp,
        hn,
    )
