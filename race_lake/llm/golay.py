"""Fuzzy hashing with the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords.
If two words are within distance 2, the codeword nearest their midpoint is within distance 4 of both.
Using all codewords within distance 4 as bucket keys therefore guarantees that such words share a bucket.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_RADIUS = 4
_MAX_NEARBY_CODEWORDS = 6


def nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (word positions, codeword indices) for all codewords within distance 4. Each word has one or six."""
    corrections = _CORRECTION_TABLE[_syndromes(words)]
    positions, columns = np.nonzero(corrections >= 0)
    return (
        positions,
        (words[positions] >> _CHECK_BITS) ^ corrections[positions, columns],
    )


def _build_parity_table() -> np.ndarray:
    """Compute the parity (low) bits of each codeword, indexed by its data (high) bits."""
    remainders = np.arange(1 << INDEX_BITS) << _CHECK_BITS
    for bit in reversed(range(INDEX_BITS)):
        remainders ^= (remainders >> (bit + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << bit
        )
    return remainders.astype(np.int16)


def _syndromes(words: np.ndarray) -> np.ndarray:
    return (words & (1 << _CHECK_BITS) - 1) ^ _PARITY_TABLE[words >> _CHECK_BITS]


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the index bits of its error patterns of weight at most 4, padded with -1."""
    error_positions = (
        bits
        for weight in range(_RADIUS + 1)
        for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    errors = errors[np.argsort(_syndromes(errors))]
    syndromes = _syndromes(errors)
    table = np.full((1 << _CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1, np.int16)
    table[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = (
        errors >> _CHECK_BITS
    )
    return table


_PARITY_TABLE = _build_parity_table()
_CORRECTION_TABLE = _build_correction_table()
