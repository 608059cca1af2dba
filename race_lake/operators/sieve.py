"""Bloom filter prefiltering for joins, to avoid shuffling rows that cannot match."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake.operators.joins import join_null_safe

_WORDS = 1 << 19
_BITS_PER_VALUE = 4


def split_by_bloom_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``left`` into rows that may match ``right`` on ``keys`` and rows that definitely do not.

    Matching is null-safe, and rows with equal keys go to the same output. The Bloom filter is a broadcast
    table of bounded size. With many millions of keys it yields more false positives, but never a false
    negative. Each output scans both inputs, so they should be materialized.
    """
    right_keys = right.select(
        *(F.col(name).cast(left.schema[name].dataType).alias(name) for name in keys)
    )
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 32), _WORDS)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_VALUE)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)
    bloom_filter = right_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = left.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    return joined.filter(may_match).drop("_word", "_bits"), joined.filter(
        ~may_match
    ).drop("_word", "_bits")


def left_join_prefiltered(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    filter_keys: Sequence[str],
) -> DataFrame:
    """Null-safe left join that shuffles only rows passing a Bloom filter on a subset of the join keys."""
    candidates, unmatched = split_by_bloom_filter(left, right, filter_keys)
    return unmatched.unionByName(
        join_null_safe(candidates, right, join_keys, "left"), allowMissingColumns=True
    )
