"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from race_lake.operators.sieve import split_by_bloom_filter


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, ordered by ``order_by``, with a 1-based row number in ``place``.

    Spark applies the limit both before and after the shuffle, so each task emits at most ``n`` rows
    per key regardless of input size. This prevents a hot key from overloading a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Null is treated as a regular key value."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_by`` descending with nulls last."""
    return first_per_key(df, keys, [F.desc_nulls_last(name) for name in order_by])


def prefilter_latest_candidates(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return a superset of the rows with the maximum ``order_col`` per key. Scans ``df`` twice.

    When keys have many rows, this saves ``latest_per_key`` from sorting and shuffling most of them.
    """
    max_per_key = df.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    return split_by_bloom_filter(df, max_per_key, [*keys, order_col])[0]
