"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake.functions.conditions import all_of


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Enrich ``df`` with the columns of ``lookup_df``, which must have one row per join key.

    Broadcasting is not forced because every dimension table grows with the data. The rebalance hint adds
    a stage boundary after ``lookup_df``, so adaptive query execution (AQE) knows its actual size and can
    either broadcast it or split the hot keys of ``df`` across tasks. AQE cannot split a skewed join that
    shares a stage with the aggregation of one side.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
