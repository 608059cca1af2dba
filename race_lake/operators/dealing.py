"""Repartitioning by a column so that downstream windows and joins on it reuse a single shuffle."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake.operators.ordered import skew_threshold
from race_lake.operators.sieve import split_by_bloom_filter
from race_lake.storage.scratch import materialize

_MIN_ROWS_PER_TASK = 40_000
_MOST_TASK_ROWS = 500_000


def min_sort_partitions(row_count: int) -> int:
    """Return the minimum number of partitions needed to sort ``row_count`` rows in memory."""
    return row_count // _MOST_TASK_ROWS + 1


def repartition_by_group(
    df: DataFrame, group_col: str, multiple_of: int = 1
) -> list[DataFrame]:
    """Hash-partition ``df`` by ``group_col`` into partitions small enough to sort in memory.

    Groups above the skew threshold, if any, are returned in a second, unshuffled DataFrame.
    Group sizes are counted first, so ``group_col`` should be cheap to scan.
    """
    group_sizes = df.groupBy(group_col).count()
    row_count, max_group_size = group_sizes.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    # Spark does not treat a single partition as hash-partitioned by the key, and would reshuffle it for a join.
    num_partitions = multiple_of * ceil(
        max(2, parallelism, min_sort_partitions(row_count)) / multiple_of
    )
    if max_group_size <= (threshold := skew_threshold(df, row_count)):
        return [df.repartition(num_partitions, group_col)]
    skewed_df, regular_df = split_by_bloom_filter(
        df, materialize(group_sizes.filter(F.col("count") > threshold)), [group_col]
    )
    return [regular_df.repartition(num_partitions, group_col), skewed_df]
