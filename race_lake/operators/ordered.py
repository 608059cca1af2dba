"""Skew-aware window functions over ordered groups that may be too large for one task.

A Spark window processes each group in a single task. Here a skewed group is range-partitioned into
consecutive slices. Each slice gets its own window partition, and only a few boundary rows and totals
are carried from one slice to the next. Without skew, the plan is an ordinary window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from race_lake.operators.joins import join_null_safe
from race_lake.operators.latest import top_n_per_key
from race_lake.storage.scratch import materialize

MIN_SLICE_ROWS_SETTING = "spark.race_lake.min_slice_rows"
MAX_LOOK_BACK = 4
_DEFAULT_MIN_SLICE_ROWS = 20_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32


def rows_per_slice(df: DataFrame, keys: Sequence[str]) -> int | None:
    """Return the target slice size for skewed groups, or None if no group is skewed."""
    total_rows, max_group_size = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    if total_rows is None:
        return None
    threshold = skew_threshold(df, total_rows)
    return threshold if max_group_size > threshold else None


def skew_threshold(df: DataFrame, total_rows: int) -> int:
    """Return the row count above which a group is considered skewed, given ``total_rows`` in all groups."""
    min_slice_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    return max(min_slice_rows, MAX_LOOK_BACK, total_rows // _slice_count(df))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique within a group."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Detect and slice skewed groups. ``df`` is scanned repeatedly, so it should be materialized."""
        slice_size = rows_per_slice(df, keys)
        if slice_size is None:
            return cls(df, keys, order, sliced=False)
        return cls(_with_slices(df, keys, order, slice_size), keys, order, sliced=True)

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding the internal slicing columns."""
        return self.frame.drop("_hot", "_slice")

    def look_back(
        self, count: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> OrderedGroups:
        """Add window columns that depend on the current row and at most ``count`` preceding rows."""
        if count > MAX_LOOK_BACK:
            raise ValueError(f"a slice is only certain to hold {MAX_LOOK_BACK} rows")
        window_cols = build_columns(self._window())
        if not self.sliced:
            return replace(self, frame=self.frame.withColumns(window_cols))
        tails = top_n_per_key(
            self.frame.filter("_hot"),
            self._partition(),
            [F.desc(name) for name in self.order],
            count,
        )
        overlap = tails.drop("place").withColumns(
            {"_slice": F.col("_slice") + 1, "_lent": F.lit(True)}
        )
        padded = self.frame.withColumn("_lent", F.lit(False)).unionByName(overlap)
        return replace(
            self,
            frame=padded.withColumns(window_cols).filter(~F.col("_lent")).drop("_lent"),
        )

    def running_sum(
        self, name: str, amount: Column, per: Sequence[str] = ()
    ) -> OrderedGroups:
        """Add the cumulative sum of a non-null ``amount`` within each group, further partitioned by ``per``."""
        summed = self.frame.withColumn(
            name,
            F.sum(amount).over(
                self._window(per).rowsBetween(
                    Window.unboundedPreceding, Window.currentRow
                )
            ),
        )
        if not self.sliced:
            return replace(self, frame=summed)
        slice_keys = [*self.keys, *per, "_slice"]
        prior_slices = (
            Window.partitionBy(*self.keys, *per)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            self.frame.filter("_hot")
            .groupBy(*slice_keys)
            .agg(F.sum(amount).alias("_amount"))
            .select(*slice_keys, F.sum("_amount").over(prior_slices).alias("_carried"))
        )
        total = F.coalesce(F.col(name) + F.col("_carried"), name)
        joined = join_null_safe(summed, materialize(offsets), slice_keys, "left")
        return replace(self, frame=joined.withColumn(name, total).drop("_carried"))

    def _partition(self) -> list[str]:
        return [*self.keys, "_hot", "_slice"] if self.sliced else list(self.keys)

    def _window(self, per: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self._partition(), *per).orderBy(*self.order)


def _slice_count(df: DataFrame) -> int:
    return _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _with_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_size: int
) -> DataFrame:
    """Add a ``_hot`` flag and, for hot keys, a ``_slice`` index that is non-decreasing in sort order.

    As in range partitioning, sampling only determines the slice boundaries: any boundaries give the
    same result. Their number is bounded by the shuffle partition count, not by the data size, so they
    can be broadcast.
    """
    max_bounds = 2 * _slice_count(df)
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_size)
    sort_key = F.struct(*order)
    bounds = materialize(
        df.select(*keys, sort_key.alias("_position"))
        .sample(samples_per_slice / slice_size, seed=0)
        .withColumn(
            "_probe",
            F.row_number().over(Window.partitionBy(*keys).orderBy("_position")),
        )
        .filter(F.col("_probe") % samples_per_slice == 0)
        .limit(max_bounds)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
    )
    hot = F.col("_cuts").isNotNull()
    sliced = join_null_safe(df, F.broadcast(bounds), keys, "left").withColumns(
        {"_hot": hot, "_slice": F.when(hot, 0)}
    )
    # Count the boundaries before each row with a binary search, unrolled to stay in whole-stage codegen.
    for bit in reversed(range(max_bounds.bit_length())):
        candidate = F.col("_slice") + (1 << bit)
        sliced = sliced.withColumn(
            "_slice",
            F.when(F.get("_cuts", candidate - 1) < sort_key, candidate).otherwise(
                F.col("_slice")
            ),
        )
    return sliced.drop("_cuts")
