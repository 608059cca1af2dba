"""Reports over all results: finishing times and dashboard totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from race_lake.functions.conditions import first_match, all_not_null
from race_lake.functions.parsing import clock_ms
from race_lake.functions.results import score_results
from race_lake.operators.joins import lookup

# Result time formats: the winner's total time, a gap to the winner, or laps behind.
_TIME_PATTERNS = {
    "total": r"^\d{1,3}:[0-5]\d:[0-5]\d\.\d{3}\z",
    "gap": r"^\+\d{1,3}(:[0-5]\d)?\.\d{3}\z",
    "lapped": r"^\+(\d{1,3}) laps?\z",
}


def finish_times(facts: DataFrame) -> DataFrame:
    """Return each result's finish time and gap in milliseconds, or the number of laps down.

    Gaps are relative to the minimum total time in the race.
    """
    raw_time = F.col("driver_Race_Gap_With_Win_Time")
    kind = F.col("kind")
    duration_ms = F.col("amount")
    parsed_times = (
        facts.filter(all_not_null("race_Id", "driver_Id"))
        .withColumn(
            "kind",
            first_match(
                {
                    name: raw_time.rlike(pattern)
                    for name, pattern in _TIME_PATTERNS.items()
                },
                "other",
            ),
        )
        .withColumn("amount", F.when(kind.isin("total", "gap"), clock_ms(raw_time)))
    )
    winning_times = (
        parsed_times.filter(kind == "total")
        .groupBy("race_Id")
        .agg(F.min(duration_ms).alias("base"))
    )
    return lookup(parsed_times, winning_times, "race_Id").select(
        "race_Id",
        "driver_Id",
        "kind",
        F.when(kind == "gap", duration_ms + F.col("base"))
        .otherwise(duration_ms)
        .alias("finish_ms"),
        F.when(kind == "total", duration_ms - F.col("base"))
        .otherwise(duration_ms)
        .alias("gap_ms"),
        F.when(
            kind == "lapped",
            F.regexp_extract(raw_time, _TIME_PATTERNS["lapped"], 1).try_cast("int"),
        ).alias("laps_down"),
    )


def rollup(facts: DataFrame, circuits: DataFrame) -> DataFrame:
    """Roll up starts, points and exact distinct race, driver and team counts by season, country and track type.

    ``depth`` is the number of dimensions a row is grouped by. A built-in rollup with three distinct
    counts would expand each fact row sixteen times. Instead, ids are deduplicated at the finest grain
    and counted only in their first group within each subtotal, which makes the subtotals additive.
    """
    dimensions = ["season_year", "country", "track_type"]
    id_cols = {"races": "race_Id", "drivers": "driver_Id", "teams": "team_Id"}
    sum_exprs = [F.sum("starts").alias("starts"), F.sum("points").alias("points")]

    id_window = Window.partitionBy("kind", "id").orderBy(*dimensions)
    change_flags = [F.row_number().over(id_window) == 1]
    change_flags += [
        ~F.col(dim).eqNullSafe(F.lag(dim).over(id_window)) for dim in dimensions
    ]
    new_from_depth = F.coalesce(
        *(
            F.when(all_not_null("id") & changed, depth)
            for depth, changed in enumerate(change_flags)
        )
    )
    base_aggregates = (
        lookup(
            score_results(facts),
            circuits.select("circuit_Id", "country", "track_type"),
            "circuit_Id",
        )
        .select(
            *dimensions,
            "points",
            F.lit(1).alias("starts"),
            F.posexplode(F.array(*id_cols.values())).alias("kind", "id"),
        )
        .groupBy(*dimensions, "kind", "id")
        .agg(*sum_exprs)
        .withColumn("new_from_depth", new_from_depth)
        .groupBy(*dimensions, "kind", "new_from_depth")
        .agg(F.count("*").alias("ids"), *sum_exprs)
    )

    depth, kind = F.col("depth"), F.col("kind")
    new_id_count = F.when(F.col("new_from_depth") <= depth, F.col("ids")).otherwise(0)
    return (
        base_aggregates.withColumn(
            "depth", F.explode(F.lit(list(range(len(dimensions) + 1))))
        )
        .groupBy(
            depth,
            *(
                F.when(depth > index, F.col(dim)).alias(dim)
                for index, dim in enumerate(dimensions)
            ),
        )
        .agg(
            F.sum(F.when(kind == 0, F.col("starts"))).alias("starts"),
            *(
                F.sum(F.when(kind == index, new_id_count)).alias(name)
                for index, name in enumerate(id_cols)
            ),
            F.sum(F.when(kind == 0, F.col("points"))).alias("points"),
        )
    )
