"""Reports by circuit and track type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from race_lake.functions.conditions import all_not_null
from race_lake.functions.parsing import parse_lap_ms
from race_lake.functions.results import (
    grid_slot,
    is_win,
    score_results,
    wins_and_podiums,
)
from race_lake.operators.joins import lookup
from race_lake.operators.latest import first_per_key, top_n_per_key

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def with_track_type(facts: DataFrame, circuits: DataFrame) -> DataFrame:
    """Add the circuit's ``track_type`` to each fact row; null if the circuit or its type is unknown."""
    return lookup(facts, circuits.select("circuit_Id", "track_type"), "circuit_Id")


def youngest_winners(facts: DataFrame, drivers: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` youngest winners per circuit, using each driver's earliest win there."""
    wins = score_results(
        facts, "race_Id", "driver_Id", "circuit_Id", "race_Date"
    ).filter(is_win())
    wins_with_age = (
        lookup(wins, drivers.select("driver_Id", "birthday"), "driver_Id", "inner")
        .withColumn("age_days", F.datediff("race_Date", "birthday"))
        .filter(F.col("age_days") > 0)
    )
    earliest_wins = first_per_key(
        wins_with_age, ["circuit_Id", "driver_Id"], ["age_days", "race_Id"]
    )
    return top_n_per_key(
        earliest_wins, ["circuit_Id"], ["age_days", "driver_Id"], top_n
    ).select("circuit_Id", "place", "driver_Id", "race_Id", "race_Date", "age_days")


def grid_to_finish(facts: DataFrame, circuits: DataFrame) -> DataFrame:
    """Aggregate starts, wins, podiums and places gained by track type and grid slot."""
    starts = with_track_type(score_results(facts), circuits).withColumn(
        "grid_slot", grid_slot()
    )
    return starts.groupBy("track_type", "grid_slot").agg(
        F.count("*").alias("starts"),
        *wins_and_podiums(),
        F.count_if(F.col("rank").isNull()).alias("unranked"),
        F.avg(F.col("grid_slot").cast("long") - F.col("rank")).alias(
            "avg_places_gained"
        ),
    )


def lap_records(facts: DataFrame) -> DataFrame:
    """Return each circuit's race lap records with the date set, the improvement and the date broken.

    Laps are first reduced to the fastest per day, so window partitions are bounded by the number of race days.
    """
    laps = _valid_lap_times(facts).filter(
        all_not_null("race_Id", "driver_Id", "race_Date")
    )
    daily_fastest = first_per_key(
        laps, ["circuit_Id", "race_Date"], ["lap_ms", "race_Id", "driver_Id"]
    )
    circuit_window = Window.partitionBy("circuit_Id").orderBy("race_Date")
    previous_record = F.min("lap_ms").over(
        circuit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    improvement = F.col("improvement_ms")
    return (
        daily_fastest.withColumn("improvement_ms", previous_record - F.col("lap_ms"))
        .filter(improvement.isNull() | (improvement > 0))
        .select(
            "circuit_Id",
            "race_Date",
            "race_Id",
            "driver_Id",
            "lap_ms",
            "improvement_ms",
            F.lead("race_Date").over(circuit_window).alias("broken_on"),
        )
    )


def lap_time_quantiles(facts: DataFrame) -> DataFrame:
    """Compute approximate quantiles of drivers' fastest laps per circuit by merging per-task sketches."""
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        "lap_ms", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        _valid_lap_times(facts)
        .groupBy("circuit_Id")
        .agg(
            F.count("*").alias("laps"),
            F.min("lap_ms").alias("min_ms"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("lap_ms").alias("max_ms"),
        )
    )


def _valid_lap_times(facts: DataFrame) -> DataFrame:
    parsed_laps = facts.withColumn(
        "lap_ms", parse_lap_ms(F.col("driver_Race_Fast_Lap"))
    )
    return parsed_laps.filter(all_not_null("circuit_Id", "lap_ms"))
