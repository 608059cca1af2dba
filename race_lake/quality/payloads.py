"""Data quality checks for loaded payloads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from race_lake.functions.conditions import all_of
from race_lake.functions.parsing import parse_birthday, parse_date, parse_int
from race_lake.layers.curated import PAYLOAD_ORDER
from race_lake.layers.prepared import first_circuit, result_count
from race_lake.operators.joins import lookup
from race_lake.operators.latest import latest_per_key

_RACE_URL_SUFFIX_PATTERN = r"/(\d+)/(\d+)/race\z"


def find_conversion_failures(payloads_df: DataFrame) -> DataFrame:
    """Find values that would fail a strict cast and that become null in the prepared tables and summaries."""

    def try_cast_int(number: Column) -> Column:
        return number.try_cast("int")

    def get_result_field(path: str) -> Column:
        return F.col(f"races.results.{path}")

    conversions = {
        "season": (F.array("season"), try_cast_int),
        "round": (F.array("races.round"), parse_int),
        "date": (F.array("races.date"), parse_date),
        "position": (get_result_field("position"), parse_int),
        "birthday": (get_result_field("driver.birthday"), parse_birthday),
        "number": (get_result_field("driver.number"), try_cast_int),
    }
    for field in (
        "firstAppareance",
        "constructorsChampionships",
        "driversChampionships",
    ):
        conversions[field] = (get_result_field(f"team.{field}"), try_cast_int)
    for field in ("corners", "firstParticipationYear", "fastestLapYear"):
        conversions[field] = (F.array(first_circuit(field)), try_cast_int)

    failures = {
        field: _unconvertible_values(values, convert)
        for field, (values, convert) in conversions.items()
    }
    failures["circuit"] = F.when(
        F.array_size("races.circuit.corners") == 0, F.lit(["[]"])
    )
    failures_by_field = F.create_map(
        *(expr for field, values in failures.items() for expr in (F.lit(field), values))
    )
    return (
        payloads_df.select(
            "file_name",
            "payload_id",
            F.explode(failures_by_field).alias("field", "bad_values"),
        )
        .withColumn("bad_value", F.explode("bad_values"))
        .groupBy("field", "bad_value")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct(F.struct("file_name", "payload_id")).alias("payloads"),
            F.min("payload_id").alias("first_payload_id"),
        )
    )


def find_lineage_mismatches(payloads_df: DataFrame) -> DataFrame:
    """Find payloads tagged with another run's source URL, and recover the season and round from their own URL.

    Mismatches occur when a run ingests a file left by an earlier failed run, so ``loaded_together``
    reports the number of payloads in the same load.
    """
    season, race_round = (
        F.nullif(F.regexp_extract("url", _RACE_URL_SUFFIX_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    load_counts_df = payloads_df.groupBy("load_date_time").agg(
        F.count("*").alias("loaded_together")
    )
    return lookup(
        payloads_df.filter(F.col("url") != F.col("source_url")),
        load_counts_df,
        "load_date_time",
        "inner",
    ).select(
        "payload_id",
        "url",
        "source_url",
        "season_requested",
        "round_requested",
        season.alias("season_recovered"),
        race_round.alias("round_recovered"),
        "loaded_together",
    )


def check_race_integrity(payloads_df: DataFrame) -> DataFrame:
    """Check that each race's latest results have one winner and no null IDs, duplicate drivers, rank gaps or truncation.

    The checks run map-side on the result arrays, so only a few counts per payload are shuffled.
    """
    driver_ids = F.col("races.results.driver.driverId")
    team_ids = F.col("races.results.team.teamId")
    result_arrays_df = payloads_df.filter(
        F.col("races.raceId").isNotNull()
    ).withColumns(
        {
            "ranks": F.filter(
                F.transform("races.results.position", parse_int), lambda rank: rank > 0
            ),
            "drivers": F.sort_array(driver_ids),
        }
    )
    missing_id_flags = F.zip_with(
        driver_ids, team_ids, lambda driver, team: driver.isNull() | team.isNull()
    )
    duplicate_drivers = F.filter(
        "drivers", lambda driver, index: driver == F.get("drivers", index + 1)
    )
    violation_counts = {
        "missing_ids": F.array_size(F.array_remove(missing_id_flags, False)),
        "repeated_drivers": F.array_size(F.array_distinct(duplicate_drivers)),
        "skipped_ranks": F.array_max("ranks") - F.array_size(F.array_distinct("ranks")),
    }
    counts = {
        "result_count": result_count(),
        "winners": F.array_size(F.filter("ranks", lambda rank: rank == 1)),
    }
    counts |= violation_counts
    metrics_df = result_arrays_df.select(
        F.col("races.raceId").alias("race_Id"),
        *PAYLOAD_ORDER,
        "total",
        *(
            F.coalesce(count, F.lit(0)).cast("long").alias(name)
            for name, count in counts.items()
        ),
    )
    is_truncated = (F.col("total") > F.col("result_count")).eqNullSafe(True)
    is_valid = (
        (F.col("winners") == 1)
        & all_of(F.col(violation) == 0 for violation in violation_counts)
        & ~is_truncated
    )
    return latest_per_key(metrics_df, ["race_Id"], PAYLOAD_ORDER).select(
        "race_Id",
        "payload_id",
        *counts,
        is_truncated.alias("cut_short"),
        is_valid.alias("sound"),
    )


def _unconvertible_values(
    values: Column, convert: Callable[[Column], Column]
) -> Column:
    return F.filter(
        values, lambda value: value.isNotNull() & convert(value).isNull()
    ).cast("array<string>")
