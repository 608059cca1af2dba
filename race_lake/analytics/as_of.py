"""Point-in-time reports reconstructed from the warehouse's append-only history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from race_lake.functions.conditions import all_not_null
from race_lake.functions.results import score_results, wins_and_podiums
from race_lake.functions.times import utc_date, utc_year
from race_lake.layers import curated, prepared
from race_lake.operators.joins import lookup
from race_lake.operators.latest import latest_per_key
from race_lake.operators.timeline import as_of_join


def get_track_types_as_of_race(
    payloads: DataFrame, track_types: DataFrame
) -> DataFrame:
    """Return each race with the latest track type loaded before race day (UTC) and the current track type."""
    race_headers = payloads.filter(all_not_null("races.raceId")).select(
        F.col("races.raceId").alias("race_Id"),
        prepared.first_circuit("circuitId").alias("circuit_Id"),
        prepared.race_date().alias("race_Date"),
        *curated.PAYLOAD_ORDER,
    )
    races = latest_per_key(race_headers, ["race_Id"], curated.PAYLOAD_ORDER)
    effective_date = F.date_add(utc_date("load_date_time"), 1)
    type_history = track_types.select(
        "circuit_Id",
        effective_date.alias("race_Date"),
        curated.track_type_precedence().alias("claim"),
    )
    current_types = curated.latest_track_types(track_types).select(
        "circuit_Id", F.col("track_type").alias("track_type_now")
    )
    return lookup(
        as_of_join(races, type_history, "circuit_Id", "race_Date", "claim"),
        current_types,
        "circuit_Id",
    ).select(
        "race_Id",
        "circuit_Id",
        "race_Date",
        F.col("claim.track_type").alias("track_type_then"),
        F.col("claim.load_date_time").alias("known_since"),
        "track_type_now",
    )


def team_summary_by_year(payloads: DataFrame) -> DataFrame:
    """Return the team summary as of the end of each UTC year in which data was loaded.

    The history is read once rather than once per year. A result is valid from its load year until the
    year it is superseded, and results are aggregated by validity range before being exploded into years.
    """
    years = sorted(
        row[0]
        for row in payloads.select(utc_year("load_date_time")).distinct().collect()
    )
    first_year = F.col("first_year")
    end_year = F.col("end_year")
    as_of_year = F.col("as_of_year")
    years_in_range = F.filter(
        F.lit(years).cast("array<int>"),
        lambda year: (year >= first_year) & (year < end_year),
    )
    sentinel_year = max(years, default=0) + 1

    # Explode each result into two rows, one keyed by race and one by driver. An id counts toward its
    # team only from the year its earlier validity ranges end, which makes distinct counts additive.
    id_cols = {"races_entered": "race_Id", "drivers_used": "driver_Id"}
    sum_cols = ("wins", "podiums", "total_points")
    preceding_window = (
        Window.partitionBy("team_Id", "kind", "id")
        .orderBy("first_year", "end_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = (
        score_results(
            _yearly_validity_ranges(
                prepared.results(payloads),
                curated.RESULT_KEY,
                curated.RESULT_ORDER,
                sentinel_year,
            ),
            "team_Id",
        )
        .select("*", F.posexplode(F.array(*id_cols.values())).alias("kind", "id"))
        .groupBy("team_Id", "kind", "id", "first_year", "end_year")
        .agg(*wins_and_podiums(), F.sum("driver_Race_Points").alias("total_points"))
        .withColumn(
            "new_from", F.greatest(first_year, F.max(end_year).over(preceding_window))
        )
        .groupBy("team_Id", "first_year", "new_from", "end_year")
        .agg(
            *(
                F.count_if((F.col("kind") == kind) & all_not_null("id")).alias(name)
                for kind, name in enumerate(id_cols)
            ),
            *(
                F.sum(F.when(F.col("kind") == 0, F.col(name))).alias(name)
                for name in sum_cols
            ),
        )
    )
    yearly_totals = (
        range_totals.withColumn("as_of_year", F.explode(years_in_range))
        .groupBy("as_of_year", "team_Id")
        .agg(
            *(
                F.sum(
                    F.when(as_of_year >= F.col("new_from"), F.col(name)).otherwise(0)
                ).alias(name)
                for name in id_cols
            ),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )

    most_recent_race = F.max(F.struct(*curated.ENTRANT_ORDER, "name"))
    team_names = (
        _yearly_validity_ranges(
            prepared.teams(payloads), ["team_id"], curated.ENTRANT_ORDER, sentinel_year
        )
        .withColumn(
            "team_name",
            most_recent_race.over(Window.partitionBy("team_id").orderBy("first_year"))[
                "name"
            ],
        )
        .select(
            F.explode(years_in_range).alias("as_of_year"),
            F.col("team_id").alias("team_Id"),
            "team_name",
        )
    )
    return yearly_totals.join(team_names, ["as_of_year", "team_Id"]).select(
        "as_of_year", "team_Id", "team_name", "races_entered", *sum_cols, "drivers_used"
    )


def _yearly_validity_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sentinel_year: int
) -> DataFrame:
    """Return the latest row per key and load year, valid from ``first_year`` until the next version's year, ``end_year``."""
    latest_per_year = latest_per_key(
        df.withColumn("first_year", utc_year("load_date_time")),
        [*keys, "first_year"],
        order_by,
    )
    next_year = F.lead("first_year", default=sentinel_year).over(
        Window.partitionBy(*keys).orderBy("first_year")
    )
    return latest_per_year.withColumn("end_year", next_year)
