"""Completeness checks: cross-layer reconciliation, missing rounds and load delays."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake.functions.conditions import all_not_null
from race_lake.functions.times import utc_date
from race_lake.layers.curated import PAYLOAD_ORDER
from race_lake.layers.prepared import race_date, result_count
from race_lake.operators.ordered import OrderedGroups
from race_lake.storage.scratch import materialize
from race_lake.storage.warehouse import Snapshot

PREPARED_ID_COLUMNS = {
    "race_results_unnested": "race_Id",
    "race_drivers": "driver_Id",
    "race_teams": "team_id",
    "race_circuits": "circuit_Id",
}


def count_prepared_rows_per_day(snapshot: Snapshot) -> DataFrame:
    """Count the rows and distinct IDs in each prepared table per UTC load date.

    The tables are in sync when the three result-level tables have matching row counts for every date.
    """
    count_dfs = [
        snapshot.read(name)
        .groupBy(
            F.lit(name).alias("dataset"), utc_date("load_date_time").alias("load_day")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(id_column).alias("distinct_ids"),
        )
        for name, id_column in PREPARED_ID_COLUMNS.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def reconcile(
    results_df: DataFrame, facts_df: DataFrame, driver_summary_df: DataFrame
) -> DataFrame:
    """Reconcile row counts and points per season across the loaded results, facts and driver summary.

    Each layer is aggregated independently, so ``fact_points`` equals ``summary_points`` plus
    ``lost_points`` only if the layers are consistent.
    """
    points = F.col("driver_Race_Points")
    metric_dfs = [
        results_df.groupBy("season_year").agg(F.count("*").alias("loaded_rows")),
        facts_df.groupBy("season_year").agg(
            F.count("*").alias("fact_rows"),
            *(
                F.count_if(F.col(f"{entity}_Id").isNull()).alias(f"no_{entity}")
                for entity in ("driver", "team", "circuit")
            ),
            F.sum(points).alias("fact_points"),
            F.sum(F.when(~all_not_null("driver_Id", "team_Id"), points)).alias(
                "lost_points"
            ),
        ),
        driver_summary_df.groupBy("season_year").agg(
            F.sum("total_points").alias("summary_points")
        ),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    agg_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in combined_df.columns
        if name != "season_year"
    ]
    return (
        combined_df.groupBy("season_year")
        .agg(*agg_exprs)
        .select(
            "season_year",
            "loaded_rows",
            "fact_rows",
            (F.col("loaded_rows") - F.col("fact_rows")).alias("superseded_rows"),
            "no_driver",
            "no_team",
            "no_circuit",
            "fact_points",
            "summary_points",
            "lost_points",
        )
    )


def find_missing_rounds(results_df: DataFrame) -> DataFrame:
    """Return the ranges of rounds with no results, up to each season's last loaded round."""
    race_round = F.col("race_Round")
    rounds_df = (
        results_df.filter(all_not_null("season_year") & (race_round >= 1))
        .select("season_year", "race_Round")
        .distinct()
    )
    seasons = OrderedGroups.of(materialize(rounds_df), ["season_year"], ["race_Round"])
    lagged_df = seasons.look_back(
        1, lambda window: {"first_round": F.lag(race_round, default=0).over(window) + 1}
    ).rows
    return lagged_df.filter(F.col("first_round") < race_round).select(
        "season_year",
        "first_round",
        (race_round - 1).alias("last_round"),
        (race_round - F.col("first_round")).alias("rounds_missing"),
    )


def compute_load_delays(payloads_df: DataFrame) -> DataFrame:
    """Summarize, per season, the delay in UTC days from race date to first results load. Undated races are excluded.

    A race is ``loaded_on_time`` if its delay is 0 or 1 days. Its season and date come from its latest
    payload with results. Percentiles are exact, as they are computed from counts per delay value.
    """
    latest = F.max(
        F.struct(
            *PAYLOAD_ORDER,
            F.col("season").try_cast("int").alias("year"),
            race_date().alias("day"),
        )
    )
    delay = F.col("delay")
    races_df = (
        payloads_df.filter(all_not_null("races.raceId") & (result_count() > 0))
        .groupBy("races.raceId")
        .agg(
            latest["year"].alias("season_year"),
            F.datediff(utc_date(F.min("load_date_time")), latest["day"]).alias("delay"),
            F.count("*").alias("loads"),
        )
        .filter(delay.isNotNull())
    )
    return races_df.groupBy("season_year").agg(
        F.count("*").alias("races"),
        F.count_if(delay < 0).alias("loaded_early"),
        F.count_if(delay.between(0, 1)).alias("loaded_on_time"),
        F.count_if(F.col("loads") > 1).alias("reloaded"),
        F.percentile(delay, 0.5).alias("median_delay_days"),
        F.percentile(delay, 0.95).alias("p95_delay_days"),
        F.max(delay).alias("max_delay_days"),
    )
