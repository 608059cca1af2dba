"""Incrementally update the three summary tables from only the fact buckets that changed.

Distinct counts, best finishes and first dates cannot be retracted, so each summary is backed by a table
of additive partial aggregates (tallies), such as a driver's finish count per position. All facts for a
race share a bucket, so a changed bucket's old aggregates can be subtracted and its new ones added.
Final metrics are then recomputed for the affected drivers, teams and circuits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from race_lake.functions.conditions import all_of, all_not_null
from race_lake.functions.results import score_results, wins_and_podiums
from race_lake.layers import summaries
from race_lake.maintenance.current import FACT_TABLE
from race_lake.operators.conform import enforce_schema
from race_lake.operators.dealing import repartition_by_group
from race_lake.plans.datasets import DATASETS
from race_lake.session import run_concurrently
from race_lake.storage.merge import swap_rows
from race_lake.storage.scratch import materialize
from race_lake.storage.warehouse import Update, bucket_count

_POSITION_COLUMN = "driver_Race_Final_Position"


@dataclass(frozen=True)
class _SummarySpec:
    """Defines how a summary is maintained. ``tally`` pre-aggregates facts by ``keys``; the first is the entity key.

    ``fine`` marks aggregates with nearly one row per fact, which gain nothing from aggregation before the bucket shuffle.
    """

    summary: str
    keys: tuple[str, ...]
    tally: Callable[[DataFrame], DataFrame]
    figures: Callable[[DataFrame], DataFrame]
    describe: Callable[..., DataFrame]
    fine: bool = False


def update_summaries(update: Update) -> None:
    """Sync the summaries with the stored facts and dimensions, regardless of which jobs changed them.

    A fact table rebuild triggers one full re-aggregation. Names and track types are looked up again
    for every row, since renaming a team also affects rows whose metrics are unchanged.
    """
    changes = update.changes_since("tallied_facts", FACT_TABLE)
    run_concurrently(
        update.spark,
        [partial(_update_summary, update, spec, changes) for spec in _SUMMARY_SPECS],
    )
    update.bookmark("tallied_facts", FACT_TABLE)


def _update_summary(
    update: Update, kept: _SummarySpec, changes: tuple[DataFrame, DataFrame] | None
) -> None:
    dataset = DATASETS[kept.summary]
    tally_table = f"{kept.summary}_tallies"
    entity_key = kept.keys[0]
    if changes is None:
        metrics = kept.figures(_rebuild_partial_aggregates(update, kept, tally_table))
    else:
        before, after = map(kept.tally, changes)
        retractions = before.withColumns(
            {name: -F.col(name) for name in before.columns if name not in kept.keys}
        )
        delta = materialize(
            _merge_partial_aggregates(after.union(retractions), kept.keys)
        )
        affected_keys = delta.select(entity_key).distinct()
        stored_tallies = update.read_near(tally_table, affected_keys).join(
            affected_keys, entity_key, "left_semi"
        )
        tallies = materialize(
            _merge_partial_aggregates(stored_tallies.unionByName(delta), kept.keys)
        )
        swap_rows(
            update, tally_table, [entity_key], removed=affected_keys, added=tallies
        )
        metrics = kept.figures(tallies)
        unchanged_rows = update.read(kept.summary).join(
            affected_keys, entity_key, "left_anti"
        )
        metrics = metrics.union(unchanged_rows.select(*metrics.columns))
    enriched = kept.describe(metrics, *map(update.read, dataset.upstream[1:]))
    update.replace(kept.summary, enforce_schema(enriched, dataset.schema))


def _rebuild_partial_aggregates(
    update: Update, kept: _SummarySpec, tally_table: str
) -> DataFrame:
    facts = update.read(FACT_TABLE)
    entity_key = kept.keys[0]
    regular_part, *skewed_parts = (
        repartition_by_group(facts, entity_key, bucket_count(update.spark))
        if kept.fine
        else [facts]
    )
    update.replace(
        tally_table, kept.tally(regular_part), bucket_by=entity_key, arranged=kept.fine
    )
    for part in skewed_parts:
        update.append(tally_table, kept.tally(part))
    return update.read(tally_table)


def _merge_partial_aggregates(tallies: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Sum partial aggregates by key, dropping rows whose measures are all zero."""
    measure_columns = [name for name in tallies.columns if name not in keys]
    sums = tallies.groupBy(*keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in measure_columns)
    )
    return sums.filter(~all_of(F.col(name) == 0 for name in measure_columns))


def _partial_score_columns() -> list[Column]:
    """Return additive score aggregates. Points are summed as decimals so retractions leave no rounding error."""
    points = F.col("driver_Race_Points").cast("double").cast("decimal(28, 6)")
    aggregates = [
        F.count("*").alias("results"),
        F.count(points).alias("scores"),
        F.sum(points).alias("points"),
    ]
    return [*aggregates, *wins_and_podiums()]


def _final_score_columns() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("races_entered", "wins", "podiums")]
    return [
        *sums,
        F.when(F.sum("scores") > 0, F.sum("points"))
        .cast("double")
        .alias("total_points"),
    ]


def _preaggregate_drivers(facts: DataFrame) -> DataFrame:
    finishes = score_results(facts, "driver_Id", "team_Id").groupBy(
        *summaries.DRIVER_SEASON_KEY, _POSITION_COLUMN, "rank"
    )
    return finishes.agg(
        F.count("race_Id").alias("races_entered"), *_partial_score_columns()
    )


def _finalize_driver_metrics(tallies: DataFrame) -> DataFrame:
    ranked_count = F.when(all_not_null("rank"), F.col("results"))
    return tallies.groupBy(*summaries.DRIVER_SEASON_KEY).agg(
        *_final_score_columns(),
        (
            F.sum(F.col("rank").cast("double") * ranked_count) / F.sum(ranked_count)
        ).alias("avg_finish_position"),
        F.min(_POSITION_COLUMN).alias("best_finish_position"),
        F.min("rank").alias("best_finish_rank"),
    )


def _preaggregate_teams(facts: DataFrame) -> DataFrame:
    """Pre-aggregate team scores and race counts. Each race is shuffled as one row rather than one row per team."""
    facts = score_results(facts, "team_Id")
    teams_by_race = (
        facts.filter(all_not_null("race_Id"))
        .groupBy("race_Id")
        .agg(F.collect_set("team_Id").alias("teams"))
    )
    entries = teams_by_race.select(F.explode("teams").alias("team_Id"))
    race_counts = entries.groupBy("team_Id").agg(F.count("*").alias("races_entered"))
    return (
        facts.groupBy("team_Id", "driver_Id")
        .agg(*_partial_score_columns())
        .unionByName(race_counts, allowMissingColumns=True)
    )


def _finalize_team_metrics(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("team_Id").agg(
        *_final_score_columns(), F.count("driver_Id").alias("drivers_used")
    )


def _preaggregate_circuits(facts: DataFrame) -> DataFrame:
    facts = facts.filter(all_not_null("circuit_Id"))
    race_counts = facts.groupBy("circuit_Id").agg(
        F.count_distinct("race_Id").alias("races")
    )
    return (
        facts.groupBy("circuit_Id", "race_Date")
        .count()
        .unionByName(race_counts, allowMissingColumns=True)
    )


def _finalize_circuit_metrics(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("circuit_Id").agg(
        F.sum("races").alias("total_races_held"),
        F.min("race_Date").alias("first_race_date"),
        F.max("race_Date").alias("last_race_date"),
    )


_SUMMARY_SPECS = (
    _SummarySpec(
        "driver_performance_summary",
        ("driver_Id", "season_year", "team_Id", _POSITION_COLUMN, "rank"),
        _preaggregate_drivers,
        _finalize_driver_metrics,
        summaries.describe_drivers,
        fine=True,
    ),
    _SummarySpec(
        "team_performance_summary",
        ("team_Id", "driver_Id"),
        _preaggregate_teams,
        _finalize_team_metrics,
        summaries.describe_teams,
    ),
    _SummarySpec(
        "circuit_summary",
        ("circuit_Id", "race_Date"),
        _preaggregate_circuits,
        _finalize_circuit_metrics,
        summaries.describe_circuits,
    ),
)
