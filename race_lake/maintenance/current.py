"""Incremental merges that keep the fact and dimension tables current without rescanning the history.

These are the same tables that a full pipeline run rebuilds. Their hidden lineage columns distinguish
corrections from stale or duplicate rows, and their ledgers track which input files have been processed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.functions.conditions import all_not_null
from race_lake.layers.curated import RESULT_KEY, with_latest_track_type
from race_lake.operators.conform import enforce_schema
from race_lake.operators.dealing import repartition_by_group
from race_lake.operators.joins import join_null_safe
from race_lake.plans.datasets import Dataset
from race_lake.plans.evolution import get_dataset_definitions, widen_payloads_if_needed
from race_lake.storage.ledger import mark_files_processed, filter_unprocessed_files
from race_lake.storage.merge import Merge, merge_latest, merge_newest, swap_rows
from race_lake.storage.scratch import materialize
from race_lake.storage.warehouse import Update, create_empty_df

FACT_TABLE = "fact_race_results"
_WITHDRAWALS_TABLE = "withdrawals"
_CHECKED_FACTS = "facts_checked_for_withdrawals"
_RESULT_LIST_ORDER = ("refreshed_at", *schemas.PAYLOAD_LINEAGE.names)


@dataclass(frozen=True)
class PayloadFiles:
    """A Parquet scan and the function that parses its rows into raw payloads."""

    scan: DataFrame
    parse: Callable[[DataFrame], DataFrame] = lambda payloads: payloads

    def shared(self) -> PayloadFiles:
        """Return a copy with a thread-safe cache, so each set of files is parsed once across tables."""
        cache: dict[frozenset[str], DataFrame] = {}
        cache_lock = Lock()

        def parse_once(df: DataFrame) -> DataFrame:
            with cache_lock:
                if (paths := frozenset(df.inputFiles())) not in cache:
                    cache[paths] = materialize(self.parse(df))
                return cache[paths]

        return PayloadFiles(self.scan, parse_once)


def merge_new_files(
    update: Update, table_name: str, source: PayloadFiles, *extra_inputs: DataFrame
) -> Merge:
    """Merge payloads from unprocessed files into a curated table, creating the table if needed.

    For the fact table, only the buckets of incoming races are read, and only those in their seasons are written.
    If the warehouse schema has been widened, the merge uses the widened dataset definitions.
    """
    datasets = get_dataset_definitions(update)
    dataset = datasets[table_name]
    unprocessed = filter_unprocessed_files(update, table_name, source.scan)
    if unprocessed is None:
        return Merge.inserting(create_empty_df(update.spark, dataset.stored_schema))
    incoming = datasets[dataset.upstream[0]].build(
        widen_payloads_if_needed(update, source.parse(unprocessed))
    )
    if table_name in update:
        parts = (
            repartition_by_group(materialize(incoming), dataset.bucket_by)
            if dataset.bucket_by
            else [incoming]
        )
        curated_rows = reduce(
            DataFrame.union, (dataset.build(part, *extra_inputs) for part in parts)
        )
        latest_rows = enforce_schema(curated_rows, update.tables[table_name].schema)
        if table_name == FACT_TABLE and _WITHDRAWALS_TABLE in update:
            latest_rows = materialize(latest_rows)
            latest_rows = _exclude_withdrawn(
                latest_rows, update.read_near(_WITHDRAWALS_TABLE, latest_rows)
            )
        merge = merge_newest(
            update, table_name, latest_rows, dataset.key, dataset.order
        )
    else:
        merge = Merge.inserting(dataset.store(update, incoming, *extra_inputs))
    mark_files_processed(update, table_name, source.scan.inputFiles())
    return merge


def apply_track_types(update: Update, track_types: DataFrame) -> None:
    """Update every stored circuit with its latest type from ``track_types``, even if it has no new races."""
    table = update.tables["dim_circuits"]
    circuits = with_latest_track_type(update.read_stored("dim_circuits"), track_types)
    update.rewrite("dim_circuits", circuits.select(*table.schema.names), table.folders)


def build_season_report(before: DataFrame, after: DataFrame, merge: Merge) -> DataFrame:
    """Summarize each season's facts before and after a merge, and flag the seasons it rewrote."""
    rewritten_seasons = merge.touched("season_year").withColumn(
        "rewritten", F.lit(True)
    )
    season_stats = (
        after.select(
            "season_year",
            "race_Id",
            "driver_Race_Points",
            F.lit(True).alias("is_after"),
        )
        .unionByName(
            before.select("season_year", F.lit(False).alias("is_after")),
            allowMissingColumns=True,
        )
        .groupBy("season_year")
        .agg(
            F.count_if(~F.col("is_after")).alias("rows_before"),
            F.count_if("is_after").alias("rows_after"),
            F.count_distinct("race_Id").alias("races_after"),
            F.coalesce(F.sum("driver_Race_Points"), F.lit(0.0)).alias("points_after"),
        )
    )
    return join_null_safe(
        season_stats, rewritten_seasons, ["season_year"], "left"
    ).fillna({"rewritten": False})


def delete_withdrawn_facts(update: Update) -> DataFrame:
    """Delete and return the facts of drivers missing from their race's latest result list.

    Every entry in that list is a fact, so the list can be identified from the fact table alone. A payload without
    results produces no facts and therefore no withdrawals. Only buckets changed since the last check are
    read. Each withdrawal is stored as a tombstone, so neither an older list nor a rebuild restores the row.
    """
    changes = update.changes_since(_CHECKED_FACTS, FACT_TABLE)
    report_columns = [
        *RESULT_KEY,
        "team_Id",
        "driver_Race_Final_Position",
        "driver_Race_Points",
    ]
    facts = (changes[1] if changes else update.read_stored(FACT_TABLE)).filter(
        all_not_null("race_Id")
    )
    facts = facts.select(*report_columns, *_RESULT_LIST_ORDER, "season_year")
    arrival_order = F.struct(*_RESULT_LIST_ORDER)
    multi_payload_races = (
        facts.groupBy("race_Id")
        .agg(F.min(arrival_order).alias("oldest"), F.max(arrival_order).alias("newest"))
        .filter(F.col("oldest") < F.col("newest"))
        .drop("oldest")
    )
    is_withdrawn = all_not_null("driver_Id") & (arrival_order < F.col("newest"))
    withdrawn = materialize(
        facts.join(materialize(multi_payload_races), "race_Id").filter(is_withdrawn)
    )
    if not withdrawn.isEmpty():
        swap_rows(update, FACT_TABLE, RESULT_KEY, removed=withdrawn, added=None)
        tombstones = withdrawn.select(*RESULT_KEY, "newest")
        merge_latest(
            update,
            _WITHDRAWALS_TABLE,
            tombstones,
            RESULT_KEY,
            ["newest"],
            bucket_by="race_Id",
        )
    update.bookmark(_CHECKED_FACTS, FACT_TABLE)
    return withdrawn.selectExpr(
        *report_columns,
        "refreshed_at AS last_listed_at",
        "newest.payload_id AS current_payload_id",
    )


def with_withdrawal_filter(update: Update, dataset: Dataset) -> Dataset:
    """Return the dataset definition for a rebuild, excluding withdrawn facts unless a newer result list has them."""
    if dataset.name != FACT_TABLE or _WITHDRAWALS_TABLE not in update:
        return dataset
    return replace(
        dataset,
        build=lambda results: _exclude_withdrawn(
            dataset.build(results), update.read(_WITHDRAWALS_TABLE)
        ),
    )


def reset_withdrawals(update: Update) -> None:
    """Clear withdrawals for a replay of the landed files, which may no longer contain the lists that caused them."""
    if _WITHDRAWALS_TABLE in update:
        update.tables[_WITHDRAWALS_TABLE] = replace(
            update.tables[_WITHDRAWALS_TABLE], folders=[]
        )


def _exclude_withdrawn(facts: DataFrame, withdrawals: DataFrame) -> DataFrame:
    joined = facts.join(withdrawals, list(RESULT_KEY), "left")
    return joined.filter(
        F.col("newest").isNull() | (F.struct(*_RESULT_LIST_ORDER) > F.col("newest"))
    ).drop("newest")
