"""Row-level lineage for the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake.layers.curated import RESULT_KEY
from race_lake.operators.joins import join_null_safe, lookup
from race_lake.sources.payloads import line_number
from race_lake.storage.warehouse import Snapshot


def trace_facts(snapshot: Snapshot) -> DataFrame:
    """Return each fact with its source file and line number, plus source row counts for the fact and its track type.

    The file name and line number are null for facts from the imported history.
    """
    version_counts_df = (
        snapshot.read("race_results_unnested")
        .groupBy(*RESULT_KEY)
        .agg(F.count("*").alias("versions"))
    )
    track_counts_df = snapshot.read("circuit_track_type").groupBy("circuit_Id").count()
    circuits_df = (
        snapshot.read("dim_circuits")
        .select("circuit_Id", "track_type")
        .join(track_counts_df, "circuit_Id")
    )
    facts_df = join_null_safe(
        snapshot.read_stored("fact_race_results"), version_counts_df, RESULT_KEY, "left"
    )
    return lookup(facts_df, circuits_df, "circuit_Id").select(
        *RESULT_KEY,
        "team_Id",
        "circuit_Id",
        "driver_Race_Final_Position",
        "driver_Race_Points",
        "file_name",
        F.when(F.col("file_name").isNotNull(), line_number()).alias("line_number"),
        "versions",
        F.zeroifnull("count").alias("track_lines"),
        "track_type",
    )
