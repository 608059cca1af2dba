"""Referential integrity checks. Foreign keys are declared on the tables but not enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake.functions.conditions import all_not_null


def find_dangling_references(
    circuits_df: DataFrame,
    drivers_df: DataFrame,
    teams_df: DataFrame,
    track_types_df: DataFrame,
) -> DataFrame:
    """Find lap record holder IDs and track type circuit IDs missing from their dimension, with referencing row counts.

    The fact table needs no such check, since the dimensions are built from the same payloads.
    """
    return (
        _find_unmatched_keys(
            "dim_circuits",
            circuits_df.select("fastest_Lap_Driver_Id"),
            drivers_df.select("driver_Id"),
        )
        .union(
            _find_unmatched_keys(
                "dim_circuits",
                circuits_df.select("fastest_Lap_Team_Id"),
                teams_df.select("team_id"),
            )
        )
        .union(
            _find_unmatched_keys(
                "circuit_track_type",
                track_types_df.select("circuit_Id"),
                circuits_df.select("circuit_Id"),
            )
        )
    )


def _find_unmatched_keys(
    dataset: str, foreign_keys_df: DataFrame, primary_keys_df: DataFrame
) -> DataFrame:
    key_counts_df = (
        foreign_keys_df.toDF("missing_id")
        .filter(all_not_null("missing_id"))
        .groupBy("missing_id")
        .count()
    )
    return key_counts_df.join(
        primary_keys_df.toDF("missing_id"), "missing_id", "left_anti"
    ).select(
        F.lit(dataset).alias("dataset"),
        F.lit(foreign_keys_df.columns[0]).alias("column_name"),
        "missing_id",
        F.col("count").alias("row_count"),
    )
