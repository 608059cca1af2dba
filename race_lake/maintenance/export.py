"""Export a denormalized results table for external query tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from race_lake.layers.summaries import team_names
from race_lake.operators.joins import lookup
from race_lake.storage import catalog
from race_lake.storage.warehouse import Warehouse

EXPORT_TABLE = "results_wide"
_FACT_COLUMNS = (
    "race_Id",
    "driver_Id",
    "team_Id",
    "circuit_Id",
    "season_year",
    "race_Date",
    "driver_Race_Final_Position",
    "driver_Race_Points",
)


def build_wide_results(
    facts: DataFrame, drivers: DataFrame, teams: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Join each fact to its current driver, team and circuit attributes, which are null if the join key is missing.

    The last join is always a sort-merge join on circuit. This colocates each race's rows in evenly sized tasks,
    so they can be written without another shuffle.
    """
    dimensions_by_key = {
        "driver_Id": drivers.selectExpr(
            "driver_Id",
            "name AS driver_name",
            "surname AS driver_surname",
            "nationality AS driver_nationality",
        ),
        "team_Id": team_names(teams),
        "circuit_Id": circuits.selectExpr(
            "circuit_Id", "name AS circuit_name", "country", "track_type"
        ).hint("merge"),
    }
    wide_df = facts.select(*_FACT_COLUMNS)
    for join_key, dimension in dimensions_by_key.items():
        wide_df = lookup(wide_df, dimension, join_key).select(
            *wide_df.columns, *dimension.columns[1:]
        )
    return wide_df


def publish_export(
    warehouse: Warehouse, wide_df: DataFrame, database: str | None = None
) -> str:
    """Overwrite the export table, partitioned by season, and return its catalog name."""
    with warehouse.update() as update:
        update.replace(EXPORT_TABLE, wide_df, split_by="season_year", arranged=True)
    comment = "Results with the current attributes of their driver, team and circuit."
    return catalog.register_table(warehouse.snapshot(), EXPORT_TABLE, comment, database)
