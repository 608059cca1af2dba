"""SCD Type 2 history of driver and team attributes, with validity intervals bounded by race dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.functions.conditions import first_match, all_not_null
from race_lake.layers import prepared
from race_lake.layers.curated import RESULT_ORDER
from race_lake.operators.latest import latest_per_key
from race_lake.operators.timeline import version_history
from race_lake.storage.merge import merge_latest, swap_rows
from race_lake.storage.warehouse import Update

TEAM_HISTORY_TABLE = "team_history"
_TEAM_DAYS_TABLE = "team_race_days"


def build_driver_versions(race_drivers: DataFrame) -> DataFrame:
    """Build each driver's version history from the latest loaded record for each race date."""
    keys = ["driver_Id", "race_Date"]
    daily_snapshots = latest_per_key(
        race_drivers.filter(all_not_null(*keys)), keys, RESULT_ORDER
    )
    return version_history(daily_snapshots, *keys, schemas.DRIVER_ATTRIBUTES.names)


def merge_team_versions(update: Update, payloads: DataFrame) -> None:
    """Merge payloads into the stored team history.

    A backfilled race can split a version, and a correction can merge two. Versions do not record the
    dates on which they were observed, so a separate table stores one snapshot per team and race date.
    Versions are recomputed only for teams whose snapshots changed.
    """
    keys = ["team_id", "race_Date"]
    incoming = prepared.teams(payloads).filter(all_not_null(*keys))
    merge = merge_latest(
        update, _TEAM_DAYS_TABLE, incoming, keys, RESULT_ORDER, bucket_by="team_id"
    )
    if TEAM_HISTORY_TABLE in update:
        changed_teams = merge.touched("team_id")
        versions = _build_team_versions(
            update.read_near(_TEAM_DAYS_TABLE, changed_teams).join(
                changed_teams, "team_id", "left_semi"
            )
        )
        swap_rows(
            update,
            TEAM_HISTORY_TABLE,
            ["team_id"],
            removed=changed_teams,
            added=versions,
        )
    else:
        update.replace(
            TEAM_HISTORY_TABLE, _build_team_versions(update.read(_TEAM_DAYS_TABLE))
        )


def compare_team_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each version in ``after`` with its ``action`` relative to ``before``: inserted, updated or kept."""
    keys = ["team_id", "valid_from"]
    version = F.struct(*after.columns)
    action = first_match(
        {"inserted": F.col("earlier").isNull(), "kept": F.col("earlier") == version},
        "updated",
    )
    joined = after.join(before.select(*keys, version.alias("earlier")), keys, "left")
    return joined.select(*after.columns, action.alias("action"))


def _build_team_versions(daily_snapshots: DataFrame) -> DataFrame:
    return version_history(
        daily_snapshots, "team_id", "race_Date", schemas.TEAM_ATTRIBUTES.names
    ).drop("version")
