"""Derived columns for race results: rank, points, wins, podiums and grid slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from race_lake.functions.conditions import all_not_null
from race_lake.functions.parsing import parse_int


def score_results(results: DataFrame, *required_cols: str) -> DataFrame:
    """Drop results with a null in any of ``required_cols``, and add ``rank`` and ``points``.

    ``rank`` is the numeric final position, or null for unclassified results. ``points`` defaults to
    zero when missing.
    """
    valid_results = (
        results.filter(all_not_null(*required_cols)) if required_cols else results
    )
    return valid_results.withColumns(
        {
            "rank": parse_int(F.col("driver_Race_Final_Position")),
            "points": F.coalesce("driver_Race_Points", F.lit(0).cast("float")).cast(
                "double"
            ),
        }
    )


def is_win() -> Column:
    """Check whether a scored result is a win; null if ``rank`` is null."""
    return F.col("rank") == 1


def is_podium() -> Column:
    """Check whether a scored result is a podium finish; null if ``rank`` is null."""
    return F.col("rank") <= 3


def wins_and_podiums() -> list[Column]:
    """Return the ``wins`` and ``podiums`` aggregate expressions for scored results."""
    return [
        F.count_if(is_win()).alias("wins"),
        F.count_if(is_podium()).alias("podiums"),
    ]


def grid_slot() -> Column:
    """Return the numeric grid slot; null for pit lane starts, which the feed encodes as text or slot 0."""
    slot = parse_int(F.col("driver_Race_Grid_Position"))
    return F.when(slot >= 1, slot)
