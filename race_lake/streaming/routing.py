"""Route the payload stream into live and backfill tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from race_lake.functions.conditions import first_match
from race_lake.functions.times import utc_date
from race_lake.layers.prepared import race_date
from race_lake.storage.scratch import materialize
from race_lake.storage.warehouse import Update, Warehouse
from race_lake.streaming.flows import merge_stream

LIVE_TABLE = "live_payloads"
BACKFILL_TABLE = "backfill_payloads"
MAX_LIVE_DAYS_BEHIND = 30
_FIRST_LOADS_TABLE = "race_day_first_loads"
_HIGH_WATER_MARKS_TABLE = "written_frontiers"


class OutOfOrderDeliveryError(RuntimeError):
    """Raised when late payloads would change the high-water mark of payloads that were already routed."""


def route_payloads(warehouse: Warehouse, payloads_df: DataFrame) -> DataFrame:
    """Append each full payload to the live or backfill table, and return one summary row per payload.

    Each payload is compared with its high-water mark (the ``frontier`` column): the latest race date
    among payloads loaded strictly before it, excluding races that were still in the future when loaded.
    A first pass over all available data records when each race date was first loaded, so the result does
    not depend on file order or batching. If a later delivery would change a high-water mark that is
    already written, none of it is routed and ``OutOfOrderDeliveryError`` is raised.
    """

    def update_first_loads(batch_df: DataFrame, update: Update) -> DataFrame:
        loads_df = batch_df.filter(
            F.col("race_Date") <= utc_date("load_date_time")
        ).select("race_Date", "load_date_time")
        if _FIRST_LOADS_TABLE in update:
            loads_df = loads_df.union(update.read(_FIRST_LOADS_TABLE))
        earliest_df = loads_df.groupBy("race_Date").agg(
            F.min("load_date_time").alias("load_date_time")
        )
        first_loads_df = update.replace(_FIRST_LOADS_TABLE, earliest_df)
        if _HIGH_WATER_MARKS_TABLE in update:
            _validate_high_water_marks(
                update.read(_HIGH_WATER_MARKS_TABLE), first_loads_df
            )
        return first_loads_df

    def route_batch(batch_df: DataFrame, update: Update) -> None:
        batch_df = materialize(batch_df)
        # Update the first loads again, since a file may have arrived after the first pass.
        enriched_df = _with_high_water_mark(
            batch_df, update_first_loads(batch_df, update)
        )
        route_conditions = {
            "undated": F.col("race_Date").isNull(),
            "backfill": F.col("days_behind") > MAX_LIVE_DAYS_BEHIND,
        }
        routed_df = enriched_df.withColumn(
            "days_behind", F.datediff("frontier", "race_Date")
        )
        routed_df = routed_df.withColumn("route", first_match(route_conditions, "live"))
        update.append(LIVE_TABLE, routed_df.filter("route = 'live'"))
        update.append(BACKFILL_TABLE, routed_df.filter("route != 'live'"))
        high_water_marks_df = routed_df.select(
            F.col("frontier").alias("written"), "load_date_time"
        )
        if _HIGH_WATER_MARKS_TABLE in update:
            high_water_marks_df = high_water_marks_df.union(
                update.read(_HIGH_WATER_MARKS_TABLE)
            )
        last_loads_df = high_water_marks_df.groupBy("written").agg(
            F.max("load_date_time").alias("load_date_time")
        )
        update.replace(_HIGH_WATER_MARKS_TABLE, last_loads_df)

    dated_df = payloads_df.withColumn("race_Date", race_date())
    merge_stream(
        warehouse,
        _FIRST_LOADS_TABLE,
        dated_df.select("race_Date", "load_date_time"),
        update_first_loads,
    )
    merge_stream(warehouse, LIVE_TABLE, dated_df, route_batch)
    snapshot = warehouse.snapshot()
    summary_exprs = [
        "payload_id",
        "races.raceId AS race_Id",
        "race_Date",
        "frontier",
        "days_behind",
        "route",
    ]
    return (
        snapshot.read(LIVE_TABLE)
        .union(snapshot.read(BACKFILL_TABLE))
        .selectExpr(*summary_exprs)
    )


def _validate_high_water_marks(
    high_water_marks_df: DataFrame, first_loads_df: DataFrame
) -> None:
    """Raise if a stored high-water mark would change. Marks never decrease, so checking the last load of each is enough."""
    mismatches_df = _with_high_water_mark(high_water_marks_df, first_loads_df).filter(
        ~F.col("frontier").eqNullSafe(F.col("written"))
    )
    if mismatch := mismatches_df.orderBy("load_date_time").first():
        raise OutOfOrderDeliveryError(
            f"payloads were routed against the frontier {mismatch.written}, which would now be {mismatch.frontier}; "
            "route the stream again in a new warehouse"
        )


def _with_high_water_mark(df: DataFrame, first_loads_df: DataFrame) -> DataFrame:
    """Add ``frontier``: the latest race date first loaded on a previous day or earlier on the row's load day.

    The lookup table has one row per load day and one entry per race date. The window and the broadcast
    are therefore bounded by the number of calendar days, and the payloads are never shuffled.
    """
    with_load_day_df = df.withColumn("load_day", utc_date("load_date_time"))
    prior_days_window = Window.orderBy("load_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_lookup_df = (
        first_loads_df.select(
            utc_date("load_date_time").alias("load_day"), F.struct("*").alias("step")
        )
        .unionByName(
            with_load_day_df.select("load_day").distinct(), allowMissingColumns=True
        )
        .groupBy("load_day")
        .agg(F.collect_list("step").alias("steps"))
        .withColumn(
            "at_midnight", F.max(F.array_max("steps.race_Date")).over(prior_days_window)
        )
    )
    earlier_loads = F.filter(
        "steps",
        lambda first_load: first_load["load_date_time"] < F.col("load_date_time"),
    )
    high_water_mark = F.greatest("at_midnight", F.array_max(earlier_loads["race_Date"]))
    return with_load_day_df.join(
        F.broadcast(materialize(daily_lookup_df)), "load_day"
    ).select(*df.columns, high_water_mark.alias("frontier"))
