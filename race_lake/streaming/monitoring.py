"""Ingestion monitoring: load volume, retries and unfulfilled requests.

Each function updates its table incrementally and returns it. Late data is never dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from race_lake.functions.conditions import all_not_null
from race_lake.functions.times import utc_date, utc_year
from race_lake.layers.prepared import result_count
from race_lake.session import run_concurrently
from race_lake.storage.merge import swap_rows
from race_lake.storage.scratch import materialize
from race_lake.storage.warehouse import Update, Warehouse
from race_lake.streaming.flows import merge_stream

ACTIVITY_TABLE = "load_activity"
SESSIONS_TABLE = "load_sessions"
FULFILMENT_TABLE = "request_fulfilment"
OPEN_REQUESTS_TABLE = "open_requests"
_EVENTS_TABLE = "requests_and_loads"

_RACE = ("season_requested", "round_requested")
_SESSION_GAP_SECONDS = 30 * 60
_FULFILMENT_SECONDS = 60 * 60


def update_load_activity(warehouse: Warehouse, payloads_df: DataFrame) -> DataFrame:
    """Count payloads, results and unreadable or empty payloads in seven-day sliding windows starting each UTC midnight.

    The state holds only one row per calendar day, so it is written in full after each batch.
    """
    num_results = F.coalesce(result_count(), F.lit(0))
    activity_df = (
        payloads_df.select(
            "load_date_time",
            F.col("races").isNull().alias("unreadable"),
            num_results.alias("results"),
        )
        .groupBy(F.window("load_date_time", "7 days", "1 day"))
        .agg(
            F.count("*").alias("payloads"),
            F.count_if("unreadable").alias("unreadable"),
            F.count_if(~F.col("unreadable") & (F.col("results") == 0)).alias(
                "without_results"
            ),
            F.sum("results").alias("result_rows"),
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )

    def write_activity(batch_df: DataFrame, update: Update) -> None:
        update.replace(ACTIVITY_TABLE, batch_df)

    merge_stream(
        warehouse, ACTIVITY_TABLE, activity_df, write_activity, output_mode="complete"
    )
    return warehouse.read(ACTIVITY_TABLE)


def update_refetch_sessions(warehouse: Warehouse, payloads_df: DataFrame) -> DataFrame:
    """Find sessions of two or more loads of the same URL, with at most thirty minutes between consecutive loads.

    Without a watermark, Spark's streaming session windows would rewrite all their state on every batch.
    Instead, all sessions, including single loads, are stored in a table partitioned by year. Each batch is
    merged with the existing sessions for its URLs, so a late load can extend a session or merge two.
    """
    loads_df = payloads_df.select(
        "source_url",
        F.col("load_date_time").alias("first_load"),
        F.col("load_date_time").alias("last_load"),
        F.lit(1).alias("payloads"),
        (result_count() > 0).eqNullSafe(True).cast("int").alias("with_results"),
    )

    def upsert_sessions(batch_df: DataFrame, update: Update) -> None:
        # Loads in the same half hour always share a session. Pre-aggregating them map-side limits
        # each URL to one row per half hour, however often it was fetched.
        partial_sessions_df = _aggregate_loads(
            batch_df, F.floor(F.unix_seconds("first_load") / _SESSION_GAP_SECONDS)
        )
        if SESSIONS_TABLE not in update:
            update.replace(
                SESSIONS_TABLE, _merge_sessions(partial_sessions_df), split_by="year"
            )
            return
        partial_sessions_df = materialize(partial_sessions_df)
        existing_df = materialize(
            update.read(SESSIONS_TABLE).join(
                partial_sessions_df, "source_url", "left_semi"
            )
        )
        merged_df = materialize(
            _merge_sessions(partial_sessions_df.union(existing_df.drop("year")))
        )
        swap_rows(
            update, SESSIONS_TABLE, ["source_url", "first_load"], existing_df, merged_df
        )

    merge_stream(warehouse, SESSIONS_TABLE, loads_df, upsert_sessions)
    return warehouse.read(SESSIONS_TABLE).filter(F.col("payloads") > 1).drop("year")


def update_request_fulfilment(
    warehouse: Warehouse, requests_df: DataFrame, payloads_df: DataFrame
) -> DataFrame:
    """Match run requests to the payloads loaded for the same race within the following hour.

    Matches are appended to one table. Unmatched requests stay in another until a matching payload
    arrives, however late. Returns the union of both, with a null payload ID for open requests.

    The streaming query is stateless. A compact event for each request and payload is stored in a table
    partitioned by month, and each batch is joined only with the days within an hour of its own events.
    """
    run_requests_df = requests_df.filter(F.coalesce("job_mode", F.lit("run")) == "run")
    events_df = run_requests_df.select(
        "request_id", *_RACE, F.col("requested_at").alias("time")
    ).unionByName(
        payloads_df.select("payload_id", *_RACE, F.col("load_date_time").alias("time")),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        batch_df = materialize(batch_df.withColumns(_date_columns(F.col("time"))))
        candidates_df = batch_df.withColumn("is_new", F.lit(True))
        if _EVENTS_TABLE in update:
            candidates_df = candidates_df.unionByName(
                _read_events_for_batch(update, batch_df).withColumn(
                    "is_new", F.lit(False)
                )
            )
        matches_df = materialize(_find_new_matches(candidates_df))
        matched_ids_df = matches_df.select("request_id").distinct()
        unmatched_df = batch_df.filter(all_not_null("request_id")).join(
            matched_ids_df, "request_id", "left_anti"
        )

        def update_open_requests() -> None:
            if OPEN_REQUESTS_TABLE in update:
                fulfilled_df = (
                    matches_df.withColumns(_date_columns(F.col("requested_at")))
                    .select("request_id", "month")
                    .distinct()
                )
                swap_rows(
                    update,
                    OPEN_REQUESTS_TABLE,
                    ["request_id"],
                    fulfilled_df,
                    materialize(unmatched_df),
                )
            else:
                update.replace(OPEN_REQUESTS_TABLE, unmatched_df, split_by="month")

        append_args = [
            (FULFILMENT_TABLE, matches_df),
            (_EVENTS_TABLE, batch_df, "month"),
        ]
        run_concurrently(
            update.spark,
            [
                update_open_requests,
                *(partial(update.append, *args) for args in append_args),
            ],
        )

    merge_stream(warehouse, FULFILMENT_TABLE, events_df, process_batch)
    snapshot = warehouse.snapshot()
    open_requests_df = snapshot.read(OPEN_REQUESTS_TABLE).select(
        "request_id", *_RACE, F.col("time").alias("requested_at")
    )
    return snapshot.read(FULFILMENT_TABLE).unionByName(
        open_requests_df, allowMissingColumns=True
    )


def _aggregate_loads(loads_df: DataFrame, period: Column) -> DataFrame:
    aggregations = {
        "first_load": F.min,
        "last_load": F.max,
        "payloads": F.sum,
        "with_results": F.sum,
    }
    aggregated_df = loads_df.groupBy("source_url", period).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )
    return aggregated_df.select("source_url", *aggregations)


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge sessions for the same URL that overlap or are separated by no more than the session gap."""
    duration_seconds = (F.unix_micros("last_load") - F.unix_micros("first_load")).cast(
        "decimal(18,0)"
    ) / 1_000_000
    session_window = F.session_window(
        "first_load", F.make_interval(secs=duration_seconds + _SESSION_GAP_SECONDS)
    )
    return _aggregate_loads(sessions_df, session_window).withColumn(
        "year", utc_year("first_load")
    )


def _date_columns(timestamp: Column) -> dict[str, Column]:
    day = utc_date(timestamp)
    return {"day": day, "month": F.year(day) * 100 + F.month(day)}


def _read_events_for_batch(update: Update, batch_df: DataFrame) -> DataFrame:
    """Read stored events for the days within an hour of the batch's events. Collects at most one row per day."""
    tolerance = F.make_dt_interval(secs=F.lit(_FULFILMENT_SECONDS))
    bounds_df = batch_df.select(
        F.explode(F.array(F.col("time") - tolerance, F.col("time") + tolerance)).alias(
            "edge"
        )
    )
    days_df = (
        bounds_df.withColumns(_date_columns(F.col("edge")))
        .select("day", "month")
        .distinct()
    )
    return update.read_near(_EVENTS_TABLE, days_df).filter(
        F.col("day").isin([row.day for row in days_df.collect()])
    )


def _find_new_matches(events_df: DataFrame) -> DataFrame:
    """Return the request-payload matches where at least one side is flagged ``is_new``.

    Including the hour in the join key reduces skew from frequently requested races and avoids
    comparing each request with every load of its race.
    """
    hour_bin = F.floor(F.unix_seconds("time") / _FULFILMENT_SECONDS)
    candidate_bins = F.explode(F.array(hour_bin, hour_bin + 1))
    requests_df = events_df.filter(all_not_null("request_id")).select(
        "request_id", *_RACE, "time", "is_new", candidate_bins
    )
    loads_df = events_df.filter(all_not_null("payload_id")).select(
        "payload_id", *_RACE, "time", "is_new", hour_bin
    )
    wait_micros = F.unix_micros("time") - F.unix_micros("requested_at")
    return (
        requests_df.toDF("request_id", *_RACE, "requested_at", "newly_asked", "hour")
        .join(
            loads_df.toDF("payload_id", *_RACE, "time", "newly_loaded", "hour"),
            [*_RACE, "hour"],
        )
        .filter(
            (F.col("newly_asked") | F.col("newly_loaded"))
            & wait_micros.between(0, _FULFILMENT_SECONDS * 1_000_000)
        )
        .select(
            "request_id",
            "payload_id",
            *_RACE,
            "requested_at",
            F.floor(wait_micros / 1000).alias("wait_ms"),
        )
    )
