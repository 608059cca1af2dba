"""Change detection and deduplication for race reloads.

Only a small metadata row per payload is sorted, never the payloads themselves. Skewed races with
very many reloads are sorted in slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from race_lake.functions.conditions import first_match, all_not_null
from race_lake.layers import prepared
from race_lake.layers.curated import PAYLOAD_ORDER
from race_lake.operators.joins import join_null_safe
from race_lake.operators.ordered import OrderedGroups
from race_lake.operators.sieve import split_by_bloom_filter
from race_lake.storage.scratch import materialize


def build_change_feed(payloads: DataFrame) -> DataFrame:
    """Return the driver results added, removed or changed between consecutive result lists of each race."""
    result_payloads = payloads.filter(
        all_not_null("races.raceId") & (prepared.result_count() > 0)
    )
    loads = materialize(
        result_payloads.select(
            F.col("races.raceId").alias("race_Id"), _arrival_order().alias("later")
        )
    )
    ordered_loads = OrderedGroups.of(loads, ["race_Id"], ["later"])
    pairs = ordered_loads.look_back(
        1, lambda window: {"earlier": F.lag("later").over(window)}
    ).rows.filter(all_not_null("earlier"))

    # Each result list is used in at most two comparisons. Lists of races loaded only once are never exploded.
    fields = {
        "driver_Id": "driver.driverId",
        "team": "team.teamId",
        "position": "position",
        "points": "points",
    }
    result_lists = result_payloads.select(
        _arrival_order().alias("arrival"),
        *(F.col(f"races.results.{path}").alias(name) for name, path in fields.items()),
    )
    entries = (
        result_lists.join(
            pairs.withColumn("arrival", F.explode(F.array("earlier", "later"))),
            "arrival",
        )
        .select(
            "race_Id",
            "earlier",
            "later",
            "arrival",
            F.posexplode(F.arrays_zip(*fields)).alias("index", "entry"),
        )
        .filter(all_not_null("entry.driver_Id"))
    )

    def get_last_entry(side: str) -> Column:
        return F.max_by(
            "entry", F.when(F.col("arrival") == F.col(side), F.col("index"))
        )

    old, new = F.col("old"), F.col("new")
    return (
        entries.groupBy(
            "race_Id", "earlier", "later", F.col("entry.driver_Id").alias("driver_Id")
        )
        .agg(
            get_last_entry("earlier").alias("old"), get_last_entry("later").alias("new")
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "later.payload_id",
            "driver_Id",
            "race_Id",
            F.col("earlier.payload_id").alias("previous_payload_id"),
            first_match(
                {"added": old.isNull(), "removed": new.isNull()}, "changed"
            ).alias("change_type"),
            *(
                F.col(side)[field].alias(f"{side}_{field}")
                for field in ("team", "position", "points")
                for side in ("old", "new")
            ),
        )
    )


def find_duplicate_runs(payloads: DataFrame) -> DataFrame:
    """Return the ``last`` arrival, ``first_loaded`` and ``copies`` for each run of consecutive identical race payloads.

    Payloads are compared by a SHA-256 digest of their season and race. A payload without a race ID
    forms its own run.
    """
    content_hash = F.unhex(F.sha2(F.to_json(F.struct("season", "races")), 256))
    loads = materialize(
        payloads.select(
            F.col("races.raceId").alias("race_Id"),
            _arrival_order().alias("arrival"),
            content_hash.alias("content"),
        )
    )
    runs = (
        OrderedGroups.of(
            loads.filter(all_not_null("race_Id")), ["race_Id"], ["arrival"]
        )
        .look_back(
            1,
            lambda window: {
                "differs": ~F.col("content").eqNullSafe(F.lag("content").over(window))
            },
        )
        .running_sum("stretch", F.col("differs").cast("long"))
        .rows.groupBy("race_Id", "stretch")
        .agg(
            F.max("arrival").alias("last"),
            F.min("arrival.load_date_time").alias("first_loaded"),
            F.count("*").alias("copies"),
        )
        .drop("stretch")
    )
    null_key_runs = loads.filter(F.col("race_Id").isNull()).select(
        "race_Id", "arrival", "arrival.load_date_time", F.lit(1)
    )
    return runs.union(null_key_runs)


def deduplicate_consecutive_payloads(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the last payload of each run. It wins every tie-break, so latest-state tables are unaffected.

    Bloom filters keep or drop most payloads without a shuffle. Only payloads that match both the
    retained-key and the dropped-key filter are shuffled for an exact comparison.
    """
    retained_keys = runs.select("last.*")
    dropped_keys = materialize(
        join_null_safe(
            payloads.select(*PAYLOAD_ORDER), retained_keys, PAYLOAD_ORDER, "left_anti"
        )
    )
    candidates, _ = split_by_bloom_filter(payloads, retained_keys, PAYLOAD_ORDER)
    ambiguous, confirmed = split_by_bloom_filter(
        candidates, dropped_keys, PAYLOAD_ORDER
    )
    return confirmed.union(
        join_null_safe(ambiguous, dropped_keys, PAYLOAD_ORDER, "left_anti")
    )


def _arrival_order() -> Column:
    return F.struct(*PAYLOAD_ORDER)
