"""Podium probability prediction from pre-race features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from race_lake.analytics.circuits import with_track_type
from race_lake.functions.conditions import all_not_null
from race_lake.functions.results import grid_slot, is_podium, score_results
from race_lake.operators.dealing import repartition_by_group
from race_lake.operators.joins import lookup
from race_lake.operators.sieve import split_by_bloom_filter
from race_lake.storage.scratch import materialize

PREDICTION_START_DATE = date(2023, 1, 1)

# The position imputed for a missing grid slot or rank, and the pseudo-count of such starts used for smoothing.
_BACK_OF_FIELD = 20
_PRIOR_STARTS = 3
_RACE_KEYS = ["race_Id", "race_Date"]


def predict_podiums(
    facts: DataFrame, circuits: DataFrame, cutoff_date: date = PREDICTION_START_DATE
) -> DataFrame:
    """Return the predicted podium ``probability`` and actual outcome of each start on or after ``cutoff_date``.

    A logistic regression is trained only on earlier starts. With so few features, iteratively reweighted
    least squares (IRLS) converges in a few passes over the data, whereas gradient methods need dozens.
    """
    examples = build_podium_examples(facts, circuits).withColumn(
        "features", array_to_vector("features")
    )
    test_df = examples.filter(F.col("race_Date") >= cutoff_date)
    label = F.col("podium").cast("double").alias("label")
    train_df = (
        examples.filter(F.col("race_Date") < cutoff_date)
        .select("features", label)
        .persist()
    )
    try:
        num_starts, num_podiums = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if 0 < num_podiums < num_starts:
            estimator = GeneralizedLinearRegression(
                family="binomial",
                regParam=max(1 / num_starts, 1e-5),
                tol=0.01,
                predictionCol="probability",
            )
            predictions = estimator.fit(train_df).transform(test_df)
        else:
            predictions = test_df.withColumn(
                "probability", F.lit((num_podiums + 1) / (num_starts + 2))
            )
    finally:
        train_df.unpersist()
    return predictions.select(
        "race_Id", "driver_Id", "race_Date", "podium", "probability"
    )


def build_podium_examples(facts: DataFrame, circuits: DataFrame) -> DataFrame:
    """Build the ``features`` array and ``podium`` label for each start that has a race date.

    Features cover grid slot, field size, track type, and driver and team history from strictly
    earlier dates. History features are included both as raw values and relative to the race average.
    """
    clamped_rank = F.least(
        F.greatest(F.coalesce("rank", F.lit(_BACK_OF_FIELD)), F.lit(1)),
        F.lit(_BACK_OF_FIELD),
    )
    starts = materialize(
        score_results(facts, *_RACE_KEYS, "driver_Id").select(
            *_RACE_KEYS,
            "driver_Id",
            "team_Id",
            "circuit_Id",
            grid_slot().alias("slot"),
            is_podium().eqNullSafe(True).alias("podium"),
            F.log(_BACK_OF_FIELD / clamped_rank).alias("merit"),
        )
    )
    starts = materialize(_with_street_track_type(starts, circuits).drop("circuit_Id"))
    enriched = _with_history_features(
        materialize(_with_history_features(starts, "team").drop("team_Id")), "driver"
    ).drop("merit")
    history_cols = [
        f"{entity}_{metric}"
        for entity in ("driver", "team")
        for metric in ("merit", "podiums", "experience")
    ]
    enriched = materialize(enriched.fillna(0.0, history_cols))
    aggregations = {"entrants": F.count("*")} | {
        f"field_{name}": F.avg(name) for name in history_cols
    }

    slot = F.coalesce("slot", F.lit(_BACK_OF_FIELD))
    features = [
        F.log(slot),
        1 / slot,
        F.least(slot, F.lit(_BACK_OF_FIELD)),
        F.col("slot").isNull(),
        F.log("entrants"),
        _track_type_interaction("street", F.lit(1.0)),
        _track_type_interaction("street", F.log(slot)),
        *(F.col(name) for name in history_cols),
        *(F.col(name) - F.col(f"field_{name}") for name in history_cols),
    ]
    return materialize(_with_race_aggregates(enriched, aggregations)).select(
        *_RACE_KEYS,
        "driver_Id",
        "podium",
        F.array(*(feature.cast("double") for feature in features)).alias("features"),
    )


def _with_street_track_type(starts: DataFrame, circuits: DataFrame) -> DataFrame:
    """Add ``track_type`` to materialized ``starts`` on ``street`` circuits, the only type the features use."""
    street_circuits = materialize(
        circuits.select("circuit_Id", "track_type").filter(
            F.col("track_type") == "street"
        )
    )
    candidates, unmatched = split_by_bloom_filter(
        starts, street_circuits, ["circuit_Id"]
    )
    return with_track_type(candidates, street_circuits).unionByName(
        unmatched, allowMissingColumns=True
    )


def _with_race_aggregates(
    starts: DataFrame, aggregations: dict[str, Column]
) -> DataFrame:
    """Add per-race aggregates to materialized ``starts``, using a join for races too large for a window."""
    regular_df, *skewed_dfs = repartition_by_group(starts, "race_Id")
    race_window = Window.partitionBy(*_RACE_KEYS)
    enriched = regular_df.withColumns(
        {name: expr.over(race_window) for name, expr in aggregations.items()}
    )
    for skewed_df in skewed_dfs:
        race_stats = skewed_df.groupBy(*_RACE_KEYS).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        enriched = enriched.unionByName(
            skewed_df.join(materialize(race_stats), _RACE_KEYS)
        )
    return enriched


def _with_history_features(starts: DataFrame, entity: str) -> DataFrame:
    """Add driver or team history features, computed from earlier dates, to materialized ``starts``.

    Uses a single window over each entity's starts. Only skewed keys too large for that are pre-aggregated by day.
    """
    key = f"{entity}_Id"
    regular_df, *skewed_dfs = repartition_by_group(starts, key)
    history_window = (
        Window.partitionBy(key)
        .orderBy(F.unix_date("race_Date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    totals = (F.count("*"), F.sum("merit"), F.count_if("podium"))
    enriched = regular_df.withColumns(
        _history_features(
            entity,
            *(
                F.when(all_not_null(key), total.over(history_window))
                for total in totals
            ),
        )
    )
    for skewed_df in skewed_dfs:
        enriched = enriched.unionByName(
            lookup(
                skewed_df, _compute_daily_history(skewed_df, entity), [key, "race_Date"]
            )
        )
    return enriched


def _compute_daily_history(starts: DataFrame, entity: str) -> DataFrame:
    """Compute driver or team history prior to each race date, aggregating to one row per day before the window."""
    key = f"{entity}_Id"
    daily_totals = (
        starts.filter(all_not_null(key))
        .groupBy(key, "race_Date")
        .agg(
            F.count("*").alias("starts"),
            F.sum("merit").alias("merit"),
            F.count_if("podium").alias("podiums"),
        )
    )
    history_window = (
        Window.partitionBy(key)
        .orderBy("race_Date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    features = _history_features(
        entity,
        *(
            F.sum(metric).over(history_window)
            for metric in ("starts", "merit", "podiums")
        ),
    )
    return daily_totals.withColumns(features).select(key, "race_Date", *features)


def _history_features(
    entity: str, num_starts: Column, total_merit: Column, num_podiums: Column
) -> dict[str, Column]:
    return {
        f"{entity}_experience": F.log1p(num_starts),
        f"{entity}_merit": total_merit / (num_starts + _PRIOR_STARTS),
        f"{entity}_podiums": num_podiums / (num_starts + _PRIOR_STARTS),
    }


def _track_type_interaction(track_type: str, value: Column) -> Column:
    return F.when(F.col("track_type") == track_type, value).otherwise(0.0)
