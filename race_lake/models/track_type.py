"""Track type classification from circuit measurements and race results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from race_lake.functions.conditions import all_not_null
from race_lake.functions.parsing import parse_lap_ms, parse_length_m
from race_lake.functions.results import score_results
from race_lake.sources.track_types import TRACK_TYPES
from race_lake.storage.scratch import materialize

_FEATURES = ("log_length", "log_corners", "log_speed", "unranked_share")

# Pseudo-count of average circuits added to each class, to smooth estimates for classes with few examples.
_PRIOR_CIRCUITS = 2.0
_MIN_VARIANCE = 1e-6


def predict_track_types(circuits: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each circuit's ``known_type``, its predicted type and the probability of that prediction.

    Uses Gaussian naive Bayes, which skips missing features. The model consists only of counts and sums,
    so a labelled circuit's own contribution can be subtracted exactly. This gives leave-one-out
    predictions in a single pass.
    """
    features_df = materialize(_build_features(circuits, facts))
    class_filters = {
        "all": F.lit(True),
        **{name: F.col("known_type") == name for name in TRACK_TYPES},
    }
    stats = features_df.agg(
        *(
            _sufficient_statistics(condition).alias(name)
            for name, condition in class_filters.items()
        )
    ).first()

    scored_df = features_df.withColumns(
        {
            name: _joint_log_likelihood(name, stats[name], stats["all"])
            for name in TRACK_TYPES
        }
    )
    max_log_likelihood = F.greatest(*TRACK_TYPES)
    sum_exp = sum(
        F.coalesce(F.exp(F.col(name) - max_log_likelihood), F.lit(0.0))
        for name in TRACK_TYPES
    )
    return scored_df.select(
        "circuit_Id",
        "known_type",
        F.coalesce(
            *(F.when(F.col(name) == max_log_likelihood, name) for name in TRACK_TYPES)
        ).alias("predicted_type"),
        F.try_divide(F.lit(1.0), sum_exp).alias("confidence"),
    )


def _build_features(circuits: DataFrame, facts: DataFrame) -> DataFrame:
    """Build one feature row per circuit, treating implausible measurements as missing."""

    def null_if_out_of_range(value: Column, lower: int, upper: int) -> Column:
        return F.when(value.between(lower, upper), value)

    def parse_valid_lap_ms(col_name: str) -> Column:
        return null_if_out_of_range(parse_lap_ms(F.col(col_name)), 20_000, 1_200_000)

    result_stats = (
        score_results(facts, "circuit_Id")
        .groupBy("circuit_Id")
        .agg(
            F.avg(F.col("rank").isNull().cast("double")).alias("unranked_share"),
            F.min(parse_valid_lap_ms("driver_Race_Fast_Lap")).alias("best_race_lap"),
        )
    )
    length = null_if_out_of_range(parse_length_m(F.col("length")), 500, 100_000)
    return (
        circuits.filter(all_not_null("circuit_Id"))
        .join(result_stats, "circuit_Id", "left")
        .select(
            "circuit_Id",
            F.when(F.col("track_type").isin(*TRACK_TYPES), F.col("track_type")).alias(
                "known_type"
            ),
            F.log(length).alias("log_length"),
            F.log(null_if_out_of_range(F.col("corners"), 2, 300)).alias("log_corners"),
            F.log(
                length / F.coalesce(parse_valid_lap_ms("lap_Record"), "best_race_lap")
            ).alias("log_speed"),
            "unranked_share",
        )
    )


def _sufficient_statistics(condition: Column) -> Column:
    """Aggregate the number of circuits matching ``condition`` and each feature's count, sum and sum of squares."""
    moments = []
    for feature in _FEATURES:
        value = F.when(condition, F.col(feature))
        moments.append(
            F.array(F.count(value), F.sum(value), F.sum(value * value)).alias(feature)
        )
    return F.struct(F.count_if(condition).alias("circuits"), *moments)


def _joint_log_likelihood(
    track_type: str, class_stats: Row, overall_stats: Row
) -> Column:
    """Return the leave-one-out log(prior * likelihood), or null if no other circuit has this track type."""
    self_count = F.col("known_type").eqNullSafe(track_type).cast("double")
    log_likelihood = F.log(class_stats["circuits"] - self_count)
    for feature in _FEATURES:
        overall_count, overall_sum, overall_sum_sq = overall_stats[feature]
        if not overall_count:
            continue
        value = F.col(feature)
        class_count, class_sum, class_sum_sq = (
            moment or 0.0 for moment in class_stats[feature]
        )
        effective_count = class_count + _PRIOR_CIRCUITS - self_count
        mean = (
            class_sum
            + _PRIOR_CIRCUITS * overall_sum / overall_count
            - self_count * value
        ) / effective_count
        mean_square = (
            class_sum_sq
            + _PRIOR_CIRCUITS * overall_sum_sq / overall_count
            - self_count * value * value
        ) / effective_count
        variance = F.greatest(mean_square - mean * mean, F.lit(_MIN_VARIANCE))
        log_likelihood -= F.coalesce(
            (F.log(variance) + (value - mean) ** 2 / variance) / 2, F.lit(0.0)
        )
    # Round so that floating-point error from the subtraction does not break ties between classes.
    return F.round(log_likelihood, 6)
