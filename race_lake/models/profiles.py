"""Career profiles: drivers clustered by their rates of podiums, points finishes and unclassified results."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake.functions.results import is_podium, score_results
from race_lake.session import run_concurrently
from race_lake.storage.scratch import materialize

MIN_STARTS = 5
_RATE_COLUMNS = ("podium_rate", "scoring_rate", "unranked_rate")
_FITS_PER_ATTEMPT = 6
_MAX_ATTEMPTS = 10


def cluster_profiles(facts: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return the three rates and zero-based k-means ``cluster`` of each driver with at least ``MIN_STARTS`` starts.

    Many drivers have identical rates, so the model is fitted on distinct profiles weighted by driver
    count. If there are at most ``num_clusters`` profiles, each gets its own cluster.
    """
    outcomes = (is_podium(), F.col("points") > 0, F.col("rank").isNull())
    driver_rates = materialize(
        score_results(facts, "driver_Id")
        .groupBy("driver_Id")
        .agg(
            F.count("*").alias("starts"),
            *(
                (F.count_if(outcome) / F.count("*")).alias(rate)
                for rate, outcome in zip(_RATE_COLUMNS, outcomes)
            ),
        )
        .filter(F.col("starts") >= MIN_STARTS)
    )
    profile = F.array(*_RATE_COLUMNS)
    profiles = materialize(driver_rates.groupBy(*_RATE_COLUMNS).count())
    sample_profiles = sorted(
        row[0] for row in profiles.select(profile).take(num_clusters + 1)
    )
    if len(sample_profiles) <= num_clusters:
        centroids = F.lit(sample_profiles).cast("array<array<double>>")
        return driver_rates.withColumn(
            "cluster", (F.array_position(centroids, profile) - 1).cast("int")
        )

    features = array_to_vector(profile)
    model = _fit_best_kmeans(profiles.withColumn("features", features), num_clusters)
    return model.transform(driver_rates.withColumn("features", features)).drop(
        "features"
    )


def _fit_best_kmeans(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the lowest-cost model with no empty clusters, trying several seeds to avoid poor local optima."""
    estimator = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster",
        maxIter=100,
        tol=1e-4,
        initSteps=3,
    )
    for attempt in range(_MAX_ATTEMPTS):
        seeds = range(attempt * _FITS_PER_ATTEMPT, (attempt + 1) * _FITS_PER_ATTEMPT)
        fit_jobs = [
            partial(estimator.copy({estimator.seed: seed}).fit, profiles)
            for seed in seeds
        ]
        models = run_concurrently(profiles.sparkSession, fit_jobs)
        if valid_models := [
            model for model in models if all(model.summary.clusterSizes)
        ]:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise ArithmeticError(f"no fit used all {num_clusters} clusters")
