"""Jobs that fit ratings and models on the history loaded from a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from race_lake.layers.history import LayerReader
from race_lake.models import dominance, effects, elo, podium, profiles, track_type


def driver_dominance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score drivers across championships and eras based on the opponents they finished directly ahead of."""
    return dominance.compute_dominance_scores(LayerReader(spark, data_dir).facts)


def driver_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's Elo rating by season."""
    return elo.compute_elo_ratings(LayerReader(spark, data_dir).facts)


def driver_and_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit driver and team effects to separate driver skill from car strength."""
    return effects.fit_driver_and_team_effects(LayerReader(spark, data_dir).facts)


def predict_podium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on seasons before 2023 and predict the podium probability of every start from 2023 onwards."""
    reader = LayerReader(spark, data_dir)
    return podium.predict_podiums(
        reduce(DataFrame.union, reader.facts_by("race_Id")), reader.circuits
    )


def predict_track_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each circuit's track type with a model trained on the other labelled circuits."""
    reader = LayerReader(spark, data_dir)
    return track_type.predict_track_types(reader.circuits, reader.facts)


def cluster_driver_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment drivers into five career profiles."""
    return profiles.cluster_profiles(LayerReader(spark, data_dir).facts)
