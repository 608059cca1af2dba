"""Read-only views for exploring the load history. Nothing is persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from race_lake.layers import curated, prepared, summaries
from race_lake.layers.history import LayerReader


def typed_race_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened, typed race header row per loaded payload."""
    return prepared.race_headers(LayerReader(spark, data_dir).payloads)


def latest_track_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each circuit's current track type, flagging conflicting values in its latest load."""
    return curated.latest_track_types(LayerReader(spark, data_dir).track_types)


def track_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count circuits by country and track type, including unclassified circuits."""
    return summaries.track_type_coverage(LayerReader(spark, data_dir).circuits)
