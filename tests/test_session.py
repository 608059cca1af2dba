"""Tests for session config isolation and concurrent actions on a shared SparkSession."""

import pytest
from pyspark.sql import SparkSession

from race_lake.session import create_iteration_session, run_concurrently


def test_iteration_session_inherits_settings_without_modifying_parent(spark):
    # getOrCreate() on an existing session adds startup-only configs that cannot be set on another session.
    SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    original_conf = spark.conf.getAll

    iteration_session = create_iteration_session(spark, rows=10**10)

    assert spark.conf.getAll == original_conf
    assert (
        iteration_session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "true"
    )
    assert int(iteration_session.conf.get("spark.sql.shuffle.partitions")) > 1_000


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
