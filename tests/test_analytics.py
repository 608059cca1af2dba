"""Test approximate reports that have no exact SQL equivalent, and code paths used only for large groups."""

from collections import defaultdict
from math import ceil, floor

import pytest

from race_lake.analytics import circuits, jobs, teammates, teams
from race_lake.sql_definitions import build_query
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimates_are_close_to_exact_counts(spark, data_dir):
    estimates = to_sorted_tuples(jobs.approx_team_distinct_counts(spark, data_dir))
    exact_counts = to_sorted_tuples(
        run_sql(data_dir, build_query("exact_team_distinct_counts"))
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
    assert all(
        row[3:] == pytest.approx(expected[3:], rel=0.03, abs=1)
        for row, expected in zip(estimates, exact_counts)
    )


def test_sketches_stay_small_and_deduplicate_drivers_across_seasons(spark):
    facts_df = spark.range(600_000).selectExpr(
        "'red' AS team_Id",
        "int(id % 3) AS season_year",
        "string(NULL) AS race_Id",
        "string(id div 3) AS driver_Id",
    )
    sketches_df = teams.season_sketches(facts_df)
    assert all(len(row.drivers) < 17_000 for row in sketches_df.collect())
    for row in teams.distinct_estimates(sketches_df).collect():
        assert (row.races_estimate, row.drivers_estimate) == (
            0,
            pytest.approx(200_000, rel=0.03),
        )


def assert_quantiles_fit(summary, laps):
    laps = sorted(laps)
    assert (summary.laps, summary.min_ms, summary.max_ms) == (
        len(laps),
        laps[0],
        laps[-1],
    )
    for quantile, estimate in {
        0.1: summary.p10_ms,
        0.5: summary.p50_ms,
        0.9: summary.p90_ms,
    }.items():
        assert (
            estimate
            in laps[
                max(floor((quantile - 0.01) * len(laps)) - 1, 0) : ceil(
                    (quantile + 0.01) * len(laps)
                )
            ]
        )


def test_lap_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    laps_by_circuit = defaultdict(list)
    for fact in run_sql(data_dir, build_query("facts")).to_pylist():
        if fact["circuit_Id"] is not None and fact["lap_ms"]:
            laps_by_circuit[fact["circuit_Id"]].append(fact["lap_ms"])

    summaries = jobs.approx_lap_time_quantiles(spark, data_dir).collect()

    assert sorted(summary.circuit_Id for summary in summaries) == sorted(
        laps_by_circuit
    )
    for summary in summaries:
        assert_quantiles_fit(summary, laps_by_circuit[summary.circuit_Id])


def test_lap_quantiles_stay_accurate_for_large_groups(spark):
    facts_df = spark.range(200_000).selectExpr(
        "'ring' AS circuit_Id", "id * id % 59999 AS ms"
    )
    facts_df = facts_df.selectExpr(
        "*",
        "format_string('1:%02d.%03d', ms div 1000, ms % 1000) AS driver_Race_Fast_Lap",
    )
    assert_quantiles_fit(
        circuits.lap_time_quantiles(facts_df).first(),
        [60_000 + n * n % 59_999 for n in range(200_000)],
    )


def test_tiled_teammate_pairs_match_reference_sql(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(teammates, "_DRIVERS_PER_TILE", 2)
    expected = run_sql(messy_dir, build_query("teammate_head_to_head"))
    assert_same_rows(jobs.teammate_head_to_head(spark, messy_dir), expected)
