"""Tests for the curated tables and summaries, using small inputs that can be verified by hand."""

from datetime import date

import pytest

from race_lake.layers import summaries
from race_lake.layers.history import LayerReader
from tests.builders import document, parse_utc_timestamp, raw_row, result, write_tables
from tests.compare import to_sorted_tuples


@pytest.fixture
def history_of(spark, tmp_path):
    def build_reader(*loads, track_types=()):
        raw_rows = [
            raw_row(payload_id, loaded_at, payload)
            for payload_id, (loaded_at, payload) in enumerate(loads)
        ]
        track_type_rows = [
            {
                "circuit_Id": circuit_id,
                "track_type": track_type,
                "load_date_time": parse_utc_timestamp(loaded_at),
            }
            for loaded_at, circuit_id, track_type in track_types
        ]
        return LayerReader(
            spark,
            write_tables(
                tmp_path, raw_race=raw_rows, circuit_track_type=track_type_rows
            ),
        )

    return build_reader


def test_facts_keep_entire_latest_record_and_retain_omitted_drivers(history_of):
    reader = history_of(
        (
            "2024-05-07",
            document("r1", [result("ada", points=1), result("bo", points=1)]),
        ),
        (
            "2024-05-07",
            document("r1", [result("ada", points=2), result("ada", points=None)]),
        ),
        (
            "2024-05-06",
            document(
                "r1",
                [
                    result("ada", points=9),
                    result("bo", points=9),
                    result(None, points=9),
                ],
            ),
        ),
    )
    assert to_sorted_tuples(reader.facts.select("driver_Id", "driver_Race_Points")) == [
        (None, 9),
        ("ada", None),
        ("bo", 1),
    ]


def test_backfilled_or_undated_race_does_not_overwrite_driver_name(history_of):
    def build_results(name):
        return [result("ada", driver={"driverId": "ada", "name": name})]

    reader = history_of(
        ("2024-05-06", document("r2", build_results("now"), day="2024-05-05")),
        ("2024-06-01", document("r1", build_results("then"), day="2019-05-05")),
        ("2024-07-01", document("r3", build_results("undated"), day="TBC")),
    )
    assert to_sorted_tuples(reader.drivers.select("name", "race_Date")) == [
        ("now", date(2024, 5, 5))
    ]


def test_track_type_join_does_not_add_or_drop_circuits(history_of):
    reader = history_of(
        ("2024-05-06", document("r1", [result("ada")], circuit_id="ring")),
        ("2024-05-06", document("r2", [], circuit_id="park")),
        track_types=[
            ("2020-01-01", "ring", "street"),
            ("2021-01-01", "ring", "hybrid"),
            ("2021-01-01", "PARK", "street"),
        ],
    )
    assert to_sorted_tuples(reader.circuits.select("circuit_Id", "track_type")) == [
        ("park", None),
        ("ring", "hybrid"),
    ]
    summary_df = summaries.circuit_summary(reader.facts, reader.circuits)
    assert to_sorted_tuples(
        summary_df.select("circuit_Id", "track_type", "total_races_held")
    ) == [("ring", "hybrid", 1)]


def test_summaries_cast_positions_to_numbers_but_keep_lexicographic_min(history_of):
    finishes = [("2", 18), ("10", 1), ("NC", None), ("3.0", 0)]
    reader = history_of(
        *(
            (
                "2024-05-06",
                document(
                    f"r{race_number}",
                    [result("ada", "red", *finish), result("bo", None)],
                ),
            )
            for race_number, finish in enumerate(finishes)
        )
    )
    driver_summary_df = summaries.driver_performance(
        reader.facts, reader.drivers, reader.teams
    )
    assert to_sorted_tuples(driver_summary_df.drop("refreshed_at")) == [
        (2024, "ada", "name of ada", "red", "name of red", 4, 0, 1, 19.0, 6.0, "10", 2)
    ]
    team_summary_df = summaries.team_performance(reader.facts, reader.teams)
    assert to_sorted_tuples(team_summary_df.drop("refreshed_at")) == [
        ("red", "name of red", 4, 0, 1, 19.0, 1)
    ]
