"""Tests for landed file parsing, watched folders and race feeds. The malformed files are synthetic."""

import json
import re
from pathlib import Path
from urllib.error import URLError

import pytest
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.layers import curated, prepared
from race_lake.quality.quarantine import classify_files
from race_lake.session import session_settings
from race_lake.sources.feed import ArchivedFeed, LiveFeed
from race_lake.sources.folders import MARKER_FILE, WatchedFolder
from race_lake.sources.lines import split_body_lines, read_loose_file_lines
from race_lake.sources.payloads import land_payloads, line_number, parse_payloads
from race_lake.sources.track_types import parse_track_types
from race_lake.storage import files
from tests.builders import (
    document,
    landed_file,
    raw_row,
    create_df,
    result,
    write_landed_files,
)
from tests.compare import assert_same_rows, to_sorted_tuples


def files_of(spark, **bodies):
    return create_df(
        spark,
        [landed_file(name, "2025-07-01", body) for name, body in bodies.items()],
        schemas.FILES,
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    payload = document(
        "r1",
        [result("ada", position=2, points=12.5, grid="4"), result("bo", points=7)],
        race_round=3,
    )
    payload["races"]["circuit"] = {"circuitId": "ring"}
    payload |= {"total": "2", "weather": "wet"}

    (row,) = parse_payloads(files_of(spark, **{"a.json": payload})).collect()

    assert (row.season, row.total, row.races.circuit, row.races.round) == (
        2024,
        None,
        None,
        "3",
    )
    entries = [
        (entry.position, entry.points, entry.grid) for entry in row.races.results
    ]
    assert entries == [("2", None, "4"), ("1", 7, None)]


def test_nulls_only_invalid_array_elements_and_coerces_only_numbers_to_strings(spark):
    malformed_driver = {
        "driverId": "bo",
        "name": ["x"],
        "surname": True,
        "url": 'a "name": {b',
    }
    payload = document(
        "r1", [result("ada"), 5, "x", [{}], None, result("bo", driver=malformed_driver)]
    )
    payload["races"]["raceName"] = "after the list"
    bodies = {
        "a.json": payload,
        "b.json": document({"x": 1}, []),
        "c.json": document(False, []),
    }

    first_row, *other_rows = (
        parse_payloads(files_of(spark, **bodies)).orderBy("file_name").collect()
    )

    assert [entry and entry.driver.driverId for entry in first_row.races.results] == [
        "ada",
        None,
        None,
        None,
        None,
        "bo",
    ]
    assert first_row.races.results[-1].driver == (
        None,
        "bo",
        None,
        None,
        None,
        None,
        None,
        'a "name": {b',
    )
    assert first_row.races.raceName == "after the list"
    assert [(row.races.raceId, row.races.round) for row in other_rows] == [
        (None, "1")
    ] * 2
    assert to_sorted_tuples(
        classify_files(files_of(spark, **bodies)).select("status")
    ) == [("no_race",), ("no_race",), ("ok",)]


def test_large_file_is_split_across_partitions_with_correct_line_numbers(
    spark, tmp_path
):
    line_endings = ["\r\n", "\rx\n\n", "\r\r\n\t\n"]
    body = (
        " \n" * 700
        + "".join(
            f"line {number} é{line_endings[number % 3]}" for number in range(3000)
        )
        + "last"
    )
    landed_files = [
        landed_file("big [1]*.json", "2025-07-01", body),
        landed_file("small.json", "2025-07-02", "a\nb"),
    ]
    write_landed_files(tmp_path, *landed_files)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_loose_file_lines(
            spark, [files.escape_glob(str(path)) for path in tmp_path.iterdir()]
        )
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 30
    assert_same_rows(
        lines_df, split_body_lines(create_df(spark, landed_files, schemas.FILES))
    )


def test_keeps_latest_of_over_a_thousand_landed_corrections(spark, tmp_path):
    raw_rows = [
        raw_row(number, "2024-06-01", document("r", [result("ada", points=number)]))
        for number in range(1100)
    ]
    folder = WatchedFolder(str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        land_payloads(create_df(spark, raw_rows[::-1], schemas.RAW_RACE), folder)
    facts_df = curated.fact_race_results(
        prepared.results(parse_payloads(folder.read(spark)))
    )
    assert to_sorted_tuples(facts_df.select("driver_Race_Points")) == [(1099,)]


def test_each_non_blank_line_yields_a_row_with_nulls_if_malformed(spark):
    body = '{"season": 1}\r\n \t\n{"season": 2\n<html>\n{"season": 3} x\n{"season": 4}'
    parsed_df = parse_payloads(
        files_of(
            spark, **{"a.json": body, "b.JSON": body, "c.json.tmp": body, "d.json": ""}
        )
    )
    assert to_sorted_tuples(parsed_df.select(line_number(), "season")) == [
        (1, 1),
        (3, None),
        (4, None),
        (5, None),
        (6, 4),
    ]


def test_lineage_uses_file_name_and_falls_back_to_payload(spark):
    payload = document("r1", [], season=2023, race_round="9")
    landed_df = files_of(
        spark,
        **{"2024_07_1.json": payload, "resent-1.json": payload, "broken.json": "?"},
    )
    lineage_df = parse_payloads(landed_df, "https://other.example/100%").select(
        "season_requested", "source_url"
    )
    assert to_sorted_tuples(lineage_df) == [
        ("", "https://other.example/100%///race"),
        ("2023", "https://other.example/100%/2023/9/race"),
        ("2024", "https://other.example/100%/2024/07/race"),
    ]


def test_csv_fields_are_mapped_by_position_without_normalization(spark):
    body = '\n track_type,circuit_Id\r\na, Street \r\n\t\n"b,c","say ""hi"""\nd\n,e,more\n"",""\n#f,g'
    parsed_df = parse_track_types(
        files_of(
            spark,
            **{"t.csv": body, "t.CSV": body, "only.csv": "header", "none.csv": ""},
        )
    )
    assert to_sorted_tuples(parsed_df.select("circuit_Id", "track_type")) == [
        (None, None),
        (None, "e"),
        ("#f", "g"),
        ("a", " Street "),
        ("b,c", 'say "hi"'),
        ("d", None),
    ]


def test_bundled_and_unbundled_files_yield_same_rows(spark, tmp_path):
    landed_files = [
        landed_file("a b+%20é.json", "2025-07-01T10:00", "one\r\ntwo \U0001f3c1\n"),
        landed_file("b", "2020-01-01", "x"),
    ]
    write_landed_files(tmp_path / "loose", *landed_files)
    bundled_folder = WatchedFolder(str(tmp_path / "bundles"), bundled=True)
    bundled_folder.add_bundle(create_df(spark, landed_files, schemas.FILES))
    assert_same_rows(
        WatchedFolder(str(tmp_path / "loose")).read(spark), bundled_folder.read(spark)
    )


def test_missing_folder_is_created_with_marker_file(spark, tmp_path):
    folder = WatchedFolder(str(tmp_path / "new" / "landing"))
    folder.create(spark)
    folder.create(spark)
    assert Path(folder.path, MARKER_FILE).read_text() == ""
    assert folder.read(spark).isEmpty()


@pytest.mark.parametrize("bundled", [False, True])
def test_live_feed_lands_each_response_under_unique_file_name(spark, tmp_path, bundled):
    response_path = tmp_path / "feed" / "2024" / "7" / "race"
    response_path.parent.mkdir(parents=True)
    response_path.write_text('{"api": "é"}', encoding="utf-8")
    feed = LiveFeed((tmp_path / "feed").as_uri())
    folder = WatchedFolder(str(tmp_path / "landing"), bundled)

    feed.land(spark, "2024", "7", folder)
    feed.land(spark, "2024", "7", folder)
    with pytest.raises(URLError):
        feed.land(spark, "2024", "8", folder)

    bodies_by_name = {row.file_name: row.body for row in folder.read(spark).collect()}
    assert list(bodies_by_name.values()) == ['{"api": "é"}'] * 2
    assert all(re.fullmatch(r"2024_7_\d{13}\.json", name) for name in bodies_by_name)


def test_archived_feed_lands_only_files_for_requested_race(spark, tmp_path):
    names = [
        "2024_1_5.json",
        "2024_1_6.json",
        "2024_11_4.json",
        "2024_01_3.json",
        "2024_1_9.json.tmp",
        "resent-9.json",
    ]
    feed = ArchivedFeed(files_of(spark, **dict.fromkeys(names, "{}")))
    folder = WatchedFolder(str(tmp_path), bundled=True)

    feed.land(spark, *feed.newest_race(), folder)

    assert to_sorted_tuples(folder.read(spark).select("file_name")) == [
        ("2024_1_5.json",),
        ("2024_1_6.json",),
    ]
    assert (
        ArchivedFeed(files_of(spark, **{"resent-9.json": "{}"})).newest_race() is None
    )
