"""Tests for the quarantine tables and the schema drift report. The malformed files are synthetic."""

import pytest

from race_lake import schemas
from race_lake.quality import drift, jobs, quarantine
from race_lake.sources.payloads import parse_payloads
from race_lake.storage.warehouse import Warehouse
from tests.builders import document, landed_file, create_df, write_tables
from tests.compare import assert_same_rows, to_sorted_tuples


def test_quarantines_invalid_files_unchanged_and_loads_valid_files(
    spark, messy, messy_dir, tmp_path
):
    report = {
        row.file_name: row
        for row in jobs.quarantine_bad_payloads(
            spark, messy_dir, str(tmp_path)
        ).collect()
    }

    snapshot = Warehouse(spark, str(tmp_path)).snapshot()
    files_by_name = {file["file_name"]: file for file in messy["landed_files"]}
    assert len({row.status for row in report.values()}) == 7
    assert to_sorted_tuples(
        snapshot.read(quarantine.QUARANTINE_TABLE).select("file_name", "status", "body")
    ) == sorted(
        (name, row.status, files_by_name[name]["body"])
        for name, row in report.items()
        if row.quarantined
    )
    valid_files = [
        files_by_name[name]
        for name, row in report.items()
        if row.status in ("ok", "no_results")
    ]
    assert_same_rows(
        snapshot.read(quarantine.ACCEPTED_TABLE),
        parse_payloads(create_df(spark, valid_files, schemas.FILES)),
    )


def test_strict_mode_fails_on_invalid_file_and_writes_nothing(spark, tmp_path):
    valid_files = [
        landed_file("good.json", "2025-07-01", document("r", [])),
        landed_file(".keep", "2025-07-01", ""),
    ]
    mixed_files = [*valid_files, landed_file("bad.json", "2025-07-01", "<html>")]
    mixed_dir = write_tables(tmp_path / "broken", landed_files=mixed_files)
    valid_dir = write_tables(tmp_path / "harmless", landed_files=valid_files)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    with pytest.raises(quarantine.BadFileError, match="bad.json: not_json"):
        jobs.quarantine_bad_payloads(spark, mixed_dir, warehouse.root, strict=True)
    assert not warehouse.snapshot().tables
    assert jobs.quarantine_bad_payloads(spark, valid_dir, strict=True).count() == 2


def test_drift_detection_recurses_only_into_values_of_declared_type(spark):
    body = (
        '{"api": 1, "api": "last wins", "limit": 1.0, "offset": 1e2, "season": 9223372036854775808, "total": null,'
        ' "URL": {"unseen": 1}, "races": {"date": true, "raceId": "", "raceName": [], "round": null,'
        ' "time": "", "url": "", "circuit": {"unseen": 1},'
        ' "results": [null, 5, [], {"driver": "ada", "team": null, "fastLap": "", "grid": "",'
        ' "position": "", "points": -9223372036854775808, "retired": null}]}}'
    )
    drift_df = drift.detect_schema_drift(
        create_df(spark, [landed_file("a.json", "2025-07-01", body)], schemas.FILES)
    )
    assert to_sorted_tuples(drift_df.select("path", "problem", "occurrences")) == [
        ("URL", "unknown", 1),
        ("limit", "type", 1),
        ("offset", "type", 1),
        ("races.circuit", "type", 1),
        ("races.date", "type", 1),
        ("races.raceName", "type", 1),
        ("races.results", "type", 2),
        ("races.results.driver", "type", 1),
        ("races.results.time", "missing", 1),
        ("season", "type", 1),
        ("url", "missing", 1),
    ]
