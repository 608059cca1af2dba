"""End-to-end pipeline tests: incremental loads, recovery, full refreshes, validation and read isolation. All files are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.layers import prepared
from race_lake.operators.conform import SchemaMismatch
from race_lake.plans import jobs
from race_lake.plans.config import InvalidRequest, MissingSetting, RunConfig
from race_lake.plans.datasets import DATASETS
from race_lake.plans.pipeline import Pipeline
from race_lake.plans.requests import validate_requests
from race_lake.quality.release import AuditFailed
from race_lake.session import session_settings
from race_lake.sources.folders import MARKER_FILE, WatchedFolder
from race_lake.sql_definitions import build_query
from race_lake.storage import files
from race_lake.storage.catalog import default_database_name
from race_lake.storage.warehouse import Warehouse
from tests.builders import (
    append_rows,
    document,
    parse_utc_timestamp,
    landed_file,
    raw_row,
    create_df,
    result,
    write_landed_files,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples

STREAMED_DATASETS = [name for name, dataset in DATASETS.items() if dataset.streamed]
DERIVED_DATASETS = [name for name in DATASETS if name not in STREAMED_DATASETS]

FIRST_RESULTS = [result("ada", points=25), result("bo", "blue", "2")]
FIRST_FILE = landed_file("2024_1_1.json", "2025-07-01", document("r1", FIRST_RESULTS))
CORRECTION_FILE = landed_file(
    "2024_1_0.json", "2025-07-02", document("r1", [result("ada", position="DQ")])
)
BACKDATED_FILE = landed_file(
    "2024_2_2.json", "2024-01-01", document("r2", [result("ada", points=25)])
)
TRACK_TYPES_FILE = landed_file(
    "types.csv", "2025-07-01", "circuit_Id,track_type\nring,street\n"
)


@pytest.fixture
def config(tmp_path):
    folders = (
        WatchedFolder(str(tmp_path / name)) for name in ("landing", "track_types")
    )
    return RunConfig(str(tmp_path / "warehouse"), *folders)


def override_dataset(name, **overrides):
    return {**DATASETS, name: replace(DATASETS[name], **overrides)}


def with_failing_dataset(name):
    """Return the dataset definitions with the named dataset set to fail on its first row."""

    def build(*upstream):
        df = DATASETS[name].build(*upstream)
        return df.filter(
            F.raise_error(F.concat_ws(" ", F.lit("stopped at"), df.columns[0])).isNull()
        )

    return override_dataset(name, build=build)


def count_table_rows(snapshot, names=STREAMED_DATASETS):
    return [snapshot.read(name).count() for name in names]


def test_tables_from_unbundled_files_match_reference_sql(
    spark, config, messy, messy_dir
):
    write_landed_files(config.landing.path, *messy["landed_files"])
    write_landed_files(config.track_types.path, *messy["track_type_files"])
    pipeline = Pipeline(spark, replace(config, database="loose_files"))

    assert_same_rows(
        pipeline.execute(), run_sql(messy_dir, build_query("run_all_datasets"))
    )
    for name in DERIVED_DATASETS:
        reference_query = build_query(
            name, payloads="landed_payloads", track_type_rows="ingest_track_types"
        )
        expected = run_sql(messy_dir, reference_query)
        assert_same_rows(
            spark.table(f"loose_files.{name}").select(*expected.column_names), expected
        )
    for name, dataset in DATASETS.items():
        assert (
            spark.table(f"loose_files.{name}").schema.simpleString()
            == dataset.schema.simpleString()
        )
        assert (
            spark.catalog.getTable(f"loose_files.{name}").description == dataset.comment
        )
    assert (
        spark.sql(
            "SELECT DISTINCT refreshed_at FROM loose_files.driver_performance_summary"
        ).count()
        == 1
    )


@pytest.mark.parametrize("bundled", [False, True])
def test_late_and_rewritten_files_are_ingested_exactly_once(spark, config, bundled):
    database = f"once_{bundled}"
    config = replace(
        config, landing=replace(config.landing, bundled=bundled), database=database
    )

    def ingest_and_read(*new_files):
        if bundled:
            config.landing.add_bundle(create_df(spark, list(new_files), schemas.FILES))
        else:
            write_landed_files(config.landing.path, *new_files)
        Pipeline(spark, config).run("raw_race")
        return to_sorted_tuples(
            spark.sql(f"SELECT file_name, races.raceId FROM {database}.raw_race")
        )

    assert ingest_and_read() == []
    assert ingest_and_read(FIRST_FILE) == [("2024_1_1.json", "r1")]
    rewritten_file = landed_file(
        FIRST_FILE["file_name"], "2025-09-01", document("other", [])
    )
    assert ingest_and_read(rewritten_file, BACKDATED_FILE) == [
        ("2024_1_1.json", "r1"),
        ("2024_2_2.json", "r2"),
    ]
    assert len(ingest_and_read()) == 2


def test_file_names_are_not_treated_as_glob_patterns(spark, config):
    names = ["a b+%20é.json", "a*.json", "{x,y}[1].json"]
    write_landed_files(
        config.landing.path, *(FIRST_FILE | {"file_name": name} for name in names)
    )
    assert to_sorted_tuples(
        Pipeline(spark, config).run("raw_race").read("raw_race").select("file_name")
    ) == list(zip(names))


@pytest.mark.parametrize(
    "job", [jobs.run_one_race, jobs.run_reference_increment, jobs.rebuild_from_history]
)
@pytest.mark.side_by_side
def test_job_rerun_is_idempotent(spark, messy_dir, tmp_path, job):
    warehouse = Warehouse(spark, str(tmp_path / job.__name__))
    first_run_df = job(spark, messy_dir, warehouse.root).drop("previous_track_type")
    streaming_tables = [
        name for name in STREAMED_DATASETS if name in warehouse.snapshot()
    ]
    counts_before = count_table_rows(warehouse, streaming_tables)

    assert_same_rows(
        job(spark, messy_dir, warehouse.root).drop("previous_track_type"), first_run_df
    )
    assert count_table_rows(warehouse, streaming_tables) == counts_before


def test_failed_run_resumes_without_data_loss_or_duplicates(spark, config):
    write_landed_files(config.landing.path, FIRST_FILE)
    before = Pipeline(spark, config).run()
    write_landed_files(config.landing.path, CORRECTION_FILE)
    write_landed_files(config.track_types.path, TRACK_TYPES_FILE)

    with pytest.raises(StreamingQueryException, match="stopped at"):
        Pipeline(spark, config, with_failing_dataset("race_teams")).run()
    after_failure = before.warehouse.snapshot()
    assert count_table_rows(after_failure) == [2, 1, 3, 3, 2, 2]
    assert after_failure.release == before.release

    # Simulate a crash after this table's rows were written but before the checkpoint commit.
    for commit_file in Path(
        after_failure.progress("race_drivers").removeprefix("file:"), "commits"
    ).glob("*1*"):
        commit_file.unlink()

    resumed = Pipeline(spark, config).run()
    assert count_table_rows(resumed) == [2, 1, 3, 3, 3, 2]
    assert to_sorted_tuples(
        resumed.read("team_performance_summary").select("team_Id", "wins")
    ) == [("blue", 0), ("red", 0)]
    assert to_sorted_tuples(resumed.read("circuit_summary").select("track_type")) == [
        ("street",)
    ]


def test_readers_see_previous_snapshot_during_and_after_failed_refresh(spark, config):
    config = replace(config, database="failed_refresh")
    write_landed_files(config.landing.path, FIRST_FILE)
    before = Pipeline(spark, config).run()
    write_landed_files(config.landing.path, BACKDATED_FILE)
    observed_snapshots = []

    def read_and_fail(*upstream):
        observed_snapshots.append(before.warehouse.snapshot())
        return with_failing_dataset("circuit_summary")["circuit_summary"].build(
            *upstream
        )

    with pytest.raises(PySparkException, match="stopped at"):
        Pipeline(
            spark, config, override_dataset("circuit_summary", build=read_and_fail)
        ).run()
    assert (
        observed_snapshots[0].tables
        == before.warehouse.snapshot().tables
        == before.tables
    )
    assert spark.table("failed_refresh.fact_race_results").count() == 2

    after = Pipeline(spark, config).refresh(*DERIVED_DATASETS)
    assert after.release == before.release + 1
    assert all(after.tables[name] != before.tables[name] for name in DERIVED_DATASETS)
    assert (
        before.read("fact_race_results").count(),
        spark.table("failed_refresh.fact_race_results").count(),
    ) == (2, 3)


@pytest.mark.parametrize(
    ("name", "spoil", "problem"),
    [
        ("dim_circuits", lambda df: df.union(df), "repeated_keys"),
        ("fact_race_results", lambda df: df.filter("driver_Id != 'bo'"), "lost_rows"),
        (
            "team_performance_summary",
            lambda df: df.filter("team_Id != 'red'"),
            "wrong_points",
        ),
    ],
)
def test_tables_failing_audit_are_not_published(spark, config, name, spoil, problem):
    config = replace(config, audit=True)
    write_landed_files(config.landing.path, FIRST_FILE)
    valid_snapshot = Pipeline(spark, config).run(name)
    corrupted_datasets = override_dataset(
        name, build=lambda *upstream: spoil(DATASETS[name].build(*upstream))
    )

    with pytest.raises(AuditFailed, match=f"^{name}: {problem}$"):
        Pipeline(spark, config, corrupted_datasets).refresh(name)
    assert valid_snapshot.warehouse.snapshot().release == valid_snapshot.release


def test_catalog_views_stay_consistent_throughout_refresh(spark, config, monkeypatch):
    config = replace(config, database="every_step")
    write_landed_files(config.landing.path, FIRST_FILE)
    Pipeline(spark, config).run()
    write_landed_files(config.landing.path, BACKDATED_FILE)
    Pipeline(spark, config).run(*STREAMED_DATASETS)
    original_sql, observed_totals = spark.sql, []
    totals_query = """SELECT (SELECT sum(driver_Race_Points) FROM every_step.fact_race_results),
                     (SELECT sum(total_points) FROM every_step.driver_performance_summary)"""

    def execute_and_read(statement):
        result_df = original_sql(statement)
        observed_totals.append(tuple(original_sql(totals_query).first()))
        return result_df

    monkeypatch.setattr(spark, "sql", execute_and_read)
    Pipeline(spark, config).refresh(*DERIVED_DATASETS)
    assert set(observed_totals) == {(25, 25), (50, 50)}


def test_failure_during_batch_file_move_causes_no_data_loss_or_duplicates(
    spark, config, monkeypatch
):
    config = replace(config, landing=replace(config.landing, bundled=True))
    config.landing.add_bundle(
        create_df(spark, [FIRST_FILE, CORRECTION_FILE], schemas.FILES)
    )
    original_move_parts = files.move_parts

    def move_and_fail(*args):
        original_move_parts(*args)
        raise TimeoutError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="TimeoutError"
    ):
        patch.setattr(files, "move_parts", move_and_fail)
        Pipeline(spark, config).run("raw_race")
    config.landing.add_bundle(
        create_df(spark, [FIRST_FILE, BACKDATED_FILE], schemas.FILES)
    )
    assert Pipeline(spark, config).run("raw_race").read("raw_race").count() == 3


def test_full_refresh_reprocesses_all_files_and_keeps_same_latest_records(
    spark, config
):
    write_landed_files(config.track_types.path, TRACK_TYPES_FILE)
    for file in (CORRECTION_FILE, FIRST_FILE):
        write_landed_files(config.landing.path, file)
        before = Pipeline(spark, config).run(*STREAMED_DATASETS, "fact_race_results")

    after = Pipeline(spark, replace(config, full_refresh_all=True)).run()

    assert all(
        after.locations(name) != before.locations(name) for name in STREAMED_DATASETS
    )
    assert_same_rows(after.read("fact_race_results"), before.read("fact_race_results"))
    assert (
        count_table_rows(Pipeline(spark, config).run(*STREAMED_DATASETS))
        == count_table_rows(before)
        == [2, 1, 3, 3, 3, 2]
    )


def test_single_table_refresh_resets_only_that_table_and_downstream_streams(
    spark, config
):
    write_landed_files(config.landing.path, FIRST_FILE)
    uppercase_datasets = override_dataset(
        "race_drivers",
        build=lambda df: prepared.drivers(df).withColumn("name", F.upper("name")),
    )
    before = Pipeline(spark, config, uppercase_datasets).run(
        *STREAMED_DATASETS, "dim_drivers"
    )

    def get_reset_streams(old_snapshot, new_snapshot):
        return [
            name
            for name in STREAMED_DATASETS
            if new_snapshot.progress(name) != old_snapshot.progress(name)
        ]

    fixed = Pipeline(spark, replace(config, full_refresh="race_drivers")).run(
        "dim_drivers"
    )
    assert get_reset_streams(before, fixed) == ["race_drivers"]
    assert to_sorted_tuples(before.read("dim_drivers").select("name")) == [
        ("NAME OF ADA",),
        ("NAME OF BO",),
    ]
    assert to_sorted_tuples(fixed.read("dim_drivers").select("name")) == [
        ("name of ada",),
        ("name of bo",),
    ]

    reloaded = Pipeline(spark, replace(config, full_refresh="raw_race")).run(
        *STREAMED_DATASETS
    )
    assert get_reset_streams(fixed, reloaded) == [
        name for name in STREAMED_DATASETS if name != "circuit_track_type"
    ]
    assert count_table_rows(reloaded) == count_table_rows(before)


def test_external_history_is_read_in_place_and_survives_full_refresh(
    spark, config, messy, messy_dir
):
    config = replace(config, database="adopted")
    write_landed_files(config.landing.path, FIRST_FILE)
    Pipeline(spark, replace(config, history_dir=messy_dir)).run("race_circuits")

    snapshot = Pipeline(spark, replace(config, full_refresh_all=True)).run(
        "race_circuits"
    )

    expected_count = len(messy["raw_race"]) + 1
    assert (
        spark.table("adopted.raw_race").count()
        == spark.table("adopted.race_circuits").count()
        == expected_count
    )
    assert spark.read.parquet(*snapshot.locations("raw_race")).count() == 1


def test_schema_evolution_recovers_values_preserves_history_and_persists(
    spark, tmp_path
):
    drifted_result = result(
        "ada", points=12.5, pitStops=2, team={"teamId": "red", "firstAppearance": 1999}
    )
    data_dir = write_tables(
        tmp_path / "data",
        raw_race=[raw_row(1, "2024-06-01", document("r1", [result("ada", points=25)]))],
        landed_files=[
            landed_file("a.json", "2025-07-01", document("r2", [drifted_result]))
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    evolved_df = jobs.evolve_payload_schema(spark, data_dir, warehouse.root)
    assert to_sorted_tuples(evolved_df) == [
        ("red", None, 2, 2, 2, 37.5, 1, 25, 2, 1999)
    ]

    append_rows(
        data_dir,
        "landed_files",
        [landed_file("b.json", "2025-07-02", document("r3", [drifted_result]))],
    )
    jobs.run_all_datasets(spark, data_dir, warehouse.root)

    database = default_database_name(warehouse)
    raw_df = spark.sql(
        f"SELECT races.results[0].points, load_date_time FROM {database}.raw_race"
    )
    points_by_load_date = {"2025-07-01": 12.5, "2025-07-02": 12.5, "2024-06-01": 25}
    assert to_sorted_tuples(raw_df) == [
        (points, parse_utc_timestamp(day).timestamp())
        for day, points in points_by_load_date.items()
    ]
    facts_df = spark.sql(
        f"SELECT race_Id, driver_Race_Points, pitStops FROM {database}.fact_race_results"
    )
    assert to_sorted_tuples(facts_df) == [
        ("r1", 25, None),
        ("r2", 12.5, 2),
        ("r3", 12.5, 2),
    ]


def test_refetching_a_race_applies_corrections(spark, config, tmp_path):
    response_path = tmp_path / "feed" / "2024" / "1" / "race"
    response_path.parent.mkdir(parents=True)
    pipeline = Pipeline(
        spark,
        replace(
            config, base_url=(tmp_path / "feed").as_uri(), season="2024", race_round="1"
        ),
    )

    for points in (25, 18):
        response_path.write_text(
            json.dumps(document("r1", [result("ada", points=points)]))
        )
        report = {
            row.dataset: (row.row_count, row.points)
            for row in pipeline.execute_race().collect()
        }

    assert report["race_results_unnested"] == (2, 43)
    assert report["team_performance_summary"] == (1, 18)
    assert to_sorted_tuples(
        pipeline.warehouse.read("raw_race").select("source_url").distinct()
    ) == [(response_path.as_uri(),)]


def test_rows_violating_declared_schema_are_not_written(spark, config):
    write_landed_files(config.landing.path, FIRST_FILE)
    mismatched_datasets = override_dataset(
        "race_teams",
        build=lambda df: prepared.teams(df).withColumn("colour", F.lit("red")),
    )
    pipeline = Pipeline(spark, config, mismatched_datasets)
    with pytest.raises(SchemaMismatch, match="colour"):
        pipeline.run("race_teams")
    assert pipeline.warehouse.read("race_teams").isEmpty()


def test_strict_mode_rejects_entire_batch_with_malformed_line(spark, config):
    write_landed_files(
        config.landing.path,
        FIRST_FILE,
        landed_file("cut.json", "2025-07-01", '{}\n{"season": 20'),
    )
    strict_pipeline = Pipeline(spark, replace(config, strict=True))

    with pytest.raises(
        StreamingQueryException, match="line 2 of cut.json is not a JSON object"
    ):
        strict_pipeline.run()
    assert strict_pipeline.warehouse.read("raw_race").isEmpty()
    assert Pipeline(spark, config).run("raw_race").read("raw_race").count() == 3


def test_validation_does_not_write_tables_or_mark_files_as_ingested(spark, config):
    write_landed_files(config.landing.path, FIRST_FILE)
    dry_run = Pipeline(
        spark, replace(config, mode="validate", season="2024", race_round="1")
    )

    report = {row.dataset: row[1:] for row in dry_run.execute_race().collect()}

    assert report["raw_race"] == ("streaming_table", "", True, 0)
    assert report["dim_circuits"] == (
        "materialized_view",
        "circuit_track_type,race_circuits",
        True,
        0,
    )
    assert len(report) == 13 and all(
        entry[2:] == (True, 0) for entry in report.values()
    )
    assert (
        Path(config.track_types.path, MARKER_FILE).exists()
        and not Path(config.warehouse_dir).exists()
    )
    with pytest.raises(ValueError, match="validate mode"):
        dry_run.run()
    assert Pipeline(spark, config).run("raw_race").read("raw_race").count() == 1


def test_validation_detects_invalid_dataset_definitions(spark, config):
    def validate(**overrides):
        return Pipeline(
            spark, config, override_dataset("dim_teams", **overrides)
        ).validate()

    for invalid_build in (
        lambda df: df.withColumn("colour", F.lit("red")),
        lambda df: df.drop("payload_id"),
    ):
        assert to_sorted_tuples(
            validate(build=invalid_build).filter("NOT schema_ok").select("dataset")
        ) == [("dim_teams",)]
    with pytest.raises(AnalysisException, match="colour"):
        validate(build=lambda df: df.select("colour"))
    with pytest.raises(ValueError, match="unknown dataset 'crews'"):
        validate(upstream=("crews",))


@pytest.mark.parametrize(
    ("changes", "problem"),
    [
        ({"season": None}, "missing_parameter"),
        ({"race_round": ""}, "missing_parameter"),
        ({"mode": "RUN"}, "bad_mode"),
        ({"full_refresh": "dim_teams", "full_refresh_all": True}, "two_refreshes"),
        ({"mode": "validate", "full_refresh_all": True}, "refresh_needs_run"),
        ({"full_refresh": "crews"}, "unknown_dataset"),
    ],
)
def test_invalid_request_is_rejected_before_any_write(
    spark, config, tmp_path, changes, problem
):
    request = replace(config, **{"season": "2024", "race_round": "1", **changes})
    with pytest.raises(InvalidRequest) as exc_info:
        Pipeline(spark, request).execute_race()
    assert exc_info.value.problem == problem
    assert not list(tmp_path.iterdir())


def test_batch_request_validation_matches_single_request_validation(
    spark, config, messy
):
    def get_validation_error(request):
        request_config = replace(
            config,
            season=request["season_requested"],
            race_round=request["round_requested"],
            mode=request["job_mode"] or "run",
            full_refresh=request["full_refresh"],
            full_refresh_all=bool(request["full_refresh_all"]),
        )
        try:
            request_config.check(needs_race=True)
        except InvalidRequest as exc:
            return exc.problem
        return None

    validated_df = validate_requests(
        create_df(spark, messy["run_requests"], schemas.RUN_REQUESTS)
    )
    expected = {
        request["request_id"]: get_validation_error(request)
        for request in messy["run_requests"]
    }
    assert dict(validated_df.select("request_id", "problem").collect()) == expected


def test_config_is_loaded_from_session_settings(spark):
    settings = {
        "warehouse": "/w",
        "landing": "/l",
        "track_types": "/t",
        "bundled": "TRUE",
        "season": "2024",
        "round": "7",
    }
    with session_settings(
        spark, {f"spark.race_lake.{name}": value for name, value in settings.items()}
    ):
        config = RunConfig.from_session(spark)

    folders = (WatchedFolder(path, bundled=True) for path in ("/l", "/t"))
    assert config == RunConfig(
        "/w", *folders, database="race_lake", season="2024", race_round="7"
    )
    with pytest.raises(MissingSetting, match="spark.race_lake.warehouse"):
        RunConfig.from_session(spark)
