"""Tests for the warehouse state produced by the maintenance jobs."""

from dataclasses import replace
from pathlib import Path

import pytest

from race_lake.layers import curated, prepared
from race_lake.layers.history import LayerReader
from race_lake.maintenance import export, jobs, versions
from race_lake.maintenance.current import FACT_TABLE
from race_lake.plans.datasets import DATASETS
from race_lake.plans.evolution import WIDE_DATASETS
from race_lake.plans.jobs import fact_race_results, build_warehouse_config
from race_lake.plans.pipeline import Pipeline
from race_lake.sources.folders import WatchedFolder
from race_lake.sources.tables import table_path
from race_lake.sql_definitions import build_query
from race_lake.storage.catalog import default_database_name
from race_lake.storage.warehouse import Warehouse
from tests.builders import (
    append_rows,
    document,
    landed_file,
    raw_row,
    result,
    unreadable,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples

DERIVED_DATASETS = [name for name, dataset in DATASETS.items() if not dataset.streamed]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.upsert_fact_results, FACT_TABLE),
        (jobs.upsert_dim_drivers, "dim_drivers"),
        (jobs.merge_team_history, versions.TEAM_HISTORY_TABLE),
    ],
)
@pytest.mark.side_by_side
def test_repeated_merge_is_idempotent_without_raw_history(
    spark, messy, messy_dir, tmp_path, job, table
):
    landed_only_dir = write_tables(
        tmp_path / table / "data", landed_files=messy["landed_files"]
    )
    warehouse = Warehouse(spark, str(tmp_path / table / "warehouse"))
    job(spark, messy_dir, warehouse.root)
    expected_df = warehouse.read(table)

    rerun_df = job(spark, landed_only_dir, warehouse.root)

    assert rerun_df.filter("action IN ('inserted', 'updated')").isEmpty()
    assert_same_rows(warehouse.read(table), expected_df)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.upsert_fact_results, [FACT_TABLE]),
        (jobs.backfill_season_partitions, [FACT_TABLE]),
        (jobs.upsert_dim_drivers, ["dim_drivers"]),
        (jobs.upsert_summaries, DERIVED_DATASETS),
    ],
)
@pytest.mark.side_by_side
def test_merge_after_pipeline_run_updates_catalog_tables(
    spark, messy, tmp_path, job, tables
):
    data_dir = write_tables(tmp_path / job.__name__, **messy)
    warehouse = (
        Pipeline(spark, build_warehouse_config(spark, history_dir=data_dir))
        .run()
        .warehouse
    )

    with unreadable(LayerReader(spark, data_dir).payloads.inputFiles()):
        job(spark, data_dir, warehouse.root)

    for name in tables:
        expected = run_sql(
            data_dir, build_query(name, payloads="stored_and_landed_payloads")
        )
        assert warehouse.read(name).columns == DATASETS[name].schema.names
        assert_same_rows(
            spark.table(f"{default_database_name(warehouse)}.{name}").select(
                *expected.column_names
            ),
            expected,
        )


def test_upserted_summaries_match_full_rebuild_after_any_fact_change(
    spark, messy, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data", circuit_track_type=messy["circuit_track_type"]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    # No later payload touches this season, so the aggregates are never fully recomputed.
    append_rows(
        data_dir,
        "raw_race",
        [raw_row(-1, "2001-01-01", document("old", [result("ada")], season=1901))],
    )

    for is_in_batch in (
        lambda payload_id: payload_id >= 600,
        lambda payload_id: payload_id < 900,
    ):
        append_rows(
            data_dir,
            "raw_race",
            [row for row in messy["raw_race"] if is_in_batch(row["payload_id"])],
        )
        jobs.upsert_summaries(spark, data_dir, warehouse.root)
    for name in DERIVED_DATASETS:
        expected = run_sql(data_dir, build_query(name))
        assert_same_rows(warehouse.read(name).select(*expected.column_names), expected)

    assert not jobs.withdrawn_results(spark, data_dir, warehouse.root).isEmpty()
    jobs.upsert_summaries(spark, data_dir, warehouse.root)
    for dataset in (
        DATASETS[name] for name in DERIVED_DATASETS if name.endswith("summary")
    ):
        expected = dataset.build(*map(warehouse.read, dataset.upstream))
        assert_same_rows(
            warehouse.read(dataset.name).drop("refreshed_at"),
            expected.drop("refreshed_at"),
        )


@pytest.mark.parametrize(
    "job", [jobs.upsert_fact_results, jobs.upsert_summaries, jobs.withdrawn_results]
)
@pytest.mark.side_by_side
def test_single_race_merge_skips_other_buckets_and_processed_files(
    spark, tmp_path, job
):
    races = [
        raw_row(
            n, "2024-06-01", document(f"r{n}", [result("ada", points=1), result("bo")])
        )
        for n in range(40)
    ]
    old_file = landed_file(
        "old.json",
        "2024-07-01",
        document("r1", [result("ada", points=1), result("bo")]),
    )
    data_dir = write_tables(
        tmp_path / job.__name__, raw_race=races, landed_files=[old_file]
    )
    warehouse = Warehouse(spark)
    job(spark, data_dir, warehouse.root)
    snapshot = warehouse.snapshot()
    target_bucket_df = snapshot.read_near(
        FACT_TABLE, spark.sql("SELECT 'r7' AS race_Id")
    )
    other_bucket_files = set(snapshot.read(FACT_TABLE).inputFiles()) - set(
        target_bucket_df.inputFiles()
    )
    processed_files = [
        path.as_uri() for path in Path(data_dir).glob("[rl]a*/*.parquet")
    ]

    append_rows(
        data_dir,
        "raw_race",
        [raw_row(99, "2024-08-01", document("r7", [result("ada", points=11)]))],
    )
    with unreadable([*other_bucket_files, *processed_files]):
        job(spark, data_dir, warehouse.root)

    assert len(other_bucket_files) > 2 and len(processed_files) == 2
    assert other_bucket_files < set(warehouse.read(FACT_TABLE).inputFiles())
    assert to_sorted_tuples(
        warehouse.read(FACT_TABLE).selectExpr("sum(driver_Race_Points)")
    ) == [(50,)]


def test_drivers_withdrawn_by_correction_are_restored_only_by_newer_payload(
    spark, tmp_path
):
    def build_payload(*drivers):
        return document("r", [result(driver) for driver in drivers])

    def upsert_and_get_drivers(*files):
        append_rows(data_dir, "landed_files", files)
        return sorted(
            fact.driver_Id
            for fact in jobs.upsert_fact_results(
                spark, data_dir, warehouse_dir
            ).collect()
        )

    data_dir = write_tables(tmp_path / "data")
    warehouse_dir = str(tmp_path / "warehouse")
    first_file = landed_file("first.json", "2025-07-01", build_payload("ada", "bo"))
    assert upsert_and_get_drivers(first_file) == ["ada", "bo"]
    assert jobs.withdrawn_results(spark, data_dir, warehouse_dir).isEmpty()

    append_rows(data_dir, "raw_race", [raw_row(5, "2025-07-02", build_payload("ada"))])
    withdrawn_df = jobs.withdrawn_results(spark, data_dir, warehouse_dir)
    assert to_sorted_tuples(withdrawn_df.select("driver_Id", "current_payload_id")) == [
        ("bo", 5)
    ]
    assert upsert_and_get_drivers(first_file) == ["ada"]
    assert upsert_and_get_drivers(
        landed_file("appeal.json", "2025-07-03", build_payload("ada", "bo"))
    ) == ["ada", "bo"]


def test_pipeline_excludes_withdrawn_drivers_until_raw_table_full_refresh(
    spark, tmp_path
):
    def run_and_get_drivers(**overrides):
        return to_sorted_tuples(
            Pipeline(spark, replace(config, **overrides))
            .run(FACT_TABLE)
            .read(FACT_TABLE)
            .select("driver_Id")
        )

    driver_lists = [["ada", "bo", "cy"], ["ada"]]
    raw_rows = [
        raw_row(n, "2024-06-01", document("r", list(map(result, ids))))
        for n, ids in enumerate(driver_lists)
    ]
    data_dir = write_tables(tmp_path / "data", raw_race=raw_rows)
    landing = WatchedFolder(table_path(data_dir, "landed_files"), bundled=True)
    config = build_warehouse_config(
        spark, str(tmp_path / "warehouse"), history_dir=data_dir, landing=landing
    )
    assert jobs.withdrawn_results(spark, data_dir, config.warehouse_dir).count() == 2

    appeal_file = landed_file(
        "appeal.json", "2025-07-01", document("r", [result("ada"), result("cy")])
    )
    append_rows(data_dir, "landed_files", [appeal_file])
    assert run_and_get_drivers() == [("ada",), ("cy",)]
    assert run_and_get_drivers(full_refresh="raw_race") == [("ada",), ("bo",), ("cy",)]


def test_merge_into_evolved_schema_preserves_widened_types_and_new_columns(
    spark, tmp_path
):
    drifted_result = result("ada", points=12.5, pitStops=2)
    data_dir = write_tables(
        tmp_path / "data",
        raw_race=[raw_row(1, "2024-06-01", document("r1", [result("ada", points=25)]))],
        landed_files=[
            landed_file("a.json", "2025-07-01", document("r2", [drifted_result]))
        ],
    )
    warehouse = (
        Pipeline(
            spark, build_warehouse_config(spark, history_dir=data_dir), WIDE_DATASETS
        )
        .run("raw_race")
        .warehouse
    )

    driver_summary_df = jobs.upsert_summaries(spark, data_dir, warehouse.root)

    facts_df = warehouse.read(FACT_TABLE).select(
        "race_Id", "driver_Race_Points", "pitStops"
    )
    assert to_sorted_tuples(facts_df) == [("r1", 25, None), ("r2", 12.5, 2)]
    assert to_sorted_tuples(driver_summary_df.select("total_points")) == [(37.5,)]


def test_summary_upsert_drops_empty_groups_and_updates_names_in_unchanged_groups(
    spark, tmp_path
):
    payloads = [
        document("r1", [result("ada", "red")], circuit_id="park"),
        document("r2", [result("bo", "blue")]),
    ]
    correction = document(
        "r1", [result("ada", team={"teamId": "blue", "teamName": "renamed"})]
    )
    data_dir = write_tables(
        tmp_path / "data",
        raw_race=[
            raw_row(payload_id, "2024-06-01", payload)
            for payload_id, payload in enumerate(payloads)
        ],
        landed_files=[landed_file("a.json", "2025-07-01", correction)],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    driver_summary_df = jobs.upsert_summaries(spark, data_dir, warehouse.root)

    assert to_sorted_tuples(driver_summary_df.select("driver_Id", "team_name")) == [
        ("ada", "renamed"),
        ("bo", "renamed"),
    ]
    team_summary_df = warehouse.read("team_performance_summary")
    assert to_sorted_tuples(team_summary_df.select("team_Id", "drivers_used")) == [
        ("blue", 2)
    ]
    circuit_summary_df = warehouse.read("circuit_summary")
    assert to_sorted_tuples(
        circuit_summary_df.select("circuit_Id", "total_races_held")
    ) == [("ring", 2)]


def test_backfill_moves_facts_without_rewriting_other_season_partitions(
    spark, tmp_path
):
    rows = [
        raw_row(year, "2024-01-01", document(f"r{year}", [result("ada")], season=year))
        for year in (2021, 2022)
    ]
    correction_file = landed_file(
        "a.json",
        "2025-07-01",
        document("r2022", [result("ada", points=5)], season=2023),
    )
    data_dir = write_tables(
        tmp_path / "data", raw_race=rows, landed_files=[correction_file]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    files_before = set(fact_race_results(spark, data_dir, warehouse.root).inputFiles())

    report_df = jobs.backfill_season_partitions(spark, data_dir, warehouse.root)

    assert to_sorted_tuples(report_df) == [
        (2021, 1, 1, 1, 0, False),
        (2022, 1, 0, 0, 0, True),
        (2023, 0, 1, 1, 5, True),
    ]
    files_after = set(warehouse.read(FACT_TABLE).inputFiles())
    assert [Path(path).parents[1].name for path in files_before & files_after] == [
        "season_year=2021"
    ]
    rerun_df = jobs.backfill_season_partitions(spark, data_dir, warehouse.root)
    assert to_sorted_tuples(rerun_df) == [
        (2021, 1, 1, 1, 0, False),
        (2023, 1, 1, 1, 5, False),
    ]


def test_team_versions_are_split_by_backfills_and_merged_by_corrections(
    spark, tmp_path
):
    def build_race(month, **team_names):
        results = [
            result(team, team={"teamId": team, "teamName": name})
            for team, name in team_names.items()
        ]
        return document(f"r{month}", results, day=f"2024-0{month}-01")

    payloads = [
        build_race(1, split="A", joined="A", idle="A"),
        build_race(2, joined="B"),
        build_race(3, split="A", joined="A"),
    ]
    data_dir = write_tables(
        tmp_path,
        raw_race=[
            raw_row(payload_id, "2024-06-01", payload)
            for payload_id, payload in enumerate(payloads)
        ],
        landed_files=[
            landed_file("a.json", "2024-06-01", build_race(2, split="B", joined="A"))
        ],
    )

    merged_df = jobs.merge_team_history(spark, data_dir)

    assert to_sorted_tuples(
        merged_df.selectExpr(
            "team_id", "month(valid_from)", "month(valid_to)", "name", "action"
        )
    ) == [
        ("idle", 1, None, "A", "kept"),
        ("joined", 1, None, "A", "updated"),
        ("split", 1, 2, "A", "updated"),
        ("split", 2, 3, "B", "inserted"),
        ("split", 3, None, "A", "inserted"),
    ]


def test_only_withdrawn_results_are_deleted_from_fact_table(spark, messy_dir, tmp_path):
    withdrawn_keys = set(
        to_sorted_tuples(
            jobs.withdrawn_results(spark, messy_dir, str(tmp_path)).select(
                *curated.RESULT_KEY
            )
        )
    )

    facts_df = Warehouse(spark, str(tmp_path)).read(FACT_TABLE)
    assert withdrawn_keys
    assert to_sorted_tuples(facts_df) == [
        fact
        for fact in to_sorted_tuples(LayerReader(spark, messy_dir).facts)
        if fact[1:3] not in withdrawn_keys
    ]
    assert jobs.withdrawn_results(spark, messy_dir, str(tmp_path)).isEmpty()


def test_compaction_preserves_latest_state_tables(spark, messy, messy_dir, tmp_path):
    payload_runs = jobs.compact_raw_history(spark, messy_dir, str(tmp_path)).collect()

    reader = LayerReader(spark, messy_dir)
    compacted_df = Warehouse(spark, str(tmp_path)).read("compacted_raw_race")
    retained_ids = [run.payload_id for run in payload_runs]
    assert (
        len(retained_ids)
        < sum(run.copies for run in payload_runs)
        == len(messy["raw_race"])
    )
    assert_same_rows(
        compacted_df,
        reader.payloads.filter(reader.payloads.payload_id.isin(retained_ids)),
    )
    assert_same_rows(
        curated.fact_race_results(prepared.results(compacted_df)), reader.facts
    )
    assert_same_rows(
        curated.dim_drivers(prepared.drivers(compacted_df)), reader.drivers
    )
    assert_same_rows(curated.dim_teams(prepared.teams(compacted_df)), reader.teams)
    assert_same_rows(
        curated.dim_circuits(prepared.circuits(compacted_df), reader.track_types),
        reader.circuits,
    )


def test_compaction_distinguishes_null_empty_and_shifted_values(spark, tmp_path):
    result_lists = [
        None,
        None,
        [],
        [None],
        [{}],
        [{"grid": "1"}],
        [{"position": "1"}],
        [{"driver": {}}],
        None,
    ]
    rows = [
        raw_row(n, "2024-06-01", document("r", results))
        for n, results in enumerate(result_lists)
    ]
    payload_runs_df = jobs.compact_raw_history(
        spark, write_tables(tmp_path, raw_race=rows)
    )
    assert to_sorted_tuples(payload_runs_df.select("payload_id", "copies")) == [
        (1, 2),
        *((n, 1) for n in range(2, 9)),
    ]


def test_export_partitions_by_season_and_overwrites_previous_output(
    spark, messy_dir, tmp_path
):
    first_export = jobs.export_results_wide(spark, messy_dir, str(tmp_path)).toArrow()
    second_export_df = jobs.export_results_wide(spark, messy_dir, str(tmp_path))

    assert_same_rows(second_export_df, first_export)
    partition_dirs = (
        Warehouse(spark, str(tmp_path)).snapshot().locations(export.EXPORT_TABLE)
    )
    seasons = set(first_export["season_year"].to_pylist())
    assert None in seasons and len(partition_dirs) == len(seasons)
