"""Test how much data the jobs shuffle and write. All race data is synthetic."""

import json
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.layers.history import LayerReader
from race_lake.layers.summaries import team_metrics
from race_lake.maintenance import jobs
from race_lake.maintenance.current import FACT_TABLE
from race_lake.models.podium import build_podium_examples
from race_lake.operators.dealing import repartition_by_group
from race_lake.operators.sieve import left_join_prefiltered, split_by_bloom_filter
from race_lake.plans.datasets import DATASETS
from race_lake.plans.jobs import fact_race_results, build_warehouse_config
from race_lake.plans.pipeline import Pipeline
from race_lake.session import session_settings
from race_lake.sources.folders import WatchedFolder
from race_lake.sources.payloads import land_payloads, parse_payloads, to_payload_files
from race_lake.sql_definitions import build_query
from race_lake.storage.warehouse import BUCKETS_SETTING, Table, Warehouse
from tests.builders import (
    document,
    frame,
    landed_file,
    raw_row,
    create_df,
    result,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples

RACES, FIELD = 60, 10
RESULT_COUNT = RACES * FIELD


def make_race_document(race_number, points=1):
    results = [result(f"d{i}", f"t{i // 2}", str(i + 1), points) for i in range(FIELD)]
    return document(
        f"r{race_number}",
        results,
        day=f"2024-{race_number // 28 + 1:02d}-{race_number % 28 + 1:02d}",
    )


@pytest.fixture(scope="module")
def season_dir(tmp_path_factory):
    """Write one season with a duplicate load of the first race and a landed file that corrects another race."""
    raw_rows = [
        raw_row(payload_id, "2024-06-01", make_race_document(payload_id % RACES))
        for payload_id in range(RACES + 1)
    ]
    correction = landed_file("a.json", "2024-07-01", make_race_document(7, points=2))
    return write_tables(
        tmp_path_factory.mktemp("season"), raw_race=raw_rows, landed_files=[correction]
    )


@pytest.fixture
def written(spark, monkeypatch):
    """Capture DataFrames written as Parquet, keyed by path, with automatic broadcast joins disabled."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield dfs_by_path


def count_shuffled_rows(dfs, column):
    """Execute the DataFrames and count the rows written by all shuffles that include the given column."""

    def count_in_subtree(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        shuffles_column = node_type == "ShuffleExchangeExec" and column in list(
            node.schema().fieldNames()
        )
        row_count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return row_count + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    executions = [df._jdf.queryExecution() for df in dfs]
    for execution in executions:
        execution.toRdd().count()
    return sum(count_in_subtree(execution.executedPlan()) for execution in executions)


def get_row_groups(df):
    footers = (pq.read_metadata(unquote(urlparse(uri).path)) for uri in df.inputFiles())
    return [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]


def get_compression_codecs(df):
    return {group.column(0).compression for group in get_row_groups(df)}


def test_upsert_shuffles_unchanged_facts_once(spark, season_dir, written):
    facts_df = jobs.upsert_fact_results(spark, season_dir)
    assert to_sorted_tuples(facts_df.groupBy("action").count()) == [
        ("kept", RESULT_COUNT - FIELD),
        ("updated", FIELD),
    ]
    assert (
        RESULT_COUNT
        <= count_shuffled_rows([*written.values(), facts_df], "driver_Id")
        < 1.5 * RESULT_COUNT
    )


@pytest.mark.usefixtures("as_if_large")
def test_upsert_with_skewed_races_matches_reference_sql(spark, messy_dir):
    assert_same_rows(
        jobs.upsert_fact_results(spark, messy_dir),
        run_sql(messy_dir, build_query("upsert_fact_results")),
    )


@pytest.mark.usefixtures("as_if_large")
def test_repartition_by_group_separates_skewed_groups(spark):
    df = frame(spark, [(None,)] * 9 + [("hot",)] * 9 + [("a",), ("b",)], "key string")
    regular_df, skewed_df = repartition_by_group(df, "key", multiple_of=5)
    assert (
        to_sorted_tuples(regular_df) == [("a",), ("b",)]
        and regular_df.rdd.getNumPartitions() == 5
    )
    assert skewed_df.count() == 18


def test_overloaded_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("race_lake.operators.sieve._WORDS", 4)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    lookup_df = spark.range(100).selectExpr(
        "int(nullif(id, 0)) AS key", "true AS found"
    )
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, ["key"])
    assert 100 < candidates_df.count() == 1000 - unmatched_df.count() < 1000
    expected = [(i or None, i < 100 or None) for i in range(1000)]
    assert (
        to_sorted_tuples(left_join_prefiltered(df, lookup_df, ["key"], ["key"]))
        == expected
    )


def test_pipeline_shuffles_results_once_and_defaults_to_zstd(
    spark, season_dir, written
):
    tables = Pipeline(spark, build_warehouse_config(spark, history_dir=season_dir)).run(
        FACT_TABLE
    )
    fact_dfs = [df for path, df in written.items() if f"/{FACT_TABLE}/" in path]
    assert count_shuffled_rows(fact_dfs, "driver_Id") == RESULT_COUNT + FIELD
    assert (
        get_compression_codecs(tables.read(FACT_TABLE))
        == get_compression_codecs(tables.read("race_results_unnested"))
        == {"ZSTD"}
    )
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert get_compression_codecs(
            tables.warehouse.replace("chosen", spark.range(1))
        ) == {"SNAPPY"}


def test_dimension_shuffles_only_rows_from_latest_day_per_key(
    spark, season_dir, written
):
    repartitioned_df = (
        LayerReader(spark, season_dir)
        .race_drivers.repartition(8, "payload_id")
        .localCheckpoint()
    )
    with Warehouse(spark).update() as update:
        assert_same_rows(
            DATASETS["dim_drivers"].store(update, repartitioned_df),
            LayerReader(spark, season_dir).drivers,
        )
    assert count_shuffled_rows(written.values(), "surname") == FIELD


def test_team_summary_shuffles_one_row_per_race_and_per_driver(spark, season_dir):
    metrics_df = team_metrics(
        LayerReader(spark, season_dir).facts.coalesce(1).localCheckpoint()
    )
    assert count_shuffled_rows([metrics_df], "race_Id") == RACES + FIELD
    assert to_sorted_tuples(metrics_df)[0] == (
        "t0",
        RACES,
        RACES,
        2 * RACES,
        2 * RACES,
        2,
    )


def test_compaction_does_not_shuffle_retained_payloads(spark, season_dir, written):
    warehouse = Warehouse(spark)
    jobs.compact_raw_history(spark, season_dir, warehouse.root)
    assert warehouse.read("compacted_raw_race").count() == RACES
    assert count_shuffled_rows(written.values(), "races") == 0


def test_summary_aggregates_shuffle_each_race_and_result_once(
    spark, season_dir, written
):
    warehouse = Warehouse(spark)
    jobs.upsert_summaries(spark, season_dir, warehouse.root)
    assert to_sorted_tuples(
        warehouse.read("team_performance_summary").select("races_entered")
    ) == [(RACES,)] * (FIELD // 2)
    aggregate_dfs = [
        df
        for path, df in written.items()
        if "/team_performance_summary_tallies/" in path
    ]
    assert count_shuffled_rows(aggregate_dfs, "race_Id") == RACES
    aggregate_dfs = [
        df
        for path, df in written.items()
        if "/driver_performance_summary_tallies/" in path
    ]
    assert (
        count_shuffled_rows(aggregate_dfs, "driver_Id") <= RESULT_COUNT
        and count_shuffled_rows(aggregate_dfs, "wins") == 0
    )


def test_backfill_rewrites_season_without_shuffling_unchanged_races(
    spark, season_dir, written
):
    warehouse = Warehouse(spark)
    fact_race_results(spark, season_dir, warehouse.root)
    written.clear()
    report_df = jobs.backfill_season_partitions(spark, season_dir, warehouse.root)
    assert to_sorted_tuples(report_df) == [
        (2024, RESULT_COUNT, RESULT_COUNT, RACES, RESULT_COUNT + FIELD, True)
    ]
    assert count_shuffled_rows(written.values(), "driver_Race_Fast_Lap") <= 4 * FIELD


def test_backfill_limits_rows_per_task_for_large_season(spark, season_dir, monkeypatch):
    warehouse = Warehouse(spark)
    max_task_rows = 5 * FIELD
    with session_settings(
        spark, {BUCKETS_SETTING: "1", "spark.sql.files.maxRecordsPerFile": str(FIELD)}
    ):
        fact_race_results(spark, season_dir, warehouse.root)
    monkeypatch.setattr("race_lake.operators.dealing._MOST_TASK_ROWS", max_task_rows)
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        report_df = jobs.backfill_season_partitions(spark, season_dir, warehouse.root)
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "1"
    assert to_sorted_tuples(report_df) == [
        (2024, RESULT_COUNT, RESULT_COUNT, RACES, RESULT_COUNT + FIELD, True)
    ]
    # The season has a single partition directory, so each file contains all rows sorted by one task.
    assert (
        max(group.num_rows for group in get_row_groups(warehouse.read(FACT_TABLE)))
        <= max_task_rows
    )


def test_history_lands_in_zstd_compressed_bundles(spark, season_dir, tmp_path):
    folder = WatchedFolder(str(tmp_path), bundled=True)
    files_df = to_payload_files(LayerReader(spark, season_dir).payloads)
    folder.add_bundle(files_df)
    assert_same_rows(folder.read(spark), files_df)
    assert get_compression_codecs(folder.read(spark)) == {"ZSTD"}


def test_land_payloads_shuffles_blocks_instead_of_individual_payloads(
    spark, season_dir, tmp_path, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        DataFrameWriter, "json", lambda writer, *_, **__: written_dfs.append(writer._df)
    )
    land_payloads(LayerReader(spark, season_dir).payloads, WatchedFolder(str(tmp_path)))
    assert [df.count() for df in written_dfs] == [RACES + 1]
    assert count_shuffled_rows(written_dfs, "races") == 0
    assert count_shuffled_rows(written_dfs, "block") == 1


def test_land_payloads_writes_unordered_input_in_load_order_across_files(
    spark, tmp_path, monkeypatch
):
    # Daylight saving time ends between these two timestamps in the session time zone.
    timestamps = ["2024-11-03T08:45", "2024-11-03T09:15"]
    file_names = [None, "", "Z", "a", "\uffee", "\U0001f3c1"]
    sort_keys = [
        (loaded_at, name, payload_id)
        for loaded_at in timestamps
        for name in file_names
        for payload_id in range(-10, 10)
    ]
    raw_rows = [
        raw_row(payload_id, loaded_at, {"total": position}) | {"file_name": name}
        for position, (loaded_at, name, payload_id) in enumerate(sort_keys)
    ]
    unordered_df = (
        create_df(spark, raw_rows, schemas.RAW_RACE)
        .repartition(2, "total")
        .sortWithinPartitions(F.hash("total"))
    )
    monkeypatch.setattr("race_lake.sources.payloads._MOST_FILE_ROWS", 35)

    land_payloads(unordered_df, WatchedFolder(str(tmp_path)))

    lines_per_file = [
        path.read_bytes().splitlines() for path in sorted(tmp_path.rglob("*.json"))
    ]
    assert [
        json.loads(line)["total"] for lines in lines_per_file for line in lines
    ] == list(range(len(raw_rows)))
    assert max(map(len, lines_per_file)) <= 35


def test_export_shuffles_facts_once_per_dimension(spark, season_dir, written):
    assert jobs.export_results_wide(spark, season_dir).count() == RESULT_COUNT
    assert (
        count_shuffled_rows(written.values(), "driver_Race_Points")
        <= 3 * RESULT_COUNT + FIELD
    )


@pytest.mark.usefixtures("as_if_large")
def test_export_with_skewed_drivers_matches_reference_sql(spark, messy_dir):
    assert_same_rows(
        jobs.export_results_wide(spark, messy_dir),
        run_sql(messy_dir, build_query("export_results_wide")),
    )


def test_podium_examples_shuffle_driver_stats_once(spark, season_dir, written):
    reader = LayerReader(spark, season_dir)
    assert build_podium_examples(reader.facts, reader.circuits).count() == RESULT_COUNT
    # Driver stats are shuffled once, with the race entries, to be averaged over all drivers in each race.
    assert count_shuffled_rows(written.values(), "driver_merit") == RESULT_COUNT


def test_podium_features_for_skewed_entrants_match_window_results(
    spark, messy_dir, request
):
    def collect_features():
        examples_df = build_podium_examples(reader.facts, reader.circuits)
        return examples_df.selectExpr(
            "race_Id", "driver_Id", "posexplode(features)"
        ).toArrow()

    reader = LayerReader(spark, messy_dir)
    window_features = collect_features()
    request.getfixturevalue("as_if_large")
    assert_same_rows(collect_features(), window_features)


def test_large_bundle_is_splittable_across_tasks(spark, tmp_path):
    body_expr = "array_join(transform(sequence(1, 100), n -> sha2(concat(id, ' ', n), 256)), '') AS body"
    folder = WatchedFolder(str(tmp_path), bundled=True)
    folder.add_bundle(
        spark.range(0, 3000, 1, 1).selectExpr(
            "string(id) AS file_name", "now() AS landed_at", body_expr
        )
    )
    assert len(get_row_groups(folder.read(spark))) > 1


def test_only_ambiguous_documents_are_scanned_for_coerced_strings(spark, monkeypatch):
    def get_parsed_urls(*urls):
        files = [
            landed_file(f"{i}.json", "2024-07-01", {"url": url})
            for i, url in enumerate(urls)
        ]
        return [
            row.url
            for row in parse_payloads(create_df(spark, files, schemas.FILES))
            .sort("file_name")
            .collect()
        ]

    assert get_parsed_urls("[a]", "true", True, False, ["a"], {}) == [
        "[a]",
        "true",
        None,
        None,
        None,
        None,
    ]
    monkeypatch.setattr(
        F, "regexp_replace", lambda text, *_: F.raise_error(text).cast("string")
    )
    assert get_parsed_urls("plain") == ["plain"]
