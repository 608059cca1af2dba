"""Tests for releases, partitioned tables, merges, schema enforcement, catalog views and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from race_lake.operators.conform import SchemaMismatch, enforce_schema
from race_lake.session import run_concurrently
from race_lake.storage import catalog, files
from race_lake.storage.scratch import (
    materialize,
    materialize_result,
    get_checkpoint_dir,
)
from race_lake.storage.warehouse import ConcurrentUpdateError, Warehouse
from tests.builders import frame
from tests.compare import to_sorted_tuples

ROW_SCHEMA = "key string, part int, turn int"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the team's warehouse"))


def test_multi_table_update_is_atomic_with_snapshot_isolation(spark, warehouse):
    with warehouse.update() as update:
        update.replace("a", spark.range(1))
        update.append("b", spark.range(1))
    old_snapshot = warehouse.snapshot()

    with warehouse.update() as update:
        update.replace("a", spark.range(3))
        assert warehouse.read("a").count() == 1
        update.append("b", update.read("a"))

    assert [old_snapshot.read(name).count() for name in "ab"] == [1, 1]
    assert [warehouse.read(name).count() for name in "ab"] == [3, 4]
    assert warehouse.snapshot(1).tables == old_snapshot.tables


def test_failed_update_publishes_nothing(spark, warehouse):
    warehouse.replace("a", spark.range(1))
    with pytest.raises(PySparkException), warehouse.update() as update:
        update.replace("a", spark.range(2))
        update.replace(
            "b", spark.range(2).selectExpr("raise_error('broken')::int AS id")
        )

    snapshot = warehouse.snapshot()
    assert (snapshot.release, list(snapshot.tables), snapshot.read("a").count()) == (
        1,
        ["a"],
        1,
    )


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse):
    with warehouse.update() as update:
        update.replace("a", spark.range(1))
        warehouse.replace("b", spark.range(2))
    assert sorted(warehouse.snapshot().tables) == ["a", "b"]

    with pytest.raises(ConcurrentUpdateError), warehouse.update() as update:
        update.replace("a", spark.range(3))
        warehouse.replace("a", spark.range(4))
    assert warehouse.read("a").count() == 4


def test_snapshot_defaults_to_latest_release(warehouse):
    for release in range(1, 19):
        with warehouse.update() as update:
            update.batches["stream"] = release
        assert warehouse.snapshot().release == release


def test_superseded_folders_are_listed_but_not_deleted(spark, warehouse):
    warehouse.replace("stable", spark.range(1))
    for row_count in (1, 2, 3):
        warehouse.replace("changing", spark.range(row_count))

    assert warehouse.superseded_folders(keep_releases=2) == warehouse.snapshot(
        2
    ).locations("changing")
    assert warehouse.snapshot(2).read("changing").count() == 1


def test_compaction_preserves_rows_and_rejects_streaming_tables(spark, warehouse):
    with warehouse.update() as update:
        update.reset_streamed("streamed", spark.range(1).schema)
        for row_count in (1, 2, 3):
            update.append("appended", spark.range(row_count))
    fragmented_df = warehouse.read("appended")

    warehouse.compact("appended")

    assert to_sorted_tuples(warehouse.read("appended")) == to_sorted_tuples(
        fragmented_df
    )
    assert (
        len(warehouse.read("appended").inputFiles())
        == 1
        < len(fragmented_df.inputFiles())
    )
    with pytest.raises(ValueError, match="belong to its stream"):
        warehouse.compact("streamed")


@pytest.mark.parametrize("split_by", [None, "part"])
def test_catalog_view_reflects_replaced_table(spark, warehouse, split_by):
    for rows in ([("a", 1, 1), ("b", None, 1)], [("c", 2, 2)], []):
        warehouse.replace("t", frame(spark, rows, ROW_SCHEMA), split_by)
        view_name = catalog.register_table(
            warehouse.snapshot(), "t", "The team's table."
        )
        assert (
            to_sorted_tuples(spark.sql(f"SELECT key, part, turn FROM {view_name}"))
            == rows
        )
    assert spark.catalog.getTable(view_name).description == "The team's table."
    assert warehouse.snapshot(1).read("t").count() == 2


@pytest.mark.parametrize("split_by", [None, "part"])
def test_catalog_view_is_never_missing_or_empty_during_schema_evolution(
    spark, warehouse, monkeypatch, split_by
):
    warehouse.replace("t", frame(spark, [("a", 1, 1)], ROW_SCHEMA), split_by)
    view_name = catalog.register_table(warehouse.snapshot(), "t", "A table.")
    original_sql = spark.sql
    observed_results = set()

    def execute_and_read(statement):
        result_df = original_sql(statement)
        observed_results.add(
            tuple(to_sorted_tuples(original_sql(f"SELECT * FROM {view_name}")))
        )
        return result_df

    monkeypatch.setattr(spark, "sql", execute_and_read)
    evolved_df = frame(
        spark, [("b", 2, 0.5, "new")], "key string, part int, turn double, more string"
    )
    warehouse.replace("t", evolved_df, split_by)
    catalog.refresh_views(warehouse)
    assert observed_results == {(("a", 1, 1),), (("b", 2, 0.5, "new"),)}


@pytest.mark.parametrize(
    "ddl", ["a int", "a int, b int", "A int, b string", "a int, b string, c int"]
)
def test_enforce_schema_rejects_mismatched_column_names_and_types(spark, ddl):
    with pytest.raises(SchemaMismatch):
        enforce_schema(frame(spark, [], ddl), StructType.fromDDL("a int, b string"))


def test_enforce_schema_reorders_columns_and_checks_nullability(spark):
    schema = StructType.fromDDL("a int not null, b string")
    assert to_sorted_tuples(
        enforce_schema(frame(spark, [(None, 1)], "b string, a int"), schema)
    ) == [(1, None)]
    with pytest.raises(PySparkException, match="required column a is null"):
        enforce_schema(frame(spark, [("x", None)], "b string, a int"), schema).collect()


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note")
    files.write_text_atomic(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.write_text_atomic(spark, path, "second")
    assert Path(path).read_text() == files.read_text(spark, path) == "first"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_materialize_result_deletes_only_its_own_intermediate_tables(spark):
    existing_df = materialize(spark.range(2))
    intermediate_dfs = []

    def compute():
        intermediate_dfs.extend(
            [
                materialize(existing_df),
                *run_concurrently(spark, [lambda: materialize(spark.range(3))]),
            ]
        )
        return intermediate_dfs[0].union(intermediate_dfs[1])

    assert (materialize_result(spark, compute).count(), existing_df.count()) == (5, 2)
    assert not any(
        files.exists(spark, path) for df in intermediate_dfs for path in df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    def create_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert get_checkpoint_dir(create_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(create_stub_session("yarn"))
