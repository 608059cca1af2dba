"""Tests for the physical plan properties that performance at scale depends on."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from race_lake.layers import prepared, summaries
from race_lake.layers.history import LayerReader
from race_lake.operators.joins import lookup
from race_lake.quality.drift import detect_schema_drift
from race_lake.session import session_settings
from race_lake.sources.ingest import deduplicate_landed_files
from race_lake.sources.payloads import parse_payloads
from race_lake.sources.tables import read_table
from race_lake.storage import catalog
from race_lake.storage.warehouse import Warehouse


def get_physical_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        with redirect_stdout(io.StringIO()) as stdout:
            df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def test_report_prunes_unused_nested_fields(spark, sample_dir):
    plan = get_physical_plan(LayerReader(spark, sample_dir).facts.select("team_Id"))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert set(re.findall(r"(\w+):(?!struct|array)", read_schema)) == {
        "raceId",
        "driverId",
        "teamId",
        "load_date_time",
        "file_name",
        "payload_id",
    }


@pytest.mark.parametrize("layer", ["facts", "drivers", "teams"])
def test_deduplication_applies_window_group_limit_before_single_shuffle(
    spark, sample_dir, layer
):
    after_shuffle, before_shuffle = get_physical_plan(
        getattr(LayerReader(spark, sample_dir), layer)
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    payloads_df = parse_payloads(read_table(spark, sample_dir, "landed_files"))
    filtered_df = prepared.teams(payloads_df).filter(
        "team_id IS NOT NULL AND race_Date IS NOT NULL"
    )
    assert get_physical_plan(filtered_df).count("from_json(") == get_physical_plan(
        payloads_df
    ).count("from_json(")


def test_file_deduplication_does_not_shuffle_new_file_contents(spark, sample_dir):
    landed_df = read_table(spark, sample_dir, "landed_files")
    assert "Exchange" not in get_physical_plan(
        parse_payloads(
            deduplicate_landed_files(
                landed_df, spark.sql("SELECT 'other' AS file_name")
            )
        )
    )

    deduplicated_df = deduplicate_landed_files(
        landed_df, landed_df.orderBy("file_name").limit(1)
    )
    new_files_plan = get_physical_plan(deduplicated_df).partition("+- Project")[0]
    assert (
        "LeftAnti" in new_files_plan
        and "Exchange hashpartitioning" not in new_files_plan
    )
    assert deduplicated_df.count() == landed_df.count() - 1


def test_catalog_view_is_planned_as_single_pruned_scan(spark):
    warehouse = Warehouse(spark)
    warehouse.replace("other", spark.range(5))
    warehouse.replace(
        "split",
        spark.range(9).selectExpr("id", "-id AS unused", "int(id % 3) AS part"),
        "part",
    )
    database = catalog.register_tables(warehouse.snapshot(), {"other": "", "split": ""})
    plan = get_physical_plan(
        spark.sql(f"SELECT id FROM {database}.split WHERE part = 1 AND id > 2")
    )
    assert plan.count("FileScan") == 1 and "ReadSchema: struct<id:bigint>" in plan
    assert (
        re.search(r"PartitionFilters: \[[^]]*= 1", plan) and "GreaterThan(id,2)" in plan
    )


def test_schema_drift_detection_uses_no_python_udfs(spark, sample_dir):
    assert "Python" not in get_physical_plan(
        detect_schema_drift(read_table(spark, sample_dir, "landed_files"))
    )


@pytest.mark.usefixtures("as_if_large")
def test_summaries_use_no_forced_broadcasts_or_python_udfs(spark, sample_dir):
    reader = LayerReader(spark, sample_dir)
    for summary_df in (
        summaries.driver_performance(reader.facts, reader.drivers, reader.teams),
        summaries.team_performance(reader.facts, reader.teams),
        summaries.circuit_summary(reader.facts, reader.circuits),
    ):
        assert not re.search(
            "Broadcast|Python|Cartesian|SinglePartition", get_physical_plan(summary_df)
        )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS filler"
    )
    small_partition_settings = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with session_settings(spark, small_partition_settings):
        joined_df = lookup(
            skewed_df,
            skewed_df.groupBy("key").agg(F.max("filler").alias("greatest")),
            "key",
        )
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)
