"""Pre-ingestion validation of uploaded track type files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from race_lake import schemas
from race_lake.functions.text import is_blank
from race_lake.sources.track_types import TRACK_TYPES, read_csv_lines


def check_headers(uploaded_df: DataFrame) -> DataFrame:
    """Check that each CSV file has the two expected header columns and at least one data row.

    Ingestion maps fields by position, so a file that passes with ``order_ok`` false would load
    with its columns swapped.
    """
    expected_names = F.lit(schemas.TRACK_TYPE_LINE.names)
    header = F.get("lines", 0)
    # The expected names contain no commas, so splitting inside a quoted field cannot make an invalid header pass.
    actual_names = F.transform(
        F.split(header, ","), lambda field: F.regexp_replace(field, r'^"(.*)"\z', "$1")
    )
    names_ok = F.array_sort(F.array_distinct(actual_names)).eqNullSafe(
        F.array_sort(expected_names)
    )
    data_line_count = F.greatest(F.array_size("lines") - 1, F.lit(0)).cast("long")
    return read_csv_lines(uploaded_df).select(
        "file_name",
        header.alias("header"),
        names_ok.alias("names_ok"),
        actual_names.eqNullSafe(expected_names).alias("order_ok"),
        data_line_count.alias("data_lines"),
        (names_ok & (data_line_count > 0)).alias("passed"),
    )


def duplicate_ids(track_types_df: DataFrame) -> DataFrame:
    """Find circuit IDs that are duplicated within a file or across files."""
    return (
        track_types_df.filter(F.col("circuit_Id").isNotNull())
        .groupBy("circuit_Id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.count_distinct("track_type").alias("distinct_types"),
            F.min("file_name").alias("first_file"),
        )
        .filter(F.col("line_count") > 1)
    )


def bad_values(track_types_df: DataFrame) -> DataFrame:
    """Find rows with a blank value or an unknown track type, reporting each once per ``problem``."""
    failure_conditions = {
        "blank_id": is_blank(F.col("circuit_Id")),
        "blank_type": is_blank(F.col("track_type")),
        "unknown_type": ~F.col("track_type").isin(*TRACK_TYPES).eqNullSafe(True),
    }
    problems = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    return (
        track_types_df.withColumn("problem", F.explode(problems))
        .groupBy("file_name", "circuit_Id", "track_type", "problem")
        .agg(F.count("*").alias("line_count"))
    )
