"""Detection of schema drift in landed documents, which ingestion silently ignores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from race_lake import schemas
from race_lake.functions.binding import bind
from race_lake.functions.documents import is_json_object
from race_lake.sources.payloads import extract_payload_lines

# Spark can read any JSON value as a string, which loses its type. Prefix every JSON string, including
# keys, with this marker so that the first character of a value identifies its type.
_STRING_MARKER = "~"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def detect_schema_drift(landed_df: DataFrame) -> DataFrame:
    """Report every ``path`` with an ``unknown`` key, a ``missing`` key or a ``type`` mismatch.

    Only documents that ingestion accepts are checked. The comparison runs map-side using built-in
    functions, so only aggregated findings are shuffled.
    """
    marked_json = F.regexp_replace(
        "line", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"'
    )
    return (
        extract_payload_lines(landed_df)
        .filter(is_json_object(F.col("line")))
        .select(
            "file_name",
            "landed_at",
            F.inline(
                bind(marked_json, lambda text: _check_object(text, schemas.PAYLOAD, ""))
            ),
        )
        .groupBy("path", "problem")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("landed_at").alias("first_landed"),
        )
    )


def _finding(path: Column, problem: str) -> Column:
    return F.struct(path.alias("path"), F.lit(problem).alias("problem"))


def _matches_type(value: Column, expected_type: DataType) -> Column:
    if isinstance(expected_type, LongType):
        return value.rlike("^-?[0-9]+$") & (
            value.isNull() | value.try_cast("long").isNotNull()
        )
    return value.startswith(
        {StringType: _STRING_MARKER, ArrayType: "[", StructType: "{"}[
            type(expected_type)
        ]
    )


def _check_value(value: Column, expected_type: DataType, path: str) -> Column:
    """Recursively check a value and return its findings, or null if it is null or a valid scalar."""
    type_mismatch = F.when(
        ~_matches_type(value, expected_type), F.array(_finding(F.lit(path), "type"))
    )
    if isinstance(expected_type, StructType):
        return type_mismatch.otherwise(_check_object(value, expected_type, f"{path}."))
    if isinstance(expected_type, ArrayType):
        elements = F.from_json(value, "array<string>")
        findings = F.transform(
            elements,
            lambda element: _check_value(element, expected_type.elementType, path),
        )
        return type_mismatch.otherwise(F.flatten(F.array_compact(findings)))
    return type_mismatch


def _check_object(text: Column, schema: StructType, prefix: str) -> Column:
    """Return the findings for a JSON object's keys and values. For duplicate keys, the last value is used."""
    marked_names = [_STRING_MARKER + name for name in schema.names]

    def to_findings(keys: Column, problem: str) -> Column:
        return F.transform(
            keys,
            lambda key: _finding(
                F.overlay(key, F.lit(prefix), 1, len(_STRING_MARKER)), problem
            ),
        )

    def check_keys(keys: Column) -> Column:
        expected = F.lit(marked_names)
        return F.concat(
            to_findings(F.array_except(keys, expected), "unknown"),
            to_findings(F.array_except(expected, keys), "missing"),
        )

    def check_values(values: Column) -> Column:
        findings = (
            _check_value(
                values[_STRING_MARKER + field.name], field.dataType, prefix + field.name
            )
            for field in schema
        )
        return F.flatten(F.array_compact(F.array(*findings)))

    string_schema = StructType(
        [StructField(name, StringType()) for name in marked_names]
    )
    return F.concat(
        bind(F.json_object_keys(text), check_keys),
        bind(F.from_json(text, string_schema), check_values),
    )
