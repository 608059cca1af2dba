"""Strict JSON parsing and validation."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from race_lake.functions.binding import bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = StructField("_end_of_text", BooleanType())


def is_json_object(text: Column) -> Column:
    """Check that the entire string is exactly one valid JSON object, without converting any fields."""
    return _is_single_json_object(
        text,
        F.from_json(
            _wrap_with_sentinel(text),
            ArrayType(StructType([_SENTINEL_FIELD])),
            _STRICT_JSON_OPTIONS,
        ),
    )


def with_parsed_json(df: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """Parse ``text`` into a ``document`` column with the given schema; null unless it is a valid JSON object.

    Unknown keys are dropped, missing keys are null, and numbers are accepted for string fields. Any
    other field or array element with a type mismatch becomes null without affecting its siblings.
    Documents with no mismatches are parsed once and skip the scan for mistyped values.
    """
    wrapper_schema = (
        StructType()
        .add("elements", ArrayType(StructType([*schema, _SENTINEL_FIELD])))
        .add("complaint", StringType())
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "complaint"}

    def parse_strict(raw_json: Column) -> Column:
        def extract_document(parsed: Column) -> Column:
            is_valid = parsed["complaint"].isNull() & _is_single_json_object(
                raw_json, parsed["elements"]
            )
            return F.when(
                is_valid, parsed["elements"][0].dropFields(_SENTINEL_FIELD.name)
            )

        wrapped_json = F.concat(
            F.lit('{"elements":'), _wrap_with_sentinel(raw_json), F.lit("}")
        )
        return bind(
            F.from_json(wrapped_json, wrapper_schema, options), extract_document
        )

    def parse(raw_json: Column) -> Column:
        def reparse_if_needed(document: Column) -> Column:
            def reparse(masked_json: Column) -> Column:
                strict_result = F.when(masked_json == raw_json, document).otherwise(
                    parse_strict(masked_json)
                )
                return F.coalesce(
                    strict_result,
                    F.when(
                        is_json_object(masked_json),
                        _parse_by_element(masked_json, schema),
                    ),
                )

            matches_schema = document.isNotNull() & ~_may_contain_coerced_string(
                document, schema
            ).eqNullSafe(True)
            return F.when(matches_schema, document).otherwise(
                bind(_mask_non_string_values(raw_json, schema), reparse)
            )

        return bind(parse_strict(raw_json), reparse_if_needed)

    # Spark would inline a projection into every downstream filter on the document and reparse the JSON
    # for each one. Use a generator, which the optimizer does not inline.
    return df.withColumn("document", F.explode(F.transform(F.array(text), parse)))


def _wrap_with_sentinel(text: Column) -> Column:
    """Wrap the text in a JSON array ending in a sentinel, to detect trailing content.

    Spark stops parsing after the first value. The sentinel is the second element only if nothing follows that value.
    """
    return F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL_FIELD.name}":true}}]'))


def _is_single_json_object(text: Column, elements: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & F.get(elements, 1)[
        _SENTINEL_FIELD.name
    ].eqNullSafe(True)


def _mask_non_string_values(text: Column, schema: StructType) -> Column:
    """Null out string fields that hold an object, array or boolean by moving the value to an empty key.

    Spark would otherwise coerce these values to strings.
    """
    key_pattern = "|".join(sorted(_string_field_names(schema)))
    return F.regexp_replace(
        text, rf'"(?=\s*+:\s*+[\[{{tf])(?<="(?:{key_pattern})")', '":null,""'
    )


def _may_contain_coerced_string(value: Column, data_type: DataType) -> Column:
    """Return true if any parsed string looks like an object, array or boolean; otherwise false or null."""
    if isinstance(data_type, StringType):
        return (
            value.startswith("{") | value.startswith("[") | value.isin("true", "false")
        )
    if isinstance(data_type, ArrayType):
        return F.exists(
            value,
            lambda element: _may_contain_coerced_string(element, data_type.elementType),
        )
    fields = data_type if isinstance(data_type, StructType) else ()
    return reduce(
        or_,
        (
            _may_contain_coerced_string(value[field.name], field.dataType)
            for field in fields
        ),
        F.lit(False),
    )


def _string_field_names(data_type: DataType) -> set[str]:
    if isinstance(data_type, ArrayType):
        return _string_field_names(data_type.elementType)
    if not isinstance(data_type, StructType):
        return set()
    top_level_names = {
        field.name for field in data_type if isinstance(field.dataType, StringType)
    }
    return top_level_names.union(
        *(_string_field_names(field.dataType) for field in data_type)
    )


def _parse_by_element(text: Column, schema: StructType) -> Column:
    """Parse a JSON object, handling its arrays of objects one element at a time.

    Spark would otherwise discard an entire array because of one invalid element.
    """

    def relax_type(data_type: DataType) -> DataType:
        if isinstance(data_type, StructType):
            return StructType(
                [
                    StructField(field.name, relax_type(field.dataType))
                    for field in data_type
                ]
            )
        return (
            ArrayType(StringType()) if isinstance(data_type, ArrayType) else data_type
        )

    def restore_type(value: Column, data_type: DataType) -> Column:
        if relax_type(data_type) == data_type:
            return value
        if isinstance(data_type, ArrayType):
            objects = F.transform(
                value, lambda element: F.when(element.startswith("{"), element)
            )
            return F.transform(
                objects,
                lambda element: _parse_by_element(element, data_type.elementType),
            )
        fields = (
            restore_type(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))

    return bind(
        F.from_json(text, relax_type(schema), _STRICT_JSON_OPTIONS),
        lambda value: restore_type(value, schema),
    )
