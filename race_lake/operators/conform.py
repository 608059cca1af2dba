"""Holding rows to a declared schema before they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


class SchemaMismatch(ValueError):
    """Rows do not have the declared column names and types."""


def diff_schemas(actual: StructType, declared: StructType) -> list[str]:
    """Each column that is missing, undeclared or of another type. Case matters, order does not."""
    found = {field.name: field.dataType.simpleString() for field in actual}
    wanted = {field.name: field.dataType.simpleString() for field in declared}
    return [
        f"{name}: declared {wanted.get(name, 'nothing')}, found {found.get(name, 'nothing')}"
        for name in {**wanted, **found}
        if found.get(name) != wanted.get(name)
    ]


def build_widening_exprs(
    stored: StructType, declared: StructType, prefix: str = ""
) -> list[str]:
    """SQL for each declared column, from rows of an earlier schema. Values are cast, and new fields are null."""

    def converted(value: str, old: DataType, new: DataType) -> str:
        if old.simpleString() == new.simpleString():
            return value
        if isinstance(new, StructType):
            return f"if({value} IS NULL, NULL, struct({', '.join(build_widening_exprs(old, new, f'{value}.'))}))"
        if isinstance(new, ArrayType):
            return f"transform({value}, element -> {converted('element', old.elementType, new.elementType)})"
        return f"cast({value} AS {new.simpleString()})"

    def column(name: str, new: DataType) -> str:
        if name not in stored.names:
            return f"cast(NULL AS {new.simpleString()})"
        return converted(f"{prefix}`{name}`", stored[name].dataType, new)

    return [
        f"{column(field.name, field.dataType)} AS `{field.name}`" for field in declared
    ]


def enforce_schema(rows: DataFrame, declared: StructType) -> DataFrame:
    """The rows in the declared column order.

    Wrong names or types are refused at once, without casting. A null in a column that is declared
    as required fails the job that meets it.
    """
    if differences := diff_schemas(rows.schema, declared):
        raise SchemaMismatch("; ".join(differences))
    return rows.select(
        *(
            (
                field.name
                if field.nullable
                else F.coalesce(
                    field.name, F.raise_error(f"required column {field.name} is null")
                ).alias(field.name)
            )
            for field in declared
        )
    )
