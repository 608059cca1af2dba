"""Register warehouse tables in the catalog for SQL queries and external tools.

Each table version is an immutable external table in a separate versions database. A pointer view in
that database unions the current versions of all fully replaced tables. Each of those tables is exposed
as a view that filters the pointer, which Spark optimizes to a plain scan. Altering the pointer thus
switches all views atomically, including their schemas, and no view is ever missing or empty.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from race_lake.operators.conform import build_widening_exprs
from race_lake.session import run_concurrently
from race_lake.storage import files
from race_lake.storage.warehouse import (
    NULL_PARTITION,
    Snapshot,
    Warehouse,
    parse_partition_values,
)


def default_database_name(warehouse: Warehouse) -> str:
    """Return a database name unique to this warehouse."""
    return f"race_lake_{_short_hash(warehouse.root)}"


def register_table(
    snapshot: Snapshot, name: str, comment: str, database: str | None = None
) -> str:
    """Register one table of the snapshot with ``register_tables`` and return its qualified name."""
    return f"`{register_tables(snapshot, {name: comment}, database)}`.{name}"


def register_tables(
    snapshot: Snapshot, comments: Mapping[str, str], database: str | None = None
) -> str:
    """Register tables in a database, switch all its views to the snapshot together, and return its name."""
    spark, database = snapshot.spark, database or default_database_name(
        snapshot.warehouse
    )
    for db_name, folder in (
        (database, f"_catalog/{database}"),
        (f"{database}_versions", "_versions"),
    ):
        location = _quote_sql_string(f"{snapshot.warehouse.root}/{folder}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db_name}` LOCATION {location}")
    existing_views = {
        row.viewName
        for row in spark.sql(f"SHOW VIEWS IN `{database}`").collect()
        if not row.isTemporary
    }
    table_names = [
        name for name in snapshot.tables if name in comments or name in existing_views
    ]
    queries = dict(
        zip(
            table_names,
            run_concurrently(
                spark,
                [
                    partial(_register_table_version, snapshot, name, database)
                    for name in table_names
                ],
            ),
        )
    )

    pointer_view = f"`{database}_versions`.pointer"
    if batch_queries := {
        name: query
        for name, query in queries.items()
        if not snapshot.tables[name].streamed
    }:
        _create_or_alter_view(
            spark,
            pointer_view,
            _build_union_query(batch_queries),
            "The current version of every replaced table.",
        )

    def register_view(name: str) -> None:
        if name not in batch_queries:
            _create_or_alter_view(
                spark, f"`{database}`.{name}", queries[name], comments.get(name, "")
            )
        elif name not in existing_views:
            query = f"SELECT {name}.* FROM {pointer_view} WHERE dataset = '{name}'"
            _create_or_alter_view(
                spark,
                f"`{database}`.{name}",
                query,
                comments[name],
                "WITH SCHEMA EVOLUTION",
            )

    run_concurrently(spark, [partial(register_view, name) for name in table_names])
    return database


def refresh_views(warehouse: Warehouse) -> None:
    """Point the warehouse's views in this session's catalog at its latest release."""
    spark = warehouse.spark
    catalog_dir = f"{warehouse.root}/_catalog"
    for database in (
        files.list_subfolders(spark, catalog_dir)
        if files.exists(spark, catalog_dir)
        else []
    ):
        if spark.catalog.databaseExists(f"`{database}`"):
            register_tables(warehouse.snapshot(), {}, database)


def _register_table_version(snapshot: Snapshot, name: str, database: str) -> str:
    """Register a table's files as external tables and return a query that reads them."""
    spark = snapshot.spark
    table = snapshot.tables[name]
    locations = snapshot.locations(name)
    visible_schema = StructType(
        [field for field in table.schema if field.name not in table.hidden]
    )

    def register_external_table(
        schema: StructType, location: str, partition_specs: str = ""
    ) -> str:
        types = dict.fromkeys(table.levels, "int") | {
            field.name: field.dataType.simpleString() for field in schema
        }
        columns_ddl = ", ".join(
            f"`{column}` {data_type}" for column, data_type in types.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.levels)})" if table.levels else ""
        )
        version_table = f"`{database}_versions`.{name}_{_short_hash(columns_ddl + location + partition_specs)}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {version_table} ({columns_ddl}) USING parquet {partition_clause} LOCATION {location}"
        )
        if partition_specs:
            spark.sql(
                f"ALTER TABLE {version_table} ADD IF NOT EXISTS {partition_specs}"
            )
        if table.streamed:
            spark.catalog.refreshTable(version_table)
        return f"SELECT {', '.join(build_widening_exprs(schema, visible_schema))} FROM {version_table}"

    if table.levels:
        partition_specs = " ".join(
            _partition(table.levels, *partition)
            for partition in zip(table.folders, locations)
        )
        return register_external_table(
            table.schema,
            _quote_sql_string(f"{snapshot.warehouse.root}/_versions"),
            partition_specs,
        )
    history_queries = (
        [
            register_external_table(
                table.history_schema, _quote_sql_string(table.history)
            )
        ]
        if table.history
        else []
    )
    return " UNION ALL ".join(
        [
            *(
                register_external_table(table.schema, _quote_sql_string(location))
                for location in locations
            ),
            *history_queries,
        ]
    )


def _partition(partition_columns: Sequence[str], folder: str, location: str) -> str:
    values = ", ".join(
        f"{column} = {parse_partition_values(folder)[column].replace(NULL_PARTITION, 'null')}"
        for column in partition_columns
    )
    return f"PARTITION ({values}) LOCATION {_quote_sql_string(location)}"


def _build_union_query(queries: Mapping[str, str]) -> str:
    """Union the queries, wrapping each row in a struct column named after its ``dataset``."""

    def build_select(name: str) -> str:
        structs = ", ".join(
            f"{'struct(*)' if dataset == name else 'NULL'} AS {dataset}"
            for dataset in queries
        )
        return f"SELECT '{name}' AS dataset, {structs} FROM ({queries[name]})"

    return " UNION ALL ".join(map(build_select, queries))


def _create_or_alter_view(
    spark: SparkSession, view: str, query: str, comment: str, schema_binding: str = ""
) -> None:
    """Create a view, or alter it if it exists, because replacing it would drop it first."""
    if spark.catalog.tableExists(view):
        spark.sql(f"ALTER VIEW {view} AS {query}")
    else:
        spark.sql(
            f"CREATE VIEW {view} COMMENT {_quote_sql_string(comment)} {schema_binding} AS {query}"
        )


def _short_hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()[:12]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
