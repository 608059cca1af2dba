"""Reference implementations of the Spark jobs in plain DuckDB SQL.

Each package keeps its queries in its ``sql`` folder, one file per result. They share no code with
the Spark jobs, so they serve as both a readable specification and a test oracle. A line
``-- uses: a, b`` makes other queries available as CTEs with those names.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_definition(name: str) -> bool:
    """Return whether the named result has a SQL definition."""
    return name in _SQL_FILES


def build_query(name: str, **overrides: str) -> str:
    """Build a self-contained query that computes the named result from the input tables."""
    return resolve_dependencies(f"-- uses: {name}\nSELECT * FROM {name}", **overrides)


def resolve_dependencies(statement: str, **overrides: str) -> str:
    """Prepend the statement's transitive dependencies as CTEs.

    ``overrides`` maps a dependency to the definition to use instead. A file can declare the same
    with a ``name = override`` entry in its ``uses`` line.
    """
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for entry in (
            entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
        ):
            name, _, override = entry.partition(" = ")
            if name not in ctes:
                dependency_sql = _SQL_FILES[
                    override or overrides.get(name, name)
                ].read_text(encoding="utf-8")
                collect_ctes(dependency_sql)
                ctes[name] = dependency_sql

    collect_ctes(statement)
    cte_sql = ",\n".join(
        f"{name} AS (\n{sql.rstrip()}\n)" for name, sql in ctes.items()
    )
    return (
        f"WITH {cte_sql}\nSELECT * FROM (\n{statement.rstrip()}\n)"
        if ctes
        else statement
    )
