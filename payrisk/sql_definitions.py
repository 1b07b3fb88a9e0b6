"""Plain-SQL definitions of query results, in DuckDB's dialect.

Each ``sql/<name>.sql`` file defines one query over the input tables, independently of the Spark
implementation. A first line ``-- uses: a, b`` declares the other definitions that it reads as tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def definition_files() -> dict[str, Path]:
    """Map each definition name to its SQL file."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def get_definition_sql(name: str) -> str:
    """Return the named definition as a single statement that depends only on the input tables."""
    return inline_dependencies(definition_files()[name].read_text())


def inline_dependencies(sql: str) -> str:
    """Return the statement with its direct and transitive dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        header = query.partition("\n")[0]
        dependencies = (
            header.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
            if header.startswith(_DEPENDENCY_PREFIX)
            else []
        )
        for name in dependencies:
            if name not in ctes:
                body = definition_files()[name].read_text()
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(sql)
    clauses = ",\n".join(
        f"{name} AS (\n{body})" for name, body in (ctes | {"result": sql}).items()
    )
    return f"WITH {clauses}\nSELECT * FROM result"
