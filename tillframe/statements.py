"""Reference SQL for the results, stored in ``sql`` folders next to the code that computes them.

The queries target DuckDB and favor simplicity over scalability. Jobs never run them: they specify
the expected results, and the tests validate the Spark code against them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


def list_statement_names() -> list[str]:
    return list(_find_sql_paths())


def load_statement(name: str) -> str:
    """Return the SQL for the result called ``name``, including its dependencies."""
    return prepend_definitions(_read_sql(name))


def prepend_definitions(sql: str) -> str:
    """Prepend the direct and transitive ``-- uses:`` dependencies of ``sql`` as CTEs."""
    definitions: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        for line in query.splitlines():
            if line.startswith(_USES_PREFIX):
                for name in line.removeprefix(_USES_PREFIX).split():
                    collect_dependencies(_read_sql(name))
                    definitions.setdefault(name, _read_sql(name))

    collect_dependencies(sql)
    if not definitions:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{query})" for name, query in definitions.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


@cache
def _find_sql_paths() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def _read_sql(name: str) -> str:
    return _find_sql_paths()[name].read_text(encoding="utf-8")
