"""Reference SQL definitions of the queries, in DuckDB's dialect, over views named after the input tables.

Each definition specifies a query's result as simply as possible, ignoring scalability, and the tests check
the Spark output against it. Definitions live in the ``sql`` folder next to their query. A file that starts with
``-- uses: a, b`` can reference the definitions ``a`` and ``b`` as tables. The session time zone must be UTC.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _SQL_FILES


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    header = _read_sql(name).partition("\n")[0]
    deps = (
        header.removeprefix(_USES_PREFIX).replace(",", " ").split()
        if header.startswith(_USES_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [cte_name for dep in deps for cte_name in _resolve_dependencies(dep)]
            + [name]
        )
    )


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
