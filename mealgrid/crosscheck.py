"""Reference SQL for cross-checking query results against DuckDB on small datasets.

``NAME.sql`` is stored next to the code for query ``NAME``. It favours clarity and brute force, so its
implementation is independent of the Spark job. It may select from the raw tables and from views
defined by the ``.sql`` files of :mod:`mealgrid.staging` and of other queries.
"""

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_view_dependencies(statement: str) -> list[str]:
    """Return a statement's transitive view dependencies in topological order."""
    sql_by_name = _load_sql_statements()
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)
        if name in sql_by_name
    ]
    return list(
        dict.fromkeys(
            view
            for name in direct_deps
            for view in (*_resolve_view_dependencies(sql_by_name[name]), name)
        )
    )


def prepend_view_definitions(statement: str) -> str:
    """Prefix a ``SELECT`` with a CTE for each view it depends on."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_load_sql_statements()[name]})"
        for name in _resolve_view_dependencies(statement)
    )
    return f"WITH {ctes}\n{statement}" if ctes else statement


def get_crosscheck_sql(query: Callable) -> str | None:
    """Return self-contained DuckDB reference SQL for a query, or None if it has no SQL equivalent."""
    return (
        prepend_view_definitions(f"SELECT * FROM {query.__name__}")
        if query.__name__ in _load_sql_statements()
        else None
    )
