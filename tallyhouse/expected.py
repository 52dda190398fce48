"""Reference SQL queries that tests run in DuckDB to cross-check job output.

Each ``.sql`` file is stored next to its job and contains one query, written for clarity rather than scale. It
references raw tables and other reference queries by name. Dates are UTC, so the connection's time zone must be too.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements in the package, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def _dependencies(statement: str) -> list[str]:
    """Return the names of the statement's transitive dependencies in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)
        if name in statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_dependencies(statements()[name]), name)
        )
    )


def inline_dependencies(statement: str) -> str:
    """Inline the statement's dependencies as CTEs so that it reads only raw tables."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{statements()[name]})"
        for name in _dependencies(statement)
    ]
    return (
        f"WITH {',\n'.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def expected_sql(name: str) -> str:
    """Return the self-contained reference query for the named job."""
    return inline_dependencies(statements()[name])
