"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition lives in a ``sql`` directory next to its query and favors clarity over performance.
The tests validate the Spark jobs against them. A line such as ``-- uses: base_sales`` declares
dependencies on other definitions, which are inlined as CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named query has a reference SQL definition."""
    return name in _find_sql_files()


def get_sql_definition(name: str) -> str:
    """Return a query's SQL as a single statement that reads only the source tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    match = _USES_PATTERN.search(sql)
    if match is None:
        return sql
    ctes = ",\n".join(
        f"{dep} as (\n{get_sql_definition(dep)}\n)" for dep in match[1].split(", ")
    )
    return f"with {ctes}\nselect * from (\n{sql}\n)"
