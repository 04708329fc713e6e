"""Reference SQL for each job, in DuckDB's dialect.

Each `sql/` folder in the package holds one SELECT per result, written to mirror the business rule
rather than to scale. Tests compare the Spark jobs' output against these queries. A file may use
another file's name as a table, `$run_day` for the run day, and `name@YYYYMMDD` for another file's
result on a different run day.
"""

import re
from functools import cache
from pathlib import Path

from pricepact.rules import RUN_DAY

_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)\b(?!@)")
_DATED_TABLE_PATTERN = re.compile(r"\b(\w+)@(\d{8})\b")


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def build_statement(name: str, run_day: str = RUN_DAY) -> str:
    """Return the named query with its dependencies inlined, so it reads only the extracts."""
    return prepend_ctes(_files()[name], run_day)


def prepend_ctes(query: str, run_day: str = RUN_DAY) -> str:
    """Prepend every statement that `query` depends on as a common table expression."""
    ctes: dict[str, str] = {}

    def resolve_references(sql: str) -> str:
        for table in _TABLE_PATTERN.findall(sql):
            if table in _files() and table not in ctes:
                ctes[table] = resolve_references(_files()[table])
        sql = sql.replace("$run_day", f"'{run_day}'")
        return _DATED_TABLE_PATTERN.sub(
            lambda match: f"({build_statement(match[1], match[2])})", sql
        )

    body = resolve_references(query)
    if not ctes:
        return body
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})"
