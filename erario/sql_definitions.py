"""Reference SQL definitions of the queries, written for DuckDB.

Each package has a ``sql`` folder with one file per result. The files specify each query's
output as simply as possible, without optimizing for scale, and the tests compare the Spark jobs
against them. A file declares its dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a definition and its transitive dependencies, keyed by name in dependency order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    definitions: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            definitions |= _resolve_dependencies(dependency)
    return definitions | {name: sql}


def has_sql_definition(name: str) -> bool:
    """Check whether the named result has a SQL definition. Estimates, fitted models and raw-file parsing do not."""
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL query that computes the named result from the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
