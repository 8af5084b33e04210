"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package's `sql` directory has one file per query that defines the expected result independently
of the Spark code; the tests compare the two. A file can include another with `{{query_name}}`.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Estimates and trained models have none."""
    return name in _find_sql_files()


def load_query_sql(name: str) -> str:
    """Load a query's SQL with includes expanded. It expects views named after the source tables."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_query_sql(match[1])})", template
    )
