"""Reference SQL queries for cross-checking job results on a second engine.

Each job's query is stored as ``sql/<job name>.sql`` in its package. Queries target DuckDB, read
from views named after the source tables, and assume the default ``Charity``. A ``${name}``
placeholder references the result of another query.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_job_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_job_sql(name: str) -> str:
    """Load the named job's SQL with all placeholders expanded."""
    return expand_subqueries(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``${name}`` placeholder with the named query as a subquery."""
    template = Template(sql)
    subqueries = {
        name: f"(\n{load_job_sql(name)}\n)" for name in template.get_identifiers()
    }
    return template.substitute(subqueries)
