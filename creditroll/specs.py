"""Reference SQL for validating query results against DuckDB.

A query's reference SQL is in ``sql/<function name>.sql`` next to its module. It may use the input tables by name
and the views defined in ``sql/catalog_views.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_VIEWS = Path(__file__).parent / "sql" / "catalog_views.sql"


def statement_path(query: Callable) -> Path:
    """Return the path of a query's reference SQL file. Estimates and models have no such file."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def build_reference_sql(query: Callable) -> str:
    """Build a self-contained DuckDB statement that returns the same rows as ``query``."""
    return f"{_VIEWS.read_text('utf-8')}SELECT * FROM (\n{statement_path(query).read_text('utf-8')})"
