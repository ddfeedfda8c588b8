"""Reference SQL queries for validating Spark job results against DuckDB.

Each job's query is in the ``sql`` directory next to its module. Queries read the input tables
by name and may use the common table expressions in ``plans/sql/shared_tables.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_TABLES_PATH = Path(__file__).parent / "plans" / "sql" / "shared_tables.sql"


def sql_for(job: Callable) -> str | None:
    """Return the reference query for ``job`` with the shared CTEs, or ``None`` if it has none."""
    sql_path = (
        Path(inspect.getfile(inspect.unwrap(job))).parent
        / "sql"
        / f"{job.__name__}.sql"
    )
    if not sql_path.exists():
        return None
    shared_ctes = _SHARED_TABLES_PATH.read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{sql_path.read_text(encoding='utf-8')})"
