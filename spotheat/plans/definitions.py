"""Reference SQL for the queries, to run in DuckDB with the input tables registered by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_COMMON_SQL_PATH = Path(__file__).with_name("common.sql")


def load_sql_definition(query: Callable) -> str | None:
    """Load the adjacent ``.sql`` file named after ``query`` and prepend the common SQL; return None if missing."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    common_sql, query_sql = (
        file.read_text(encoding="utf-8") for file in (_COMMON_SQL_PATH, path)
    )
    return f"{common_sql}SELECT * FROM (\n{query_sql})"
