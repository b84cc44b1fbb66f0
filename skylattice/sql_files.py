"""Load the reference SQL for a query.

Queries with an exact result have a DuckDB statement in their package's ``sql`` directory. It is
written for clarity rather than scale, and tests compare its result with the query's.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def load_reference_sql(query: Callable) -> str:
    """Load the DuckDB statement that returns the same rows as ``query``."""
    sql_dir = Path(inspect.getfile(query)).parent / "sql"
    return (sql_dir / f"{query.__name__}.sql").read_text(encoding="utf-8")
