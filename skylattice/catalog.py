"""Registry of built-in batch queries. Each takes a session and a directory of Parquet tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skylattice.operators.graph import queries as graph
from skylattice.operators.operations import queries as operations
from skylattice.operators.quality import queries as quality
from skylattice.operators.text import queries as text
from skylattice.operators.traffic import queries as traffic

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (traffic, operations, quality, graph, text)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
