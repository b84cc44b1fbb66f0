"""Build small input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylattice.operators.graph.model import FlightGraph
from skylattice.sources.schemas import (
    BOOK_LINE_SCHEMA,
    FLIGHT_SCHEMA,
    SEARCH_WORD_SCHEMA,
    TABLE_SCHEMAS,
)

FIRST_DAY = date(2004, 1, 1)

# Year, month, day, origin, destination and distance in miles. Covers a self-loop, a source vertex,
# a sink vertex, a separate two-airport component, and a 31 December that falls in ISO week 1.
SAMPLE_FLIGHTS = [
    dict(zip(("year", "month", "dayofmonth", "origin", "dest", "distance"), values))
    for values in [
        (2007, 1, 1, "AAA", "BBB", 600),
        (2007, 1, 2, "AAA", "BBB", 600),
        (2007, 1, 8, "AAA", "BBB", 600),
        (2007, 1, 9, "AAA", "BBB", 600),
        (2007, 1, 2, "BBB", "AAA", 600),
        (2007, 1, 3, "BBB", "CCC", 500),
        (2007, 1, 4, "CCC", "AAA", 700),
        (2007, 1, 5, "AAA", "AAA", 10),
        (2007, 1, 6, "SRC", "AAA", 100),
        (2007, 12, 30, "CCC", "SNK", 500),
        (2007, 12, 31, "BBB", "CCC", 500),
        (2008, 1, 15, "XXX", "YYY", 50),
        (2008, 1, 16, "YYY", "XXX", 50),
    ]
]


def day(number: int) -> date:
    return FIRST_DAY + timedelta(days=number)


def make_flight(
    origin: str | None, dest: str | None, day_number: int = 0, **overrides: object
) -> dict:
    flight_date = day(day_number)
    date_parts = {
        "year": flight_date.year,
        "month": flight_date.month,
        "dayofmonth": flight_date.day,
    }
    return {**date_parts, "origin": origin, "dest": dest, **overrides}


def make_path_edges(n_airports: int) -> list[tuple[str, str]]:
    """Return the edges of a path graph with ``n_airports`` vertices: ``N0000``, ``N0001`` and so on."""
    return list(pairwise(f"N{n:04}" for n in range(n_airports)))


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from ``rows``, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = FLIGHT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_graph(spark: SparkSession, rows: Iterable[Mapping | Sequence]) -> FlightGraph:
    """Build a graph from flight records, ``(origin, dest)`` tuples or ``(origin, dest, day)`` tuples."""
    records = (row if isinstance(row, Mapping) else make_flight(*row) for row in rows)
    return FlightGraph.from_flights(frame(spark, records))


def make_book_lines_df(spark: SparkSession, *books: Sequence[str]) -> DataFrame:
    rows = (
        {"book_id": book_id, "line_no": line_no, "line": line}
        for book_id, lines in enumerate(books, start=1)
        for line_no, line in enumerate(lines, start=1)
    )
    return frame(spark, rows, BOOK_LINE_SCHEMA)


def search_words(spark: SparkSession, *words: str | None) -> DataFrame:
    rows = (
        {"word_id": word_id, "word": word}
        for word_id, word in enumerate(words, start=1)
    )
    return frame(spark, rows, SEARCH_WORD_SCHEMA)


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(
    data_dir: str, table_name: str, columns: list[str] | None = None
) -> list[dict]:
    return pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=columns
    ).to_pylist()
