"""Combine captioned report sections into a single DataFrame and print them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from skylattice.plans.lineage import checkpoint
from skylattice.sources.flight_csv import CsvLoadResult

# Number of leading rows used to compute column widths; longer cells in later rows overflow.
_ALIGNED_ROWS = 1000


@dataclass(frozen=True)
class Section:
    """A single result set within a report.

    ``columns`` maps each report column the section uses to a column of ``rows``. Printed rows are
    sorted by the ``falling`` (descending) or ``rising`` (ascending) column, if set, and then by all
    columns in order.
    """

    name: str
    caption: str
    rows: DataFrame
    columns: dict[str, str]
    falling: str | None = None
    rising: str | None = None


def combine_sections(
    sections: Sequence[Section], col_types: dict[str, str]
) -> DataFrame:
    """Union and checkpoint all sections, returning ``section`` and the columns in ``col_types``."""

    def align_schema(section: Section) -> DataFrame:
        return section.rows.selectExpr(
            f"'{section.name}' AS section",
            *(
                f"cast({section.columns.get(name, 'NULL')} AS {data_type}) AS {name}"
                for name, data_type in col_types.items()
            ),
        )

    return checkpoint(reduce(DataFrame.union, map(align_schema, sections)))


def print_sections(report_df: DataFrame, sections: Sequence[Section]) -> None:
    """Print all rows of a combined report, sorting in Spark and fetching one partition at a time."""
    section_position = array_position(
        lit([section.name for section in sections]), col("section")
    )
    sort_cols = [key for section in sections for key in _build_sort_columns(section)]
    groups = groupby(
        report_df.orderBy(section_position, *sort_cols).toLocalIterator(),
        lambda row: row.section,
    )
    group_name, group_rows = next(groups, (None, ()))
    for section in sections:
        section_rows = group_rows if group_name == section.name else ()
        values = ([row[column] for column in section.columns] for row in section_rows)
        print_table(section.caption, list(section.columns.values()), values)
        if group_name == section.name:
            group_name, group_rows = next(groups, (None, ()))


def print_table(
    caption: str, header: Sequence[str], rows: Iterable[Sequence[object]]
) -> None:
    """Print a caption and any number of rows in aligned columns."""
    formatted_rows = (list(map(_format_cell, row)) for row in rows)
    buffered_rows = [header, *islice(formatted_rows, _ALIGNED_ROWS)]
    widths = [max(map(len, column)) for column in zip(*buffered_rows)]
    print(f"\n{caption}")
    for row in chain(buffered_rows, formatted_rows):
        print(
            "  "
            + "  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip()
        )


def print_rejects(load_result: CsvLoadResult) -> None:
    """Print the number of rejected CSV lines and their quarantine path."""
    print_table(
        "Rejected CSV lines",
        ["lines", "stored_in"],
        [(load_result.rejected, load_result.rejects_path)],
    )


def _format_cell(value: object) -> str:
    if isinstance(value, float):
        return f"{value:.0f}" if value.is_integer() else f"{value:.6g}"
    return "null" if value is None else str(value)


def _build_sort_columns(section: Section) -> list[Column]:
    def build_sort_key(col_name: str) -> Column:
        return expr(f"if(section = '{section.name}', {col_name}, NULL)")

    descending_keys = (
        [build_sort_key(section.falling).desc()] if section.falling else []
    )
    ascending_cols = (
        [section.rising, *section.columns] if section.rising else section.columns
    )
    return [
        *descending_keys,
        *(build_sort_key(name).asc_nulls_last() for name in ascending_cols),
    ]
