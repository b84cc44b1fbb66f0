"""Tests for source readers and batch tables. All malformed input files are synthetic."""

import bz2

import pytest
from pyspark.sql.types import StructType

from skylattice.sources.batch_table import BatchTable, DayPartitionedTable, UpsertTable
from skylattice.sources.flight_csv import (
    read_flight_csv,
    scan_flight_csv,
    write_flight_csv,
)
from skylattice.sources.schemas import FLIGHT_SCHEMA, NETWORK_SCHEMA
from skylattice.sources.tables import read_table
from skylattice.sources.text_files import read_lines
from tests.compare import assert_rows, collect_rows
from tests.tables import make_flight, frame


def test_csv_round_trip_preserves_schema_and_rows(spark, sample_dir, tmp_path):
    flights = read_table(spark, sample_dir, "flight_history")
    write_flight_csv(flights, f"{tmp_path}/csv")
    reloaded = read_flight_csv(spark, f"{tmp_path}/csv")
    assert reloaded.schema == FLIGHT_SCHEMA
    assert_rows(reloaded, collect_rows(flights))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    flights = frame(spark, [make_flight(" A ", 'a,"b\\', tailnum="two\nlines"), {}])
    write_flight_csv(flights, f"{tmp_path}/csv", compression="gzip")
    assert_rows(
        read_flight_csv(spark, f"{tmp_path}/csv", multiline=True), collect_rows(flights)
    )


def test_resolves_columns_by_name_in_compressed_csv(spark, tmp_path):
    path = tmp_path / "flights.csv.bz2"
    content = (
        b"DEST,Remark,Distance,origin,Year\nB,x,NA,A,2007\n,x,12,NA,\nB,x,1,A,n/a\n"
    )
    path.write_bytes(bz2.compress(content))
    assert_rows(
        read_flight_csv(spark, str(path), NETWORK_SCHEMA),
        [
            (2007, None, None, None, "A", "B", None),
            (None, None, None, None, None, None, 12),
        ],
    )


def test_skips_repeated_header_rows(spark, tmp_path):
    (tmp_path / "joined.csv").write_text(
        "Origin,Year\nA,2007\nOrigin,Year\nOrigin,NA\n"
    )
    flights = read_flight_csv(spark, str(tmp_path)).select("origin", "year")
    assert_rows(flights, [("A", 2007), ("Origin", None)])


@pytest.mark.parametrize("multiline", [False, True])
def test_every_data_line_is_either_loaded_or_rejected(spark, tmp_path, multiline):
    expected_rejects = {
        "2003,A,B": ("wrong_field_count", None),
        "2003,A,B,6002003,C,D,700": ("wrong_field_count", None),
        "YEAR,ORIGIN,DEST,DISTANCE": ("stray_header", None),
        '2003,"A,1",B,600.0': ("bad_integer", "distance"),
        "2003,A,B, 12": ("bad_integer", "distance"),
        "200300000000,A,B,x": ("bad_integer", "year"),
    }
    header = "Year,Origin,Dest,Distance"
    valid_lines = ['2003,"A,""1",B,+600', "NA,C,,"]
    (tmp_path / "flights.csv").write_text(
        "\n".join([header, *expected_rejects, "", header, *valid_lines]) + "\n"
    )
    scanned = scan_flight_csv(spark, str(tmp_path), multiline=multiline)
    rejects = scanned.filter("reject IS NOT NULL").select("reject.*").collect()
    assert {
        row.line: (row.reason, row.bad_column) for row in rejects
    } == expected_rejects
    assert all(row.file.endswith("flights.csv") for row in rejects)
    flights = read_flight_csv(spark, str(tmp_path), multiline=multiline)
    assert_rows(flights.select("origin", "distance"), [('A,"1', 600), ("C", None)])
    assert flights.count() + len(rejects) == len(expected_rejects) + len(valid_lines)


def test_rejects_malformed_rows_regardless_of_selected_columns(spark, tmp_path):
    (tmp_path / "flights.csv").write_text(
        'Year,Origin,Distance\n2003,A,x\n2003,B,""\n2003,"",1\n'
    )
    assert_rows(
        read_flight_csv(spark, str(tmp_path)).select("origin"), [("B",), (None,)]
    )
    bad_columns = scan_flight_csv(spark, str(tmp_path)).select("reject.bad_column")
    assert_rows(bad_columns, [("distance",), (None,), (None,)])


def test_detects_header_rows_without_integer_columns(spark, tmp_path):
    (tmp_path / "routes.csv").write_text(
        'Origin,Dest\nA,B\n"Origin","Dest"\nORIGIN,DEST\n'
    )
    scanned = scan_flight_csv(spark, str(tmp_path)).select("origin", "reject.reason")
    assert_rows(scanned, [("A", None), ("ORIGIN", "stray_header")])
    assert read_flight_csv(spark, str(tmp_path)).count() == 1


def test_raises_on_mismatched_headers_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Origin,Dest\nA,B\n")
    (tmp_path / "b.csv").write_text("Dest,Origin\nA,B\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_flight_csv(spark, str(tmp_path)).collect()


def test_raises_on_missing_header(spark, tmp_path):
    (tmp_path / "flights.csv").write_text("2007,1,1\n")
    with pytest.raises(ValueError, match="no header"):
        read_flight_csv(spark, str(tmp_path))


def test_read_lines_handles_mixed_line_endings_and_strips_bom(spark, tmp_path):
    (tmp_path / "book.txt").write_bytes("\ufeffaño\r\n\rb \n\nlast".encode())
    lines = [row.line for row in read_lines(spark, str(tmp_path)).collect()]
    assert lines == ["año", "", "b ", "", "last"]


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert collect_rows(table.read()) == []
    spark.range(50).write.parquet(f"{tmp_path}/batch=0/attempt=unfinished")
    assert table.append(spark.range(1), 0)
    assert not table.append(spark.range(9), 0)
    assert table.append(spark.range(0), 1)
    assert table.append(spark.range(5, 6), 10)
    assert_rows(table.read(), [(0, 0), (5, 10)])
    assert_rows(table.read(last=9), [(0, 0)])
    assert_rows(table.read_batch(10), [(5,)])


def test_day_partition_read_scans_bounded_number_of_directories(spark, tmp_path):
    table = DayPartitionedTable(
        spark, str(tmp_path), StructType.fromDDL("id int, day int"), max_parts=3
    )
    expected = []
    for batch_id in (*range(8), 300, 301, 1000):
        days = [-1, batch_id // 2]
        batch_df = spark.sql(
            f"SELECT {batch_id} AS id, explode(array({days[0]}, {days[1]})) AS day"
        )
        for _ in range(2):
            table.append(batch_df, batch_id, days)
        expected += [(batch_id, day) for day in days]
        assert (
            len({path.split("/attempt")[0] for path in table.read([-1]).inputFiles()})
            <= 3
        )
    with pytest.raises(Exception, match="simulated crash"):
        table.append(
            batch_df.selectExpr("int(raise_error('simulated crash')) AS id", "day"),
            1001,
            [0],
        )
    assert_rows(table.read(), expected)
    assert_rows(table.read([0]), [(0, 0), (1, 0)])
    assert_rows(table.read(last=4), expected[:10])
    assert_rows(table.read_batch(3), [(3, -1), (3, 1)])


def test_compaction_limits_batches_merged_on_read(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "total bigint")
    table = UpsertTable(
        batch_table, lambda df: df.selectExpr("sum(total) AS total"), compact_every=2
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        table.upsert(spark.sql(f"SELECT {10**batch_id}L AS total"), batch_id)
    assert collect_rows(table.read()) == [(111_111,)]
    assert collect_rows(batch_table.read_batch(4)) == [(11_111,)]
