"""End-to-end tests for report jobs and other CLI commands, covering printed and persisted output."""

import csv

import pytest

from skylattice.catalog import QUERIES
from skylattice.cli import main
from skylattice.jobs import flight_report
from skylattice.jobs.sections import Section, combine_sections, print_sections
from tests.compare import assert_rows, collect_rows
from tests.stages import collect_stage_metrics
from tests.tables import SAMPLE_FLIGHTS

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def flight_files(tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    with open(input_dir / "flights.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, SAMPLE_FLIGHTS[0])
        writer.writeheader()
        writer.writerows(SAMPLE_FLIGHTS)
    return str(input_dir)


def parse_printed_tables(capsys):
    """Return each printed table's rows with whitespace normalized, skipping the caption and header."""
    tables = capsys.readouterr().out.strip().split("\n\n")
    return [
        [" ".join(line.split()) for line in table.splitlines()[2:]] for table in tables
    ]


def test_flight_report(spark, flight_files, tmp_path, capsys):
    main(["flight-report", flight_files, "--output", f"{tmp_path}/report"])
    *tables, rejects = parse_printed_tables(capsys)
    assert rejects == ["0 null"]
    assert tables == [
        ["AAA BBB 4", "BBB CCC 2", "AAA AAA 1", "BBB AAA 1", "CCC AAA 1"],
        ["1 CCC 11", "12 BBB 2"],
        ["1 AAA 2", "12 BBB 2"],
        ["1 SRC 100", "12 BBB 500"],
        ["1 11", "12 2"],
        [
            "AAA 1 9",
            "BBB 1 6",
            "BBB 12 1",
            "CCC 1 2",
            "CCC 12 2",
            "SNK 12 1",
            "SRC 1 1",
        ],
        [],
        ["AAA BBB 2"],
    ]
    assert spark.read.parquet(f"{tmp_path}/report").count() == sum(map(len, tables))


def test_graph_report(flight_files, capsys):
    main(["graph-report", flight_files])
    *results, long_flights, triangles, rejects = parse_printed_tables(capsys)
    assert rejects == ["0 null"]
    assert results == [
        ["7"],
        ["13"],
        ["AAA", "BBB", "CCC", "SNK", "SRC", "XXX", "YYY"],
        ["AAA 4", "BBB 4", "CCC 2", "SNK 1", "XXX 1"],
        ["AAA 5", "BBB 3", "CCC 2", "SRC 1", "XXX 1"],
        ["AAA 0.8", "CCC 1", "XXX 1", "YYY 1", "BBB 1.33333"],
        ["XXX YYY", "YYY XXX", "AAA BBB", "CCC BBB", "BBB AAA"],
        ["XXX XXX", "YYY XXX", "SRC SRC", "SNK SNK", "AAA AAA"],
        ["6"],
        ["7"],
    ]
    assert (len(long_flights), len(triangles)) == (2, 5)


def test_text_report(tmp_path, capsys):
    (tmp_path / "book.txt").write_text("¡Molino, MOLINO! molinos\n\n", encoding="utf-8")
    main(["text-report", str(tmp_path), "Molino"])
    assert (
        capsys.readouterr().out == "Lines: 2\nTokens: 4\nOccurrences of 'Molino': 2\n"
    )


def test_long_section_is_not_truncated(spark, capsys):
    airports_df = spark.range(2500).selectExpr(
        "format_string('A%04d', 2499 - id) AS id"
    )
    sections = [
        Section("none", "Nothing", airports_df.limit(0), {"airport": "id"}),
        Section("airports", "Airports", airports_df, {"airport": "id"}),
    ]
    print_sections(combine_sections(sections, {"airport": "string"}), sections)
    assert parse_printed_tables(capsys) == [[], [f"A{i:04}" for i in range(2500)]]


def test_report_counts_and_quarantines_malformed_lines(
    spark, flight_files, tmp_path, capsys
):
    with open(f"{flight_files}/flights.csv", "a") as file:
        # Append a synthetic truncated line.
        file.write("2007,1,1,AAA,B\n")
    main(["flight-report", flight_files, "--rejects", f"{tmp_path}/rejects"])
    tables = parse_printed_tables(capsys)
    assert (tables[4], tables[-1]) == (["1 11", "12 2"], [f"1 {tmp_path}/rejects"])
    assert spark.read.parquet(f"{tmp_path}/rejects").first().line == "2007,1,1,AAA,B"


def test_flight_report_scans_input_once(spark, flight_files):
    with open(f"{flight_files}/flights.csv", "a") as file:
        file.write("2007,1,1,AAA,BBB,600\n" * 5000)
    stages = collect_stage_metrics(
        spark, lambda: flight_report.run(spark, flight_files)
    )
    assert 5000 < sum(stage.rows_read for stage in stages) < 5500


def test_flight_report_preserves_duplicate_rejects_and_null_keys(
    spark, flight_files, tmp_path, capsys
):
    with open(f"{flight_files}/flights.csv", "a") as file:
        # Append synthetic malformed and all-null records.
        file.write(
            "2007,1,1,AAA,B\n" * 3 + "NA,NA,NA,NA,NA,NA\n" * 2 + "x,NA,NA,NA,NA,NA\n"
        )
    flight_report.run(spark, flight_files, rejects=f"{tmp_path}/rejects")
    tables = parse_printed_tables(capsys)
    assert (tables[4], tables[-1]) == (
        ["1 11", "12 2", "null 2"],
        [f"4 {tmp_path}/rejects"],
    )
    assert tables[0][:3] == ["AAA BBB 4", "BBB CCC 2", "null null 2"]
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects").drop("file")
    truncated_row = ("2007,1,1,AAA,B", "wrong_field_count", None)
    assert_rows(
        rejects_df, [*[truncated_row] * 3, ("x,NA,NA,NA,NA,NA", "bad_integer", "year")]
    )


def test_query_writes_tables_and_result(spark, odd_dir, tmp_path):
    store_dir = f"{tmp_path}/graph"
    output_dir = f"{tmp_path}/result"
    main(
        ["query", "graph_edges", odd_dir, "--store", store_dir, "--output", output_dir]
    )
    assert_rows(
        spark.read.parquet(output_dir),
        collect_rows(spark.read.parquet(f"{store_dir}/edges")),
    )


def test_files_with_different_headers_load_into_one_typed_table(
    spark, tmp_path, capsys
):
    (tmp_path / "a.csv").write_text(
        "N,Code,a.b,n\n+07,x,NA,ignored\n\nN,Code,a.b,n\n1,2\n"
    )
    (tmp_path / "b.csv").write_text("Miles,N\n1.5,7\n1e1,3000000000\n")
    main(["load-csv", f"{tmp_path}/*.csv", f"{tmp_path}/load"])
    loaded_df = spark.read.parquet(f"{tmp_path}/load/table")
    assert (
        loaded_df.schema.simpleString()
        == "struct<a.b:string,code:string,miles:double,n:bigint>"
    )
    assert_rows(
        loaded_df,
        [(None, "x", None, 7), (None, None, 1.5, 7), (None, None, 10.0, 3 * 10**9)],
    )
    (rejected,) = spark.read.parquet(f"{tmp_path}/load/quarantine").collect()
    assert (rejected.file[-5:], rejected.line, rejected.reason) == (
        "a.csv",
        "1,2",
        "too_few_fields",
    )
    assert "n bigint 0 2 3000000014" in parse_printed_tables(capsys)[0]


def test_stream_processes_existing_files(spark, flight_files, tmp_path):
    main(
        [
            "stream",
            "flight-load",
            flight_files,
            f"{tmp_path}/job",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(SAMPLE_FLIGHTS)


def test_list_describes_every_query(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(QUERIES)


@pytest.mark.parametrize(
    "argv",
    [
        ["query", "no_such_query", "data"],
        ["query", "top_routes", "data", "--store", "tables"],
        ["stream", "keyword-watch", "landing", "job"],
    ],
)
def test_rejects_invalid_arguments(argv):
    with pytest.raises(SystemExit):
        main(argv)
