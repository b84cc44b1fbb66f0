import pytest

from skylattice.operators.graph import queries
from skylattice.operators.graph.communities import label_propagation
from skylattice.operators.graph.converged_pagerank import (
    ITERATIONS_PER_CHECKPOINT,
    NotConverged,
    converged_pagerank,
)
from skylattice.operators.graph.pagerank import pagerank, personalized_pagerank
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.tables import SAMPLE_FLIGHTS, make_graph, read_rows

# PageRank converges slowly on a directed cycle, with both power iteration and extrapolation.
CYCLE_WITH_SOURCE_EDGES = [(f"R{n}", f"R{(n + 1) % 12}") for n in range(12)] + [
    ("FEEDER", "R0")
]


def test_pagerank_with_source_sink_and_self_loop(spark):
    ranks = dict(collect_rows(pagerank(make_graph(spark, SAMPLE_FLIGHTS))))
    expected = {"XXX": 1.439963, "YYY": 1.439963, "AAA": 1.324142, "BBB": 1.128147}
    expected |= {"CCC": 0.862571, "SNK": 0.589220, "SRC": 0.215994}
    assert ranks == pytest.approx(expected, abs=1e-6)


def test_pagerank_options(spark):
    graph = make_graph(spark, [("A", "B")])
    assert_rows(
        pagerank(graph, reset_probability=0.5, iterations=1),
        [("A", 2 / 3), ("B", 4 / 3)],
    )
    with pytest.raises(ValueError, match="reset_probability"):
        pagerank(graph, reset_probability=0)


def test_personalized_pagerank_from_source_airport(spark):
    ranks_df = personalized_pagerank(
        make_graph(spark, [("A", "B"), ("B", "C")]), "B", iterations=2
    )
    assert_rows(ranks_df, [("A", 0.0), ("B", 1 / 1.85), ("C", 0.85 / 1.85)])


def test_label_propagation_oscillates(spark):
    graph = make_graph(spark, SAMPLE_FLIGHTS)
    expected = {"AAA": "BBB", "CCC": "BBB", "BBB": "AAA", "SNK": "AAA", "SRC": "AAA"}
    assert dict(collect_rows(label_propagation(graph))) == expected | {
        "XXX": "YYY",
        "YYY": "XXX",
    }
    assert dict(collect_rows(label_propagation(graph, iterations=6)))["XXX"] == "XXX"


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_converged_pagerank_solves_linear_system(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = brute_force.exact_pagerank(
        brute_force.extract_edges(read_rows(data_dir, "flight_network"))
    )
    ranks = dict(collect_rows(queries.pagerank_converged(spark, data_dir)))
    assert ranks == pytest.approx(exact, rel=0.001)


def test_converged_pagerank_resumes_from_latest_checkpoint(spark, tmp_path):
    def list_checkpoints():
        return sorted(path.name for path in (tmp_path / "_commits").glob("*/[0-9]*"))

    with pytest.raises(NotConverged):
        converged_pagerank(
            make_graph(spark, CYCLE_WITH_SOURCE_EDGES), str(tmp_path), max_iterations=1
        )
    (first_checkpoint,) = list_checkpoints()
    # Simulate a crash partway through writing the next checkpoint, using dummy file content.
    partial_dir = (
        tmp_path / f"batch={2 * ITERATIONS_PER_CHECKPOINT}" / "attempt=crashed"
    )
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.parquet").write_text("cut off")

    ranks = dict(
        collect_rows(
            converged_pagerank(
                make_graph(spark, CYCLE_WITH_SOURCE_EDGES), str(tmp_path)
            )
        )
    )
    assert ranks == pytest.approx(
        brute_force.exact_pagerank(CYCLE_WITH_SOURCE_EDGES), rel=0.001
    )
    checkpoints = list_checkpoints()
    assert first_checkpoint in checkpoints and len(checkpoints) > 2

    converged_pagerank(
        make_graph(spark, CYCLE_WITH_SOURCE_EDGES), str(tmp_path), max_iterations=1
    )
    assert len(list_checkpoints()) == len(checkpoints) + 1


def test_converged_pagerank_accepts_checkpoints_from_older_graph(spark, tmp_path):
    converged_pagerank(make_graph(spark, [("A", "B"), ("GONE", "A")]), str(tmp_path))
    edges = [("A", "B"), ("A", "NEW"), ("B", "NEW")]
    ranks = dict(
        collect_rows(converged_pagerank(make_graph(spark, edges), str(tmp_path)))
    )
    assert ranks == pytest.approx(brute_force.exact_pagerank(edges), rel=0.001)
