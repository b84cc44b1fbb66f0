import pytest

import corpus_pipeline
from skylattice.llm.queries import read_documents
from skylattice.plans.lineage import materialize_as_parquet
from tests.llm.samples import EDGE_CASE_TEXTS, prose, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark):
    clean = [(i, prose(i), None, "hot" if i < 30 else "calm") for i in range(40)]
    clean += [(i, prose(i), "en", None) for i in range(40, 48)]
    clean += [(None, prose(48), None, None), (49, prose(49, 50_000), None, None)]
    low_quality = [
        (100 + i, text, "en", "hot") for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    exact_dups = [clean[0], (-1, *clean[1][1:])]
    near_dups = [(200, clean[2][1].replace(" ", "  ").capitalize(), "en", "hot")]
    docs = with_conflicting_columns(
        spark.createDataFrame(clean + low_quality + exact_dups + near_dups, SCHEMA)
    )

    ids_by_stage, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_as_parquet(stage(spark, docs, "unused"))
        ids_by_stage.append(
            sorted((row.doc_id for row in docs.select("doc_id").collect()), key=str)
        )
    for ids, rows in zip(
        ids_by_stage, (clean + exact_dups + near_dups, clean + near_dups, clean)
    ):
        assert ids == sorted((row[0] for row in rows), key=str)
    # With weights 17:10:10, the hot source gets 18 slots before another source runs out of rows.
    dropped_ids = set(ids_by_stage[2]) - set(ids_by_stage[3])
    assert len(dropped_ids) == 12 and dropped_ids < set(range(30))
    assert ids_by_stage[4] == ids_by_stage[3]


def test_mix_includes_all_single_document_sources(spark):
    docs = spark.createDataFrame(
        [(i, prose(i), None, f"source {i}") for i in range(7)], SCHEMA
    )
    assert corpus_pipeline.mix(spark, docs, "unused").count() == 7


@pytest.mark.usefixtures("unmerged_partitions")
def test_encoding_preserves_mix_order(spark):
    rows = [(i, prose(i, 20 + i), None, f"source {i % 3}") for i in range(120)]
    mixed = corpus_pipeline.mix(
        spark, materialize_as_parquet(spark.createDataFrame(rows, SCHEMA)), "unused"
    )
    expected = [row.doc_id for row in mixed.collect()]
    encoded = corpus_pipeline.encode(spark, materialize_as_parquet(mixed), "unused")
    assert [row.doc_id for row in encoded.orderBy("mix_order").collect()] == expected


def test_run_on_sample_data(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert len(rows) / read_documents(spark, sample_dir).count() == pytest.approx(
        0.75, abs=0.1
    )
    assert len({row.doc_id for row in rows}) == len(rows)
    assert all(
        row.n_tokens == len(row.token_ids) == len(row.decoded.split(" "))
        for row in rows
    )


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
