import hashlib
import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skylattice.llm.bpe import BpeModel, bpe_decode, bpe_encode, merge_symbols
from skylattice.llm.queries import bpe_round_trip
from skylattice.llm.tokenizing import read_tokenizer_definition, resolve_tokenizer_path
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def model(path):
    return BpeModel(read_tokenizer_definition(path))


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_merges_lowest_rank_first_then_leftmost():
    ranks = {(1, 2): 0, (0, 1): 1, (0, 0): 2, (5, 5): 3}
    merged_ids = [3, 4, 5, 6]
    assert merge_symbols([0, 1, 2], ranks, merged_ids) == [0, 3]
    assert merge_symbols([0] * 7, ranks, merged_ids) == [6, 5, 0]
    assert merge_symbols([], ranks, merged_ids) == []


@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text("ab 's\nΣ\u0301<|>1."), max_size=5))
def test_round_trip_matches_reference_tokenizer(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    actual = zip(ids.to_pylist(), model.decode(ids).to_pylist())
    assert list(actual) == [round_trip(library, text) for text in texts]


def test_edge_case_rows(spark, path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>",
        "ab" * 50_000,
    ]
    rows = [*enumerate([*texts, prose(1, 50_000)]), (None, "twice"), (None, "twice")]
    encoded = bpe_encode(
        with_conflicting_columns(make_documents_df(spark, rows)),
        path,
        with_decoded=True,
    )
    expected = [(doc_id, *round_trip(library, text)) for doc_id, text in rows]
    assert_rows(encoded, expected)
    assert_rows(
        bpe_decode(encoded, path), [(doc_id, text) for doc_id, _, text in expected]
    )


def test_decoding_skips_null_and_unknown_ids(spark, path, library):
    rows = [(1, None), (2, [500, None, -1, 10**6, 127, 501]), (3, [])]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids array<int>").coalesce(
        1
    )
    assert_rows(
        bpe_decode(encoded, path),
        [(1, ""), (2, library.decode([500, 127, 501])), (3, "")],
    )


def test_rejects_unsupported_options(path):
    spec = json.loads(read_tokenizer_definition(path))
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BpeModel(json.dumps(spec))


def test_query_on_sample_data(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc in read_rows(sample_dir):
        ids, decoded = round_trip(tokenizer, doc["text"])
        texts = (" ".join(map(str, ids)), decoded)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_rows(bpe_round_trip(spark, sample_dir), expected)


def test_empty_table(spark, path):
    assert (
        bpe_decode(bpe_encode(make_documents_df(spark, []), path), path).collect() == []
    )


def test_keeps_passthrough_columns_unless_they_conflict_with_output(
    spark, path, library
):
    rows = [(1, "Two words"), (None, None)]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "0 AS token_ids"
    )
    encoded = bpe_encode(docs, path, carried=["a.b", "c`d", "token_ids", "doc_id"])
    assert encoded.columns == ["doc_id", "a.b", "c`d", "token_ids"]
    assert_rows(
        encoded, [(i, "a.b", "c`d", round_trip(library, text)[0]) for i, text in rows]
    )
