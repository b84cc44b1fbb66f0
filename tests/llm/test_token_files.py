import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from skylattice.llm import varbyte
from skylattice.llm.queries import TOKENIZER, token_file_index
from skylattice.llm.token_files import read_token_files, write_token_files
from skylattice.llm.tokenizing import resolve_tokenizer_path
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_rows,
    with_conflicting_columns,
)


def expected_rows(ordered_rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    offset = 0
    for doc_id, text in ordered_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc_id, offset, ids, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        offset += len(ids)


def write(docs_df, output_dir):
    return write_token_files(
        docs_df, str(output_dir), resolve_tokenizer_path(TOKENIZER), end_id=1
    )


def test_control_bytes_encode_value_lengths():
    control, data = varbyte.pack(np.array([255, 256, 1 << 16, 1 << 24, 0]))
    assert control == bytes([0b11_10_01_00, 0])
    assert data == bytes([255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 0])
    with pytest.raises(ValueError, match="do not match"):
        varbyte.unpack(control, data[:-1], 5)


@given(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1)))
def test_varbyte_round_trips_uint32_values(values):
    packed = varbyte.pack(np.array(values, np.uint32))
    assert varbyte.unpack(*packed, len(values)).tolist() == values


@pytest.mark.usefixtures("unmerged_partitions")
def test_edge_case_rows_round_trip_across_shards_and_frames(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "7 " * 600_000, *map(prose, range(40))]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    output_dir = tmp_path / "token files"
    manifest = write(
        with_conflicting_columns(make_documents_df(spark, reversed(rows))), output_dir
    ).collect()
    assert len(manifest) > 1
    # Simulate a partial shard left by a lost executor.
    (output_dir / "shards" / "000000-unfinished.tok").write_bytes(b"SLT1")
    expected = list(expected_rows(rows))
    assert_rows(read_token_files(spark, str(output_dir)), expected)

    token_counts = Counter(token for _, _, ids, _ in expected for token in ids)
    counts_by_rank = [
        token_counts[token] for token in np.fromfile(output_dir / "ranks.u32", "<u4")
    ]
    assert counts_by_rank == sorted(counts_by_rank, reverse=True)
    assert sum(shard.n_bytes for shard in manifest) < 1.3 * token_counts.total()


def test_whitespace_preserving_tokenizer_round_trips_text(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    write_token_files(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)),
        str(tmp_path),
        tokenizer_path,
        end_id=50256,
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    texts = Tokenizer.from_file(tokenizer_path).decode_batch(
        [row.token_ids for row in rows]
    )
    assert texts == [text or "" for text in EDGE_CASE_TEXTS]


@pytest.mark.parametrize("keep_bytes", [0, 10, -1])
def test_truncated_shard_raises(spark, tmp_path, keep_bytes):
    shard = (
        tmp_path
        / "shards"
        / write(make_documents_df(spark, [(1, prose(1))]), tmp_path).first().file
    )
    shard.write_bytes(shard.read_bytes()[:keep_bytes])
    with pytest.raises(PySparkException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = sorted((doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir))
    expected = [
        (doc_id, offset, len(ids), crc)
        for doc_id, offset, ids, crc in expected_rows(rows)
    ]
    assert_rows(token_file_index(spark, sample_dir), expected)


def test_empty_table_round_trips_and_overwrite_raises(spark, tmp_path):
    assert write(make_documents_df(spark, []), tmp_path).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write(make_documents_df(spark, []), tmp_path)


@pytest.mark.usefixtures("unmerged_partitions")
def test_null_doc_ids_do_not_skew_shards(spark, tmp_path):
    docs_df = make_documents_df(spark, [(None, prose(seed, 5)) for seed in range(400)])
    shard_sizes = [shard.n_docs for shard in write(docs_df, tmp_path).collect()]
    assert sum(shard_sizes) == 400 and max(shard_sizes) < 100
