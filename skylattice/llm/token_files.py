"""Write a corpus as compact binary files of token ids, and read them back.

Each id is replaced by its corpus-wide frequency rank, so most tokens take a single byte in the
``varbyte`` encoding. The output folder contains:

- ``ranks.u32``: the token id for each rank, as little-endian 32-bit integers.
- ``shards/*.tok``: ranges of documents in ascending ``doc_id`` order, as a sequence of frames.
- ``manifest``: a Parquet table of the shards in order, with each shard's starting token offset.

A frame consists of a header (see ``_HEADER``), one record per document (see ``_DOCUMENT_DTYPE``),
the control bytes and the data bytes. Every task attempt writes its shard under a unique name, and
the manifest is committed last, so orphaned files from lost executors are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring
from tokenizers import Tokenizer

from skylattice.llm import varbyte
from skylattice.llm.tokenizing import build_library_encoder, read_tokenizer_definition
from skylattice.llm.workers import (
    Batches,
    limit_batch_size,
    get_or_build_cached,
    map_batches,
)
from skylattice.plans.folders import new_intermediate_path
from skylattice.plans.lineage import materialize_as_parquet
from skylattice.sources.files import create_file, list_directory, qualify_path

_MAGIC = b"SLT1"
# Magic bytes, document count, token count, data size in bytes, and CRC-32 of the frame body.
_HEADER = struct.Struct("<4sIQQI")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("no_id", "?")])
_IDS_PER_FRAME = 1 << 19
_RANGE_KEY_BYTES = 64


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Tokenize ``docs``, write the shards to a new ``folder`` and return the manifest.

    ``end_id`` is appended to every document, so null or empty text yields only that token. Every
    row is written: null ``doc_id`` values sort first, and duplicates are ordered by their tokens.
    Empty input produces an empty manifest. The folder must be accessible to both Spark and Arrow.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if list_directory(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    definition = read_tokenizer_definition(tokenizer_path)
    vocab_size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
    if not 0 <= end_id <= vocab_size:
        raise ValueError(f"end_id must lie from 0 to {vocab_size}, not {end_id}")
    vocab_size = max(vocab_size, end_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")

    staged = _tokenize(docs, definition, end_id, id_dtype)
    rank_to_id = np.argsort(-_count_ids(staged, id_dtype, vocab_size), kind="stable")
    create_file(spark, f"{folder}/ranks.u32", rank_to_id.astype("<u4").tobytes())
    shards = _write_shards(
        staged, folder, id_dtype, np.argsort(rank_to_id).astype("<u4")
    )
    # There is one row per task, so this unpartitioned window stays small.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    return materialize_as_parquet(
        shards.withColumn("start", start_offset), f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id, start, token_ids, ids_crc32`` for each document in ``folder``.

    ``start`` is the document's token offset in the corpus. The checksum covers its token ids as
    little-endian 32-bit integers. Reading a corrupt or truncated shard raises an error.
    """
    folder = qualify_path(spark, folder)

    def read_shards(batches: Batches) -> Batches:
        filesystem, path = _resolve_filesystem(folder)
        with filesystem.open_input_stream(f"{path}/ranks.u32") as stream:
            rank_to_id = np.frombuffer(stream.read(), "<u4")
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            offset = shard["start"]
            with filesystem.open_input_stream(
                f"{path}/shards/{shard['file']}"
            ) as stream:
                for documents, ranks in _read_frames(stream):
                    yield _build_document_batch(
                        documents, rank_to_id.take(ranks), offset
                    )
                    offset += len(ranks)
            if offset != shard["start"] + shard["n_tokens"]:
                raise ValueError(
                    f"shard {shard['file']} is damaged: frames are missing"
                )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = spark.read.parquet(f"{folder}/manifest").repartition(num_partitions)
    schema = "doc_id long, start long, token_ids array<int>, ids_crc32 long"
    return map_batches(shards, read_shards, schema)


def _tokenize(
    docs: DataFrame, definition: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Stage ``doc_id, ids`` as Parquet so counting and encoding share one tokenization pass."""
    spark = docs.sparkSession
    definition_bc = spark.sparkContext.broadcast(definition)

    def tokenize(batches: Batches) -> Batches:
        encode = get_or_build_cached(
            ("library", definition_bc.value),
            lambda: build_library_encoder(definition_bc.value),
        )
        for batch in limit_batch_size(batches, "text"):
            id_lists = encode(batch["text"])
            end_offsets = id_lists.offsets.to_numpy()[1:]
            ids = np.insert(
                id_lists.values.to_numpy().astype(id_dtype), end_offsets, end_id
            )
            ids_per_doc = np.split(
                ids, (end_offsets + np.arange(1, len(end_offsets) + 1))[:-1]
            )
            blobs = pa.array(
                [token_ids.tobytes() for token_ids in ids_per_doc], pa.binary()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": blobs})

    schema = "doc_id long, ids binary"
    path = new_intermediate_path(spark)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    map_batches(texts, tokenize, schema).write.parquet(path, compression="zstd")
    return spark.read.schema(schema).parquet(path)


def _count_ids(staged: DataFrame, id_dtype: np.dtype, vocab_size: int) -> np.ndarray:
    """Count occurrences of each token id, collecting at most one row per vocabulary entry."""

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in limit_batch_size(batches, "ids"):
            counts += np.bincount(_flatten_ids(batch, id_dtype), minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    totals = np.zeros(vocab_size, np.int64)
    partial_counts = map_batches(
        staged.select("ids"), count_tokens, "id long, uses long"
    )
    for token_id, count in partial_counts.groupBy("id").sum("uses").collect():
        totals[token_id] = count
    return totals


def _write_shards(
    staged: DataFrame, folder: str, id_dtype: np.dtype, id_to_rank: np.ndarray
) -> DataFrame:
    id_to_rank_bc = staged.sparkSession.sparkContext.broadcast(id_to_rank)

    def write_shard(batches: Batches) -> Batches:
        frame_batches = limit_batch_size(
            batches, "ids", _IDS_PER_FRAME * id_dtype.itemsize
        )
        if (first_batch := next(frame_batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        filename = f"{partition_id:06d}-{uuid.uuid4().hex}.tok"
        shard = {
            "shard": partition_id,
            "file": filename,
            "n_docs": 0,
            "n_tokens": 0,
            "n_bytes": 0,
        }
        filesystem, path = _resolve_filesystem(folder)
        filesystem.create_dir(f"{path}/shards")
        with filesystem.open_output_stream(f"{path}/shards/{filename}") as stream:
            for batch in chain([first_batch], frame_batches):
                ids = _flatten_ids(batch, id_dtype)
                lengths = pc.binary_length(batch["ids"]).to_numpy() // id_dtype.itemsize
                frame = _encode_frame(
                    batch["doc_id"], lengths, id_to_rank_bc.value.take(ids)
                )
                shard["n_bytes"] += stream.write(frame)
                shard["n_docs"] += len(batch)
                shard["n_tokens"] += len(ids)
        yield pa.RecordBatch.from_pylist([shard])

    # Adding tokens to the partition key avoids skew from null or duplicate doc_id values. Using
    # only a prefix keeps the sampled range bounds small.
    partitioned = staged.repartitionByRange(
        "doc_id", substring("ids", 1, _RANGE_KEY_BYTES)
    )
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "ids")
    schema = "shard long, file string, n_docs long, n_tokens long, n_bytes long"
    return map_batches(sorted_docs, write_shard, schema)


def _flatten_ids(batch: pa.RecordBatch, id_dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(batch["ids"].to_pylist()), id_dtype)


def _encode_frame(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["n_tokens"] = lengths
    documents["no_id"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    control, data = varbyte.pack(ranks)
    body = documents.tobytes() + control + data
    return (
        _HEADER.pack(_MAGIC, len(documents), len(ranks), len(data), zlib.crc32(body))
        + body
    )


def _read_frames(stream: pa.NativeFile) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document records and token ranks of each frame."""
    while header := stream.read(_HEADER.size):
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise ValueError("a shard is damaged: a frame has no header")
        _, n_docs, n_ids, data_size, checksum = _HEADER.unpack(header)
        control_offset = n_docs * _DOCUMENT_DTYPE.itemsize
        data_offset = control_offset + varbyte.control_size(n_ids)
        body = stream.read(data_offset + data_size)
        if zlib.crc32(body) != checksum:
            raise ValueError("a shard is damaged: a frame fails its checksum")
        ranks = varbyte.unpack(
            body[control_offset:data_offset], body[data_offset:], n_ids
        )
        yield np.frombuffer(body, _DOCUMENT_DTYPE, n_docs), ranks


def _build_document_batch(
    documents: np.ndarray, ids: np.ndarray, start: int
) -> pa.RecordBatch:
    offsets = np.r_[0, np.cumsum(documents["n_tokens"], dtype=np.int64)]
    return pa.record_batch(
        {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["no_id"].copy()
            ),
            "start": start + offsets[:-1],
            "token_ids": pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), ids.view("<i4")
            ),
            "ids_crc32": pa.array(
                map(zlib.crc32, np.split(ids, offsets[1:-1])), pa.int64()
            ),
        }
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Spark-qualified path, which is not URL-encoded."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
