"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizers`` file.

The file's normalizer and pre-tokenizer split the text into words; this module implements merging
and decoding. Encoding and decoding are map-only jobs that broadcast only the tokenizer file.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from skylattice.llm.columns import column, columns_except
from skylattice.llm.tokenizing import (
    ID_LIST_TYPE,
    TextEncoder,
    ignores_whitespace,
    read_tokenizer_definition,
)
from skylattice.llm.workers import (
    Batches,
    limit_batch_size,
    get_or_build_cached,
    map_batches,
)

_REMOVED_SYMBOL = -1
_IDS_PER_BATCH = 1 << 20


def bpe_encode(
    docs: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Encode each row as ``doc_id, token_ids``, optionally adding the ``decoded`` text.

    Null and empty texts produce no token ids. Special tokens in the text are encoded, but none are
    added. Document ids are passed through, including nulls and duplicates. The ``carried`` columns
    are also passed through, except for ``text`` and any that collide with an output column name.
    """
    tokenizer_broadcast = _broadcast_tokenizer(docs, tokenizer_path)

    def encode_batches(batches: Batches) -> Batches:
        model = _get_cached_model(tokenizer_broadcast)
        encoded_batches = (
            batch.drop_columns("text").append_column(
                "token_ids", model.encode(batch["text"])
            )
            for batch in limit_batch_size(batches, "text")
        )
        for batch in limit_batch_size(encoded_batches, "token_ids", _IDS_PER_BATCH):
            if with_decoded:
                batch = batch.append_column("decoded", model.decode(batch["token_ids"]))
            yield batch

    added_col_types = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if with_decoded else {}
    )
    passthrough_cols = columns_except(
        docs.select(*map(column, carried)), "doc_id", "text", *added_col_types
    )
    # Use temporary aliases: Spark cannot pass a column to Python if its name has a dot or backtick.
    aliased_cols = (
        column(name).alias(f"carried_{index}")
        for index, name in enumerate(passthrough_cols)
    )
    input_df = docs.select(column("doc_id").cast("long"), *aliased_cols, "text")
    schema = ", ".join(
        [input_df.drop("text").schema.toDDL(), *map(" ".join, added_col_types.items())]
    )
    return map_batches(input_df, encode_batches, schema).toDF(
        "doc_id", *passthrough_cols, *added_col_types
    )


def bpe_decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each ``doc_id, token_ids`` row into ``doc_id, decoded``.

    Null and unknown token ids are skipped, and a null list decodes to an empty string.
    """
    tokenizer_broadcast = _broadcast_tokenizer(encoded_df, tokenizer_path)

    def decode_batches(batches: Batches) -> Batches:
        model = _get_cached_model(tokenizer_broadcast)
        for batch in limit_batch_size(batches, "token_ids", _IDS_PER_BATCH):
            decoded = model.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    input_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", "token_ids")
    return map_batches(input_df, decode_batches, "doc_id long, decoded string")


def merge_symbols(
    word: Sequence[int],
    merge_ranks: Mapping[tuple[int, int], int],
    merged_ids: Sequence[int],
) -> list[int]:
    """Merge adjacent symbols in ``O(n log n)``, lowest rank first and leftmost on ties.

    The symbols form a doubly linked list, and a heap holds the ``rank, pos`` of each candidate
    pair. Heap entries use lazy deletion: a merge leaves its neighbors' entries in place, and they
    are skipped as stale if the pair at their position no longer has the recorded rank.
    """
    # The last slot is a sentinel for both ends of the list, since index -1 also refers to it.
    symbols = [*word, _REMOVED_SYMBOL]
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(symbols)))
    pair_ranks = map(merge_ranks.get, zip(word, word[1:]))
    heap = [(rank, pos) for pos, rank in enumerate(pair_ranks) if rank is not None]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        second_pos = next_pos[pos]
        if merge_ranks.get((symbols[pos], symbols[second_pos])) != rank:
            continue
        merged_id = merged_ids[rank]
        left = prev_pos[pos]
        right = next_pos[second_pos]
        symbols[pos], symbols[second_pos] = merged_id, _REMOVED_SYMBOL
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := merge_ranks.get((symbols[left], merged_id))) is not None:
            heapq.heappush(heap, (rank, left))
        if (rank := merge_ranks.get((merged_id, symbols[right]))) is not None:
            heapq.heappush(heap, (rank, pos))
    return [symbol for symbol in symbols if symbol != _REMOVED_SYMBOL]


class BpeModel:
    """A tokenizer's vocabulary and merge tables, with ``encode`` and ``decode`` for Arrow arrays."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        model = spec["model"]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._ids = vocab = model["vocab"]
        self._ranks = {
            (vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(model["merges"])
        }
        self._results = [vocab[a + b] for a, b in model["merges"]]
        self._suffix = model["end_of_word_suffix"] or ""
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})")
        self._spaced = spec["decoder"] is None
        self._strings = self._vocabulary_strings()
        self.encode = TextEncoder(
            lambda texts: pa.array(list(map(self._encode_one, texts)), ID_LIST_TYPE),
            ignores_whitespace(tokenizer),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text, joining tokens with spaces if no decoder is configured."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._strings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._strings)))
        )
        offsets = np.r_[
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        if tokens.null_count:
            valid_mask = tokens.is_valid().to_numpy(zero_copy_only=False)
            offsets = np.r_[0, np.cumsum(valid_mask)][offsets]
        token_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens.drop_null()
        )
        joined = pc.binary_join(token_lists, b" " if self._spaced else b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_one(self, text: str) -> list[int]:
        ids = []
        for segment in self._around_added.split(text):
            if segment in self._added:
                ids.append(self._added[segment])
                continue
            if self._normalizer is not None:
                segment = self._normalizer.normalize_str(segment)
            for word, _ in self._pre_tokenizer.pre_tokenize_str(segment):
                symbols = map(self._ids.get, [*word[:-1], word[-1] + self._suffix])
                known_symbols = [symbol for symbol in symbols if symbol is not None]
                ids += merge_symbols(known_symbols, self._ranks, self._results)
        return ids

    def _vocabulary_strings(self) -> pa.Array:
        # Byte-level BPE maps printable bytes to themselves and all other bytes to U+0100 and up.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        codepoint_to_byte = dict(
            enumerate(
                (byte for byte in range(256) if byte not in printable_bytes), 0x100
            )
        )
        id_to_bytes = {
            token_id: (
                token.encode()
                if self._spaced
                else token.translate(codepoint_to_byte).encode("latin-1")
            )
            for token, token_id in self._ids.items()
            if token not in self._added
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        return pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )


def _check_supported(spec: dict) -> None:
    model_options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
    token_flags = "single_word lstrip rstrip normalized".split()
    unsupported = [name for name in model_options if spec["model"].get(name)]
    unsupported += [
        name
        for name in token_flags
        if any(token[name] for token in spec["added_tokens"])
    ]
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    if spec["model"]["type"] != "BPE" or not spec["pre_tokenizer"]:
        raise ValueError("the tokenizer must have a BPE model and a pre-tokeniser")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses {', '.join(unsupported)}, which is not supported"
        )


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    tokenizer_json = read_tokenizer_definition(tokenizer_path)
    _check_supported(json.loads(tokenizer_json))
    return df.sparkSession.sparkContext.broadcast(tokenizer_json)


def _get_cached_model(tokenizer_broadcast: Broadcast) -> BpeModel:
    return get_or_build_cached(
        ("bpe", tokenizer_broadcast.value), lambda: BpeModel(tokenizer_broadcast.value)
    )
