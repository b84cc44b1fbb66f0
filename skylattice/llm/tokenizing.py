"""Load a tokenizer and encode text, with caching so a task encodes each distinct word only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skylattice.llm.workers import WordCache, chunk_by_size

ID_LIST_TYPE = pa.list_(pa.int32())

_WHITESPACE_PROBE = " Two  words,\tit's\n\x0b4\x0c\r2 "
_SEPARATOR = " \x00 "
_BYTES_PER_CALL = 8 << 10


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(folder, filename)


def read_tokenizer_definition(path: str) -> str:
    """Read a ``tokenizers`` file and return its JSON with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether encoding word by word gives the same token ids as encoding the full text."""
    text_ids, *ids_per_word = _encode_with_library(
        tokenizer, [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
    )
    return text_ids == [token_id for ids in ids_per_word for token_id in ids]


class TextEncoder:
    """Encode text columns with ``encode``, which maps each string to its token ids.

    If ``per_word`` is set, words are encoded individually and cached. Otherwise each text is
    encoded in full.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], per_word: bool
    ) -> None:
        self._encode = encode
        self._memo = WordCache(self._encode_each) if per_word else None

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for null text."""
        texts = texts.fill_null("")
        if self._memo is None:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts)
        ids = self._memo.lookup(words.values)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _encode_each(self, strings: pa.Array) -> pa.ListArray:
        chunks = chunk_by_size(pc.binary_length(strings).to_numpy(), _BYTES_PER_CALL)
        encoded_chunks = [self._encode(strings[chunk].to_pylist()) for chunk in chunks]
        return pa.chunked_array(encoded_chunks, ID_LIST_TYPE).combine_chunks()


def build_library_encoder(definition: str) -> TextEncoder:
    """Build an encoder backed entirely by the ``tokenizers`` library."""
    # A task has one core, so the library's thread pool would only compete with other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    per_word = ignores_whitespace(tokenizer)
    (sep_ids,) = _encode_with_library(tokenizer, [_SEPARATOR])

    def encode(strings: list[str]) -> pa.ListArray:
        if per_word and len(sep_ids) == 1:
            # Encoding one concatenated string is much cheaper than encoding many short ones.
            ids = np.array(
                _encode_with_library(tokenizer, [_SEPARATOR.join(strings)])[0], np.int32
            )
            sep_pos = np.flatnonzero(ids == sep_ids[0])
            if len(sep_pos) == len(strings) - 1:
                offsets = np.r_[
                    0, sep_pos - np.arange(len(sep_pos)), len(ids) - len(sep_pos)
                ]
                return pa.ListArray.from_arrays(
                    offsets.astype(np.int32), np.delete(ids, sep_pos)
                )
        return pa.array(_encode_with_library(tokenizer, strings), ID_LIST_TYPE)

    return TextEncoder(encode, per_word)


def _encode_with_library(tokenizer: Tokenizer, strings: list[str]) -> list[list[int]]:
    return [
        enc.ids
        for enc in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ]
