"""Tokenization using a `tokenizers` file, with a per-worker cache to avoid re-encoding words."""

import os
from functools import cached_property, lru_cache
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starsift.llm.batches import array_from_buffers, get_text_buffers
from starsift.matrices import to_ragged_list_array
from starsift.sources import files

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 16 * 2**20
_WORDS_PER_CALL = 256
# A Unicode noncharacter, used to delimit words that are encoded in a single call.
_SEPARATOR = "\uffff"
# The UTF-8 lead bytes of all whitespace and ASCII control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXT = " It's  a   test,\n\nof\t 12 345 cafe\u0301s \u0301 ΟΔΟΣ 's \xa0 (x) \r\n中文 end. \n"


class Vocabulary(NamedTuple):
    """A serialized tokenizer and its end-of-document token id."""

    definition: str
    end_id: int

    @property
    def bits(self) -> int:
        """The minimum bit width needed to represent every token id."""
        ids = Tokenizer.from_str(self.definition).get_vocab().values()
        return max(*ids, self.end_id, 1).bit_length()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, with `end_id` after each text."""
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def load_vocabulary(spark: SparkSession, path: str, end_id: int) -> Vocabulary:
    """Load a tokenizer file so its contents can be shipped to executors with each job.

    A bare file name is resolved against the TOKENIZER_DIR environment variable.
    """
    if "/" not in path:
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    content = files.read_bytes(spark, path) if ":/" in path else Path(path).read_bytes()
    return Vocabulary(content.decode(), end_id)


def ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each token id sequence to a binary value of little-endian uint32s."""
    return array_from_buffers(
        ids.astype(TOKEN_ID_DTYPE, copy=False), offsets * TOKEN_ID_DTYPE.itemsize
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class _CachingEncoder:
    """A tokenizer with a bounded cache of token ids per word.

    Text is split before the last character of each whitespace run. Typical byte-level and
    word-level tokenizers never produce a token that spans this boundary. If splitting changes the
    token ids of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = _load_tokenizer(definition)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = _PROBE_TEXT + "".join(
            f"a  {token}  b {token} c" for token in added_tokens
        )
        expected_ids = _encode_text(self._tokenizer, probe)
        self._tokenizer.add_special_tokens([_SEPARATOR])
        self._separator_id = self._tokenizer.token_to_id(_SEPARATOR)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._seen_again = np.zeros(0, bool)
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in added_tokens]
        ] = False
        if self.encode(pa.array([probe]))[0].tolist() != expected_ids:
            self._starts_word[:] = False

    @cached_property
    def _without_separator(self) -> Tokenizer:
        return _load_tokenizer(self._definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_text_buffers(texts)
        whitespace_offsets = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[
            whitespace_offsets[
                self._starts_word[data[whitespace_offsets + 1]]
                & ~is_boundary[whitespace_offsets + 1]
            ]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = array_from_buffers(data, boundaries, pa.string()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. If the cache is full, evict entries with no hits."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._words = self._words.filter(self._seen_again)
            self._ids = self._ids.filter(self._seen_again)
            self._seen_again = np.zeros(len(self._words), bool)
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._seen_again[hits] = True
        self._seen_again = np.pad(self._seen_again, (0, len(uncached_words)))
        self._words = pa.concat_arrays([self._words, uncached_words])
        encoded = map(
            self._together,
            batched(uncached_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL),
        )
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _together(self, words: tuple[str, ...]) -> pa.ListArray:
        ids = np.array(
            _encode_text(self._tokenizer, _SEPARATOR.join([*words, ""])), TOKEN_ID_DTYPE
        )
        separator_indices = np.flatnonzero(ids == self._separator_id)
        if len(separator_indices) != len(words):
            ids_per_word = [
                _encode_text(self._without_separator, word) for word in words
            ]
            return pa.array(ids_per_word, self._ids.type)
        return to_ragged_list_array(
            pa.array(np.delete(ids, separator_indices)),
            np.diff(separator_indices, prepend=-1) - 1,
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)
