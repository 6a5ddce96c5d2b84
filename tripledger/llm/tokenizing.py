"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Words repeat heavily in a corpus, so each worker encodes a word once and then assembles texts from
the cached token ids. This is several times faster than encoding every text in full.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripledger.llm.texts import (
    RaggedArray,
    lengths_to_offsets,
    iter_batch_slices,
    utf8_bytes,
)
from tripledger.task_files import register_pickle_by_value

# Operators exchange token ids as binary values holding contiguous arrays of this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes of text that a task encodes per batch.
ENCODE_BYTES = 4 << 20

# A worker evicts the newer half of its word cache once it holds more token ids than this.
_MAX_CACHED_IDS = 8_000_000

# Bytes of uncached words per tokenizer call; encodings are far larger than their input text.
_TOKENIZER_CALL_BYTES = 1 << 12

# Bytes that neither start nor end a whitespace character in UTF-8.
_IS_NON_SPACE_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Detects whether a tokenizer uses context across a split point or special-cases the text start.
_PROBE_TEXT = (
    "It is one of the best,  and in the end\n\n it's 1 024 .\t Ärger ΟΔΟΣ é \u0301 日本 語, e.g."
    "\nMr. U.S. self.name www.example.com a,b...\n- one\ntwo\n3);\n}\nÉté"
)


def _find_space_splits(data: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[_IS_NON_SPACE_START_BYTE[data[spaces + 1]]]


def _find_punctuation_splits(data: np.ndarray) -> np.ndarray:
    preceding = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return preceding[_IS_ASCII_LETTER[data[preceding]]] + 1


def _find_line_break_splits(data: np.ndarray) -> np.ndarray:
    preceding = np.flatnonzero(data[1:-1] == ord("\n"))
    preceding = preceding[
        _IS_NON_SPACE_START_BYTE[data[preceding]]
        & _IS_NON_SPACE_START_BYTE[data[preceding + 2]]
    ]
    return np.concatenate([preceding + 1, preceding + 2])


def _pretokenize(
    texts: RaggedArray, rules: Iterable[Callable[[np.ndarray], np.ndarray]]
) -> RaggedArray:
    """Split texts into words at the positions returned by ``rules``."""
    is_boundary = np.zeros(len(texts.values) + 1, np.bool_)
    is_boundary[texts.bounds] = True
    for rule in rules:
        is_boundary[rule(texts.values)] = True
    return RaggedArray(texts.values, np.flatnonzero(is_boundary))


class WordEncoder:
    """Encoder with a per-word cache that splits text only where its tokenizer does.

    A split rule is disabled if it changes the token ids of a probe text. If all rules are disabled,
    each text is treated as a single word.
    """

    def __init__(
        self, tokenizer: Tokenizer, remembered_ids: int = _MAX_CACHED_IDS
    ) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._remembered_ids = remembered_ids
        self._words = pa.array([], pa.binary())
        self._ids = RaggedArray(np.empty(0, TOKEN_ID_DTYPE), lengths_to_offsets([]))

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = utf8_bytes(
            pa.array([" ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])])
        )
        expected_ids = self._ask_library(probe.to_binary()).values
        self._rules = [
            rule
            for rule in (
                _find_space_splits,
                _find_punctuation_splits,
                _find_line_break_splits,
            )
            if np.array_equal(
                self._ask_library(_pretokenize(probe, [rule]).to_binary()).values,
                expected_ids,
            )
        ]

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text; null produces no tokens."""
        text_bytes = utf8_bytes(texts)
        words = _pretokenize(text_bytes, self._rules)
        cache_indices = self._remember(words.to_binary())
        token_ids = self._ids.take(cache_indices)
        return RaggedArray(
            token_ids.values,
            token_ids.bounds[np.searchsorted(words.bounds, text_bytes.bounds)],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        if len(self._ids.values) > self._remembered_ids:
            # Frequent words tend to appear early, so keep the older half of the cache.
            self._words = self._words[: len(self._words) // 2]
            self._ids = self._ids.take(np.arange(len(self._words)))
        # Hashing the batch's distinct words uses far less memory than hashing the whole cache.
        dict_encoded = words.dictionary_encode()
        cache_hits = pc.index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_indices[cache_hits.drop_null().to_numpy()] = np.flatnonzero(
            cache_hits.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = dict_encoded.dictionary.take(cache_misses)
        new_ids = self._ask_library(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = RaggedArray(
            np.concatenate([self._ids.values, new_ids.values]),
            np.concatenate(
                [self._ids.bounds, self._ids.bounds[-1] + new_ids.bounds[1:]]
            ),
        )
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _ask_library(self, texts: pa.Array) -> RaggedArray:
        id_arrays = [np.empty(0, TOKEN_ID_DTYPE)]
        lengths = []
        for row_slice in iter_batch_slices(
            utf8_bytes(texts).bounds, _TOKENIZER_CALL_BYTES
        ):
            strings = (
                texts[row_slice]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            id_arrays.append(
                np.fromiter(chain.from_iterable(batch_ids), TOKEN_ID_DTYPE)
            )
            lengths.extend(map(len, batch_ids))
        return RaggedArray(np.concatenate(id_arrays), lengths_to_offsets(lengths))


@dataclass(frozen=True)
class DocumentTokenizer:
    """A broadcast tokenizer and its end-of-document token id."""

    shared: Broadcast
    end_id: int
    largest_id: int

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | Path, end_id: int
    ) -> DocumentTokenizer:
        """Load and broadcast a tokenizer file, so executors do not need a local copy."""
        definition = Path(path).read_text(encoding="utf-8")
        largest_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        broadcast_state = spark.sparkContext.broadcast(
            SimpleNamespace(definition=definition, encoder=None)
        )
        return cls(broadcast_state, end_id, largest_id)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text and append ``end_id``; null or empty text produces only ``end_id``."""
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        state = self.shared.value
        if state.encoder is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state.encoder = WordEncoder(Tokenizer.from_str(state.definition))
        token_ids, offsets = state.encoder.encode(texts)
        return RaggedArray(
            np.insert(token_ids, offsets[1:], self.end_id),
            offsets + np.arange(len(offsets)),
        )


register_pickle_by_value(__name__)
