"""Detect and remove benchmark contamination in training documents.

Each task builds an FM-index over one shard of its documents at a time and searches it for all
benchmark n-grams. The documents are never shuffled. The benchmark is streamed from shared storage
in batches, so it need not fit in memory either; a small benchmark is read once per task and cached.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tripledger import filesystem
from tripledger.llm.fm_index import FmIndex
from tripledger.llm.folders import open_file
from tripledger.llm.texts import (
    RaggedArray,
    lengths_to_offsets,
    split_words,
    spread,
    make_text_udf,
    iter_text_batches,
)
from tripledger.runtime import new_run_dir
from tripledger.task_files import register_pickle_by_value

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
# A task caches a benchmark up to this size across shards; a larger one is re-read for each shard.
KEPT_BENCHMARK_BYTES = 32 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD = re.compile(f"[^{re.escape(_SEPARATORS.decode())}]+")

_OVERLAP = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
        "remainder": pa.string(),
    }
)


def benchmark_overlap(
    text: Column | str,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Compute the n-gram overlap of a ``text`` column with a benchmark of ``item_id, text`` rows.

    An n-gram is any ``window`` consecutive words of an item, or the whole item if it is shorter.
    Texts and items that are null or have no words match nothing. Duplicate item IDs are reported
    once; an item with a null ID still matches words but is not reported. A text longer than
    ``shard_bytes`` gets its own shard.

    Returns:
        A struct of ``n_words``; ``n_hit``, the number of words covered by a matching n-gram;
        ``items``, the matched item IDs as sorted strings; ``spans``, the merged runs of matched
        words as character offsets ``start`` (zero-based) and ``stop`` (exclusive); and
        ``remainder``, the text with the spans removed, or null if there are no spans.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    spark = benchmark_df.sparkSession
    folder = filesystem.qualify_path(spark, new_run_dir(spark, "benchmark"))
    benchmark_df.selectExpr("string(item_id)", "text").hint("rebalance").write.parquet(
        folder
    )
    files = [
        name
        for name in filesystem.list_names(spark, folder)
        if name.endswith(".parquet")
    ]
    reader = _BenchmarkReader(folder, files, shard_bytes)

    def search_shard(texts: pa.Array) -> pa.Array:
        shard = _IndexedShard(texts)
        for items in reader:
            shard.mark(items, window)
        return shard.overlaps()

    return make_text_udf(search_shard, from_arrow_type(_OVERLAP), shard_bytes)(text)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, the `benchmark_overlap` fields, and ``clean_text`` with the spans removed.

    Produces one row per input row, even for null or duplicate IDs, and null text stays null. Other
    columns are ignored. Empty input returns no rows, and an empty benchmark matches nothing.
    """
    overlap = benchmark_overlap("text", benchmark_df, window, shard_bytes)
    return (
        docs_df.select("doc_id", "text", overlap.alias("overlap"))
        .selectExpr(
            "doc_id", "overlap.*", "coalesce(overlap.remainder, text) AS clean_text"
        )
        .drop("remainder")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows whose ``text`` contains a benchmark n-gram. Rows with null text are kept.

    Duplicates are kept or dropped together. Other columns pass through unread, whatever their names.
    """
    return docs_df.where(
        benchmark_overlap("text", benchmark_df, window, shard_bytes)["n_hit"] == 0
    )


class _BenchmarkBatch(NamedTuple):
    """A batch of benchmark items, tokenised into words."""

    ids: pa.Array
    words: RaggedArray
    vocabulary: pa.Array


class _BenchmarkReader:
    """A reusable iterable of benchmark batches from Parquet files, iterated once per shard."""

    def __init__(self, folder: str, files: Sequence[str], block_bytes: int) -> None:
        self._folder = folder
        self._files = files
        self._block_bytes = block_bytes
        self._kept: list[_BenchmarkBatch] | None = None

    def __iter__(self) -> Iterator[_BenchmarkBatch]:
        return self._read() if self._kept is None else iter(self._kept)

    def _read(self) -> Iterator[_BenchmarkBatch]:
        cached_batches = []
        remaining_bytes = KEPT_BENCHMARK_BYTES
        for batch in iter_text_batches(self._batches(), self._block_bytes):
            items = _BenchmarkBatch(
                batch["item_id"], *split_words(batch["text"], _SEPARATORS)
            )
            remaining_bytes -= batch.nbytes
            if remaining_bytes >= 0:
                cached_batches.append(items)
            yield items
        if remaining_bytes >= 0:
            self._kept = cached_batches

    def _batches(self) -> Iterator[pa.RecordBatch]:
        for name in self._files:
            with open_file(self._folder, name) as source:
                yield from pq.ParquetFile(source).iter_batches(4096, use_threads=False)


class _IndexedShard:
    """An FM-indexed shard of texts and the benchmark matches accumulated so far."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        words, self._vocabulary = split_words(texts, _SEPARATORS)
        # Terminate each text with a unique sentinel so that no match spans two texts.
        sentinels = len(self._vocabulary) + np.arange(len(texts))
        symbols = np.insert(words.values, words.bounds[1:], sentinels)
        self._bounds = words.bounds + np.arange(len(words.bounds))
        self._unknown_word = len(self._vocabulary) + len(texts)
        self._index = FmIndex(symbols, alphabet=self._unknown_word + 1)
        self._longest_match = np.zeros(len(symbols), np.int64)
        self._items: dict[int, set[str | None]] = defaultdict(set)

    def mark(self, items: _BenchmarkBatch, window: int) -> None:
        """Record every occurrence of the n-grams from a batch of benchmark items."""
        words = items.words
        word_to_symbol = pc.index_in(items.vocabulary, self._vocabulary).fill_null(
            self._unknown_word
        )
        ngrams_per_item = np.maximum(words.lengths - window + 1, words.lengths > 0)
        item_indices = np.repeat(np.arange(len(items.ids)), ngrams_per_item)
        lengths = np.minimum(words.lengths, window)[item_indices]
        first_rows, counts = self._index.search(
            word_to_symbol.to_numpy()[words.values],
            spread(words.bounds[:-1], ngrams_per_item),
            lengths,
        )

        # Deduplicate n-grams shared by several items so that each is located only once.
        match_indices = np.flatnonzero(counts)
        matches = np.column_stack([first_rows, counts, lengths])[match_indices]
        unique_ngrams, match_to_ngram = np.unique(matches, axis=0, return_inverse=True)
        item_ids = [set() for _ in unique_ngrams]
        for ngram_index, item_id in zip(
            match_to_ngram, items.ids.take(item_indices[match_indices]).to_pylist()
        ):
            item_ids[ngram_index].add(item_id)

        first_rows, counts, lengths = unique_ngrams.T
        ngram_indices = np.repeat(np.arange(len(unique_ngrams)), counts)
        positions = self._index.locate(spread(first_rows, counts))
        np.maximum.at(self._longest_match, positions, lengths[ngram_indices])
        text_indices = np.searchsorted(self._bounds, positions, "right") - 1
        for text_index, ngram_index in set(
            zip(text_indices.tolist(), ngram_indices.tolist())
        ):
            self._items[text_index] |= item_ids[ngram_index]

    def overlaps(self) -> pa.StructArray:
        """Return the overlap struct for each text."""
        positions = np.arange(len(self._longest_match))
        is_matched = np.maximum.accumulate(positions + self._longest_match) > positions
        items, spans, remainders = (
            [default] * len(self._texts) for default in ([], [], None)
        )
        for text_index, item_ids in self._items.items():
            start, stop = self._bounds[text_index : text_index + 2]
            text = self._texts[text_index].as_py()
            items[text_index] = sorted(item_ids - {None})
            spans[text_index] = _find_match_spans(text, is_matched[start:stop])
            remainders[text_index] = _remove_spans(text, spans[text_index])
        counts = np.diff(self._bounds) - 1, np.diff(
            lengths_to_offsets(is_matched)[self._bounds]
        )
        fields = [*counts, items, spans, remainders]
        return pa.record_batch(fields, pa.schema(_OVERLAP)).to_struct_array()


def _find_match_spans(text: str, is_matched: np.ndarray) -> list[tuple[int, int]]:
    """Return the character offsets of each run of matched words."""
    word_spans = [word.span() for word in _WORD.finditer(text)]
    runs = np.flatnonzero(np.diff(is_matched, prepend=False, append=False)).reshape(
        -1, 2
    )
    return [(word_spans[start][0], word_spans[stop - 1][1]) for start, stop in runs]


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    boundaries = [0, *chain.from_iterable(spans), len(text)]
    return "".join(text[start:stop] for start, stop in batched(boundaries, 2))


register_pickle_by_value(__name__)
