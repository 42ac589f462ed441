"""Detect benchmark contamination in training documents.

Each document is scanned with a sliding window for every distinct benchmark item length, with a
stride of one word. A shingle index returns all windows that could reach the similarity threshold,
and these candidates are verified with exact weighted Jaccard similarity. Case, whitespace and
punctuation are ignored. Optionally, candidates come from a multi-index search on each window's
SimHash instead, which is the bitwise majority of its word hashes.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.batches import WorkerResource, map_texts, sanitised_text
from botsieve.llm.hamming_index import HammingIndex
from botsieve.llm.shingle_index import ShingleIndex
from botsieve.llm.survivors import unique_column_name
from botsieve.llm.words import Words, to_bits, from_bits
from botsieve.sources.folders import store

_WINDOWS_PER_RUN = 2**16
_INDEX_BYTES_PER_ITEM = 64

_LEAKS = pa.list_(
    pa.struct(
        {"item_id": pa.int64(), "first_word": pa.int64(), "similarity": pa.float64()}
    )
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for matching document windows against benchmark items.

    Every window that shares a shingle with an item and reaches ``min_similarity`` is found. Setting
    ``radius`` also requires the fingerprints to be within that Hamming distance. This misses some
    edited copies, because similarity does not bound the distance. A benchmark larger than
    ``share_bytes`` is split into shards of about that size, each taking one pass over the corpus.
    """

    radius: int | None = None
    shingle_words: int = 5
    min_similarity: float = 0.8
    share_bytes: int = 4 * 2**20


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    column="leaks",
) -> DataFrame:
    """Add a column listing the ``benchmark`` items (``item_id``, ``text``) found in each document.

    The column is a sorted array of ``item_id, first_word, similarity`` with the best window per
    item, breaking ties by earliest position. A document shorter than an item is compared as a
    single window. Texts and items without words never match, duplicate items count once, and each
    row of ``documents`` is processed independently of its ID.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("long"), sanitised_text().alias("text")
    ).distinct()
    n_bytes = (
        items_df.agg(F.sum(F.octet_length("text") + _INDEX_BYTES_PER_ITEM)).first()[0]
        or 1
    )
    n_shards = math.ceil(n_bytes / config.share_bytes)

    def find_leaks(shard: int) -> Column:
        table = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard
        ).toArrow()
        index = WorkerResource(
            partial(BenchmarkIndex, *table.to_pydict().values(), config)
        )
        return map_texts(documents, lambda texts: index.get().leaks(texts), _LEAKS)

    leaks_df = documents.withColumn(column, find_leaks(0))
    for shard in range(1, n_shards):
        leaks_df = store(leaks_df, "leaks").withColumn(
            column, F.concat(column, find_leaks(shard))
        )
    return leaks_df.withColumn(column, F.sort_array(column))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return the rows with no :func:`with_leaks` matches, unchanged and without a shuffle."""
    column = unique_column_name(documents, "leaks")
    return (
        with_leaks(documents, benchmark, config, column)
        .filter(F.size(column) == 0)
        .drop(column)
    )


def weighted_similarity(left: list[str], right: list[str], shingle_words: int) -> float:
    """Return the weighted Jaccard similarity of two word sequences' shingles.

    Each shingle occurrence is weighted by its character count, so runs of short, common words
    contribute less. A sequence shorter than the shingle size is treated as one shingle.
    """
    left_shingles = _shingles(left, shingle_words)
    right_shingles = _shingles(right, shingle_words)
    if set(left_shingles).isdisjoint(right_shingles):
        return 0.0
    overlap = _shingle_weight(
        (Counter(left_shingles) & Counter(right_shingles)).elements()
    )
    return overlap / (
        _shingle_weight(left_shingles) + _shingle_weight(right_shingles) - overlap
    )


def _shingles(words: list[str], size: int) -> list[tuple[str, ...]]:
    return list(
        zip(*(words[shift:] for shift in range(min(size, len(words)))), strict=False)
    )


def _shingle_weight(shingles: Iterable[tuple[str, ...]]) -> int:
    return sum(map(len, chain.from_iterable(shingles)))


class BenchmarkIndex:
    """Benchmark items and the indexes used to find candidate windows for them."""

    def __init__(self, item_ids: list[int], texts: list[str], config: LeakSearchConfig):
        self._item_ids = item_ids
        self._search = config
        self._words = Words(texts)
        if config.radius is None:
            widths = np.minimum(np.diff(self._words.first), config.shingle_words)
            self._indexes = [
                ShingleIndex(self._words, widths == width, width, config.min_similarity)
                for width in set(widths.tolist()) - {0}
            ]
        else:
            self._indexes = [_FingerprintIndex(self._words, config.radius)]

    def leaks(self, texts: list[str]) -> list[list[tuple[int, int, float]]]:
        words = Words(texts)
        best_matches = [{} for _ in texts]
        for start, stop, item in sorted(self._candidates(words)):
            row = words.rows[start]
            similarity = weighted_similarity(
                words.spelled(start, stop),
                self._words.spelled(*self._words.first[item : item + 2]),
                self._search.shingle_words,
            )
            is_better = (
                item not in best_matches[row]
                or similarity > best_matches[row][item][-1]
            )
            if is_better and similarity >= self._search.min_similarity:
                best_matches[row][item] = (
                    self._item_ids[item],
                    start - words.first[row],
                    similarity,
                )
        return [list(matches.values()) for matches in best_matches]

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        hashes = words.hashes()
        return chain.from_iterable(
            index.search(words, hashes) for index in self._indexes
        )


class _FingerprintIndex:
    """SimHash fingerprints of benchmark items, indexed by item length."""

    def __init__(self, words: Words, radius: int):
        self._sizes = np.diff(words.first)
        fingerprints = _item_fingerprints(
            words.hashes(), words.first, np.arange(len(self._sizes))
        )
        self._all = HammingIndex(fingerprints, radius)
        self._by_size = {}
        for size in sorted(set(self._sizes.tolist()) - {0}):
            items = np.flatnonzero(self._sizes == size)
            self._by_size[size] = items.tolist(), HammingIndex(
                fingerprints[items], radius
            )
        self._longest = max(self._by_size, default=0)

    def search(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, stop, item)`` for each window within the Hamming radius of an item."""
        for size, offset, fingerprints in window_fingerprints(
            hashes, list(self._by_size)
        ):
            items, index = self._by_size[size]
            for window_idx, stored_idx in index.search(fingerprints):
                start = offset + window_idx
                if words.rows[start] == words.rows[start + size - 1]:
                    yield start, start + size, items[stored_idx]
        sizes = np.diff(words.first)
        short_rows = np.flatnonzero((sizes > 0) & (sizes < self._longest))
        for query, item in self._all.search(
            _item_fingerprints(hashes, words.first, short_rows)
        ):
            row = short_rows[query]
            if sizes[row] < self._sizes[item]:
                yield words.first[row], words.first[row + 1], item


def _item_fingerprints(
    hashes: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    majority_bits = np.zeros((len(rows), 64), bool)
    for row_bits, row in zip(majority_bits, rows, strict=True):
        row_hashes = hashes[offsets[row] : offsets[row + 1]]
        row_bits[:] = to_bits(row_hashes).sum(axis=0) > len(row_hashes) // 2
    return from_bits(majority_bits)


def window_fingerprints(
    hashes: np.ndarray, sizes: list[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the SimHash of every sliding window, in batches of ``(size, start, fingerprints)``.

    All windows grow one word at a time. Each has 64 counters, one per bit position, holding half
    the window size minus the number of set bits. The counters are bit-sliced, with one machine word
    per bit plane, so the sign plane is the fingerprint.
    """
    max_size = max(sizes, default=0)
    requested_sizes = set(sizes)
    for offset in range(0, len(hashes), _WINDOWS_PER_RUN):
        remaining = hashes[offset:]
        planes = np.zeros(
            (max_size.bit_length(), min(len(remaining), _WINDOWS_PER_RUN)), np.uint64
        )
        for size in range(1, min(max_size, len(remaining)) + 1):
            next_hashes = remaining[size - 1 :][:_WINDOWS_PER_RUN]
            planes = planes[:, : len(next_hashes)]
            if size % 2:
                _decrement_counters(planes, next_hashes.copy())
            else:
                _increment_counters(planes, ~next_hashes)
            if size in requested_sizes:
                yield size, offset, planes[-1].copy()


def _decrement_counters(planes: np.ndarray, borrow: np.ndarray) -> None:
    for plane in planes[:-1]:
        plane ^= borrow
        borrow &= plane
    planes[-1] ^= borrow


def _increment_counters(planes: np.ndarray, carry: np.ndarray) -> None:
    next_carry = np.empty_like(carry)
    for plane in planes[:-1]:
        np.bitwise_and(plane, carry, out=next_carry)
        plane ^= carry
        carry, next_carry = next_carry, carry
    planes[-1] ^= carry
