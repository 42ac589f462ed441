"""Find all candidate word windows that could meet a weighted shingle similarity with an item.

Uses prefix filtering: a window missing too much of an item's weight cannot be similar to it, so a
match must contain one of the item's rarest shingles, and only those are indexed. See Chaudhuri et
al., "A Primitive Operator for Similarity Joins in Data Cleaning", ICDE 2006. Hash collisions can
cause false positives but not false negatives.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from botsieve.llm.batches import lengths_to_offsets
from botsieve.llm.words import Words

# Arbitrary odd base for the polynomial hash of a shingle's word hashes.
_BASE = 0xD1342543DE82EF95

# Number of leading hash bits in the prefilter that rejects most shingles before the binary search.
_SLOT_BITS = 20


class ShingleIndex:
    """Inverted index of ``width``-word shingles for the ``items`` selected by ``mask``.

    Each selected item must have at least ``width`` words.
    """

    def __init__(
        self, items: Words, mask: np.ndarray, width: int, min_similarity: float
    ):
        self._first = items.first
        self._width = width
        self._min_similarity = min_similarity
        self._shingles = _shingle_hashes(items.hashes(), width)
        item_ids = items.rows[: len(self._shingles)]
        is_valid = mask[item_ids] & (item_ids == items.rows[width - 1 :])
        item_ids = item_ids[is_valid]
        keys = self._shingles[is_valid]
        weights = _sliding_sums(items.lengths, width)[is_valid]
        self._totals = np.bincount(item_ids, weights)

        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        rarest_first = np.lexsort((-weights, counts[inverse], item_ids))
        remaining = (
            np.cumsum(self._totals)[item_ids]
            - lengths_to_offsets(weights[rarest_first])[:-1]
        )
        entries = rarest_first[remaining / self._totals[item_ids] >= min_similarity]
        entries = entries[np.argsort(keys[entries])]
        self._keys = keys[entries]
        self._owners = item_ids[entries]
        self._occupied = np.zeros(2**_SLOT_BITS, bool)
        self._occupied[_slots(self._keys)] = True

    def search(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, stop, item)`` windows whose similarity upper bound meets the threshold.

        A window has the same length as the item, or covers the whole text if that is shorter.
        """
        shingles = _shingle_hashes(hashes, self._width)
        for item, spans in self._stretches(words, shingles).items():
            first, last = self._first[item : item + 2]
            item_keys = np.sort(self._shingles[first : last - self._width + 1])
            total = self._totals[item]
            for start, stop in spans:
                size = min(last - first, stop - start)
                query_keys = shingles[start : stop - self._width + 1]
                matched = (
                    item_keys.take(item_keys.searchsorted(query_keys), mode="clip")
                    == query_keys
                )
                weights = _sliding_sums(words.lengths[start:stop], self._width)
                overlap = np.minimum(
                    _sliding_sums(weights * matched, size - self._width + 1), total
                )
                bound = overlap / (
                    _sliding_sums(weights, size - self._width + 1) + total - overlap
                )
                for window in (
                    start + np.flatnonzero(bound >= self._min_similarity)
                ).tolist():
                    yield window, window + size, item

    def _stretches(
        self, words: Words, shingles: np.ndarray
    ) -> dict[int, list[list[int]]]:
        """Return, per item, the merged word spans covered by the windows around its index hits."""
        spans = defaultdict(list)
        for position, item in self._hits(shingles):
            row = words.rows[position]
            size = self._first[item + 1] - self._first[item]
            if position + self._width > words.first[row + 1]:
                continue
            start = max(words.first[row], position + self._width - size)
            stop = min(words.first[row + 1], position + size)
            if spans[item] and start < spans[item][-1][1]:
                spans[item][-1][1] = stop
            else:
                spans[item].append([start, stop])
        return spans

    def _hits(self, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield ``(position, item)`` for each matching index entry, ordered by position."""
        candidates = np.flatnonzero(self._occupied[_slots(shingles)])
        low, high = (
            self._keys.searchsorted(shingles[candidates], side)
            for side in ("left", "right")
        )
        for position, start, stop in np.column_stack([candidates, low, high])[
            low < high
        ].tolist():
            for item in self._owners[start:stop].tolist():
                yield position, item


def _shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    shingles = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        shingles = shingles * _BASE + hashes[shift : shift + len(shingles)]
    return shingles


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _SLOT_BITS)).view(np.int64)


def _sliding_sums(values: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[width:] - prefix_sums[:-width]
