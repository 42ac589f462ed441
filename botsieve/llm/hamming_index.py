"""Find all stored fingerprints within a Hamming radius using multi-index hashing.

If two 64-bit fingerprints differ in at most ``r`` bits, one of their four 16-bit blocks differs in
at most ``r // 4``. See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing", CVPR 2012.
"""

import numpy as np

from botsieve.llm.batches import lengths_to_offsets

_BLOCKS = 4
_BLOCK_VALUES = 2**16

# One occupancy bit per block, set on each value for which that block has entries.
_FLAGS = np.array([1, 2, 4, 8], np.uint8)


class HammingIndex:
    """Indexes each block under all values within its radius, so a search probes once per block."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        xor_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        values = fingerprints.view("<u2").reshape(-1, _BLOCKS, 1) ^ xor_masks
        self._occupied = np.zeros(_BLOCK_VALUES, np.uint8)
        for block, flag in enumerate(_FLAGS):
            self._occupied[values[:, block]] |= flag
        keys = (values * _BLOCKS + np.arange(_BLOCKS)[:, None]).ravel()
        self._owners = np.argsort(keys) // (_BLOCKS * len(xor_masks))
        self._keys, self._counts = np.unique(keys, return_counts=True)
        self._starts = lengths_to_offsets(self._counts)

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return ``(query_idx, stored_idx)`` for all fingerprint pairs within the radius."""
        query_idx, buckets = self._probe(queries.view("<u2"))
        counts = self._counts[buckets]
        offsets = lengths_to_offsets(counts)
        entries = np.arange(offsets[-1]) + (
            self._starts[buckets] - offsets[:-1]
        ).repeat(counts)
        query_idx = query_idx.repeat(counts)
        stored_idx = self._owners[entries]
        mask = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[stored_idx])
            <= self._radius
        )
        return set(
            zip(query_idx[mask].tolist(), stored_idx[mask].tolist(), strict=True)
        )

    def _probe(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and bucket of each block with a hit. Most queries have none."""
        hits = self._occupied.take(blocks, mode="wrap").view(np.uint32)
        hits &= _FLAGS.view(np.uint32)[0]
        query_idx = np.flatnonzero(hits != 0)
        hit_idx, block = np.divmod(
            np.flatnonzero(hits[query_idx].view(np.uint8) != 0), _BLOCKS
        )
        values = blocks[query_idx[hit_idx] * _BLOCKS + block].astype(np.int64)
        return query_idx[hit_idx], self._keys.searchsorted(values * _BLOCKS + block)
