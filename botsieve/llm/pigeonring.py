"""Cluster 64-bit fingerprints within a given Hamming distance using the pigeonring principle.

Arrange the bits as a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, then
from some starting segment, every chain of ``l`` consecutive segments differs in at most
``l * d / m`` bits. With ``m = d + 1`` the first segment of that chain matches exactly, so it serves
as a bucket key, and the longer chains prune most candidate pairs in a bucket before their distance
is computed. See Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search",
VLDB 2018.

Buckets that are too large for one task are split recursively in the same way: their members share
some bits, and the remaining bits form a smaller ring. This keeps every bucket within the size limit
without losing any matches.
"""

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.batches import Batches, map_batches
from botsieve.operators.components import connected_components
from botsieve.operators.joins import lookup_join
from botsieve.session import get_shuffle_partitions
from botsieve.sources.folders import ScratchSpace

# A bucket is identified by its ring's bitmask, its chain's starting segment, and the value of that
# segment combined with all bits outside the ring.
_BUCKET_KEYS = ["ring", "start", "key"]
_MEMBER_SCHEMA = pa.schema(
    dict.fromkeys([*_BUCKET_KEYS, "free", "fingerprint"], pa.int64())
)
_LINK_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


def hamming_components(
    fingerprints_df: DataFrame,
    max_distance: int,
    bucket_limit: int = 1024,
    edges_per_task: int = 1_000_000,
) -> DataFrame:
    """Return ``(node, root)`` for each of the distinct ``fingerprint`` values that has a match.

    The input is scanned several times, so it should be materialised first.
    """
    if not 0 <= max_distance <= math.log2(bucket_limit):
        raise ValueError(
            "max_distance must lie between 0 and the logarithm of bucket_limit"
        )
    with ScratchSpace(fingerprints_df.sparkSession) as scratch:
        members_df = bucket_members(
            fingerprints_df, max_distance, bucket_limit, scratch
        )
        members_df = members_df.repartition(
            get_shuffle_partitions(members_df), *_BUCKET_KEYS
        )
        search = partial(_search_buckets, max_distance=max_distance)
        edges_df = scratch.keep(
            map_batches(
                members_df.sortWithinPartitions(*_BUCKET_KEYS), search, _LINK_SCHEMA
            )
        )
        partitioned_df = edges_df.repartition(
            max(1, math.ceil(edges_df.count() / edges_per_task)), "node"
        )
        return connected_components(
            map_batches(partitioned_df, _merge_locally, _LINK_SCHEMA)
        )


@lru_cache(maxsize=4096)
def chains(ring: int, start: int, max_distance: int) -> list[tuple[np.uint64, int]]:
    """Return the bitmask and distance limit of each chain from ``start``, up to the full ring."""
    bits = [1 << bit for bit in range(64) if ring >> bit & 1]
    num_segments = max_distance + 1
    bounds = [
        len(bits) * segment // num_segments for segment in range(num_segments + 1)
    ]
    segments = [sum(bits[low:high]) for low, high in pairwise(bounds)]
    masks = accumulate(segments[start:] + segments[:start])
    return [
        (np.uint64(mask), n * max_distance // num_segments)
        for n, mask in enumerate(masks, 1)
    ]


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    non_root = roots != np.arange(len(nodes))
    return nodes[non_root], nodes[roots[non_root]]


def bucket_members(
    fingerprints_df: DataFrame,
    max_distance: int,
    bucket_limit: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Bucket the fingerprints, splitting any bucket over ``bucket_limit`` using a smaller ring."""

    def bucketize(pending_df: DataFrame) -> DataFrame:
        members_df = map_batches(
            pending_df,
            partial(_assign_buckets, max_distance=max_distance),
            _MEMBER_SCHEMA,
        )
        sizes_df = members_df.groupBy(*_BUCKET_KEYS).count()
        oversized_df = scratch.keep(sizes_df.filter(F.col("count") > bucket_limit))
        if oversized_df.isEmpty():
            return members_df
        joined_df = lookup_join(members_df, oversized_df, _BUCKET_KEYS)
        # Different rings can leave the same free bits; duplicates would keep a bucket oversized.
        overflow_df = (
            joined_df.filter("count IS NOT NULL")
            .select("fingerprint", "free")
            .distinct()
        )
        within_limit_df = joined_df.filter("count IS NULL").select(members_df.columns)
        return within_limit_df.union(bucketize(scratch.keep(overflow_df)))

    return bucketize(
        fingerprints_df.select("fingerprint", F.lit(-1).cast("long").alias("free"))
    )


def _assign_buckets(batches: Batches, max_distance: int) -> Iterator[list]:
    """Assign each fingerprint to one bucket per segment of the ring formed by its ``free`` bits."""
    for batch in batches:
        rings = batch["free"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        unique_rings, inverse = np.unique(rings, return_inverse=True)
        for start in range(max_distance + 1):
            segment_masks = [
                chains(ring, start, max_distance)[0][0]
                for ring in unique_rings.tolist()
            ]
            free = rings & ~np.array(segment_masks, np.uint64).view(np.int64)[inverse]
            yield [
                rings,
                np.full(len(batch), start),
                fingerprints & ~free,
                free,
                fingerprints,
            ]


def _rebatch_by_bucket(batches: Batches) -> Iterator[np.ndarray]:
    """Rebatch sorted ``ring, start, key, fingerprint`` rows so that no bucket spans two batches."""
    buffered = np.empty((0, 4), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in [*_BUCKET_KEYS, "fingerprint"]]
        rows = np.concatenate([buffered, np.column_stack(columns)])
        in_last_bucket = (rows[:, :3] == rows[-1:, :3]).all(axis=1)
        buffered = rows[in_last_bucket]
        yield rows[~in_last_bucket]
    yield buffered


def _search_buckets(batches: Batches, max_distance: int) -> Iterator[list]:
    for rows in filter(len, _rebatch_by_bucket(batches)):
        bounds = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        for group in np.split(rows, bounds):
            ring, start = group[0, :2].tolist()
            filters = chains(ring, start, max_distance)[1:-1]
            yield [
                *spanning_stars(
                    *_close_pairs(group[:, 2], group[:, 3], filters, max_distance)
                )
            ]


def _close_pairs(
    keys: np.ndarray,
    fingerprints: np.ndarray,
    filters: list[tuple[np.uint64, int]],
    max_distance: int,
) -> np.ndarray:
    """Return the same-key pairs that pass all chain ``filters`` and the full distance check."""
    bits = fingerprints.astype(np.uint64)
    pairs = [np.empty((2, 0), np.int64)]
    active_rows = np.arange(len(keys))
    for step in range(1, len(keys)):
        active_rows = active_rows[active_rows < len(keys) - step]
        active_rows = active_rows[keys[active_rows] == keys[active_rows + step]]
        if not len(active_rows):
            break
        candidates = active_rows
        diff_bits = bits[active_rows] ^ bits[active_rows + step]
        for mask, threshold in filters:
            passes = np.bitwise_count(diff_bits & mask) <= threshold
            candidates = candidates[passes]
            diff_bits = diff_bits[passes]
        candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
        pairs.append(
            np.stack([fingerprints[candidates], fingerprints[candidates + step]])
        )
    return np.concatenate(pairs, axis=1)


def _merge_locally(batches: Batches) -> Iterator[list]:
    """Merge connected components within a partition to reduce cross-partition work."""
    edges = pa.Table.from_batches(batches, _LINK_SCHEMA)
    yield [*spanning_stars(edges["node"].to_numpy(), edges["root"].to_numpy())]
