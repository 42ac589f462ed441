"""Pack documents into training sequences using the minimum bin slack heuristic.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem", 1999,
and Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002, who seed each bin
with the longest item. The pipeline has three steps: :func:`split_documents`, :func:`pack_pieces`
and :func:`build_sequences`.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.batches import (
    Batches,
    to_binary_array,
    select_id_and_text,
    map_batches,
    lengths_to_offsets,
    split_batches,
)
from botsieve.llm.encoding import DocumentEncoder
from botsieve.llm.word_memo import BYTES_PER_CALL
from botsieve.shipping import ship_library
from botsieve.sources.folders import store

_ID_BYTES = 4
_SEQUENCE_IDS_PER_POOL = 2**32

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def split_documents(
    docs_df: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize and split documents into pieces ``doc_id, start, length, doc_tokens, token_ids``.

    Each document is terminated with ``end_id`` and split every ``capacity`` tokens. A null or empty
    text encodes to just ``end_id``. Rows with a null or duplicate id are processed normally.
    ``token_ids`` holds little-endian unsigned 32-bit integers.
    """
    encoders = DocumentEncoder.per_worker(tokenizer_path, end_id)

    def encode_and_split(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, BYTES_PER_CALL):
            ids, offsets = encoders.get().encode(batch["text"])
            doc_tokens = np.diff(offsets)
            piece_counts = -(-doc_tokens // capacity)
            rows = np.repeat(np.arange(len(batch)), piece_counts)
            starts = (
                np.arange(len(rows)) - lengths_to_offsets(piece_counts)[rows]
            ) * capacity
            bounds = np.append(offsets[rows] + starts, len(ids))
            token_ids = to_binary_array(ids.astype("<u4"), bounds)
            yield [
                batch["doc_id"].take(rows),
                starts,
                np.diff(bounds),
                doc_tokens[rows],
                token_ids,
            ]

    return map_batches(select_id_and_text(docs_df), encode_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 2048, pool_size: int = 8192
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces are hash-partitioned into pools of about ``pool_size`` that are packed independently, so
    the result does not depend on the input partitioning. Sequence ids are unique but not
    consecutive. Ties on length are broken by ``doc_id`` and ``start``. All input columns are passed
    through, so drop ``token_ids`` first if only the packing plan is needed.
    """
    ship_library(pieces_df.sparkSession)
    stored_df = store(pieces_df.drop("sequence_id", "offset"), "pieces")
    num_pools = max(1, math.ceil(stored_df.count() / pool_size))
    base_id = (
        F.pmod(F.xxhash64("doc_id", "start", "length"), num_pools)
        * _SEQUENCE_IDS_PER_POOL
    )
    pooled_df = stored_df.withColumn("sequence_id", base_id)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "start")]
        )
        seq_indices, offsets = _placements(pool["length"].to_pylist(), capacity)
        sequence_ids = pool["sequence_id"].to_numpy() + seq_indices
        pool = pool.drop_columns("sequence_id").append_column(
            "sequence_id", [sequence_ids]
        )
        return pool.append_column("offset", [offsets])

    output_schema = pooled_df.withColumn("offset", F.lit(None).cast("long")).schema
    return pooled_df.groupBy("sequence_id").applyInArrow(pack_pool, output_schema)


def build_sequences(
    packed_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, n_tokens, piece_offsets, token_ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids"))).alias(
        "pieces"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.rpad(ids, (padded_length * _ID_BYTES).cast("int"), padding).alias(
            "token_ids"
        ),
    )


def closest_fill(
    lengths: Sequence[int], available: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the piece counts by length that best fill ``capacity`` without exceeding it.

    ``lengths`` holds the distinct lengths in ``available``, ascending. This is a bitset subset-sum
    search: bit ``s`` of ``sums`` is set if some of the pieces tried so far sum to ``s``. It tries
    the longest pieces first and stops at an exact fit, saving short pieces for bins that need them.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        history.append((length, sums))
        for _ in range(min(available[length], capacity // length)):
            sums |= (sums << length) & capacity_mask
        if sums >> capacity:
            break
    total, counts = sums.bit_length() - 1, Counter()
    for length, previous_sums in reversed(history):
        while not (previous_sums >> total) & 1:
            total -= length
            counts[length] += 1
    return counts


def minimum_slack_bins(
    piece_lengths: Sequence[int], capacity: int
) -> Iterator[list[int]]:
    """Yield the piece lengths in each bin: the longest remaining piece, then the closest fill."""
    available = Counter(piece_lengths)
    lengths = sorted(available)
    if lengths and not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    while lengths:
        longest = lengths[-1]
        available[longest] -= 1
        fill = closest_fill(lengths, available, capacity - longest)
        available.subtract(fill)
        for length in {longest, *fill}:
            if not available[length]:
                del lengths[bisect_left(lengths, length)]
        yield [longest, *sorted(fill.elements(), reverse=True)]


def _placements(
    sorted_lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and offset, given ascending lengths."""
    seq_indices, offsets = np.empty((2, len(sorted_lengths)), np.int64)
    next_row = {
        length: bisect_left(sorted_lengths, length) for length in set(sorted_lengths)
    }
    for seq_index, lengths in enumerate(minimum_slack_bins(sorted_lengths, capacity)):
        offset = 0
        for length in lengths:
            seq_indices[next_row[length]], offsets[next_row[length]] = seq_index, offset
            next_row[length] += 1
            offset += length
    return seq_indices, offsets
