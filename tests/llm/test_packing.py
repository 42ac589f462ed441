import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from botsieve.llm import packing, queries
from botsieve.llm.encoding import tokenizer_file
from tests.llm.brute_force import as_bytes, checksum, token_ids
from tests.llm.corpus import make_documents_df, odd_rows, read_table_rows
from tests.traffic import assert_rows, frame, collect_rows

PIECE_COLUMNS = ["doc_id", "start", "length", "doc_tokens"]


def expected_pieces(rows, capacity, transform_ids):
    for doc_id, text in rows:
        ids = token_ids(text, queries.PACKING_TOKENIZER)
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), transform_ids(piece)


def contiguous_sequence_sizes(packed_df):
    sizes = Counter()
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


def pack_documents(spark, rows, capacity, **options):
    tokenizer_path = tokenizer_file(queries.PACKING_TOKENIZER)
    pieces_df = packing.split_documents(
        make_documents_df(spark, rows), tokenizer_path, 1, capacity
    )
    return packing.pack_pieces(pieces_df, capacity, **options)


def test_query_packs_every_token_once_with_little_padding(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    packed_df = queries.packed_pieces(spark, medium_dir)
    assert_rows(
        packed_df.select(*PIECE_COLUMNS, "ids_crc32"),
        expected_pieces(rows, 2048, checksum),
    )
    sizes = contiguous_sequence_sizes(packed_df)
    assert max(sizes) <= 2048
    assert sum(sizes) / (2048 * len(sizes)) > 0.995


def test_packs_edge_case_rows_across_pools_into_padded_sequences(spark):
    packed_df = pack_documents(spark, odd_rows(), 100, pool_size=300)
    assert_rows(
        packed_df.select(*PIECE_COLUMNS, "token_ids"),
        expected_pieces(odd_rows(), 100, as_bytes),
    )
    assert max(contiguous_sequence_sizes(packed_df)) == 100
    bytes_by_sequence = defaultdict(bytes)
    for sequence_id, _, ids in sorted(
        collect_rows(packed_df["sequence_id", "offset", "token_ids"])
    ):
        bytes_by_sequence[sequence_id] += ids
    expected = [
        (
            sequence_id,
            len(ids) // 4,
            ids if len(ids).bit_count() == 1 else ids.ljust(400, b"\0"),
        )
        for sequence_id, ids in bytes_by_sequence.items()
    ]
    assert_rows(packing.build_sequences(packed_df, 100).drop("piece_offsets"), expected)


def test_power_of_two_length_sequences_are_not_padded(spark):
    for count, ids in [(4, [1] * 4), (3, [1, 1, 1, 9, 9, 9, 9, 9])]:
        sequences_df = packing.build_sequences(
            pack_documents(spark, [(0, None)] * count, 8), 8, pad_id=9
        )
        assert collect_rows(sequences_df.drop("sequence_id")) == [
            (count, [*range(count)], as_bytes(ids))
        ]


def test_empty_table_produces_no_sequences(spark):
    assert_rows(packing.build_sequences(pack_documents(spark, [], 8)), [])


def test_packing_is_independent_of_partitioning(spark):
    rows = [(n, 0, 1 + n * n % 17) for n in range(400)]
    pieces_df = frame(spark, rows, "doc_id BIGINT, start BIGINT, length BIGINT")
    single_partition_df, multi_partition_df = (
        packing.pack_pieces(pieces_df.repartition(n), 20, 90) for n in (1, 7)
    )
    assert_rows(multi_partition_df, collect_rows(single_partition_df))


@given(st.lists(st.integers(1, 40), max_size=12), st.integers(0, 90))
def test_closest_fill_finds_optimal_subset_sum(lengths, capacity):
    subset_sums = {0}
    for length in lengths:
        subset_sums |= {total + length for total in subset_sums}
    selected = packing.closest_fill(sorted(set(lengths)), Counter(lengths), capacity)
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_minimum_slack_finds_optimal_packing_where_greedy_fails():
    assert list(packing.minimum_slack_bins([5, 4, 4, 3, 2, 2], 10)) == [
        [5, 3, 2],
        [4, 4, 2],
    ]


def test_bin_packing_uses_each_piece_once_and_rejects_oversized_pieces():
    lengths = random.Random(0).choices(range(1, 65), k=500)
    bins = list(packing.minimum_slack_bins(lengths, 64))
    assert Counter(length for contents in bins for length in contents) == Counter(
        lengths
    )
    with pytest.raises(ValueError, match="1 to 63 tokens"):
        list(packing.minimum_slack_bins(lengths, 63))
