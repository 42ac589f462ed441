import random
from itertools import combinations

import numpy as np
import pytest

from botsieve.llm import pigeonring, queries
from botsieve.llm.near_dedup import near_duplicate_groups
from botsieve.sources.folders import ScratchSpace
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    odd_rows,
    generate_text,
    read_table_rows,
)
from tests.traffic import assert_rows, frame, collect_rows


def to_signed_int64(fingerprint):
    return (fingerprint + 2**63) % 2**64 - 2**63


def flip_random_bits(fingerprint, rng, count):
    return to_signed_int64(
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), count))
    )


def clustered_fingerprints():
    """Return fingerprints forming a dense cluster, a long single-linkage chain and isolated points."""
    rng = random.Random(0)
    dense_cluster = [
        flip_random_bits(12345, rng, rng.randint(0, 4)) for _ in range(500)
    ]
    chain = [to_signed_int64(rng.getrandbits(64))]
    for _ in range(150):
        chain.append(flip_random_bits(chain[-1], rng, 2))
    return {
        *dense_cluster,
        *chain,
        *(to_signed_int64(rng.getrandbits(64)) for _ in range(200)),
    }


def test_query_matches_all_pairs_comparison(spark, small_dir):
    expected = brute_force.near_duplicates(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    result = queries.simhash_groups(spark, small_dir)
    assert_rows(
        result,
        [
            (doc_id, f"{simhash:016x}", component_id)
            for doc_id, simhash, component_id in expected
        ],
    )


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    expected = [
        (i, to_signed_int64(simhash), component_id)
        for i, simhash, component_id in brute_force.near_duplicates(rows)
    ]
    assert_rows(
        near_duplicate_groups(make_documents_df(spark, rows)).drop("row_key"), expected
    )


def test_groups_many_near_duplicates_with_custom_settings_and_no_broadcast(
    spark, no_broadcast
):
    rows = [
        (n, apply_random_edits(generate_text(n % 2, 300), n, n % 4)) for n in range(120)
    ]
    result = near_duplicate_groups(
        make_documents_df(spark, rows), 2, 3, bucket_limit=16
    )
    expected = brute_force.near_duplicates(rows, 2, 3)
    assert (
        len({simhash for _, simhash, component_id in expected if component_id == 0}) > 5
    )
    assert_rows(
        result.select("doc_id", "component_id"),
        [(i, component_id) for i, _, component_id in expected],
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit", "links"), [(2, 1024, 10**6), (2, 8, 50)]
)
def test_splitting_buckets_and_edges_preserves_components(
    spark, distance, bucket_limit, links
):
    fingerprints = clustered_fingerprints()
    df = frame(spark, [(value,) for value in fingerprints], "fingerprint BIGINT")
    groups = brute_force.hamming_groups(fingerprints, distance)
    expected = [
        (value, min(group)) for value, group in groups.items() if len(group) > 1
    ]
    assert_rows(
        pigeonring.hamming_components(df, distance, bucket_limit, links), expected
    )


def test_bucket_sizes_do_not_exceed_limit(spark):
    df = frame(
        spark, [(value,) for value in clustered_fingerprints()], "fingerprint BIGINT"
    )
    with ScratchSpace(spark) as scratch:
        members_df = pigeonring.bucket_members(df, 2, 40, scratch)
        sizes = collect_rows(members_df.groupBy("ring", "start", "key").count())
    assert len({ring for ring, *_ in sizes}) > 1
    assert max(size for *_, size in sizes) <= 40


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_every_pair_within_distance_passes_a_chain_filter(distance):
    chains_by_start = [
        pigeonring.chains(-1, start, distance) for start in range(distance + 1)
    ]
    for bits in combinations(range(0, 64, 3), distance):
        diff_bits = sum(1 << bit for bit in bits)
        assert any(
            all(
                (diff_bits & int(mask)).bit_count() <= threshold
                for mask, threshold in chains
            )
            for chains in chains_by_start
        )


def test_chain_filter_prunes_false_positive_from_single_segment_match():
    (segment_mask, _), (chain_mask, threshold), _ = pigeonring.chains(-1, 0, 2)
    diff_bits = 0b11 << 30
    assert diff_bits & int(segment_mask) == 0
    assert (diff_bits & int(chain_mask)).bit_count() > threshold


def test_spanning_stars_keep_one_edge_per_non_root_node():
    src, dst = np.array([*combinations([9, -4, 7, 3], 2), (20, 21), (22, 21)]).T
    root_by_node = dict(zip(*pigeonring.spanning_stars(src, dst), strict=True))
    assert root_by_node == {3: -4, 7: -4, 9: -4, 21: 20, 22: 20}
