"""Test that approximate queries stay within their error bounds of exact pure-Python results."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from botsieve import schemas
from botsieve.analysis import lookalikes, sketches
from botsieve.plans import estimates
from botsieve.sources.captures import read_events, read_registry
from tests import brute_force
from tests.traffic import Event, assert_rows, burst, frame, collect_rows


@pytest.fixture(params=["odd_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def events(spark, data_dir):
    return [Event(*row) for row in collect_rows(read_events(spark, data_dir))]


def test_approx_distinct_addresses_within_error_bounds(spark, data_dir, events):
    ips_by_group = defaultdict(list)
    for event in brute_force.filter_countable(events):
        hour = datetime.fromtimestamp(event.unix_time, UTC).isoformat()[:13]
        if event.category_id is not None:
            for period in (hour, hour[:10], "all"):
                ips_by_group[event.category_id, period].append(event.ip)
    actual = collect_rows(estimates.approx_distinct_addresses(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*k, len(ips)) for k, ips in ips_by_group.items()
    )
    for category, period, _, distinct_count in actual:
        assert distinct_count == pytest.approx(
            len(set(ips_by_group[category, period])), rel=0.05, abs=2
        )


def test_sketches_of_overlapping_loads_merge_and_stay_small(spark, tmp_path):
    sketch_store = sketches.ReachSketches(spark, str(tmp_path))
    columns = [
        "string(id) AS ip",
        "1 AS category_id",
        "timestamp_seconds(0) AS unix_time",
    ]
    for load_id in (0, 1, 1):
        load_df = spark.range(100_000 * load_id, 200_000 * (1 + load_id))
        sketch_store.add(load_df.selectExpr(*columns), load_id)
    [(_, _, event_count, distinct_count)] = collect_rows(
        sketch_store.reach().filter("period_name = 'all'")
    )
    assert (event_count, distinct_count) == (500_000, pytest.approx(400_000, rel=0.03))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 50_000


def assert_heavy_hitters(result_df, exact_counts):
    total = exact_counts.total()
    actual = collect_rows(result_df)
    heavy_hitters = {ip for ip, count in exact_counts.items() if count > 0.002 * total}
    assert heavy_hitters <= {row[0] for row in actual}
    for ip, requests, total_events in actual:
        assert exact_counts[ip] >= 0.001 * total
        assert abs(requests - exact_counts[ip]) <= 0.001 * total
        assert total_events == total


def test_heavy_hitters_within_error_bounds(spark, data_dir, events):
    exact_counts = Counter(event.ip for event in events if event.ip is not None)
    assert_heavy_hitters(
        estimates.approx_heavy_addresses(spark, data_dir), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ips = [f"heavy-{n}" for n in range(100) for _ in range(10 * n)]
    ips += map(str, range(300_000))
    random.Random(0).shuffle(ips)
    events_df = frame(spark, [(ip,) for ip in ips], "ip STRING")
    assert_heavy_hitters(sketches.heavy_hitters(events_df), Counter(ips))


def test_registry_bloom_filter_within_error_bounds(spark, data_dir, events):
    registry_ips = {row[0] for row in collect_rows(read_registry(spark, data_dir))}
    exact_counts = Counter(event.ip for event in events if event.ip is not None)
    result_df = estimates.approx_registry_filter(spark, data_dir)
    assert_rows(result_df.dropna().drop("maybe_listed"), exact_counts.items())
    matched_ips = {row[0] for row in collect_rows(result_df.filter("maybe_listed"))}
    assert registry_ips & set(exact_counts) <= matched_ips
    assert (
        len(matched_ips - registry_ips)
        <= 0.01 * len(set(exact_counts) - registry_ips) + 5
    )


@pytest.mark.parametrize("size", [1, 300, 50_000])
def test_stored_bloom_filter_is_compact_with_low_false_positive_rate(
    spark, tmp_path, no_broadcast, size
):
    addresses_df = spark.range(size + 100_000).selectExpr(
        "string(id) AS ip", f"id < {size} AS listed"
    )
    sketches.RegistryBloomFilter(spark, str(tmp_path)).build(
        addresses_df.filter("listed")
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("part-*")) <= 2 * size + 1024
    )
    matched_df = (
        sketches.RegistryBloomFilter(spark, str(tmp_path))
        .screen(addresses_df)
        .filter("maybe_listed")
    )
    counts = dict(collect_rows(matched_df.groupBy("listed").count()))
    assert counts[True] == size
    assert counts.get(False, 0) < 700


def assert_similar_pairs(result_df, events):
    profiles, peaks = defaultdict(set), brute_force.max_requests_per_ip(events)
    for event in brute_force.filter_countable(events):
        profiles[event.ip] |= {event.category_id} - {None}
    profiles = {ip: profile for ip, profile in profiles.items() if len(profile) >= 5}
    true_matches = {
        (
            ip,
            len(profile),
            bot_ip,
            len(profile & bot_profile) / len(profile | bot_profile),
        )
        for bot_ip, bot_profile in profiles.items()
        if peaks[bot_ip] >= 20
        for ip, profile in profiles.items()
        if peaks[ip] < 20
        and 10 * len(profile & bot_profile) >= 7 * len(profile | bot_profile)
    }
    expected_ip_count = len({match[0] for match in true_matches})
    actual = collect_rows(result_df)
    assert set(actual) <= true_matches
    assert len(actual) == len({row[0] for row in actual})
    assert len(actual) >= expected_ip_count - math.ceil(expected_ip_count / 10)
    return expected_ip_count


def test_bot_lookalikes(spark, data_dir, events):
    assert_similar_pairs(estimates.approx_bot_lookalikes(spark, data_dir), events)


def test_finds_lookalikes_at_jaccard_threshold(spark, no_broadcast):
    rng, events = random.Random(0), []
    for n in range(300):
        categories = rng.sample(range(240), 10)
        events += burst(f"bot-{n}", 20, 0, category=None)
        for ip, size in (
            (f"bot-{n}", 10),
            (f"alike-{n}", 7),
            (f"twin-{n}", 7),
            (f"unlike-{n}", 6),
        ):
            events += [
                burst(ip, 1, 0, category=category)[0] for category in categories[:size]
            ]
    result_df = lookalikes.bot_lookalikes(frame(spark, events, schemas.RECEIVED_EVENT))
    assert assert_similar_pairs(result_df, events) == 600


def test_finds_lookalikes_in_large_botnet_with_similar_profiles(spark):
    rng, events = random.Random(0), []
    for n in range(2400):
        events += burst(str(n), 20 * (n % 2), 0, category=None)
        categories = [*range(7), *rng.sample(range(7, 240), 4)]
        events += [burst(str(n), 1, 0, category=category)[0] for category in categories]
    result_df = lookalikes.bot_lookalikes(frame(spark, events, schemas.RECEIVED_EVENT))
    assert 0 < assert_similar_pairs(result_df, events) < 1200


def test_non_matching_lsh_candidates_are_not_materialized(spark, monkeypatch):
    rng = random.Random(0)
    events = []
    row_counts = []
    original_materialize = lookalikes.materialize

    def spy_materialize(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(lookalikes, "materialize", spy_materialize)
    for n in range(1200):
        events += burst(str(n), 20 * (n % 2), 0, category=None)
        categories = [*range(12), *rng.sample(range(12, 2000), 4)]
        events += [burst(str(n), 1, 0, category=category)[0] for category in categories]
    result_df = lookalikes.bot_lookalikes(frame(spark, events, schemas.RECEIVED_EVENT))
    assert_similar_pairs(result_df, events)
    assert max(row_counts) <= 1200 * lookalikes.bands_needed(5, 0.7, 0.99)


@pytest.mark.parametrize("band_length", [1, 5, 12])
def test_lsh_band_count_meets_target_recall(band_length):
    num_bands = lookalikes.bands_needed(band_length, 0.7, 0.99)
    assert 1 - (1 - 0.7**band_length) ** num_bands >= 0.99
