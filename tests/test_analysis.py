import ipaddress
import math
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from botsieve import Rule, schemas
from botsieve.analysis import coordination, networks, offenders, rates
from botsieve.analysis.backtests import rule_disagreement
from botsieve.models.suspicion import propagate_risk_scores
from botsieve.operators.changes import version_history
from botsieve.plans import backtests
from tests import brute_force
from tests.traffic import (
    T0,
    assert_rows,
    burst,
    frame,
    odd_events,
    odd_tables,
    collect_rows,
)

FLAG_ALL_RULE = Rule(threshold=1)


def sigma_clip(counts: list[int]) -> tuple:
    retained, iterations = [Fraction(count) for count in counts], 0
    while True:
        mean, variance = statistics.mean(retained), statistics.pvariance(retained)
        inliers = [
            count
            for count in retained
            if count <= mean or (count - mean) ** 2 <= 16 * variance
        ]
        if len(inliers) == len(retained):
            return (
                mean + 4 * math.sqrt(variance),
                len(retained),
                len(counts) - len(retained),
                iterations,
            )
        retained, iterations = inliers, iterations + 1


def assert_sigma_clipped(result_df, counts_by_hour):
    actual = {hour: tuple(values) for hour, *values in collect_rows(result_df)}
    assert actual == {
        hour: pytest.approx(sigma_clip(counts), rel=1e-12)
        for hour, counts in counts_by_hour.items()
    }


def test_sigma_clipping_converges_and_retains_boundary_values(spark):
    rng = random.Random(0)
    counts_by_hour = {
        n: [int(rng.paretovariate(1.1)) for _ in range(30 * n + 1)] for n in range(25)
    }
    # With 16 equal counts, any larger 17th is exactly four standard deviations above the mean.
    counts_by_hour |= {
        100 + max_count: [3] * 16 + [max_count] for max_count in range(4, 60)
    }
    counts_by_hour[200] = [1] * 17 + [2]
    histogram = [
        (hour, *bucket)
        for hour, counts in counts_by_hour.items()
        for bucket in Counter(counts).items()
    ]
    schema = "hour_start TIMESTAMP, requests BIGINT, windows BIGINT"
    assert_sigma_clipped(
        rates.trimmed_limits(frame(spark, histogram, schema)), counts_by_hour
    )
    assert max(sigma_clip(counts)[3] for counts in counts_by_hour.values()) > 3


def test_adaptive_threshold_on_edge_case_events(spark, odd_dir):
    counts_by_hour = defaultdict(list)
    for (_, window), count in brute_force.window_counts(odd_events()).items():
        counts_by_hour[window // 3600 * 3600].append(count)
    assert_sigma_clipped(backtests.adaptive_threshold(spark, odd_dir), counts_by_hour)


def band_of(peak: int) -> str:
    return "low" if peak < 10 else "near" if peak < 20 else "over"


def test_small_strata_are_fully_sampled(spark, odd_dir):
    labelled_ips = {
        ip for ip, label, _ in odd_tables()["ip_labels"] if label is not None
    }
    peaks = {
        ip: peak
        for ip, peak in brute_force.max_requests_per_ip(odd_events()).items()
        if ip not in labelled_ips
    }
    band_sizes = Counter(map(band_of, peaks.values()))
    expected = [
        (ip, band_of(peak), peak, band_sizes[band_of(peak)])
        for ip, peak in peaks.items()
    ]
    assert_rows(backtests.review_sample(spark, odd_dir), expected)


def test_stratified_sample_is_balanced_and_independent_of_row_order(spark):
    events = [
        event for n in range(900) for event in burst(f"{n:03}", [9, 10, 20][n % 3], 0)
    ]
    labels_df = frame(spark, [], schemas.LABEL)

    def collect_sample(rows, seed=0):
        events_df = frame(spark, rows, schemas.RECEIVED_EVENT)
        return sorted(
            collect_rows(offenders.review_sample(events_df, labels_df, seed=seed))
        )

    sampled_rows = collect_sample(events)
    assert sampled_rows == collect_sample(events[::-1])
    assert sampled_rows != collect_sample(events, seed=1)
    assert len({row[0] for row in sampled_rows}) == 150
    band_counts = Counter(row[1:] for row in sampled_rows)
    assert band_counts == {
        ("low", 9, 300): 50,
        ("near", 10, 300): 50,
        ("over", 20, 300): 50,
    }
    assert statistics.mean(int(row[0]) for row in sampled_rows) == pytest.approx(
        450, abs=70
    )


def test_cidr_ranges_match_stdlib_including_blocks_larger_than_slash_16(spark):
    rng = random.Random(0)
    ip_ints = {
        *range(2**17 - 5, 2**18 + 2**16 + 3),
        *rng.sample(range(2**32 - 600, 2**32), 500),
    }
    addresses = [ipaddress.IPv4Address(ip_int) for ip_int in ip_ints]
    registry_df = frame(
        spark, [(str(a), None, int(a)) for a in addresses], schemas.REGISTRY
    )
    cidr_blocks = ipaddress.collapse_addresses(addresses)
    expected = [
        (str(block), block.num_addresses, int(block[-1])) for block in cidr_blocks
    ]
    assert_rows(networks.blocklist_ranges(registry_df), expected)


def bursts_frame(spark, windows_by_ip):
    events = [
        burst(ip, 1, 10 * w)[0]
        for ip, windows in windows_by_ip.items()
        for w in windows
    ]
    return frame(spark, events, schemas.RECEIVED_EVENT)


@pytest.mark.parametrize("least_shared", [1, 3, 4])
def test_pairs_and_rings_match_brute_force(spark, least_shared):
    rng = random.Random(least_shared)
    windows_by_ip = {
        f"10.{n % 2}.0.{n}": {0, *rng.sample(range(90), rng.randrange(1, 12))}
        for n in range(160)
    }
    windows_by_ip |= {
        f"10.2.0.{n}": set(rng.sample(range(400), 10 + n % 14)) for n in range(70)
    }
    expected_pairs, ring_by_ip = [], defaultdict(set)
    for a, b in combinations(sorted(windows_by_ip), 2):
        shared_count = len(windows_by_ip[a] & windows_by_ip[b])
        if a[:4] == b[:4] and shared_count >= least_shared:
            expected_pairs.append(
                (
                    a,
                    b,
                    shared_count,
                    shared_count / len(windows_by_ip[a] | windows_by_ip[b]),
                )
            )
            ring = ring_by_ip[a] | ring_by_ip[b] | {a, b}
            ring_by_ip.update(dict.fromkeys(ring, ring))
    args = (bursts_frame(spark, windows_by_ip), least_shared, FLAG_ALL_RULE)
    assert_rows(coordination.coordinated_pairs(*args), expected_pairs)
    expected_members = [(ip, min(ring), len(ring)) for ip, ring in ring_by_ip.items()]
    assert_rows(coordination.bot_rings(*args), expected_members)


def test_subnet_wide_burst_avoids_all_pairs_join(spark):
    rng = random.Random(0)
    subnet_ips = [f"10.1.{n // 256}.{n % 256}" for n in range(30_000)]
    flash_crowd_df = bursts_frame(
        spark, {ip: [0, 1, 2 + n] for n, ip in enumerate(subnet_ips)}
    )
    assert_rows(coordination.coordinated_pairs(flash_crowd_df, rule=FLAG_ALL_RULE), [])
    botnet_df = bursts_frame(spark, {ip: rng.sample(range(8), 6) for ip in subnet_ips})
    rings_df = coordination.bot_rings(botnet_df, rule=FLAG_ALL_RULE)
    assert_rows(rings_df, [(ip, "10.1.0.0", 30_000) for ip in subnet_ips])


def test_bot_rings_plan_has_no_window_functions(spark, monkeypatch, no_broadcast):
    edge_dfs = []
    original_components = coordination.connected_components

    def spy_components(edges):
        edge_dfs.append(edges)
        return original_components(edges)

    monkeypatch.setattr(coordination, "connected_components", spy_components)
    windows_by_ip = {f"10.1.0.{n}": [0, 1, 2] for n in range(200)}
    rings_df = coordination.bot_rings(
        bursts_frame(spark, windows_by_ip), rule=FLAG_ALL_RULE
    )
    assert_rows(rings_df, [(ip, "10.1.0.0", 200) for ip in windows_by_ip])
    for df in (*edge_dfs, rings_df):
        assert "Window" not in df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "search", [coordination.coordinated_pairs, coordination.bot_rings]
)
def test_low_overlap_botnet_avoids_single_window_join_keys(spark, monkeypatch, search):
    rng = random.Random(0)
    join_row_counts = []
    original_join = coordination.tiled_join

    def spy_join(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(coordination, "tiled_join", spy_join)
    windows_by_ip = {
        f"10.1.{n // 256}.{n % 256}": rng.sample(range(200), 8) for n in range(2000)
    }
    assert search(bursts_frame(spark, windows_by_ip), rule=FLAG_ALL_RULE).count() > 1900
    single_window_join_size = (2000 * 6) ** 2 / 200
    assert sum(join_row_counts) < single_window_join_size / 4


def events_frame(spark, events):
    return frame(spark, events, schemas.RECEIVED_EVENT)


def test_rules_disagree_at_threshold_and_on_late_bursts(spark):
    events = (
        burst("twenty", 20, 100)
        + burst("both", 21, 100)
        + burst("late", 21, 0, arrives=105)
    )
    result_df = rule_disagreement(events_frame(spark, events + burst("twenty", 1, 800)))
    assert_rows(result_df, [("twenty", 21, 20, 0), ("late", 21, 0, 21)])


def test_events_made_late_by_clock_skew_are_attributed_to_skewed_ip(spark):
    events = (
        burst("fast", 1, 100, arrives=0)
        + burst("punctual", 3, 5)
        + burst("punctual", 2, 60)
    )
    events += burst("late-anyway", 4, 0, arrives=50) + burst("caught-up", 1, 80)
    result_df = offenders.clock_skew_impact(events_frame(spark, events))
    assert_rows(result_df, [("fast", 5, T0 + 10, T0 + 65, 90)])


def test_risk_propagates_only_to_ips_sharing_clicked_categories_with_bots(spark):
    events = (
        burst("bot", 1, 0) + burst("alike", 1, 0) + burst("apart", 2, 0, category=2)
    )
    registry_df = frame(spark, [("bot", 20, 0)], schemas.REGISTRY)
    events += burst("idle", 1, 0, kind="view")
    result_df = propagate_risk_scores(events_frame(spark, events), registry_df)
    assert_rows(
        result_df,
        [("bot", True, 1, 0.75), ("alike", False, 1, 0.25), ("apart", False, 2, 0)],
    )


def test_put_opens_version_and_next_change_closes_it(spark):
    changes = [
        (2, 10, "put", "a", 30),
        (3, 20, "del", "a", None),
        (1, 20, "put", "a", 40),
    ]
    changes += [
        (4, 25, "del", "a", None),
        (5, 30, "put", "a", None),
        (6, 5, "del", "b", None),
    ]
    registry_df = frame(spark, [("a", 20, 0)], schemas.REGISTRY)
    history_df = version_history(
        registry_df, frame(spark, changes * 2, schemas.REGISTRY_CHANGE)
    )
    versions = [(20, None, 10, "put"), (30, 10, 20, "put"), (40, 20, 20, "del")]
    versions += [(None, 30, None, None)]
    assert_rows(
        history_df,
        [("a", number, *version) for number, version in enumerate(versions, 1)],
    )
