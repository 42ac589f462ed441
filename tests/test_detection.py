import time

import pytest
from pyspark.sql import functions as F

from botsieve import RUNNING, WINDOWED, Rule, schemas
from botsieve.operators import counting, detection, parsing, registry, tagging
from tests.traffic import T0, assert_rows, burst, frame, log_line

BOT, USER = "172.20.0.0", "172.10.0.0"
NOW = 10_000


def events_frame(spark, rows):
    return frame(spark, rows, schemas.RECEIVED_EVENT)


@pytest.fixture
def bot_and_user(spark):
    """Return one window of parsed log events: three per second from a bot and one from a user."""
    events = [
        e
        for second in range(10)
        for e in burst(BOT, 3, second) + burst(USER, 1, second)
    ]
    return parsing.parse_lines(
        frame(spark, [(log_line(e),) for e in events], schemas.LINE)
    )


def test_window_counts_include_duplicate_lines(bot_and_user):
    expected = [(T0, T0 + 10, BOT, 30), (T0, T0 + 10, USER, 10)]
    assert_rows(counting.window_counts(bot_and_user), expected)


def test_running_counts_increment_to_window_total(bot_and_user):
    running_counts_df = counting.running_counts(bot_and_user)
    expected = [(BOT, n) for n in range(1, 31)] + [(USER, n) for n in range(1, 11)]
    assert_rows(running_counts_df.select("ip", "running_count"), expected)
    peaks_df = counting.get_window_peaks(
        running_counts_df, ["running_count", *counting.EVENT_ORDER]
    )
    expected_peaks = [(BOT, 30, T0 + 9), (USER, 10, T0 + 9)]
    assert_rows(peaks_df.select("ip", "requests", "unix_time"), expected_peaks)


@pytest.mark.parametrize("rule", [WINDOWED, RUNNING])
def test_flags_only_bot_events(bot_and_user, rule):
    tagged_df = tagging.tag_events(
        bot_and_user, detection.find_offenders(bot_and_user, rule)
    )
    assert_rows(
        tagged_df.select("ip", "is_bot"), [(BOT, True)] * 30 + [(USER, False)] * 10
    )


def test_detects_single_bot_among_1000_users(spark):
    events_df = spark.range(300 * 103).selectExpr(
        f"timestamp_seconds({T0} + id DIV 103) AS unix_time",
        f"if(id % 103 < 3, '{BOT}', concat('user-', id * 7 % 1000)) AS ip",
    )
    assert_rows(detection.find_offenders(events_df), [(BOT, 30)])


def test_rules_differ_at_exact_threshold(spark):
    events_df = events_frame(
        spark,
        burst("19", 19, 0)
        + burst("20", 20, 0)
        + burst("mixed", 11, 0)
        + burst("mixed", 10, 9, kind="view")
        + burst("split", 19, 9)
        + burst("split", 19, 10)
        + burst("twice", 25, 0)
        + burst("twice", 22, 10),
    )
    assert_rows(
        detection.find_offenders(events_df, WINDOWED),
        [("20", 20), ("mixed", 21), ("twice", 25)],
    )
    assert_rows(
        detection.find_offenders(events_df, RUNNING), [("mixed", 21), ("twice", 25)]
    )


def test_windows_are_aligned_before_and_after_epoch(spark):
    events_df = frame(spark, [(-11,), (-1,), (0,), (9,), (10,)], "unix_time TIMESTAMP")
    expected = [(-20, -11, -11), (-10, -1, -1), (0, 9, 0), (0, 9, 9), (10, 19, 10)]
    assert_rows(counting.window_bounds(events_df), expected)


def test_running_counts_have_no_gaps_with_many_duplicate_events(spark):
    events_df = events_frame(
        spark, burst(BOT, 3, 0) + burst(BOT, 25_001, 1) + burst(BOT, 2, 2)
    )
    grouped_by_second = counting.running_counts(events_df).groupBy(
        F.unix_seconds("unix_time") - T0
    )
    count_col = "running_count"
    ranges_df = grouped_by_second.agg(
        F.min(count_col), F.max(count_col), F.count_distinct(count_col), F.count("*")
    )
    expected = [
        (0, 1, 3, 3, 3),
        (1, 4, 25_004, 25_001, 25_001),
        (2, 25_005, 25_006, 2, 2),
    ]
    assert_rows(ranges_df, expected)


def test_event_time_tagging_materializes_one_entry_per_window(spark, monkeypatch):
    row_counts = []
    original_materialize = tagging.materialize

    def spy_materialize(df):
        row_counts.append(df.count())
        return original_materialize(df)

    monkeypatch.setattr(tagging, "materialize", spy_materialize)
    # In the last window, the bot's entry expires and the bot is then detected again.
    counts_by_second = {
        -9: 19,
        -8: 1,
        -7: 2,
        0: 1,
        9: 1,
        593: 1,
        594: 1,
        595: 18,
        599: 1,
    }
    detection_times = {-8: -8, -7: -7, 0: -7, 9: -7, 593: -7, 595: 595, 599: 599}
    rows = burst(None, 25, -8) + [burst(BOT, 1, 0)[0]._replace(unix_time=None)]
    expected = [(event.ip, event.unix_time, False, None) for event in rows]
    for second, count in counts_by_second.items():
        rows += burst(BOT, count, second, category=None, kind=None)
        detected_at = (
            T0 + detection_times[second] if second in detection_times else None
        )
        expected += [(BOT, T0 + second, second in detection_times, detected_at)] * count
    tagged_df = tagging.tag_by_event_time(events_frame(spark, rows))
    assert_rows(tagged_df.select("ip", "unix_time", "is_bot", "detected_at"), expected)
    assert row_counts == [3]


def test_added_time_defaults_to_current_time(spark):
    bots_df = frame(spark, [(BOT, 30)], "ip STRING, requests BIGINT")
    assert_rows(detection.with_added_time(bots_df, NOW), [(BOT, 30, NOW)])
    assert detection.with_added_time(bots_df).first().added_time == pytest.approx(
        time.time(), abs=60
    )


def test_upsert_and_both_expiry_policies(spark):
    entries = [
        ("600", 30, 9400),
        ("601", 30, 9399),
        ("silent", None, 9399),
        ("again", 99, 9399),
    ]
    bots_df = frame(spark, [("again", 21, NOW), ("new", 25, NOW)], schemas.REGISTRY)
    upserted_df = registry.upsert_entries(
        frame(spark, entries, schemas.REGISTRY), bots_df
    )
    assert_rows(upserted_df, [*entries[:3], ("again", 21, NOW), ("new", 25, NOW)])

    expired_df = registry.find_expired_entries(upserted_df, NOW)
    assert_rows(expired_df, [("601", 30, 9399, 601), ("silent", None, 9399, 601)])
    remaining_df = registry.delete_entries(upserted_df, expired_df)
    assert_rows(remaining_df.select("ip"), [("600",), ("again",), ("new",)])

    visit_rows = [(ip, NOW) for ip in ("600", "601", "601", "again", "new")]
    visits_df = frame(spark, visit_rows, "ip STRING, clock BIGINT")
    assert_rows(
        registry.find_expired_at_last_seen(upserted_df, visits_df),
        [("601", 30, 9399, 601)],
    )


@pytest.mark.parametrize(
    "setting",
    [
        {"window_seconds": 0},
        {"threshold": 0},
        {"lateness_seconds": -1},
        {"expiry": "x"},
    ],
)
def test_rejects_invalid_rule_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Rule(**setting)
