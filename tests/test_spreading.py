"""Task count scales with event volume while task size stays bounded and results stay exact."""

import re
import time

import pytest
from pyspark.sql import functions as F

from botsieve import Rule, schemas
from botsieve.analysis.offenders import boundary_evaders
from botsieve.operators import counting, detection, joins, spreading, tagging
from botsieve.plans.catalog import all_queries, get_reference_sql
from botsieve.session import overriding
from botsieve.sources.replay import TableReplay
from botsieve.streaming.counts import RunningCountJob
from tests.compare import assert_matches_sql
from tests.test_scaling import get_physical_plan, task_sizes
from tests.traffic import T0, assert_rows, burst, frame, collect_rows

EVENT_COUNT = 30_000
ROWS_PER_TASK = 1000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with overriding(spark, {spreading.ROWS_PER_TASK_SETTING: str(ROWS_PER_TASK)}):
        yield


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory) -> str:
    """Write synthetic skewed traffic with one hot IP, duplicates and late events."""
    events = spark.range(EVENT_COUNT).selectExpr("id DIV 2 AS n")
    events = events.selectExpr(
        "timestamp_millis(n * 4) AS received_at",
        "timestamp_seconds(n DIV 250 - if(n % 13 = 0, 40, n % 7)) AS unix_time",
        "int(nullif(n % 11, 0)) AS category_id",
        "if(n % 3 = 0, 'flood', string(pmod(hash(n), 1 + n % 999))) AS ip",
        "if(n % 5 = 0, 'click', 'view') AS type",
    )
    data_dir = tmp_path_factory.mktemp("busy")
    events.write.parquet(f"{data_dir}/ad_events.parquet")
    return str(data_dir)


def assert_exact_in_bounded_tasks(spark, query_name, data_dir):
    """Assert that the query matches its reference SQL and bounds per-task memory.

    Events must be repartitioned into enough tasks before any aggregation buffers them.
    """
    query = all_queries()[query_name]
    result = query(spark, data_dir)
    plan_above_scan = get_physical_plan(result).split("FileScan")[0]
    first_stage = plan_above_scan.rpartition("Exchange")[2]
    assert "Aggregate" not in first_stage
    [num_partitions] = re.findall(r"(\d+)\), REPARTITION_BY_NUM", first_stage)
    assert int(num_partitions) >= EVENT_COUNT / ROWS_PER_TASK
    assert_matches_sql(result, get_reference_sql(query), data_dir)


def test_skew_aware_repartition_aggregates_hot_key_and_bounds_task_size(spark):
    df = spark.range(EVENT_COUNT).selectExpr("if(id % 3 = 0, NULL, id) AS key")
    repartitioned_df = spreading.repartition_skew_aware(df, ["key"])
    assert max(task_sizes(repartitioned_df)) <= ROWS_PER_TASK
    assert_rows(repartitioned_df, collect_rows(df.groupBy("key").count()))


@pytest.mark.parametrize("key", ["id", "if(id % 3 = 0, 7, id)"], ids=["even", "hot"])
def test_large_lookup_join_shuffles_each_side_once_into_bounded_tasks(
    spark, no_broadcast, key
):
    df = spark.range(EVENT_COUNT).selectExpr(f"{key} AS key", "id")
    lookup_df = spark.range(0, EVENT_COUNT, 7).selectExpr("id AS key", "-id AS note")
    joined_df = joins.lookup_join(df, lookup_df, ["key"])
    assert get_physical_plan(joined_df).count("Exchange") == 2
    assert max(task_sizes(joined_df)) < 1.5 * ROWS_PER_TASK
    assert_rows(joined_df, collect_rows(df.join(lookup_df, ["key"], "left")))


def test_threshold_backtest_runs_in_bounded_tasks(spark, busy_dir):
    assert_exact_in_bounded_tasks(spark, "threshold_backtest", busy_dir)


def assert_only_hot_keys_ranked_separately(spark, query_name, data_dir, monkeypatch):
    ranked_ips = []
    original_rank = counting.ranked_by_arrival

    def rank_spy(batched, updates, times):
        ranked_ips.extend(ip for (ip,) in collect_rows(batched.select("ip")))
        return original_rank(batched, updates, times)

    monkeypatch.setattr(counting, "ranked_by_arrival", rank_spy)
    query = all_queries()[query_name]
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)
    assert ranked_ips.count("flood") > 0.3 * EVENT_COUNT
    assert len(ranked_ips) < 0.6 * EVENT_COUNT


def test_stream_running_counts_ranks_only_hot_keys_separately(
    spark, busy_dir, monkeypatch
):
    assert_only_hot_keys_ranked_separately(
        spark, "stream_running_counts", busy_dir, monkeypatch
    )


def test_stream_late_data_ranks_only_hot_keys_separately(spark, busy_dir, monkeypatch):
    assert_only_hot_keys_ranked_separately(
        spark, "stream_late_data", busy_dir, monkeypatch
    )


@pytest.mark.parametrize("name", ["stream_late_data", "stream_running_counts"])
def test_large_step_partitions_are_not_coalesced(spark, busy_dir, monkeypatch, name):
    sizes, original_count = [], RunningCountJob.count

    def count_spy(job, batched, updates, step):
        sizes.extend(task_sizes(step.keep(updates.filter("NOT crowded"))))
        original_count(job, batched, updates, step)

    monkeypatch.setattr(RunningCountJob, "count", count_spy)
    query = all_queries()[name]
    assert_matches_sql(query(spark, busy_dir), get_reference_sql(query), busy_dir)
    assert max(sizes) <= ROWS_PER_TASK


def test_replay_starts_writing_before_reading_entire_split(spark, tmp_path):
    @F.udf
    def probe_write_started(row_id):
        """On the last row, wait for an output file and report whether writing has started."""
        deadline = time.monotonic() + 20
        while row_id == EVENT_COUNT - 1 and time.monotonic() < deadline:
            if any(tmp_path.rglob("*.parquet")):
                return "begun"
            time.sleep(0.1)
        return f"row {row_id}"

    df = spark.range(0, EVENT_COUNT, 1, 1).selectExpr(
        "id", "timestamp_seconds(id % 60) AS at"
    )
    replay = TableReplay(
        df.withColumn("note", probe_write_started("id")), "at", deliveries=3
    )
    with replay.opened(str(tmp_path)) as inbox:
        staged_df = spark.read.parquet(inbox.staged.path)
        assert staged_df.filter("note = 'begun'").count() == 1
        assert staged_df.select("delivery").distinct().count() == 3
        assert_rows(staged_df.select(*df.columns), collect_rows(df))


def test_batch_running_counts_run_in_bounded_tasks(spark, busy_dir):
    assert_exact_in_bounded_tasks(spark, "running_counts", busy_dir)


def test_event_time_tagging_runs_in_bounded_tasks(spark, busy_dir, no_broadcast):
    assert_exact_in_bounded_tasks(spark, "tag_events_by_event_time", busy_dir)


def test_listing_periods_are_rebuilt_in_bounded_tasks(spark, busy_dir):
    assert_exact_in_bounded_tasks(spark, "listing_periods", busy_dir)


def test_non_skewed_ips_are_listed_with_one_shuffle_and_one_sort(spark):
    events = spark.range(300).selectExpr(
        "string(id DIV 3) AS ip",
        "timestamp_seconds(id % 3 DIV 2) AS unix_time",
        "'click' AS type",
    )
    listed_df = detection.get_listed_seconds(events, Rule(threshold=3))
    plan = get_physical_plan(listed_df)
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)
    assert_rows(listed_df, [(str(ip), 1, 1, 1, 1, None) for ip in range(100)])


@pytest.mark.parametrize("measurable_tasks", [0, spreading.MEASURABLE_TASKS])
def test_hot_and_normal_ips_aggregate_to_one_row_per_second(
    spark, monkeypatch, measurable_tasks
):
    shuffled_ips = []
    original_segment = counting.in_time_segments

    def segment_spy(df, *args):
        shuffled_ips.extend(ip for (ip,) in collect_rows(df.select("ip")))
        return original_segment(df, *args)

    monkeypatch.setattr(counting, "in_time_segments", segment_spy)
    monkeypatch.setattr(counting, "MEASURABLE_TASKS", measurable_tasks)
    events = burst(None, 30, 0) + [burst("user", 1, 0)[0]._replace(unix_time=None)]
    for ip, copies in (("flood", 500), ("user", 2)):
        events += (
            burst(ip, copies, -1)
            + burst(ip, 1, -1, kind=None)
            + burst(ip, 2, 0, kind="view")
        )
    result = counting.segmented_seconds(
        frame(spark, events, schemas.RECEIVED_EVENT), 10, 10
    )
    assert shuffled_ips.count("flood") == 2
    expected = [("flood", T0 - 1, 501, 500, 0), ("user", T0 - 1, 3, 2, 0)]
    expected += [(ip, T0, 2, 0, 2) for ip in ("flood", "user")]
    assert_rows(
        result.filter("own").select("ip", "second", "events", "clicks", "views"),
        expected,
    )


def test_window_spanning_two_segments_is_fully_counted(spark):
    start = -(T0 % 11)
    assert start < 0
    events = burst("inside", 10, start) + burst("inside", 10, start + 10)
    events += (
        burst("evader", 8, -1) + burst("evader", 7, 0) + burst("evader", 5, start + 11)
    )
    result = boundary_evaders(
        frame(spark, events, schemas.RECEIVED_EVENT), Rule(window_seconds=11)
    )
    assert_rows(result, [("evader", 15, 20, T0 - 1)])


def test_events_from_never_listed_ips_skip_salted_join(spark, monkeypatch):
    shuffled_ips = []
    original_join = joins._salted_join

    def join_spy(df, *args):
        shuffled_ips.extend(ip for (ip,) in collect_rows(df.select("ip")))
        return original_join(df, *args)

    monkeypatch.setattr(joins, "_salted_join", join_spy)
    flagged = [
        event for offset in range(0, 50, 10) for event in burst("bot", 20, offset)
    ]
    unflagged = burst("user", 19, 0) + burst(None, 20, 0) + burst("bot", 2, 641)
    unflagged.append(flagged[0]._replace(unix_time=None))
    broadcast_ips_only_conf = {joins.BROADCAST_LIMIT_SETTING: "100"}
    with overriding(spark, broadcast_ips_only_conf):
        result = tagging.tag_by_event_time(
            frame(spark, flagged + unflagged, schemas.RECEIVED_EVENT)
        )
    expected = [(event.ip, event.unix_time, True, event.unix_time) for event in flagged]
    expected += [(event.ip, event.unix_time, False, None) for event in unflagged]
    assert_rows(result.select("ip", "unix_time", "is_bot", "detected_at"), expected)
    assert set(shuffled_ips) == {"bot"}
