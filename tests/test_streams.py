from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from botsieve import WINDOWED, schemas
from botsieve.operators.spreading import ROWS_PER_TASK_SETTING
from botsieve.session import overriding
from botsieve.sources.change_log import ChangeLog
from botsieve.streaming import counts, monitors
from botsieve.streaming.alerts import BotAlertJob
from botsieve.streaming.health import DetectorHealthJob
from botsieve.streaming.registry import RegistryMergeJob, ChangeLogTagger
from tests.traffic import T0, ManualStream, to_topic_records, assert_rows, burst, frame


@pytest.fixture
def inbox(spark, tmp_path):
    return ManualStream(spark, tmp_path, schemas.RECEIVED_EVENT)


def process_late_events(job, inbox):
    """Process four micro-batches, including late events, and return the job's result.

    The event at second 45 advances the watermark past the first window but not the third.
    """
    job.holding(0)
    for batch_id, offsets in enumerate([(0, 1), (45,), (2,), (3, 21)]):
        job.drain(
            inbox.deliver(
                e for s in offsets for e in burst("a", 1, s, arrives=5 * batch_id)
            )
        )
    return job.result()


def test_closed_window_drops_late_events(spark, inbox):
    result = process_late_events(counts.WindowCountJob.in_new_folder(spark), inbox)
    assert_rows(
        result.select("window_start", "requests"), [(T0, 2), (T0 + 40, 1), (T0 + 20, 1)]
    )


@pytest.mark.parametrize(
    ("settings", "late"),
    [({}, [(2, 3), (3, 4)]), ({"rule": WINDOWED}, [])],
    ids=["never", "bounded"],
)
def test_running_count_state_expires_only_when_configured(spark, inbox, settings, late):
    result = process_late_events(
        counts.RunningCountJob.in_new_folder(spark, **settings), inbox
    )
    expected = [
        (T0 + offset, n) for offset, n in [(0, 1), (1, 2), (45, 1), (21, 1), *late]
    ]
    assert_rows(result.select("unix_time", "running_count"), expected)


def test_closed_windows_are_evicted_from_state(spark, inbox):
    job = counts.WindowCountJob.in_new_folder(spark).holding(0)
    state_sizes = []
    initial_events = [event for ip in range(50) for event in burst(str(ip), 1, 0)]
    for events in (initial_events, burst("a", 1, 100), burst("a", 1, 105)):
        job.drain(inbox.deliver(events))
        state_sizes.append(job.counter.open_windows.read().count())
    assert (state_sizes[0], state_sizes[-1]) == (50, 1)
    assert job.result().count() == 51


def test_listing_spanning_multiple_triggers_emits_one_alert(spark, inbox):
    job = BotAlertJob.in_new_folder(spark).holding(0)
    for offset in (0, 600, 1205, 1210, 3000):
        job.drain(
            inbox.deliver(
                burst("a", 21, offset) + burst("a", 23, offset - 20, arrives=offset)
            )
        )
    expected = [("a", 1, T0 + 5, 23), ("a", 2, T0 + 1210, 23), ("a", 3, T0 + 3005, 23)]
    assert_rows(job.result(), expected)


def test_late_event_merges_two_sessions(spark, inbox):
    job = monitors.SessionizationJob.in_new_folder(spark)
    job.drain(inbox.deliver(burst("a", 1, 0) + burst("a", 19, 1200, kind="view")))
    separate_sessions = [
        ("a", T0, T0, 1, 1, False),
        ("a", T0 + 1200, T0 + 1200, 19, 0, False),
    ]
    assert_rows(job.result(), separate_sessions)
    job.drain(inbox.deliver(burst("a", 1, 600) + burst("a", 1, 1209)))
    assert_rows(job.result(), [("a", T0, T0 + 1209, 22, 3, True)])


def test_late_view_retracts_reported_click(spark, inbox):
    job = monitors.ClicksWithoutViewJob.in_new_folder(spark)
    job.drain(inbox.deliver(burst("a", 2, 700) + burst("a", 1, 701)))
    assert job.result().count() == 2
    job.drain(inbox.deliver(burst("a", 1, 100, kind="view") + burst("a", 1, 701)))
    assert_rows(job.result(), [("a", 1, T0 + 701, 2)])


def test_burst_retracts_sustained_rate_result(spark, inbox):
    job = monitors.SustainedRateJob.in_new_folder(spark)
    job.drain(inbox.deliver(burst("a", 19, 0) + burst("a", 11, 59)))
    assert_rows(job.result(), [(T0, "a", 30, 19)])
    job.drain(inbox.deliver(burst("a", 1, 9)))
    assert_rows(job.result(), [])


def test_stale_put_does_not_override_newer_delete(spark, tmp_path):
    job = RegistryMergeJob.in_new_folder(spark)
    change_stream = ManualStream(spark, tmp_path, schemas.REGISTRY_CHANGE)
    job.drain(change_stream.deliver([(1, 50, "del", "a", None)]))
    job.drain(
        change_stream.deliver([(2, 40, "put", "a", 5), (3, 40.5, "put", "b", None)])
    )
    assert_rows(job.result(), [("b", None, 40)])


def change_log_tagger(spark, base_dir):
    log = ChangeLog(spark, f"{base_dir}/changes")
    read_registry = partial(frame, spark, [], schemas.REGISTRY)
    return (
        ChangeLogTagger.in_new_folder(spark, read_registry=read_registry, log=log),
        log,
    )


def test_tagger_applies_new_changes_without_restart(spark, tmp_path, inbox):
    job, change_log = change_log_tagger(spark, tmp_path)
    query = job.start(inbox.deliver(burst("a", 1, 0)), every_seconds=1)
    try:
        query.processAllAvailable()
        change_log.put("a", 30, at=T0 + 1)
        inbox.deliver(burst("a", 1, 10))
        while job.output.newest() != 1:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        job.result().select("unix_time", "is_bot"), [(T0, False), (T0 + 10, True)]
    )


def test_tagger_reads_each_change_once_and_orders_late_changes_by_time(
    spark, tmp_path, inbox
):
    job, change_log = change_log_tagger(spark, tmp_path)
    change_log.delete("a", at=T0)
    change_log.put("b", at=T0 + 20)
    job.drain(inbox.deliver(burst("b", 1, 0)))
    for file in tmp_path.glob("changes/batch=*/*.parquet"):
        file.write_text("damaged for the test, so that reading it again would fail")
    change_log.put("a", at=T0 - 1)
    change_log.put("c", at=T0 - 1)
    job.drain(inbox.deliver(event for ip in "abc" for event in burst(ip, 1, 20)))
    expected = [("b", False), ("a", False), ("b", True), ("c", True)]
    assert_rows(job.result().select("ip", "is_bot"), expected)
    with pytest.raises(StreamingQueryException, match="a row arrived for the batch"):
        job.drain(inbox.deliver(burst("b", 1, 0)))


def test_health_job_reports_metrics_per_time_slot(spark, tmp_path):
    events = burst("a", 2, 5) + burst("b", 1, 5) + burst("a", 1, 30, arrives=10)
    records = [
        (1, 0, T0, None, None),
        *to_topic_records(events),
        (1, 1, T0 + 10, None, b"no event"),
    ]
    late_records = to_topic_records(
        burst("a", 1, 9, arrives=15) + burst("c", 1, 0, 15) + burst("c", 1, 10, 15)
    )
    job = DetectorHealthJob.in_new_folder(spark)
    inbox = ManualStream(spark, tmp_path, schemas.TOPIC_RECORD)
    for batch in (records[:2], records[2:], late_records):
        job.drain(inbox.deliver(batch))
    job.flush()
    expected = [
        (T0 + 5, 1, 1, 0, None, 0, 0),
        (T0 + 10, 3, 0, 0, T0 - 15, 2, 2),
        (T0 + 15, 2, 1, 0, T0 + 10, 1, 3),
        (T0 + 20, 3, 0, 2, T0 + 10, 2, 5),
    ]
    assert_rows(job.result(), expected)


def test_running_counts_read_events_and_totals_in_one_scan(spark, inbox, monkeypatch):
    scan_counts = []
    original_count = counts.RunningCountJob.count

    def count_spy(job, batched, updates, step):
        scan_counts.append(
            updates._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        )
        original_count(job, batched, updates, step)

    monkeypatch.setattr(counts.RunningCountJob, "count", count_spy)
    job = counts.RunningCountJob.in_new_folder(spark).holding(0)
    job.drain(inbox.deliver(burst("a", 2, 0)))
    assert_rows(job.result().select("running_count"), [(1,), (2,)])
    assert scan_counts == [1]


@pytest.mark.parametrize("copies", [2, 40], ids=["ordinary", "crowded"])
def test_running_counts_handle_nulls_duplicates_and_split_batches(spark, inbox, copies):
    invalid_events = burst(None, 2, 0) + [burst("a", 1, 0)[0]._replace(unix_time=None)]
    null_field_events = burst("a", copies, 0, category=None, kind=None)
    job = counts.RunningCountJob.in_new_folder(spark)
    with overriding(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        job.drain(inbox.deliver(invalid_events + burst("a", 1, 0) + burst("", 1, 0)))
        job.drain(
            inbox.deliver(
                null_field_events + burst("a", copies, 1, arrives=7, category=2)
            )
        )
        job.flush()
    categories = [None] * copies + [1] + [2] * copies
    expected = [
        ("", 1, 1),
        *(("a", category, n) for n, category in enumerate(categories, 1)),
    ]
    assert_rows(job.result().select("ip", "category_id", "running_count"), expected)
