"""Test that a batch split across multiple triggers is processed as a single batch."""

import pytest
from pyspark.errors import StreamingQueryException

from botsieve import RUNNING, WINDOWED, schemas
from botsieve.sources.stored import SnapshotTable
from botsieve.streaming.counts import CountUpdateJob, WindowCountJob
from botsieve.streaming.detector import BotDetector
from tests.traffic import T0, ManualStream, assert_rows, burst


@pytest.fixture
def inbox(spark, tmp_path):
    return ManualStream(spark, tmp_path, schemas.RECEIVED_EVENT)


def run_with_restarts(job_class, source, *events_per_trigger, **job_kwargs):
    """Restart the job for each trigger, then flush it and return its result."""

    def create_job():
        job_dir = f"{source.folder}-job"
        return job_class(
            source.stream.sparkSession,
            f"{job_dir}/output",
            f"{job_dir}/work",
            **job_kwargs,
        )

    for events in events_per_trigger:
        create_job().drain(source.deliver(events))
    for _ in range(2):
        create_job().flush()
    return create_job().result()


@pytest.mark.parametrize("rule", [WINDOWED, RUNNING])
def test_burst_split_across_triggers_is_flagged_consistently(inbox, rule):
    ips = ["bot", "bot", "bot", "user"] * 10
    events = [burst(ip, 1, n // 4, arrives=n / 10)[0] for n, ip in enumerate(ips)]
    tagged_df = run_with_restarts(
        BotDetector, inbox, events[:7], events[7:31], events[31:], rule=rule
    )
    assert_rows(
        tagged_df.groupBy("ip", "is_bot").count(),
        [("bot", True, 30), ("user", False, 10)],
    )


@pytest.mark.parametrize("rule", [WINDOWED, RUNNING])
def test_split_batch_emits_single_update(inbox, rule):
    ten_events = burst("a", 10, 0)
    next_batch_events = burst("a", 3, 0, arrives=5)
    updates_df = run_with_restarts(
        CountUpdateJob,
        inbox,
        ten_events,
        ten_events + next_batch_events,
        next_batch_events,
        rule=rule,
    )
    assert_rows(updates_df, [(T0 + 5, T0, "a", 20, 20), (T0 + 10, T0, "a", 6, 26)])


def test_future_timestamp_does_not_advance_watermark_within_its_batch(inbox):
    future_events = burst("fast", 1, 1000, arrives=0)
    ten_events = burst("a", 10, 0)
    counts_df = run_with_restarts(
        WindowCountJob,
        inbox,
        future_events,
        ten_events,
        ten_events,
        burst("a", 1, 0, arrives=5),
    )
    assert_rows(counts_df.select("ip", "requests"), [("fast", 1), ("a", 20)])


def test_row_for_finalized_batch_fails_job(spark, inbox):
    job = CountUpdateJob.in_new_folder(spark).holding(2)
    job.drain(inbox.deliver(burst("a", 1, 0) + burst("a", 1, 10)))
    job.drain(inbox.deliver(burst("a", 1, 5)))
    with pytest.raises(StreamingQueryException, match="are finished"):
        job.drain(inbox.deliver(burst("a", 1, 4)))
    with pytest.raises(RuntimeError, match="drain the job"):
        job.flush()


def test_next_trigger_completes_interrupted_flush(spark, inbox, monkeypatch):
    def fail_before_progress_commit(table, *args, **metadata):
        if "steps" in metadata:
            raise OSError("crash made up for the test")
        original_replace(table, *args, **metadata)

    job = CountUpdateJob.in_new_folder(spark)
    original_replace = SnapshotTable.replace
    job.drain(inbox.deliver(burst("a", 2, 0)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SnapshotTable, "replace", fail_before_progress_commit)
        job.flush()
    job.drain(inbox.deliver(burst("a", 1, 5) + burst("a", 1, 10)))
    assert_rows(
        job.result().select("batch_time", "requests"), [(T0 + 5, 2), (T0 + 10, 3)]
    )
