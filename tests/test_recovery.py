"""Streaming results are unaffected by failed triggers, split batches or out-of-order input."""

import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from botsieve import RUNNING, WINDOWED
from botsieve.models.classifier import train_opening_model
from botsieve.operators.changes import first_arrivals
from botsieve.plans import detectors, models, registry, reports, streams, topic
from botsieve.plans.catalog import get_reference_sql
from botsieve.sources.captures import TABLE_SCHEMAS, read_registry, read_table
from botsieve.sources.change_log import ChangeLog
from botsieve.sources.folders import Folder
from botsieve.sources.replay import TableReplay
from botsieve.streaming import counts, monitors
from botsieve.streaming.alerts import BotAlertJob
from botsieve.streaming.base import StreamJob, Trigger
from botsieve.streaming.batching import TimeSlotJob
from botsieve.streaming.detector import (
    JournalingRegistryUpdater,
    RegistryUpdater,
    TopicDetector,
)
from botsieve.streaming.health import DetectorHealthJob
from botsieve.streaming.ingest import TopicArchiveJob, TopicIngestJob
from botsieve.streaming.registry import RegistryMergeJob, ChangeLogTagger
from botsieve.streaming.scores import EarlyScoringJob
from tests.compare import assert_matches_sql
from tests.traffic import T0, ManualStream, assert_rows, odd_tables, collect_rows


@dataclass(frozen=True)
class RecoveryCase:
    job: Callable[..., StreamJob]
    sql: str
    table: str = "ad_events"
    any_order: bool = False

    def build(self, spark, data_dir, job_dir) -> StreamJob:
        paths = (f"{job_dir}/output", f"{job_dir}/work")
        if self.job is ChangeLogTagger:
            change_log = ChangeLog(spark, f"{job_dir}/changes")
            if change_log.newest() is None:
                change_log.send(read_table(spark, data_dir, "registry_changes"))
            return self.job(
                spark, *paths, partial(read_registry, spark, data_dir), change_log
            )
        job = self.job(spark, *paths)
        if isinstance(job, (RegistryUpdater, RegistryMergeJob)):
            job.output.seed(read_registry(spark, data_dir))
        if self.job is JournalingRegistryUpdater and job.edits.newest() is None:
            tables = ("registry_changes", "change_arrivals")
            job.edits.send(
                first_arrivals(*(read_table(spark, data_dir, name) for name in tables))
            )
        return job

    def deliveries(self) -> list[list[tuple]]:
        rows = odd_tables()[self.table]
        if self.any_order:
            shuffled = random.Random(0).sample(rows, len(rows))
            return [shuffled[i::3] for i in range(3)]
        arrival_index = (
            TABLE_SCHEMAS[self.table].split(", ").index("received_at TIMESTAMP")
        )
        sorted_rows = sorted(rows, key=lambda row: row[arrival_index])
        # Both split points fall inside a batch and inside a burst that reaches the threshold.
        first_split, second_split = (
            sum(row[arrival_index] < T0 + offset for row in rows) + 9
            for offset in (-300, 0)
        )
        return [
            sorted_rows[:first_split],
            sorted_rows[first_split:second_split],
            sorted_rows[second_split:],
        ]


def finished(job: StreamJob) -> DataFrame:
    if isinstance(job, TimeSlotJob):
        job.flush()
    return job.result()


CASES = {
    "detector": RecoveryCase(
        TopicDetector, detectors.WINDOWED_BOT_JOB_SQL, "topic_records"
    ),
    "keeper": RecoveryCase(
        partial(RegistryUpdater, rule=RUNNING), detectors.RUNNING_REGISTRY_JOB_SQL
    ),
    "running": RecoveryCase(
        partial(TopicDetector, rule=RUNNING),
        detectors.RUNNING_BOT_JOB_SQL,
        "topic_records",
    ),
    "sweeper": RecoveryCase(RegistryUpdater, detectors.WINDOWED_REGISTRY_JOB_SQL),
    "journal": RecoveryCase(
        JournalingRegistryUpdater, detectors.SHARED_REGISTRY_JOB_SQL
    ),
    "health": RecoveryCase(
        DetectorHealthJob, detectors.STREAM_DETECTOR_HEALTH_SQL, "topic_records"
    ),
    "bounded": RecoveryCase(
        partial(counts.RunningCountJob, rule=WINDOWED), streams.STREAM_LATE_DATA_SQL
    ),
    "tagger": RecoveryCase(ChangeLogTagger, detectors.EVENT_TAGGING_JOB_SQL),
    "counts": RecoveryCase(counts.WindowCountJob, streams.STREAM_WINDOW_COUNTS_SQL),
    "updates": RecoveryCase(counts.CountUpdateJob, streams.STREAM_COUNT_UPDATES_SQL),
    "late": RecoveryCase(counts.LateEventJob, streams.STREAM_LATE_EVENTS_SQL),
    "numbers": RecoveryCase(counts.RunningCountJob, streams.STREAM_RUNNING_COUNTS_SQL),
    "alerts": RecoveryCase(BotAlertJob, streams.STREAM_BOT_ALERTS_SQL),
    "rates": RecoveryCase(
        monitors.SustainedRateJob, streams.STREAM_SUSTAINED_RATES_SQL, any_order=True
    ),
    "sessions": RecoveryCase(
        monitors.SessionizationJob, streams.STREAM_SESSIONS_SQL, any_order=True
    ),
    "clicks": RecoveryCase(
        monitors.ClicksWithoutViewJob,
        streams.STREAM_CLICKS_WITHOUT_VIEW_SQL,
        any_order=True,
    ),
    "talkers": RecoveryCase(
        monitors.TopTalkersJob, streams.STREAM_TOP_TALKERS_SQL, any_order=True
    ),
    "archive": RecoveryCase(
        TopicArchiveJob, topic.TOPIC_ARCHIVE_ONCE_SQL, "topic_records", True
    ),
    "follower": RecoveryCase(
        RegistryMergeJob, registry.REGISTRY_APPLY_CHANGES_SQL, "registry_changes", True
    ),
}


@pytest.fixture
def crashing(monkeypatch) -> set[str]:
    """Return a mutable set of directories under which every write is followed by a crash."""
    crash_dirs = set()
    original_move_to = Folder.move_to

    def move_and_crash(source: Folder, target: Folder) -> None:
        original_move_to(source, target)
        if target.path.startswith(tuple(crash_dirs)):
            raise OSError("crash made up for the test")

    monkeypatch.setattr(Folder, "move_to", move_and_crash)
    return crash_dirs


def count_crashes_until_success(run: Callable[[], None]) -> int:
    for crashes in range(10):
        try:
            run()
            return crashes
        except StreamingQueryException as error:
            assert "crash made up" in str(error)
    raise AssertionError("the job repeats writes that it has already made")


@pytest.mark.parametrize("name", CASES)
def test_job_recovers_from_crash_after_each_write(
    side_by_side, odd_dir, tmp_path, crashing, name
):
    def check(spark, name):
        case, job_dir = CASES[name], tmp_path / name
        source = ManualStream(spark, tmp_path, TABLE_SCHEMAS[case.table])
        first_batch, second_batch, third_batch = case.deliveries()

        def resume():
            case.build(spark, odd_dir, job_dir).drain(source.stream)

        source.deliver(first_batch)
        resume()
        source.deliver(second_batch)
        crashing.add(f"{job_dir}/")
        assert count_crashes_until_success(resume) > 0
        crashing.remove(f"{job_dir}/")
        for rows in ([], third_batch):
            source.deliver(rows)
            resume()
        assert_matches_sql(
            finished(case.build(spark, odd_dir, job_dir)), case.sql, odd_dir
        )

    side_by_side(check)


def test_early_scores_are_appended_exactly_once_despite_crashes(
    spark, odd_dir, tmp_path, crashing
):
    events_df = read_table(spark, odd_dir, "ad_events")
    model_path = f"{tmp_path}/model"
    train_opening_model(events_df, read_table(spark, odd_dir, "ip_labels"), model_path)
    expected_df = (
        EarlyScoringJob.in_new_folder(spark, model=model_path)
        .play(TableReplay(events_df))
        .result()
    )
    source = ManualStream(spark, tmp_path, TABLE_SCHEMAS["ad_events"])
    job = EarlyScoringJob(spark, f"{tmp_path}/output", f"{tmp_path}/work", model_path)
    crashing.add(f"{tmp_path}/")
    for start, end in pairwise([0, T0 - 295, T0 + 5, 2 * T0]):
        rows = [
            event
            for event in odd_tables()["ad_events"]
            if start <= event.received_at < end
        ]
        assert count_crashes_until_success(partial(job.drain, source.deliver(rows))) > 0
    assert_rows(job.result(), collect_rows(expected_df))


def test_topic_ingest_resumes_without_data_loss_or_duplicates(spark, odd_dir, tmp_path):
    case = RecoveryCase(TopicIngestJob, topic.TOPIC_INGEST_STREAM_SQL, "topic_records")
    source = ManualStream(spark, tmp_path, TABLE_SCHEMAS[case.table])
    for rows in case.deliveries():
        source.deliver(rows)
        for _ in range(2):
            case.build(spark, odd_dir, tmp_path).drain(source.stream)
    assert_matches_sql(case.build(spark, odd_dir, tmp_path).result(), case.sql, odd_dir)


def simulate_executor_loss(spark) -> None:
    """Drop the executor's cached blocks and shuffle outputs."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", ["detector", "numbers", "sessions"])
def test_job_recovers_from_executor_loss_mid_trigger(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    original_keep = Trigger.keep

    def persist_and_lose_executor(trigger, df):
        persisted_df = original_keep(trigger, df)
        simulate_executor_loss(spark)
        return persisted_df

    monkeypatch.setattr(Trigger, "keep", persist_and_lose_executor)
    case = CASES[name]
    job = case.build(spark, odd_dir, tmp_path)
    source = ManualStream(spark, tmp_path, TABLE_SCHEMAS[case.table])
    for rows in case.deliveries():
        job.drain(source.deliver(rows))
    assert_matches_sql(finished(job), case.sql, odd_dir)


@pytest.mark.parametrize("query", [reports.bot_rings, models.suspicion_spread])
def test_iterative_query_result_survives_executor_loss(spark, odd_dir, query):
    result_df = query(spark, odd_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, get_reference_sql(query), odd_dir)
