"""Tests for concurrent reads and external writes to a registry maintained by a detector."""

import pytest
from pyspark.errors import StreamingQueryException

from botsieve import RUNNING, WINDOWED, schemas
from botsieve.jobs.registry import open_registry
from botsieve.operators import journal
from botsieve.operators.tagging import ClockSpan
from botsieve.plans.detectors import (
    CONCURRENT_BOT_JOB_SQL,
    RUNNING_REGISTRY_JOB_SQL,
    running_registry_job,
)
from botsieve.session import overriding
from botsieve.sources.change_log import get_registry_change_log
from botsieve.streaming.base import await_trigger, await_caught_up
from botsieve.streaming.concurrent import ConcurrentDetector
from botsieve.streaming.detector import BotDetector, JournalingRegistryUpdater
from botsieve.streaming.live import serving
from tests import brute_force
from tests.compare import assert_matches_sql
from tests.test_detectors import SHORT_TTL_RULE, edge_case_replay
from tests.test_scaling import get_physical_plan
from tests.traffic import (
    T0,
    ManualStream,
    to_topic_records,
    assert_rows,
    burst,
    frame,
    odd_arrivals,
    odd_changes,
    odd_events,
    odd_registry,
    odd_tables,
)


@pytest.mark.parametrize("rule", [WINDOWED, RUNNING, SHORT_TTL_RULE])
@pytest.mark.parametrize("kind", [BotDetector, JournalingRegistryUpdater])
def test_registry_changes_match_sequential_batch_processing(side_by_side, kind, rule):
    arrivals = dict(odd_arrivals())
    changes = [
        (*row, arrivals[row[0]]) for row in set(odd_changes()) if row[0] in arrivals
    ]

    def check(spark, kind, rule):
        job = kind.in_new_folder(spark, rule=rule)
        job.registry.seed(frame(spark, odd_registry(), schemas.REGISTRY))
        job.edits.send(frame(spark, changes, job.edits.schema))
        result_df = job.play(edge_case_replay(spark, deliveries=3)).result()
        expected = brute_force.detect(odd_events(), odd_registry(), rule, changes)
        assert_rows(
            result_df, expected.tagged if kind is BotDetector else expected.journal
        )
        assert_rows(job.registry.read(), expected.registry)

    side_by_side(check)


def test_detector_applies_edits_made_while_running_or_stopped(spark, tmp_path):
    def build_detector():
        return BotDetector(
            spark, f"{tmp_path}/out", f"{tmp_path}/work", registry=registry_path
        ).holding(0)

    registry_path = f"{tmp_path}/bots"
    source = ManualStream(spark, tmp_path, schemas.RECEIVED_EVENT)
    with serving(
        source.deliver(burst("freed", 20, 0)), build_detector(), every_seconds=0
    ) as queries:
        await_caught_up(*queries)
        get_registry_change_log(spark, registry_path).delete("freed")
        get_registry_change_log(spark, registry_path).put("banned", 99, at=T0)
        source.deliver(
            burst("freed", 1, 10) + burst("banned", 1, 10) + burst("bot", 25, 10)
        )
        await_trigger(queries[0], 1)
    assert_rows(
        open_registry(spark, registry_path).read(),
        [("banned", 99, T0), ("bot", 25, T0 + 15)],
    )
    get_registry_change_log(spark, registry_path).delete("bot")
    build_detector().drain(source.deliver(burst("bot", 1, 20)))
    expected = [("freed", True, 20), ("freed", False, 1), ("banned", True, 1)]
    expected += [("bot", True, 25), ("bot", False, 1)]
    assert_rows(build_detector().result().groupBy("ip", "is_bot").count(), expected)


def test_direct_registry_write_fails_running_detector(spark, tmp_path):
    job = BotDetector.in_new_folder(spark)
    source = ManualStream(spark, tmp_path, schemas.RECEIVED_EVENT)
    with serving(
        source.deliver(burst("a", 20, 0)), job.holding(0), every_seconds=0
    ) as [query]:
        await_caught_up(query)
        open_registry(spark, job.registry.path).replace(
            frame(spark, [], schemas.REGISTRY)
        )
        source.deliver(burst("b", 25, 10))
        with pytest.raises(StreamingQueryException, match="was not written under"):
            await_trigger(query, 1)


def test_both_queries_resume_mid_batch_when_detector_is_ahead(spark, odd_dir, tmp_path):
    def build_job():
        return ConcurrentDetector(spark, f"{tmp_path}/out", f"{tmp_path}/work")

    records = sorted(odd_tables()["topic_records"], key=lambda record: record[2])
    source = ManualStream(spark, tmp_path, schemas.TOPIC_RECORD)
    build_job().registry.seed(frame(spark, odd_registry(), schemas.REGISTRY))
    with build_job().running(source.deliver(records[:900]), every_seconds=0) as queries:
        await_caught_up(*queries)
        assert len(spark.streams.active) == 2
    for rows in (records[900:1700], records[1700:]):
        build_job().keeper.drain(source.deliver(rows))
    build_job().drain(source.stream)
    build_job().flush()
    assert_matches_sql(build_job().result(), CONCURRENT_BOT_JOB_SQL, odd_dir)


def test_tagger_fails_when_ahead_of_stopped_detector(spark, tmp_path):
    job = ConcurrentDetector(spark, f"{tmp_path}/out", f"{tmp_path}/work").holding(0)
    stream = ManualStream(spark, tmp_path, schemas.TOPIC_RECORD).deliver(
        to_topic_records(burst("a", 20, 0))
    )
    with pytest.raises(StreamingQueryException, match="the detector stopped"):
        job.tagger.drain(stream)
    job.drain(stream)
    assert_rows(job.result().groupBy("is_bot").count(), [(True, 20)])


@pytest.mark.parametrize(
    ("threshold", "reads"), [("-1", 1), ("10m", 2)], ids=["large", "small"]
)
def test_outcome_handles_null_and_duplicate_entries_with_or_without_broadcast(
    spark, tmp_path, threshold, reads
):
    span = ClockSpan(1000, 1005)
    registry = [(ip, None, 399) for ip in (None, "again", "back", "silent")] * 2
    entries_df = journal.registry_to_writes(
        frame(spark, registry, schemas.REGISTRY), span, RUNNING
    )
    detections = [
        ("again", 1000, 40),
        *[("again", 1005, 22)] * 2,
        ("new", 1000, 21),
        (None, 1000, 30),
    ]
    frame(spark, detections, "ip STRING, clock BIGINT, requests BIGINT").write.parquet(
        f"{tmp_path}/hits"
    )
    writes_df = journal.detections_to_writes(spark.read.parquet(f"{tmp_path}/hits"))
    visits = [(ip, 1005) for ip in (None, "again", "back", "back", "new", "user")]
    visits_df = frame(spark, visits, "ip STRING, clock BIGINT")
    expected = [
        (ip, None, 399, ip == "back", ip == "back") for ip in (None, "back", "silent")
    ] * 2
    expected += [
        (ip, requests, clock, False, True) for ip, clock, requests in detections[2:]
    ]
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        result_df = journal.outcome(entries_df, writes_df, visits_df, span, RUNNING)
        assert get_physical_plan(result_df).count("FileScan") == reads
        assert_rows(result_df, expected)


def test_registry_updater_does_not_cache_writes_it_reads_once(
    spark, odd_dir, no_broadcast, monkeypatch
):
    cached_flags = []
    original_outcome = journal.outcome

    def spy_on_outcome(entries, writes, *args):
        cached_flags.append(writes.is_cached)
        return original_outcome(entries, writes, *args)

    monkeypatch.setattr(journal, "outcome", spy_on_outcome)
    assert_matches_sql(
        running_registry_job(spark, odd_dir), RUNNING_REGISTRY_JOB_SQL, odd_dir
    )
    assert set(cached_flags) == {False}
