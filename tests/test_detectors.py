import time

import pytest
from pyspark.errors import StreamingQueryException

from botsieve import RUNNING, WINDOWED, Expiry, Rule, schemas
from botsieve.operators.hashes import ORIGINS, parse_hash_entries
from botsieve.plans.detectors import live_bot_service
from botsieve.sources.external import (
    ConnectorSink,
    read_recorded_hashes,
    recording_sink,
)
from botsieve.sources.replay import TableReplay
from botsieve.streaming.detector import BotDetector, RegistryUpdater, TopicDetector
from botsieve.streaming.live import LiveDetector, serving
from botsieve.streaming.registry import RegistryTagger
from tests import brute_force
from tests.traffic import (
    T0,
    ManualStream,
    to_topic_records,
    assert_rows,
    burst,
    frame,
    odd_events,
    odd_registry,
    collect_rows,
    write_tables,
)

UNALIGNED_RULE = Rule(7, 12, True, lateness_seconds=0, ttl_seconds=100, batch_seconds=3)
SHORT_TTL_RULE = Rule(
    30, 25, False, lateness_seconds=45, ttl_seconds=4, expiry=Expiry.ON_RETURN
)


def seeded_detector(spark, **job_kwargs):
    job = BotDetector.in_new_folder(spark, **job_kwargs)
    job.registry.seed(frame(spark, odd_registry(), schemas.REGISTRY))
    return job


def assert_detections_per_batch(job, events=None):
    expected_events, expected_registry, _ = brute_force.detect(
        events or odd_events(), odd_registry(), job.rule
    )
    assert_rows(job.result(), expected_events)
    assert_rows(job.registry.read(), expected_registry)


def edge_case_replay(spark, **replay_kwargs):
    return TableReplay(
        frame(spark, odd_events(), schemas.RECEIVED_EVENT), **replay_kwargs
    )


@pytest.mark.parametrize(
    ("rule", "deliveries"),
    [
        (WINDOWED, 1),
        (WINDOWED, 12),
        (RUNNING, 1),
        (RUNNING, 12),
        (UNALIGNED_RULE, 7),
        (SHORT_TTL_RULE, 7),
    ],
)
def test_results_are_independent_of_trigger_size(side_by_side, rule, deliveries):
    def check(spark, rule, deliveries):
        replay = edge_case_replay(
            spark, deliveries=deliveries, batch_seconds=rule.batch_seconds
        )
        assert_detections_per_batch(seeded_detector(spark, rule=rule).play(replay))

    side_by_side(check)


@pytest.mark.parametrize("rule", [WINDOWED, RUNNING])
def test_one_batch_per_trigger_matches_brute_force(side_by_side, tmp_path, rule):
    batches = [
        burst("a", 19, 0) + burst("b", 19, 0) + burst("on-the-edge", 1, 0),
        burst("a", 2, 5) + burst("c", 20, 30, arrives=5) + burst("stamped-ahead", 1, 5),
        burst("a", 1, 10) + burst("b", 2, 9, arrives=10),
        burst("a", 1, 605) + burst("c", 1, 605),
        burst("a", 1, 610),
    ]

    def check(spark, rule):
        job = seeded_detector(spark, rule=rule).holding(0)
        source = ManualStream(spark, tmp_path, schemas.RECEIVED_EVENT)
        for batch in batches:
            job.drain(source.deliver(batch))
        assert_detections_per_batch(
            job, [event for batch in batches for event in batch]
        )

    side_by_side(check)


def test_split_batches_are_reassembled_before_detection(spark, tmp_path):
    source = ManualStream(spark, tmp_path, schemas.RECEIVED_EVENT)
    detector = seeded_detector(spark)
    events = sorted(odd_events(), key=lambda event: event.received_at)
    for start, end in [(0, 5), (5, 12), (12, 1501), (1501, len(events))]:
        detector.drain(source.deliver(events[start:end]))
    detector.flush()
    assert_detections_per_batch(detector)

    new_events = burst("a", 1, 20_000)
    detector.drain(source.deliver(new_events))
    detector.flush()
    assert_detections_per_batch(detector, events + new_events)


def test_replay_resumes_after_interruption_and_is_idempotent(spark):
    job = seeded_detector(spark)
    replay = edge_case_replay(spark, deliveries=5)
    with pytest.raises(KeyboardInterrupt), replay.opened(
        f"{job.work}/replay"
    ) as source:
        source.deliver_next()
        job.drain(source.stream)
        source.deliver_next()
        raise KeyboardInterrupt
    for _ in range(2):
        assert_detections_per_batch(
            BotDetector(spark, job.tagged.path, job.work).play(replay)
        )


def test_rejects_existing_output_with_new_checkpoint(spark, tmp_path):
    stream_df = ManualStream(spark, tmp_path, schemas.RECEIVED_EVENT).deliver(
        burst("a", 20, 0)
    )
    RegistryUpdater(spark, f"{tmp_path}/registry", f"{tmp_path}/first").holding(
        0
    ).drain(stream_df)
    with pytest.raises(ValueError, match="was not written under"):
        RegistryUpdater(spark, f"{tmp_path}/registry", f"{tmp_path}/second").drain(
            stream_df
        )


def test_rejects_registry_modified_while_job_is_stopped(spark, tmp_path):
    stream_df = ManualStream(spark, tmp_path, schemas.RECEIVED_EVENT).deliver(
        burst("a", 20, 0)
    )
    job = RegistryUpdater.in_new_folder(spark)
    job.drain(stream_df)
    job.registry.replace(frame(spark, [], schemas.REGISTRY))
    with pytest.raises(ValueError, match="was not written under"):
        job.drain(stream_df)


@pytest.mark.parametrize("rule", [WINDOWED, RUNNING])
@pytest.mark.parametrize("kind", [TopicDetector, LiveDetector])
def test_records_are_scanned_and_parsed_once_per_trigger(
    side_by_side, tmp_path, kind, rule
):
    def check(spark, kind, rule):
        stream_df = ManualStream(spark, tmp_path, schemas.TOPIC_RECORD).deliver(
            to_topic_records(burst("a", 25, 0))
        )
        query = (
            kind.in_new_folder(spark, rule=rule)
            .holding(0)
            .start(stream_df, every_seconds=None)
        )
        query.awaitTermination()
        assert [source.numInputRows for source in query.lastProgress.sources] == [25]
        plan = query._jsq.explainInternal(False)
        assert (plan.count("FileScan"), plan.count("regexp_extract_all")) == (1, 1)

    side_by_side(check)


def test_unchanged_registry_is_not_rewritten(spark, tmp_path):
    job = RegistryUpdater.in_new_folder(spark, rule=RUNNING).holding(0)
    source = ManualStream(spark, tmp_path, schemas.RECEIVED_EVENT)
    for events in (burst("a", 21, 0), burst("a", 1, 10) + burst("b", 3, 900)):
        job.drain(source.deliver(events))
    assert job.registry.numbers() == [0]


def test_detection_and_tagging_can_run_as_separate_queries(spark, tmp_path):
    source = ManualStream(spark, tmp_path, schemas.RECEIVED_EVENT)
    updater = RegistryUpdater.in_new_folder(spark).holding(0)
    tagger = RegistryTagger.in_new_folder(spark, read_registry=updater.registry.read)
    for events in (burst("a", 20, 0), burst("a", 1, 700), burst("a", 1, 710)):
        tagger.drain(source.deliver(events))
        updater.drain(source.stream)
    expected = [(T0, False)] * 20 + [(T0 + 700, True), (T0 + 710, False)]
    assert_rows(tagger.result().select("unix_time", "is_bot"), expected)


def test_external_sinks_stay_in_sync_with_detector(spark, tmp_path):
    def assert_mirrored(key, count, added_time):
        expected = [(key, "count", str(count)), (key, "added_time", str(added_time))]
        assert_rows(read_recorded_hashes(spark, f"{tmp_path}/hashes"), expected)

    event_sink = ConnectorSink("json", {"path": f"{tmp_path}/events"})
    mirror_sink = recording_sink(spark, f"{tmp_path}/hashes", "bots")
    job = BotDetector(
        spark, event_sink, f"{tmp_path}/work", mirror=mirror_sink
    ).holding(0)
    source = ManualStream(spark, tmp_path, schemas.RECEIVED_EVENT)
    job.drain(source.deliver(burst("a", 20, 0) + burst("b", 3, 0)))
    assert_mirrored("bots:a", 20, T0 + 5)
    job.drain(source.deliver(burst("b", 22, 700)))
    assert_mirrored("bots:b", 22, T0 + 705)
    flag_counts_df = (
        spark.read.json(f"{tmp_path}/events").groupBy("ip", "is_bot").count()
    )
    assert_rows(flag_counts_df, [("a", True, 20), ("b", False, 3), ("b", True, 22)])


@pytest.mark.parametrize("origin", ORIGINS.values())
def test_seeded_registry_round_trips_through_mirror(spark, tmp_path, origin):
    seed_rows = [("a", 25, T0), ("2001:db8::1", None, 7)]
    mirror_sink = recording_sink(spark, f"{tmp_path}/hashes", origin)
    job = RegistryUpdater.in_new_folder(spark, mirror=mirror_sink)
    job.registry.seed(frame(spark, seed_rows, schemas.REGISTRY))
    job.drain(ManualStream(spark, tmp_path, schemas.RECEIVED_EVENT).stream)
    imported_df = parse_hash_entries(read_recorded_hashes(spark, f"{tmp_path}/hashes"))
    assert_rows(
        imported_df["origin", "ip", "requests", "added_time"],
        [(origin, *row) for row in seed_rows],
    )


def test_record_keys_distinguish_duplicate_events(spark, tmp_path):
    job = TopicDetector.in_new_folder(spark, rule=RUNNING, record_keys=True)
    job.drain(
        ManualStream(spark, tmp_path, schemas.TOPIC_RECORD).deliver(
            to_topic_records(burst("a", 21, 0))
        )
    )
    job.flush()
    assert_rows(
        job.result(), [(0, offset, "a", 1, T0, "click", True) for offset in range(21)]
    )


def test_live_detector_uses_processing_time(spark, tmp_path):
    now = int(time.time())
    job = LiveDetector.in_new_folder(spark)
    job.registry.seed(
        frame(spark, [("fresh", 1, now), ("stale", 1, now - 700)], schemas.REGISTRY)
    )
    records = to_topic_records(
        burst("new", 20, 0) + burst("fresh", 1, 0) + burst("stale", 1, 0)
    )
    stream_df = ManualStream(spark, tmp_path, schemas.TOPIC_RECORD).deliver(records)
    with serving(stream_df, job, every_seconds=1) as [query]:
        query.processAllAvailable()
    assert not query.isActive
    flags_df = job.result().select("ip", "is_bot").distinct()
    assert_rows(flags_df, [("new", True), ("fresh", True), ("stale", False)])
    added_time_by_ip = dict(
        collect_rows(job.registry.read().select("ip", "added_time"))
    )
    assert set(added_time_by_ip) == {"fresh", "new"}
    assert now < added_time_by_ip["new"] <= time.time() + 1


def test_retried_live_trigger_reuses_batch_timestamp(spark, tmp_path):
    write_attempts = []

    class FailOnceSink:
        def write(self, df, batch_id):
            write_attempts.append(collect_rows(df))
            if len(write_attempts) == 1:
                time.sleep(1.1)
                raise ConnectionError("made up for the test")

    job = LiveDetector.in_new_folder(spark, mirror=FailOnceSink())
    stream_df = ManualStream(spark, tmp_path, schemas.TOPIC_RECORD).deliver(
        to_topic_records(burst("a", 20, 0))
    )
    with pytest.raises(StreamingQueryException):
        job.drain(stream_df)
    job.drain(stream_df)
    assert len(write_attempts[0]) == 1
    assert write_attempts == [write_attempts[0]] * 3


def test_live_service_accumulates_counts_across_triggers_and_writes_both_sinks(
    spark, tmp_path
):
    events = burst("20", 10, 0) + burst("21", 10, 0)
    events += burst("20", 10, 0, arrives=5) + burst("21", 11, 0, arrives=5)
    events += burst("listed-long-ago", 19, 0, arrives=10)
    records = to_topic_records(events) + [
        (1, 0, T0, None, None),
        (1, 1, T0, None, b"\xff"),
    ]
    tables = {"topic_records": records, "bot_registry": [("listed-long-ago", None, T0)]}
    result_df = live_bot_service(
        spark, write_tables(tmp_path, tables), f"{tmp_path}/live"
    )
    expected = [("windowed", "20", False, 10), ("windowed", "20", True, 10)]
    expected += [("running", "20", False, 20)]
    for name in ORIGINS:
        expected += [(name, "21", False, 10), (name, "21", True, 11)]
        expected += [(name, "listed-long-ago", False, 19)]
        assert len(list(tmp_path.glob(f"live/events/{name}/batch=*"))) == 3
    assert_rows(result_df.groupBy("detector", "ip", "is_bot").count(), expected)
    mirrored_df = parse_hash_entries(
        read_recorded_hashes(spark, f"{tmp_path}/live/hashes")
    )
    expected_entries = [("bots:20", 20), ("bots:21", 21), ("dbots:21", 21)]
    assert_rows(mirrored_df["hash_key", "requests"], expected_entries)
    assert spark.streams.active == []
