import sys
from types import SimpleNamespace

import pytest

from botsieve import schemas, session
from botsieve.sources import external, logs, topic
from botsieve.sources.replay import TableReplay
from tests.traffic import T0, assert_rows, frame, collect_rows


def test_subscription_starts_at_latest_offset():
    options = topic.Subscription("broker:9092").options()
    assert options["kafka.bootstrap.servers"] == "broker:9092"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "user-click-data",
        "latest",
    )
    assert "maxOffsetsPerTrigger" not in options


def test_extra_options_are_passed_to_kafka_source_and_sink():
    extra = {"kafka.group.id": "detectors", "kafka.security.protocol": "SSL"}
    assert (
        extra.items()
        <= topic.Subscription("broker:9092", extra=extra).options().items()
    )
    assert extra.items() <= topic.kafka_sink("broker:9092", extra).options.items()


@pytest.mark.parametrize("connector", ["orc", "json"])
def test_file_sink_write_is_idempotent_on_retry(spark, tmp_path, connector):
    sink = external.ConnectorSink(connector, {"path": f"{tmp_path}/events"})
    for batch_id in (0, 0, 1):
        sink.write(frame(spark, [("same",)] * 2, schemas.LINE), batch_id)
    assert spark.read.format(connector).load(f"{tmp_path}/events").count() == 4


def test_replay_batches_stay_balanced_despite_arrival_time_outlier(spark, tmp_path):
    df = frame(
        spark, [(0,), *((T0 + n,) for n in range(1000))], "received_at TIMESTAMP"
    )
    with TableReplay(df, deliveries=10).opened(str(tmp_path)) as source:
        sizes = collect_rows(
            spark.read.parquet(source.staged.path).groupBy("delivery").count()
        )
    assert [size for _, size in sizes] == pytest.approx([100] * 10, abs=6)


def test_kafka_rows_are_converted_to_topic_records(spark):
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    records_df = topic.from_kafka_messages(
        frame(spark, [(None, b"line", 3, 2**40, 9)], schema)
    )
    assert records_df.dtypes == frame(spark, [], schemas.TOPIC_RECORD).dtypes
    assert_rows(records_df, [(3, 2**40, 9, None, b"line")])


def test_cassandra_sink_sets_keyspace_and_table():
    sink = external.cassandra_sink("ads", "events")
    assert sink.options == {"keyspace": "ads", "table": "events"}


def test_redis_sink_reports_missing_dependency(monkeypatch):
    monkeypatch.setitem(sys.modules, "redis", None)
    with pytest.raises(RuntimeError, match="redis package"):
        external.redis_sink("redis://example.invalid", "bots:")


def test_restored_logs_preserve_line_order(spark, tmp_path):
    captured = [("a", 10, "]"), ("b", 1, "é"), ("a", 1, "["), ("a", 2, "")]
    lines_df = frame(spark, captured, schemas.LOG_LINE)
    logs.restore_log_files(lines_df, f"{tmp_path}/logs")
    files = {
        file.parent.name: file.read_text("utf-8")
        for file in tmp_path.glob("logs/*/part-*")
    }
    assert [text for _, text in sorted(files.items())] == ["[\n\n]\n", "é\n"]


def test_logs_round_trip_regardless_of_file_name(spark, tmp_path):
    names = ["_hidden", ".hidden", "open._COPYING_", "é" * 200, "a b", "a_b", "[*]"]
    texts = ["\N{BYTE ORDER MARK}x", "\N{BYTE ORDER MARK}", " \t\x00\x85", ""]
    captured = [
        (name, 200_000 * n, text) for name in names for n, text in enumerate(texts)
    ]
    logs.restore_log_files(frame(spark, captured, schemas.LOG_LINE), f"{tmp_path}/logs")
    assert_rows(
        logs.read_logs(spark, f"{tmp_path}/logs"), [row[2:] for row in captured]
    )


class StubSparkContext:
    """Minimal SparkContext stub with only the members that `get_shared_folder` uses."""

    master = "yarn"
    folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    stub_session = SimpleNamespace(sparkContext=StubSparkContext(), conf=conf)
    assert session.get_shared_folder(stub_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(
            SimpleNamespace(sparkContext=StubSparkContext(), conf={})
        )


def test_defaults_do_not_override_session_conf_and_are_unset_on_exit(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(partitions_key)
    with session.with_default_settings(
        spark, {partitions_key: "999", "spark.botsieve.example": "on"}
    ):
        assert (
            spark.conf.get(partitions_key),
            spark.conf.get("spark.botsieve.example"),
        ) == (original_value, "on")
    assert spark.conf.get("spark.botsieve.example", None) is None
