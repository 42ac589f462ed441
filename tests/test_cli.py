import os
import signal
import threading
import time

import pyarrow.parquet as pq
import pytest

from botsieve import schemas
from botsieve.cli import main
from botsieve.jobs.registry import open_registry
from botsieve.sources import topic
from tests.traffic import (
    T0,
    ManualStream,
    arrow_table,
    to_topic_records,
    assert_rows,
    burst,
    log_line,
)

EVENTS = burst("a", 5, 0) + burst("b", 4, 0) + burst("c", 1, 0)
LINES = [f"{log_line(event)}," for event in EVENTS] + ["", "not an event"]


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "first.json").write_text("\n".join(LINES))
    return tmp_path / "logs"


@pytest.fixture
def records(spark, tmp_path):
    source = ManualStream(spark, tmp_path, schemas.TOPIC_RECORD)
    source.deliver(to_topic_records(EVENTS))
    return source


def run(command: str) -> None:
    main(command.split())


def count_bot_events_by_ip(spark, path):
    return spark.read.parquet(str(path)).filter("is_bot").groupBy("ip").count()


def test_forward_sends_each_line_exactly_once_across_runs(spark, logs, tmp_path):
    command = f"forward {logs} --output {tmp_path}/out --work {tmp_path}/work --topic t --drain"
    run(command)
    (logs / "second.json").write_text("later\n")
    run(command)
    run(command)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        [("t", line) for line in [*LINES, "later"]],
    )


def test_ingest_is_idempotent_and_export_round_trips(spark, logs, tmp_path, capsys):
    for _ in range(2):
        run(f"ingest {logs} --output {tmp_path}/events --work {tmp_path}/work --drain")
    run(f"export {tmp_path}/events --output {tmp_path}/export")
    exported_df = spark.read.text(capsys.readouterr().out.strip())
    assert_rows(exported_df, [(log_line(event),) for event in EVENTS])


def test_backfill_accepts_rule_options(spark, logs, tmp_path):
    run(
        f"backfill {logs} --output {tmp_path}/out --registry {tmp_path}/bots --threshold 4"
    )
    assert_rows(count_bot_events_by_ip(spark, tmp_path / "out"), [("a", 5), ("b", 4)])


def test_replay_starts_from_seed_registry(spark, records, tmp_path):
    pq.write_table(
        arrow_table([("c", None, T0)], schemas.REGISTRY), tmp_path / "seed.parquet"
    )
    run(
        f"replay {records.folder} --output {tmp_path}/out --work {tmp_path}/work --rule running "
        f"--threshold 4 --seed {tmp_path}/seed.parquet --registry {tmp_path}/bots"
    )
    assert_rows(count_bot_events_by_ip(spark, tmp_path / "out"), [("a", 5), ("c", 1)])
    registry = open_registry(spark, f"{tmp_path}/bots")
    assert_rows(registry.read(), [("a", 5, T0 + 5), ("c", None, T0)])


def serve_command(source, base_dir) -> str:
    return f"serve --records {source.folder} --output {base_dir}/out --work {base_dir}/work --threshold 5"


def test_serve_starts_at_latest_offsets_and_resumes_without_data_loss(
    spark, records, tmp_path
):
    run(f"{serve_command(records, tmp_path)} --drain")
    records.deliver(to_topic_records(EVENTS + burst("later", 1, 0))[-1:])
    run(f"{serve_command(records, tmp_path)} --drain")
    assert_rows(spark.read.parquet(f"{tmp_path}/out").select("ip"), [("later",)])


def test_serve_runs_until_sigterm(spark, records, tmp_path):
    serve_exited = threading.Event()

    def stop_after_first_trigger():
        while not (
            serve_exited.is_set() or (tmp_path / "work/checkpoint/commits/0").exists()
        ):
            time.sleep(0.2)
        if not serve_exited.is_set():
            os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=stop_after_first_trigger, daemon=True).start()
    try:
        run(f"{serve_command(records, tmp_path)} --starting-offsets earliest")
    finally:
        serve_exited.set()
    assert spark.streams.active == []
    assert_rows(count_bot_events_by_ip(spark, tmp_path / "out"), [("a", 5)])


def test_concurrent_queries_reflect_manual_registry_puts_and_deletes(
    spark, records, tmp_path
):
    for command in ("put {} b", "put {} c --requests 9", "delete {} b"):
        run(command.format(tmp_path / "bots"))
    run(
        f"concurrent --records {records.folder} --starting-offsets earliest --threshold 5 "
        f"--output {tmp_path}/out --work {tmp_path}/work --registry {tmp_path}/bots --drain --flush"
    )
    assert_rows(count_bot_events_by_ip(spark, tmp_path / "out"), [("a", 5), ("c", 1)])
    assert spark.streams.active == []


def test_kafka_options_are_passed_to_subscription(records, tmp_path, monkeypatch):
    subscriptions = []
    monkeypatch.setattr(
        topic, "topic_scan", lambda _, sub: subscriptions.append(sub) or records.stream
    )
    run(
        f"serve --servers broker:9092 --kafka-option kafka.group.id detectors "
        f"--output {tmp_path}/out --work {tmp_path}/work --drain"
    )
    assert [sub.options()["kafka.group.id"] for sub in subscriptions] == ["detectors"]


def test_queries_can_be_listed_and_run(spark, odd_dir, tmp_path, capsys):
    run("queries")
    assert "log_file_audit" in capsys.readouterr().out
    run(f"query log_file_audit {odd_dir}")
    assert "whole.json" in capsys.readouterr().out
    run(f"query log_file_audit {odd_dir} --output {tmp_path}/out")
    intact_files_df = (
        spark.read.parquet(f"{tmp_path}/out").filter("intact").select("file_name")
    )
    assert_rows(intact_files_df, [("whole.json",), ("single.json",)])
