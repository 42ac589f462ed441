"""A trigger does not read or rewrite old partitions unless it has late data for them."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from botsieve import schemas
from botsieve.jobs.counts import IncrementalCounts, split_into_loads
from botsieve.plans.detection import WINDOW_COUNTS_INCREMENTAL_SQL
from botsieve.sources.captures import TABLE_SCHEMAS
from botsieve.sources.folded import CompactingTable, KeyedTable
from tests.compare import assert_matches_sql
from tests.test_recovery import CASES, finished
from tests.traffic import (
    ManualStream,
    to_topic_records,
    assert_rows,
    burst,
    frame,
    write_tables,
)

YEAR = 365 * 86400
OLD = (
    burst("a", 21, 0) + burst("a", 9, 50) + burst("b", 19, 3590) + burst("b", 11, 3610)
)
OLD += [
    event
    for at in range(0, 40_000, 600)
    for event in burst("steady", 1, at, arrives=3610)
]
RECENT_BATCHES = [
    burst("a", 21, YEAR + 700 * step) + burst("c", 2, YEAR + 700 * step)
    for step in range(2)
]
VERY_LATE_EVENTS = burst("b", 1, 3300, YEAR + 2000, kind="view") + burst(
    "steady", 1, 40_200, YEAR + 2000
)


@contextmanager
def unreadable(files: list[Path]):
    """Temporarily corrupt the files so that reads fail, and assert that none gets deleted."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        assert file.exists()
        file.write_bytes(content)


@pytest.fixture
def folding_at_once(monkeypatch):
    original_write = CompactingTable.write

    def write_and_compact(table, df, batch_id):
        original_write(table, df, batch_id)
        table.fold()

    monkeypatch.setattr(CompactingTable, "write", write_and_compact)


def test_repeated_merges_do_not_read_previous_hour_partition(spark, tmp_path):
    def make_row_df(hour, value):
        return spark.sql(f"SELECT {hour} AS hour, {value % 5} AS key, {value} AS value")

    schema = "hour INT, key INT, value INT"
    table = KeyedTable(spark, str(tmp_path), schema, ["hour", "key"], F.col("hour"))
    table.merge(make_row_df(0, 0), 0)
    table.fold()
    with unreadable(list(tmp_path.glob("folded/*/*/*.parquet"))):
        for batch_id in range(1, 71):
            table.merge(make_row_df(1, batch_id), batch_id)
        assert_rows(
            table.look_up(make_row_df(1, 0).drop("value"), before=71), [(1, 0, 70)]
        )
    assert len(list(tmp_path.glob("recent/*"))) <= 2 * 32
    assert_rows(table.read(), [(0, 0, 0), *((1, n % 5, n) for n in range(66, 71))])


@pytest.mark.parametrize("name", ["counts", "rates", "sessions", "clicks", "archive"])
def test_old_partitions_are_read_only_for_late_data(
    side_by_side, tmp_path, folding_at_once, name
):
    event_batches = [OLD, *RECENT_BATCHES, VERY_LATE_EVENTS]
    record_iter = iter(
        to_topic_records(event for rows in event_batches for event in rows)
    )
    record_batches = [[next(record_iter) for _ in rows] for rows in event_batches]
    record_batches[-1] += record_batches[0][:5]
    batches_by_table = {"ad_events": event_batches, "topic_records": record_batches}

    def check(spark, name):
        case, job_dir = CASES[name], tmp_path / name
        job_dir.mkdir()
        old_batch, *recent_batches, late_batch = batches_by_table[case.table]
        data_dir = write_tables(
            job_dir, {case.table: sum(batches_by_table[case.table], [])}
        )
        job = case.build(spark, data_dir, job_dir)
        source = ManualStream(spark, job_dir, TABLE_SCHEMAS[case.table])
        job.held_batches = 0
        job.drain(source.deliver(old_batch))
        with unreadable(list(job_dir.glob("output/folded/*/*/*.parquet"))):
            for rows in recent_batches:
                job.drain(source.deliver(rows))
        job.drain(source.deliver(late_batch))
        assert_matches_sql(job.result(), case.sql, data_dir)

    side_by_side(check)


@pytest.mark.parametrize("name", ["alerts", "tagger", "sessions", "clicks"])
def test_state_survives_compaction(
    side_by_side, odd_dir, tmp_path, folding_at_once, name
):
    def check(spark, name):
        case = CASES[name]
        job = case.build(spark, odd_dir, tmp_path / name)
        source = ManualStream(spark, tmp_path, TABLE_SCHEMAS[case.table])
        for rows in case.deliveries():
            job.drain(source.deliver(rows))
        assert_matches_sql(finished(job), case.sql, odd_dir)

    side_by_side(check)


def test_incremental_load_reads_only_affected_partitions(
    spark, tmp_path, folding_at_once
):
    events = OLD + RECENT_BATCHES[0] + burst("a", 1, 0, arrives=2 * YEAR)
    old_load, recent_load, late_load = split_into_loads(
        frame(spark, events, schemas.RECEIVED_EVENT)
    )
    counts = IncrementalCounts(spark, f"{tmp_path}/counts")
    counts.merge_load(*old_load)
    with unreadable(list(tmp_path.glob("counts/folded/*/*/*.parquet"))):
        counts.merge_load(*recent_load)
    counts.merge_load(*late_load)
    data_dir = write_tables(tmp_path, {"ad_events": events})
    assert_matches_sql(counts.read(), WINDOW_COUNTS_INCREMENTAL_SQL, data_dir)
