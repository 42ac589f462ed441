import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from botsieve.sources.folded import CompactingTable, KeyedTable
from botsieve.sources.folders import Folder, ManagedFolder, ScratchSpace
from botsieve.sources.stored import AppendTable, ForeignWriteError, SnapshotTable
from tests.traffic import assert_rows, frame

SCHEMA = "key INT, value INT"


def test_batch_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows(table.read(), [])
    for batch_id in (0, 1, 1, 0):
        table.write(frame(spark, [(batch_id, 7)] * 2, SCHEMA), batch_id)
    expected = [(0, 7), (0, 7), (1, 7), (1, 7)]
    assert_rows(table.read(), expected)
    assert_rows(spark.read.parquet(str(tmp_path)).drop("batch"), expected)


def test_failed_write_exposes_no_partial_data(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    failing_df = spark.range(8).selectExpr(
        "1 AS key", "if(id = 7, raise_error('x'), 1) AS value"
    )
    with pytest.raises(PySparkException):
        table.write(failing_df, 0)
    assert table.newest() is None
    table.write(frame(spark, [(1, 2)], SCHEMA), 0)
    assert_rows(spark.read.parquet(str(tmp_path)).drop("batch"), [(1, 2)])


def test_snapshot_remains_readable_when_replaced(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.seed(frame(spark, [(1, 1)], SCHEMA))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("key", "value + 1 AS value"))
    table.seed(frame(spark, [(9, 9)], SCHEMA))
    assert_rows(snapshot_df, [(1, 1)])
    assert_rows(table.read(), [(1, 2)])
    assert_rows(table.read(before=0), [(1, 1)])


def test_retention_removes_only_versions_from_current_run(spark, tmp_path):
    df = frame(spark, [(1, 1)], SCHEMA)
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(df)
    (tmp_path / "notes.txt").write_text("not the table's")
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, retained=2)
    for _ in range(4):
        table.replace(df)
    remaining_names = sorted(path.name for path in tmp_path.iterdir())
    assert remaining_names == ["notes.txt", "version=0", "version=3", "version=4"]


def test_keyed_table_matches_reference_dict_across_compactions_and_retries(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], F.col("key") % 2, fold_every=3
    )
    rng, expected = random.Random(0), {}
    for batch_id in range(10):
        previous_state = dict(expected)
        keys = rng.sample(range(8), 4)
        changes = [(key, rng.choice([None, 1, 2]), rng.random() < 0.3) for key in keys]
        for key, value, deleted in changes:
            expected[key] = value
            if deleted:
                del expected[key]
        for _ in range(2):
            table.merge(frame(spark, changes, f"{SCHEMA}, deleted BOOLEAN"), batch_id)
        assert_rows(table.read(), expected.items())
        assert_rows(table.read(before=batch_id), previous_state.items())
    lookup_keys_df = frame(spark, [(0,), (1,), (1,), (2,), (3,)], "key INT")
    assert_rows(
        table.look_up(lookup_keys_df, 10),
        [row for row in expected.items() if row[0] < 4],
    )
    assert len(list(tmp_path.glob("*/*=*"))) <= 2 + 2 * 3
    assert len(list(tmp_path.glob("folded/*/part=*"))) <= 2 * 2


def test_compaction_merges_late_rows_without_rewriting_full_files(spark, tmp_path):
    table = CompactingTable(
        spark, str(tmp_path), SCHEMA, F.col("key"), 1, rows_per_file=10
    )
    table.write(frame(spark, [(1, 0)] * 25 + [(None, 0)], SCHEMA), 0)
    full_files = {file for file in table.read().inputFiles() if "part=1/" in file}
    for batch_id in (1, 2, 3, 2):
        table.write(frame(spark, [(1, 1), (None, 1)], SCHEMA), batch_id)
    assert_rows(table.read(), [(1, 0)] * 25 + [(None, 0)] + [(1, 1), (None, 1)] * 3)
    assert len(full_files) == 3
    assert len(set(table.read().inputFiles()) - full_files) == 2


def test_version_committed_by_another_writer_raises_write_conflict(spark, tmp_path):
    table, other_table = (SnapshotTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    table.writer = "a job"
    other_table.replace(frame(spark, [(1, 1)], SCHEMA))
    with pytest.raises(ForeignWriteError):
        table.replace(frame(spark, [(2, 2)], SCHEMA), 0)


def test_concurrent_appends_preserve_all_rows(spark, tmp_path):
    def append(key):
        AppendTable(spark, str(tmp_path), SCHEMA).append(
            frame(spark, [(key, 0)], SCHEMA)
        )

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append, range(8)))
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.batches_from(3) == range(3, 8)
    assert_rows(table.read(), [(key, 0) for key in range(8)])


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
    assert not Folder(spark, scratch.path).exists()


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))
