"""Tables that ingest small batches indefinitely, at a cost independent of their history.

Batches are written as they arrive and later *compacted* into large files, grouped by a partition
such as the event hour. Compactions and lookups read only the affected partitions. A compaction
commits with a single rename, and the files it replaces are retained until the next one, so a
concurrent reader sees every row exactly once.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.times import MIN_TIME_SENTINEL
from botsieve.session import WRITE_DEFAULTS, with_default_settings
from botsieve.sources.folders import NO_SUCCESS_MARKER, ManagedFolder
from botsieve.sources.stored import SnapshotTable, Table, empty_dataframe

ADDRESS_BUCKETS = 256


def address_bucket() -> Column:
    """Return the IP hash bucket, used to partition tables whose key has no time component."""
    return F.pmod(F.xxhash64("ip"), ADDRESS_BUCKETS)


class CompactedRun(NamedTuple):
    """The files one compaction wrote for one partition, with an upper bound on their row count."""

    fold: str
    part: int
    rows: int

    @property
    def folder(self) -> str:
        return f"{self.fold}/part={self.part}"


class CompactingTable(Table):
    """An append-only table with compaction. Requires increasing batch ids and a single writer.

    ``partition_expr`` maps a row to an integer or null. Compaction rewrites a partition's files
    only while they hold fewer than ``rows_per_file`` rows, so late data never rewrites full files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column,
        fold_every: int | None = 32,
        rows_per_file: int = 4_000_000,
    ):
        super().__init__(spark, f"{path}/recent", schema, "batch")
        self._part = (
            F.coalesce(partition_expr, F.lit(MIN_TIME_SENTINEL))
            .cast("bigint")
            .alias("part")
        )
        self._fold_every = fold_every
        self._rows_per_file = rows_per_file
        self._files = f"{path}/folded"
        self._folds = SnapshotTable(spark, f"{path}/folds", schema, retained=2)
        self._own_folds: dict[str, ManagedFolder] = {}

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it has already been committed or compacted."""
        last_compaction = self._folds.newest()
        if last_compaction is None or batch_id > last_compaction:
            self._commit(df, batch_id, self.writer, {})
        if (
            self._fold_every
            and len(self._batches_after(last_compaction)) >= self._fold_every
        ):
            self.fold()

    def read(
        self, before: int | None = None, parts: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table as it was just before batch ``before``.

        If ``parts`` gives a single column of partition values, other partitions may be pruned.
        """
        return self._combine(*self._sources(before, parts))

    def parts_of(self, df: DataFrame) -> DataFrame:
        return df.select(self._part)

    def fold(self) -> None:
        """Compact the batches written since the last compaction into their partitions."""
        last_compaction = self._folds.newest()
        batch_ids = self._batches_after(last_compaction)
        runs = self._runs(last_compaction)
        if not batch_ids:
            return
        row_counts = dict(self.load(batch_ids).groupBy(self._part).count().collect())
        runs_to_rewrite = {
            run for run in runs if run.part in row_counts and self._is_rewritten(run)
        }
        for run in runs_to_rewrite:
            row_counts[run.part] += run.rows
        merged_df = self._combine(batch_ids, self._read_runs(runs_to_rewrite))
        active_runs = runs - runs_to_rewrite | self._write_runs(merged_df, row_counts)
        obsolete_runs = self._runs(self._folds.newest(before=last_compaction)) - runs
        self._folds.replace(None, batch_ids[-1], runs=sorted(active_runs))
        self._release(before=batch_ids[0])
        for run in obsolete_runs:
            if run.fold in self._own_folds:
                self._own_folds[run.fold].remove_child(f"part={run.part}")

    def _is_rewritten(self, run: CompactedRun) -> bool:
        return run.rows < self._rows_per_file

    def _combine(self, batch_ids: Sequence[int], compacted_df: DataFrame) -> DataFrame:
        return self.load(batch_ids).drop("batch").unionByName(compacted_df)

    def _sources(
        self, before: int | None, parts: DataFrame | None
    ) -> tuple[list[int], DataFrame]:
        compaction_id = self._folds.newest(before)
        runs = self._runs(compaction_id)
        if runs and parts is not None:
            requested_partitions = {
                partition for [partition] in parts.distinct().collect()
            }
            runs = {run for run in runs if run.part in requested_partitions}
        return self._batches_after(compaction_id, before), self._read_runs(runs)

    def _batches_after(
        self, compaction_id: int | None, before: int | None = None
    ) -> list[int]:
        return [
            batch_id
            for batch_id in self.numbers(before)
            if compaction_id is None or batch_id > compaction_id
        ]

    def _runs(self, compaction_id: int | None) -> set[CompactedRun]:
        return {
            CompactedRun(*run)
            for run in self._folds.note(compaction_id).get("runs", [])
        }

    def _read_runs(self, runs: set[CompactedRun]) -> DataFrame:
        if not runs:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*(f"{self._files}/{run.folder}" for run in sorted(runs)))

    def _write_runs(
        self, df: DataFrame, row_counts: dict[int, int]
    ) -> set[CompactedRun]:
        """Write one run per partition. Spark splits only skewed ones across tasks and files."""
        folder_name = uuid.uuid4().hex
        folder = self._own_folds[folder_name] = ManagedFolder(
            self.spark, f"{self._files}/{folder_name}"
        )
        df_writer = (
            df.select("*", self._part)
            .hint("rebalance", "part")
            .write.partitionBy("part")
        )
        df_writer = df_writer.options(
            **NO_SUCCESS_MARKER, maxRecordsPerFile=self._rows_per_file
        )
        with with_default_settings(self.spark, WRITE_DEFAULTS):
            df_writer.parquet(folder.path)
        return {
            CompactedRun(folder_name, partition, row_counts[partition])
            for partition in folder.numbered("part")
        }


class KeyedTable(CompactingTable):
    """A merge-on-read table with one row per key. Each batch stores only the changed rows.

    ``partition_expr`` must depend only on the ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_expr: Column,
        fold_every: int = 32,
    ):
        super().__init__(
            spark, path, f"{schema}, deleted BOOLEAN", partition_expr, fold_every
        )
        self._keys = list(keys)

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, one row per key. A row whose ``deleted`` column is true deletes its key."""
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", F.lit(False))
        self.write(df, batch_id)

    def look_up(
        self, keys_df: DataFrame, before: int, parts: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows matching the full or partial keys in ``keys_df``, prior to batch ``before``.

        Other rows are filtered out before the shuffle that finds each key's latest row. Only
        ``parts`` are scanned, which default to the partitions of ``keys_df``.
        """
        batch_ids, compacted_df = self._sources(
            before, self.parts_of(keys_df) if parts is None else parts
        )
        return self._combine(batch_ids, compacted_df, keys_df)

    def _is_rewritten(self, run: CompactedRun) -> bool:
        return True

    def _combine(
        self,
        batch_ids: Sequence[int],
        compacted_df: DataFrame,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        changes_df = self.load(batch_ids)
        if keys_df is not None:
            changes_df = changes_df.join(keys_df, keys_df.columns, "left_semi")
            compacted_df = compacted_df.join(keys_df, keys_df.columns, "left_semi")
        if len(batch_ids) > 1:
            latest_values = (
                F.max_by(c, "batch").alias(c)
                for c in self.columns
                if c not in self._keys
            )
            changes_df = changes_df.groupBy(*self._keys).agg(*latest_values)
        unchanged_df = compacted_df.join(changes_df, self._keys, "left_anti")
        upserts_df = changes_df.filter("NOT deleted").select(*self.columns)
        return upserts_df.unionByName(unchanged_df).drop("deleted")
