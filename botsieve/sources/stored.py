"""File-based tables with idempotent writes.

Every write has a commit id, usually a streaming batch id. Data is staged in a hidden folder and
then renamed to that id, so readers never see a partial write. If the same writer already committed
the id, the write is a retry and is skipped; if another writer did, it fails. Nothing is ever
overwritten. Like Spark's own checkpoints, this requires a file system with atomic renames.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from contextlib import suppress
from itertools import count
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from botsieve.session import WRITE_DEFAULTS, with_default_settings
from botsieve.sources.folders import NO_SUCCESS_MARKER, Folder, ManagedFolder

SEED_VERSION = -1

_METADATA_FILE = "_note.json"


class ForeignWriteError(ValueError):
    """Raised when a job finds another writer's commit where it expected its own."""


class Sink(Protocol):
    """A destination that accepts one batch of rows at a time."""

    def write(self, df: DataFrame, batch_id: int) -> None: ...


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema).fields
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*null_cols).filter("false")


class Table:
    """A table of ``<path>/<partition_col>=<commit_id>`` folders, each with rows and commit metadata.

    Attributes:
        writer: The writer id recorded with commits. A streaming job uses its checkpoint URI.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.writer: str | None = None
        self._label = partition_col
        self._format = file_format
        self._options = dict(options or {})
        self._own: dict[int, ManagedFolder] = {}

    def numbers(self, before: int | None = None) -> list[int]:
        commit_ids = Folder(self.spark, self.path).numbered(self._label)
        return [
            commit_id
            for commit_id in commit_ids
            if before is None or commit_id < before
        ]

    def newest(self, before: int | None = None) -> int | None:
        """Return the latest commit id, or the latest one below ``before`` if given."""
        return max(self.numbers(before), default=None)

    def holds(self, commit_id: int) -> bool:
        return Folder(self.spark, self._path_of(commit_id)).exists()

    def note(self, commit_id: int | None) -> dict:
        """Return a commit's custom metadata, or an empty dict if there is no such commit."""
        return {} if commit_id is None else self._record(commit_id).get("note", {})

    def refuse_foreign(self, commit_id: int, writer_id: str | None) -> None:
        if self._record(commit_id).get("writer") != writer_id:
            raise ForeignWriteError(
                f"{self._path_of(commit_id)} was not written under {writer_id}"
            )

    def load(self, commit_ids: Sequence[int]) -> DataFrame:
        """Read the given commits, with each row's commit id in the partition column."""
        return self._read([self._path_of(commit_id) for commit_id in commit_ids])

    def _commit(
        self, df: DataFrame | None, commit_id: int, writer_id: str | None, note: dict
    ) -> None:
        try:
            target_dir = ManagedFolder(self.spark, self._path_of(commit_id))
        except FileExistsError:
            self.refuse_foreign(commit_id, writer_id)
            return
        pending_dir = Folder(self.spark, f"{self.path}/_pending-{uuid.uuid4().hex}")
        if df is not None:
            df_writer = df.select(*self.columns).write.format(self._format)
            with with_default_settings(df.sparkSession, WRITE_DEFAULTS):
                df_writer.options(**NO_SUCCESS_MARKER, **self._options).save(
                    pending_dir.path
                )
        pending_dir.write_file(
            _METADATA_FILE, json.dumps({"writer": writer_id, "note": note}).encode()
        )
        pending_dir.move_to(target_dir)
        # A rename that loses a race still succeeds, but ends up hidden inside the existing folder.
        self.refuse_foreign(commit_id, writer_id)
        self._own[commit_id] = target_dir

    def _commit_next(self, df: DataFrame) -> None:
        self._commit(
            df, max(self.numbers(), default=SEED_VERSION) + 1, uuid.uuid4().hex, {}
        )

    def _release(self, before: int) -> None:
        """Delete superseded commits written by this run. Commits from earlier runs are kept."""
        for commit_id in [commit_id for commit_id in self._own if commit_id < before]:
            self._own.pop(commit_id).remove()

    def _record(self, commit_id: int) -> dict:
        return json.loads(
            Folder(self.spark, self._path_of(commit_id)).read_file(_METADATA_FILE)
            or "{}"
        )

    def _path_of(self, commit_id: int) -> str:
        return f"{self.path}/{self._label}={commit_id}"

    def _read(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, {self._label} BIGINT"
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.format(self._format).schema(schema)
        return reader.options(basePath=self.path, **self._options).load(paths)


class AppendTable(Table):
    """An append-only table with one folder per batch. Any Spark reader can load its path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, schema, "batch", file_format, options)

    def write(self, df: DataFrame, batch_id: int, **note: object) -> None:
        """Append a batch, unless it has already been committed."""
        self._commit(df, batch_id, self.writer, note)

    def append(self, df: DataFrame) -> None:
        """Append a batch under the next available id. Safe for concurrent writers."""
        while True:
            with suppress(ForeignWriteError):
                return self._commit_next(df)

    def batches_from(self, start_id: int) -> range:
        """Return the consecutive batch ids from ``start_id``, without listing earlier batches."""
        return range(
            start_id,
            next(batch_id for batch_id in count(start_id) if not self.holds(batch_id)),
        )

    def read(self) -> DataFrame:
        paths = [self.path] if Folder(self.spark, self.path).exists() else []
        return self._read(paths).select(*self.columns)


class SnapshotTable(Table):
    """A versioned table that is fully replaced on each write and stays readable throughout.

    The last ``retained`` versions are kept for in-flight readers and for retries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        retained: int = 24,
    ):
        if retained < 2:
            raise ValueError(
                "a retry needs the version before the newest, so retain at least 2"
            )
        super().__init__(spark, path, schema, "version", file_format)
        self._retained = retained
        self._trusted = {SEED_VERSION}

    def current_path(self) -> str:
        """Return the path of the current version, for readers outside this library."""
        version = self.newest()
        if version is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._path_of(version)

    def read(self, before: int | None = None) -> DataFrame:
        return self.load(self.numbers(before)[-1:]).drop("version")

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot that batch 0 will read. No-op if any version exists."""
        if self.newest() is None:
            self._commit(df, SEED_VERSION, None, {})

    def replace(
        self, df: DataFrame | None, version: int | None = None, **note: object
    ) -> None:
        """Commit ``df`` as the next version, or as ``version`` unless that already exists.

        Passing ``None`` for ``df`` commits an empty snapshot without running a Spark job.
        """
        if version is None:
            self._commit_next(df)
        else:
            self._commit(df, version, self.writer, note)
        self._release(before=self.numbers()[-self._retained :][0])

    def refuse_foreign_versions(self) -> None:
        """Raise unless every version after the seed was committed by ``self.writer``."""
        versions = {SEED_VERSION, *self.numbers()}
        for version in versions - self._trusted:
            self.refuse_foreign(version, self.writer)
        self._trusted = versions
