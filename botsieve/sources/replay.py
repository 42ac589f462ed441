"""Replay a captured table as a stream, to backfill a streaming job or test a rule."""

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.times import slot_end
from botsieve.rules import WINDOWED
from botsieve.session import WRITE_DEFAULTS, with_default_settings
from botsieve.sources.folders import Folder, ManagedFolder
from botsieve.sources.logs import read_logs, restore_log_files

_MIN_DELIVERIES = 2
_ROWS_PER_CORE_AND_DELIVERY = 5_000_000
_MIN_ROWS_PER_FILE = 50_000
_DELIVERY_COLUMN = "delivery"
_STAGING_DEFAULTS = {
    **WRITE_DEFAULTS,
    # Without concurrent writers, each task sorts its decoded split by delivery and spills to disk.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # The staged data is a full copy of the table, and only the replay reads it.
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the Parquet files that appear anywhere under ``path``."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


@dataclass(frozen=True)
class ReplaySource:
    """A streaming source that is fed one staged delivery (a batch of files) at a time."""

    stream: DataFrame
    folder: Folder
    staged: Folder

    def deliver_next(
        self, before_delivery: Callable[[int], None] | None = None
    ) -> bool:
        """Call the hook with the next delivery's id, if any, then publish it atomically."""
        pending_ids = self.staged.numbered(_DELIVERY_COLUMN)
        if pending_ids:
            if before_delivery is not None:
                before_delivery(pending_ids[0])
            delivery_dir = self.staged.child(f"{_DELIVERY_COLUMN}={pending_ids[0]}")
            delivery_dir.move_to(
                self.folder.child(f"{_DELIVERY_COLUMN}-{pending_ids[0]}")
            )
        return bool(pending_ids)


class Replay(ABC):
    """Stages captured rows unchanged as deliveries that move to an input folder one at a time."""

    def __init__(self, df: DataFrame):
        self.rows = df
        self.spark = df.sparkSession

    @contextmanager
    def opened(self, path: str) -> Iterator[ReplaySource]:
        """Open the replay source under ``path``, resuming from an earlier run if there was one.

        Consume the whole source inside the ``with`` block, as the copied rows are deleted on exit.
        """
        base_dir = Folder(self.spark, path)
        staging_dir = base_dir.child("staged")
        input_dir = base_dir.child("inbox")
        if not staging_dir.exists():
            pending_dir = base_dir.child(f"pending-{uuid.uuid4().hex}")
            self._stage(pending_dir.path)
            pending_dir.move_to(staging_dir)
        managed_dir = (
            None if input_dir.exists() else ManagedFolder(self.spark, input_dir.path)
        )
        input_dir.create()
        yield ReplaySource(self._stream(input_dir.path), input_dir, staging_dir)
        if managed_dir is not None:
            managed_dir.remove()

    def keeps_whole(self, batch_seconds: int) -> bool:
        """Return whether every arrival interval of this length falls within a single delivery."""
        return False

    @abstractmethod
    def _stage(self, path: str) -> None:
        """Write the rows to ``path``, partitioned by delivery."""

    @abstractmethod
    def _stream(self, input_path: str) -> DataFrame:
        """Read the delivered rows as a stream."""


class TableReplay(Replay):
    """Replays a table in ``arrival`` order, in deliveries of roughly equal row count.

    Deliveries are split only at batch boundaries, and each is identified by the end time of its
    last batch. By default the number of deliveries scales with the table size, which bounds the
    work and working state per trigger.
    """

    def __init__(
        self,
        df: DataFrame,
        arrival: str = "received_at",
        deliveries: int | None = None,
        batch_seconds: int = WINDOWED.batch_seconds,
        least_deliveries: int = _MIN_DELIVERIES,
    ):
        super().__init__(df)
        self._clock = slot_end(arrival, batch_seconds)
        self._batch_seconds = batch_seconds
        self._deliveries = deliveries
        self._least_deliveries = least_deliveries

    def keeps_whole(self, batch_seconds: int) -> bool:
        return self._batch_seconds % batch_seconds == 0

    def _stage(self, path: str) -> None:
        rows_per_core = self.rows.count() / self.spark.sparkContext.defaultParallelism
        required_deliveries = math.ceil(rows_per_core / _ROWS_PER_CORE_AND_DELIVERY)
        deliveries = self._deliveries or max(
            self._least_deliveries, required_deliveries
        )
        rows_per_file = max(_MIN_ROWS_PER_FILE, math.ceil(rows_per_core / deliveries))
        staged_df = self.rows.withColumn(_DELIVERY_COLUMN, self._delivery(deliveries))
        with with_default_settings(self.spark, _STAGING_DEFAULTS):
            staged_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                path, None, _DELIVERY_COLUMN
            )

    def _delivery(self, deliveries: int) -> Column:
        """Return each row's delivery id: the first boundary at or after its batch end time."""
        fractions = [i / deliveries for i in range(1, deliveries + 1)]
        batch_counts_df = self.rows.groupBy(self._clock.alias("clock")).count()
        quantiles = batch_counts_df.agg(
            F.percentile("clock", fractions, F.col("count"))
        ).collect()[0][0]
        boundaries = sorted(
            {int(q - q % self._batch_seconds) for q in quantiles or [0]}
        )
        return F.coalesce(
            *(F.when(self._clock <= boundary, boundary) for boundary in boundaries)
        )

    def _stream(self, input_path: str) -> DataFrame:
        return read_parquet_stream(self.spark, input_path, self.rows.schema.toDDL())


class PeriodicReplay(TableReplay):
    """Replays a table like a scheduled load, one aligned arrival period at a time."""

    def __init__(self, df: DataFrame, period_seconds: int):
        super().__init__(df, batch_seconds=period_seconds)

    def _delivery(self, deliveries: int) -> Column:
        return self._clock


class LogReplay(Replay):
    """Replays captured log lines as text files, never splitting a log across deliveries."""

    def __init__(self, df: DataFrame, deliveries: int = _MIN_DELIVERIES):
        super().__init__(df)
        self._deliveries = deliveries

    def _stage(self, path: str) -> None:
        delivery_id = F.pmod(F.xxhash64("file_name"), self._deliveries)
        restore_log_files(
            self.rows.withColumn(_DELIVERY_COLUMN, delivery_id),
            path,
            [_DELIVERY_COLUMN],
        )

    def _stream(self, input_path: str) -> DataFrame:
        return read_logs(self.spark, input_path, streaming=True)
