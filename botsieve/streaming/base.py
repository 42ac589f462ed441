"""Base classes and helpers for starting, stopping and resuming streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar, Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from botsieve.session import (
    WRITE_DEFAULTS,
    with_default_settings,
    is_local,
    new_folder_path,
    overriding,
)
from botsieve.sources.folders import Folder
from botsieve.sources.replay import Replay
from botsieve.sources.stored import ForeignWriteError, Table, empty_dataframe

TRIGGER_SECONDS = 5

# Called with the id of each replay delivery, just before it is published.
BeforeDeliveryHook = Callable[[int], None]

_POLL_SECONDS = 0.2
_SPARK_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_DEFAULTS = {
    **WRITE_DEFAULTS,
    # State may outgrow the heap, and a trigger should checkpoint only the keys that it changed.
    "spark.sql.streaming.stateStore.providerClass": f"{_SPARK_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job emits anything without input, and closed windows are evicted by the next trigger.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
TRIGGER_SETTINGS = {
    # Spark disables AQE for stateful queries, but everything after the stateful operator is batch.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Compression costs more than it saves for data that is cached for only seconds.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
# On a local disk, Spark's default checkpoint file manager spawns several processes per rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_SPARK_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    every_seconds: int | None,
) -> StreamingQuery:
    """Start a query that runs until it is stopped or, with no interval, until it has caught up."""
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    settings = dict(_DEFAULTS)
    if Folder(spark, checkpoint_path).is_local():
        settings |= _LOCAL_DISK_DEFAULTS
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with with_default_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint_path).start()


def await_caught_up(*queries: StreamingQuery) -> None:
    """Wait until the running queries have processed all available input."""
    for query in queries:
        query.processAllAvailable()
        _require_active(query)


def await_trigger(query: StreamingQuery, trigger_id: int) -> None:
    """Wait until a running query completes the given trigger, without waiting for the next one."""
    while not any(
        progress.batchId >= trigger_id and progress.numInputRows
        for progress in query.recentProgress
    ):
        query.awaitTermination(_POLL_SECONDS)
        _require_active(query)


def _require_active(query: StreamingQuery) -> None:
    if not query.isActive:
        raise query.exception() or RuntimeError(
            "the query was stopped before it had caught up"
        )


class Trigger:
    """Holds a trigger's id and the intermediate DataFrames cached until the trigger completes.

    Cached DataFrames keep their lineage, so Spark can recompute partitions after executor loss.
    """

    def __init__(self, trigger_id: int):
        self.id = trigger_id
        self._held: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in reversed(self._held):
            df.unpersist()

    def keep(self, df: DataFrame) -> DataFrame:
        """Eagerly cache ``df``, which also gives Spark accurate size statistics."""
        self._held.append(df.persist())
        df.select().write.format("noop").mode("append").save()
        return df


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and working state in the ``work`` folder.

    To resume after a stop or a failure, start a job with the same folders on the same source.
    """

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work
        self.checkpoint = f"{work}/checkpoint"
        self._query: StreamingQuery | None = None

    @property
    def is_running(self) -> bool:
        return self._query is not None and self._query.isActive

    @classmethod
    def in_new_folder(cls, spark: SparkSession, **kwargs: object) -> Self:
        """Create the job with its output and state in a new subfolder of the shared folder."""
        base_path = new_folder_path(spark, cls.__name__)
        return cls(spark, f"{base_path}/output", f"{base_path}/work", **kwargs)

    def start(
        self, stream_df: DataFrame, every_seconds: int | None = TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Run on ``stream_df`` until stopped or, with no interval, until it has caught up."""
        writer = self.writer(stream_df)
        self._query = start_query(
            stream_df.sparkSession, writer, self.checkpoint, every_seconds
        )
        return self._query

    def drain(self, stream_df: DataFrame) -> None:
        """Process all data available in ``stream_df`` since the checkpoint, then stop."""
        query = self.start(stream_df, every_seconds=None)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def play(
        self, replay: Replay, before_delivery: BeforeDeliveryHook | None = None
    ) -> Self:
        """Run a replay to completion, resuming it if it was interrupted, then stop."""
        with replay.opened(f"{self.work}/replay") as source:
            query = self.start(source.stream, every_seconds=0)
            try:
                await_caught_up(query)
                while source.deliver_next(before_delivery):
                    await_caught_up(query)
            finally:
                query.stop()
        return self

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer, leaving the checkpoint location and trigger unset."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has written so far."""


class AppendingJob(StreamJob):
    """A row-by-row job that relies on Spark's file sink for exactly-once output."""

    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, output: str, work: str):
        super().__init__(spark, work)
        self.output = output

    @abstractmethod
    def convert(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows to write."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.convert(stream_df)
            .writeStream.format("parquet")
            .option("path", self.output)
        )

    def result(self) -> DataFrame:
        if not Folder(self.spark, self.output).exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.output)


class BatchwiseJob(StreamJob):
    """A job that processes each micro-batch with batch operators and commits under the trigger id.

    Jobs that run stateful operators or parse in :meth:`prepare` set ``cached``, which caches the
    micro-batch before :meth:`process`. That work then runs exactly once per trigger, no matter how
    often the micro-batch is read.
    """

    cached: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, output: Table, work: str):
        super().__init__(spark, work)
        self.output = output

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, trigger: Trigger) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def published_tables(self) -> list[Table]:
        """Return the tables that this job writes outside ``work``."""
        return [self.output]

    def result(self) -> DataFrame:
        return self.output.read()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self._claim_tables()
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_trigger)
        )

    def last_write(self, trigger_id: int) -> int:
        """Return the highest commit id the job could have used by the end of the given trigger."""
        return trigger_id

    def last_trigger(self, log_name: Literal["offsets", "commits"]) -> int:
        """Return the last started (``offsets``) or completed (``commits``) trigger id, or -1 if none."""
        file_names = Folder(self.spark, f"{self.checkpoint}/{log_name}").children()
        return max((int(name) for name in file_names if name.isdigit()), default=-1)

    def _claim_tables(self) -> None:
        """Set the writer id on each published table, and raise if one is ahead of the checkpoint."""
        max_commit_id = self.last_write(self.last_trigger("offsets"))
        for table in self.published_tables():
            table.writer, latest_commit_id = (
                Folder(self.spark, self.checkpoint).uri,
                table.newest(),
            )
            if latest_commit_id is not None and latest_commit_id > max_commit_id:
                raise ForeignWriteError(
                    f"{table.path} was not written under {self.checkpoint}"
                )

    def _on_trigger(self, batch_df: DataFrame, trigger_id: int) -> None:
        with overriding(batch_df.sparkSession, TRIGGER_SETTINGS), Trigger(
            trigger_id
        ) as trigger:
            if self.cached:
                # Spark fails to cache the output of a sort-based aggregation without a projection.
                batch_df = trigger.keep(
                    batch_df.withColumn("_projected", F.lit(True))
                ).drop("_projected")
            self.process(batch_df, trigger)
