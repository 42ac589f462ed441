"""Ingestion jobs that publish log files to the topic and load either source into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from botsieve import schemas
from botsieve.functions.times import HOUR, slot_start, utc_date
from botsieve.operators.parsing import parse_lines, parse_records
from botsieve.sources.external import ConnectorSink
from botsieve.sources.folded import CompactingTable
from botsieve.sources.topic import (
    DEFAULT_TOPIC,
    MESSAGE,
    to_kafka_messages,
    publish_lines,
)
from botsieve.streaming.base import AppendingJob, BatchwiseJob, StreamJob, Trigger


class LogForwarder(AppendingJob):
    """Writes every raw log line as a message to a directory that simulates the broker.

    :class:`LogPublisher` sends the same messages to Kafka.
    """

    schema = MESSAGE

    def __init__(
        self, spark: SparkSession, output: str, work: str, topic: str = DEFAULT_TOPIC
    ):
        super().__init__(spark, output, work)
        self.topic = topic

    def convert(self, stream: DataFrame) -> DataFrame:
        return to_kafka_messages(stream, self.topic)


class LogPublisher(StreamJob):
    """Sends every raw log line as a message through a connector, such as Kafka's."""

    def __init__(
        self,
        spark: SparkSession,
        broker: ConnectorSink,
        work: str,
        topic: str = DEFAULT_TOPIC,
    ):
        super().__init__(spark, work)
        self.broker = broker
        self.topic = topic

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(
            lambda lines_df, trigger_id: publish_lines(
                lines_df, self.broker, trigger_id, self.topic
            )
        )

    def result(self) -> DataFrame:
        return self.broker.read(self.spark, MESSAGE)


class TopicCaptureJob(AppendingJob):
    """Stores every topic record as delivered, including duplicates, for later replay."""

    schema = schemas.TOPIC_RECORD

    def convert(self, stream: DataFrame) -> DataFrame:
        return stream


class LogIngest(AppendingJob):
    """Parses log files into an events table. Reruns are incremental and read only new files."""

    schema = schemas.EVENT

    def convert(self, stream: DataFrame) -> DataFrame:
        return parse_lines(stream)


class TopicIngestJob(AppendingJob):
    """Parses topic records into an events table, keeping each record's partition and offset."""

    schema = f"partition_id BIGINT, record_offset BIGINT, {schemas.RECEIVED_EVENT}"

    def convert(self, stream: DataFrame) -> DataFrame:
        return parse_records(stream)


class TopicArchiveJob(BatchwiseJob):
    """Archives each raw topic record exactly once, despite out-of-order or duplicate delivery.

    Records are deduplicated against the archive itself, so no streaming state builds up. Duplicates
    share an arrival time, so only the hourly partitions covering a trigger's records are read.
    """

    _KEY = ["partition_id", "record_offset"]

    def __init__(self, spark: SparkSession, output: str, work: str):
        schema = (
            f"{schemas.RECORD_KEY}, received_at TIMESTAMP, "
            "received_date DATE, record_key BINARY, payload BINARY"
        )
        archive = CompactingTable(
            spark, output, schema, slot_start("received_at", HOUR)
        )
        super().__init__(spark, archive, work)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("received_date", utc_date("received_at"))

    def process(self, df: DataFrame, trigger: Trigger) -> None:
        arrival_micros = F.unix_micros("received_at")
        bounds = df.agg(F.min(arrival_micros), F.max(arrival_micros)).collect()[0]
        min_time, max_time = (
            F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds
        )
        archived_df = self.output.read(
            before=trigger.id, parts=self.output.parts_of(df)
        )
        archived_df = archived_df.filter(
            F.col("received_at").between(min_time, max_time)
        )
        new_records_df = df.dropDuplicates(self._KEY).join(
            archived_df, self._KEY, "left_anti"
        )
        self.output.write(new_records_df, trigger.id)
