"""Kafka source and sink for raw log lines. Connecting requires Spark's Kafka package."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve import schemas
from botsieve.sources.external import ConnectorSink
from botsieve.sources.replay import read_parquet_stream
from botsieve.sources.stored import Sink, SnapshotTable

DEFAULT_TOPIC = "user-click-data"
MESSAGE = "topic STRING, value STRING"

_SERVERS = "kafka.bootstrap.servers"


@dataclass(frozen=True)
class Subscription:
    """The topic to read and its initial starting offsets. Restarts resume from the checkpoint.

    ``extra`` holds additional Kafka source options, such as ``kafka.group.id`` or credentials.
    Each trigger consumes all available records. Setting ``maxOffsetsPerTrigger`` changes what a live
    detector flags: a backlog is then split into several batches, and an event that lags behind an
    earlier batch is treated as late and not counted.
    """

    servers: str
    topic: str = DEFAULT_TOPIC
    starting_offsets: str = "latest"
    extra: Mapping[str, str] = field(default_factory=dict, repr=False)
    records_per_task: int = 1_000_000

    def options(self) -> dict[str, str]:
        return {
            _SERVERS: self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            # Split the offset range of a hot partition across several tasks.
            "maxRecordsPerPartition": str(self.records_per_task),
            **self.extra,
        }


def topic_scan(spark: SparkSession, subscription: Subscription) -> DataFrame:
    """Read the Kafka topic as a stream of records."""
    return from_kafka_messages(
        spark.readStream.format("kafka").options(**subscription.options()).load()
    )


def read_topic_folder(
    spark: SparkSession, folder: str, bookmark: str | None = None
) -> DataFrame:
    """Stream records from a folder of Parquet files that simulates the Kafka broker.

    With a ``bookmark`` path, start from the latest offsets: the first call saves each partition's
    last offset there, and every call skips the records up to and including those offsets.
    """
    records_df = read_parquet_stream(spark, folder, schemas.TOPIC_RECORD)
    if bookmark is None:
        return records_df
    existing_df = spark.read.schema(schemas.TOPIC_RECORD).parquet(
        folder, recursiveFileLookup=True
    )
    offsets_table = SnapshotTable(
        spark, bookmark, "partition_id BIGINT, last_skipped BIGINT"
    )
    offsets_table.seed(
        existing_df.groupBy("partition_id").agg(
            F.max("record_offset").alias("last_skipped")
        )
    )
    joined_df = records_df.join(offsets_table.read(), "partition_id", "left")
    return joined_df.filter(
        "last_skipped IS NULL OR record_offset > last_skipped"
    ).drop("last_skipped")


def from_kafka_messages(messages_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the captured topic schema."""
    return messages_df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
    )


def to_kafka_messages(lines_df: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Convert each line to a Kafka sink message, with no key so messages are spread evenly."""
    return lines_df.select(F.lit(topic).alias("topic"), "value")


def kafka_sink(servers: str, extra: Mapping[str, str] | None = None) -> ConnectorSink:
    """Create an at-least-once Kafka sink with ``extra`` options. A retried batch is sent again."""
    return ConnectorSink("kafka", {_SERVERS: servers, **(extra or {})})


def publish_lines(
    lines_df: DataFrame, sink: Sink, batch_id: int, topic: str = DEFAULT_TOPIC
) -> None:
    """Send a batch of lines to the topic."""
    sink.write(to_kafka_messages(lines_df, topic), batch_id)
