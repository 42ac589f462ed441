"""Sinks for external stores: event databases and a key-value registry."""

import json
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from typing import Any, Self

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from botsieve.operators.hashes import COUNT_FIELDS
from botsieve.shipping import ship_library
from botsieve.sources.folders import Folder
from botsieve.sources.stored import AppendTable

_ENTRIES_PER_REQUEST = 1000
_FILE_FORMATS = ("avro", "csv", "json", "orc", "parquet", "text", "xml")


@dataclass(frozen=True)
class ConnectorSink:
    """Appends batches through any Spark connector.

    File formats write one folder per batch, so retries are idempotent. Other stores receive a
    retried batch again and need a primary key that uniquely identifies events to deduplicate them.
    """

    connector: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.connector.lower() in _FILE_FORMATS:
            self._files(df.sparkSession, df.schema.toDDL()).write(df, batch_id)
        else:
            df.write.format(self.connector).options(**self.options).mode(
                "append"
            ).save()

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        if self.connector.lower() in _FILE_FORMATS:
            return self._files(spark, schema).read()
        return spark.read.format(self.connector).options(**self.options).load()

    def _files(self, spark: SparkSession, schema: str) -> AppendTable:
        options = dict(self.options)
        return AppendTable(spark, options.pop("path"), schema, self.connector, options)


def cassandra_sink(keyspace: str, table: str) -> ConnectorSink:
    """Create a Cassandra sink. The session needs the connector package and connection settings."""
    return ConnectorSink(
        "org.apache.spark.sql.cassandra", {"keyspace": keyspace, "table": table}
    )


@dataclass(frozen=True)
class KeyValueSink:
    """Replicates registry changes to a key-value store, as one hash ``<origin>:<ip>`` per entry.

    Each task opens its own connection by calling ``connect``, which must return a client with the
    interface of ``redis.Redis``. Batch writes are idempotent.
    """

    connect: Callable[[], Any]
    origin: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Apply ``(ip, requests, added_time, deleted)`` changes. Expects at most one row per IP."""
        connect = self.connect
        prefix = f"{self.origin}:"
        count_field = COUNT_FIELDS[self.origin]

        def write_partition(changes: Iterator[Row]) -> None:
            with connect() as client:
                while chunk := list(islice(changes, _ENTRIES_PER_REQUEST)):
                    pipeline = client.pipeline(transaction=True)
                    for change in chunk:
                        pipeline.delete(prefix + change.ip)
                        if not change.deleted:
                            fields = {
                                count_field: change.requests,
                                "added_time": change.added_time,
                            }
                            non_null_fields = {
                                k: v for k, v in fields.items() if v is not None
                            }
                            pipeline.hset(prefix + change.ip, mapping=non_null_fields)
                    pipeline.execute()

        ship_library(df.sparkSession)
        df.foreachPartition(write_partition)


def redis_sink(url: str, origin: str) -> KeyValueSink:
    """Create a Redis sink. Requires the ``redis`` package on the driver and executors."""
    try:
        import redis
    except ImportError as exc:
        raise RuntimeError(
            "writing the registry to Redis needs the redis package"
        ) from exc
    return KeyValueSink(partial(redis.from_url, url), origin)


def recording_sink(spark: SparkSession, path: str, origin: str) -> KeyValueSink:
    """Create a sink that records its commands under ``path`` for :func:`read_recorded_hashes`."""
    folder = Folder(spark, path)
    folder.create()
    return KeyValueSink(partial(_RecordingClient, folder.url), origin)


def read_recorded_hashes(spark: SparkSession, path: str) -> DataFrame:
    """Return each hash's latest recorded state as ``(hash_key, field_name, field_value)`` rows."""
    commands = spark.read.json(
        path, "at BIGINT, hash_key STRING, fields MAP<STRING, STRING>"
    )
    latest = commands.groupBy("hash_key").agg(F.max_by("fields", "at").alias("fields"))
    return latest.select(
        "hash_key", F.explode("fields").alias("field_name", "field_value")
    )


class _RecordingClient:
    """A fake Redis client for :class:`KeyValueSink` that writes each transaction to a file."""

    def __init__(self, url: str):
        self._system, self._folder = FileSystem.from_uri(url)
        self._hashes: dict[str, Mapping[str, int]] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._hashes.clear()

    def pipeline(self, transaction: bool) -> Self:
        self._hashes.clear()
        return self

    def delete(self, key: str) -> None:
        self._hashes[key] = {}

    def hset(self, key: str, mapping: Mapping[str, int]) -> None:
        self._hashes[key] = mapping

    def execute(self) -> None:
        now_ns = time.time_ns()
        file_name = f"{uuid.uuid4().hex}.json"
        records = (
            {"at": now_ns, "hash_key": k, "fields": v} for k, v in self._hashes.items()
        )
        with self._system.open_output_stream(f"{self._folder}/_{file_name}") as file:
            file.write("\n".join(map(json.dumps, records)).encode())
        self._system.move(f"{self._folder}/_{file_name}", f"{self._folder}/{file_name}")
