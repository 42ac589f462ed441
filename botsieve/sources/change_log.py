"""A multi-writer change log that delivers puts and deletes to a streaming job."""

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve import schemas
from botsieve.functions.times import MIN_TIME_SENTINEL
from botsieve.sources.stored import AppendTable, SnapshotTable


class ChangeLog(AppendTable):
    """An append-only log that stores changes in send order, even while its consumer is stopped.

    A change without ``received_at`` is treated as arriving when the consumer first reads it.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{schemas.REGISTRY_CHANGE}, received_at TIMESTAMP"
        )

    def send(self, changes: DataFrame) -> None:
        if "received_at" not in changes.columns:
            changes = changes.withColumn("received_at", F.lit(None).cast("timestamp"))
        self.append(changes)

    def put(self, ip: str, requests: int | None = None, at: int | None = None) -> None:
        """Append a registry upsert for ``ip`` as of epoch second ``at`` (default: now)."""
        self._send_one("put", ip, requests, at)

    def delete(self, ip: str, at: int | None = None) -> None:
        """Append a registry delete for ``ip``.

        Its request counts are retained, so it is added again if it keeps violating the rule.
        """
        self._send_one("del", ip, None, at)

    def _send_one(
        self, change_kind: str, ip: str, requests: int | None, at: int | None
    ) -> None:
        now_micros = time.time_ns() // 1000
        change_columns = {
            "change_id": F.lit(now_micros),
            "changed_at": F.timestamp_micros(
                F.lit(now_micros if at is None else at * 10**6)
            ),
            "change_kind": F.lit(change_kind),
            "ip": F.lit(ip),
            "requests": F.lit(requests).cast("bigint"),
        }
        self.send(self.spark.range(1, numPartitions=1).withColumns(change_columns))


class ChangeReplay:
    """Incrementally replays captured changes into a log, based on their ``arrival`` column."""

    def __init__(self, changes: DataFrame, arrival: str, log: ChangeLog):
        self._changes = changes
        self._second = F.unix_seconds(arrival)
        self._log = log
        self._sent_before = MIN_TIME_SENTINEL

    def send_before(self, cutoff: int) -> None:
        self._log.send(
            self._changes.filter(self._second.between(self._sent_before, cutoff - 1))
        )
        self._sent_before = cutoff


def get_registry_change_log(spark: SparkSession, registry_path: str) -> ChangeLog:
    """Return the log from which a registry's detector consumes changes made by other writers."""
    return ChangeLog(spark, f"{registry_path}/_edits")


class ChangeLogConsumer:
    """Delivers each log row to exactly one job step, reading each batch only once.

    A step's rows are persisted under ``path`` before processing, so a retry receives the same rows
    even if the log has grown.
    """

    def __init__(self, log: AppendTable, path: str):
        self.log = log
        self._taken = SnapshotTable(
            log.spark, path, f"{log.schema}, due BOOLEAN", retained=2
        )

    def unread(self, step_id: int) -> range:
        """Return the IDs of the log batches that no earlier step has read."""
        return self.log.batches_from(self._note_before(step_id).get("position", 0))

    def take(self, step_id: int, due: Column) -> DataFrame | None:
        """Consume the rows that match ``due`` and buffer the rest for later steps.

        Returns ``None`` if there are no unread batches or buffered rows.
        """
        if not self._taken.holds(step_id):
            batch_ids = self.unread(step_id)
            df = self._waiting(step_id)
            if batch_ids:
                new_df = self.log.load(batch_ids).drop("batch")
                df = new_df if df is None else new_df.unionByName(df)
            flagged_df = None if df is None else df.withColumn("due", due)
            self._taken.replace(
                flagged_df, step_id, position=batch_ids.stop, filled=df is not None
            )
        if not self._taken.note(step_id)["filled"]:
            return None
        return self._taken.read(before=step_id + 1).filter("due").drop("due")

    def _waiting(self, step_id: int) -> DataFrame | None:
        if not self._note_before(step_id).get("filled"):
            return None
        pending_df = self._taken.read(before=step_id).filter("NOT due").drop("due")
        return None if pending_df.isEmpty() else pending_df

    def _note_before(self, step_id: int) -> dict:
        return self._taken.note(self._taken.newest(before=step_id))
