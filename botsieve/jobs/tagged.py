"""Storage, compaction and retagging of tagged events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve import schemas
from botsieve.functions.times import utc_date
from botsieve.operators.tagging import tag_events, with_listed_flag
from botsieve.sources.folded import CompactingTable
from botsieve.sources.stored import AppendTable, SnapshotTable


def append_tagged(
    events: DataFrame, registry: DataFrame, path: str, load_id: int
) -> AppendTable:
    """Tag and append a load of events. Idempotent per ``load_id``."""
    table = AppendTable(events.sparkSession, path, schemas.TAGGED_EVENT)
    table.write(tag_events(events, registry), load_id)
    return table


class EventTable:
    """A table of tagged events, appended in small batches and compacted into date partitions.

    Events without a timestamp have a null ``event_date`` and form their own partition.
    """

    def __init__(self, spark: SparkSession, path: str, rows_per_file: int = 4_000_000):
        schema = f"event_date DATE, received_at TIMESTAMP, {schemas.TAGGED_EVENT}"
        partition = F.unix_date("event_date")
        self._table = CompactingTable(
            spark, path, schema, partition, None, rows_per_file
        )

    def append(self, events: DataFrame, registry: DataFrame, batch_id: int) -> None:
        """Tag and append a batch.

        Batch IDs must increase. Writes are idempotent per ``batch_id``, even after compaction.
        """
        events_with_date = events.withColumn("event_date", utc_date("unix_time"))
        self._table.write(with_listed_flag(events_with_date, registry), batch_id)

    def compact(self) -> None:
        """Compact the batches appended since the last compaction, skipping unchanged dates."""
        self._table.fold()

    def read(self) -> DataFrame:
        return self._table.read()


class RevisableTags:
    """A table of tagged events where ``revised`` marks flags that differ from their original value."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{schemas.TAGGED_EVENT}, revised BOOLEAN"
        self._table = SnapshotTable(spark, path, schema, retained=2)

    def store(self, events: DataFrame, registry: DataFrame) -> None:
        """Initialize the table with tagged events. No-op if it is already initialized."""
        self._table.seed(
            tag_events(events, registry).withColumn("revised", F.lit(False))
        )

    def retag(self, registry: DataFrame) -> None:
        """Recompute the bot flags from ``registry``. This operation is idempotent."""
        existing = (
            self.read()
            .withColumn("first_flag", F.expr("is_bot != revised"))
            .drop("is_bot")
        )
        retagged = with_listed_flag(existing, registry)
        self._table.replace(
            retagged.withColumn("revised", F.expr("is_bot != first_flag"))
        )

    def read(self) -> DataFrame:
        return self._table.read()
