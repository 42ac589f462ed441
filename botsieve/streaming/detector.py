"""Streaming detectors that maintain the bot registry and write tagged events."""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from botsieve import schemas
from botsieve.operators import journal, tagging
from botsieve.operators.detection import filter_violations
from botsieve.operators.parsing import parse_records
from botsieve.rules import WINDOWED, Rule
from botsieve.sources.change_log import ChangeLogConsumer, get_registry_change_log
from botsieve.sources.stored import (
    SEED_VERSION,
    AppendTable,
    Sink,
    SnapshotTable,
    Table,
)
from botsieve.streaming.batching import Step
from botsieve.streaming.counts import CountingJob


class RegistryUpdater(CountingJob):
    """Maintains the registry at ``output``.

    Each batch applies the changes received so far, adds violating IPs and then expires entries.
    This job must be the registry's only writer. Other clients can send puts and deletes to
    ``edits`` at any time. If one writes a version directly, the job fails to prevent lost updates.

    Seed ``registry`` before the first run to start with known bots. ``mirror`` keeps another
    store in sync: it receives ``(ip, requests, added_time, deleted)`` for all entries on every
    start, and for the changed entries after each step.

    Attributes:
        reports_writes: Whether :meth:`report` reads a step's writes. If so, they are always cached.
    """

    offences_only = True
    reports_writes: ClassVar[bool] = False

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        work: str,
        rule: Rule = WINDOWED,
        mirror: Sink | None = None,
    ):
        self.registry = SnapshotTable(spark, output, schemas.REGISTRY)
        self.edits = get_registry_change_log(spark, output)
        self.mirror = mirror
        self._pending = ChangeLogConsumer(self.edits, f"{work}/pending-edits")
        super().__init__(spark, self.registry, work, rule)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = super().writer(stream)
        self.registry.refuse_foreign_versions()
        if self.mirror is not None and self.registry.newest() is not None:
            entries_df = self.registry.read().withColumn("deleted", F.lit(False))
            self.mirror.write(entries_df, SEED_VERSION)
        return writer

    def count(self, batched_df: DataFrame, updates_df: DataFrame, step: Step) -> None:
        self.registry.refuse_foreign_versions()
        entries_df = journal.registry_to_writes(
            self.registry.read(before=step.id), step.span, self.rule
        )
        writes_df = journal.detections_to_writes(
            filter_violations(updates_df, self.rule)
        )
        is_due = F.expr(f"(unix_seconds(received_at) < {step.span.last}) IS NOT FALSE")
        if (changes_df := self._pending.take(step.id, due=is_due)) is not None:
            writes_df = writes_df.unionByName(
                journal.changes_to_writes(changes_df, step.span, self.rule)
            )
        if self.reports_writes or not journal.requires_entry_shuffle(
            batched_df, self.rule
        ):
            writes_df = step.keep(writes_df)
        merged_df = step.keep(
            journal.outcome(entries_df, writes_df, batched_df, step.span, self.rule)
        )
        changed_df = merged_df.filter("changed").drop("changed")
        if not changed_df.isEmpty():
            self.registry.replace(merged_df.filter("NOT deleted"), step.id)
            if self.mirror is not None:
                self.mirror.write(changed_df, step.id)
        self.report(batched_df, writes_df.unionByName(entries_df), step)

    def report(self, batched_df: DataFrame, writes_df: DataFrame, step: Step) -> None:
        """Publish additional output derived from the step's writes. Does nothing by default."""


class JournalingRegistryUpdater(RegistryUpdater):
    """Maintains a registry and appends each batch's entry changes and their causes to ``output``.

    The journal's first batch also includes the initial entries, so it records the registry's full
    history. Each journal batch stores the last ``clock`` it covers as metadata.
    """

    reports_writes = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        work: str,
        rule: Rule = WINDOWED,
        registry: str | None = None,
        mirror: Sink | None = None,
    ):
        super().__init__(spark, registry or f"{work}/registry", work, rule, mirror)
        self.journal = AppendTable(spark, output, schemas.JOURNAL)

    def report(self, batched_df: DataFrame, writes_df: DataFrame, step: Step) -> None:
        journal_df = journal.build_journal(
            writes_df, batched_df, step.span, self.rule, step.keep
        )
        if step.id > 0:
            journal_df = journal_df.filter(F.col("cause") != journal.SEEDED)
        self.journal.write(journal_df, step.id, clock=step.span.last)

    def published_tables(self) -> list[Table]:
        return [self.registry, self.journal]

    def result(self) -> DataFrame:
        return self.journal.read().filter(F.col("cause") != journal.SEEDED)


class BotDetector(RegistryUpdater):
    """End-to-end detector that maintains the registry and writes each event with an ``is_bot`` flag.

    A batch is tagged after its own detections and expirations, so all events from one IP in a
    batch share a flag. Late events are tagged but not counted. ``output`` is a table path or any
    other sink. The registry is stored under ``work`` unless ``registry`` specifies a path.

    With ``record_keys``, each event keeps its ``partition_id`` and ``record_offset``. Using them as
    the sink's primary key preserves identical events and prevents duplicates from retried batches.
    """

    event_schema = schemas.RECEIVED_EVENT
    reports_writes = True

    def __init__(
        self,
        spark: SparkSession,
        output: str | Sink,
        work: str,
        rule: Rule = WINDOWED,
        registry: str | None = None,
        mirror: Sink | None = None,
        record_keys: bool = False,
    ):
        schema = schemas.TAGGED_EVENT
        self._columns = tagging.TAGGED_COLUMNS
        if record_keys:
            self.event_schema = f"{schemas.RECORD_KEY}, {self.event_schema}"
            schema = f"{schemas.RECORD_KEY}, {schema}"
            self._columns = ["partition_id", "record_offset", *self._columns]
        super().__init__(spark, registry or f"{work}/registry", work, rule, mirror)
        self.tagged = (
            AppendTable(spark, output, schema) if isinstance(output, str) else output
        )

    def report(self, batched_df: DataFrame, writes_df: DataFrame, step: Step) -> None:
        if step.span.is_one_batch:
            tagged_df = tagging.with_listed_flag(
                batched_df, self.registry.read(before=step.id + 1)
            )
        else:
            periods_df = journal.writes_to_listing_periods(
                writes_df, step.span, self.rule
            )
            bitmap_df = step.keep(tagging.build_listing_bitmap(periods_df, self.rule))
            tagged_df = tagging.with_listed_flag_at_clock(
                batched_df, bitmap_df, self.rule
            )
        self.tagged.write(tagged_df.select(*self._columns), step.id)

    def published_tables(self) -> list[Table]:
        return [
            table for table in (self.registry, self.tagged) if isinstance(table, Table)
        ]

    def result(self) -> DataFrame:
        if not isinstance(self.tagged, AppendTable):
            raise TypeError(
                "the tagged events went to an external store; read them there"
            )
        return self.tagged.read()


class TopicDetector(BotDetector):
    """End-to-end detector for raw topic records, batched by their arrival time at the broker."""

    def events_in(self, stream: DataFrame) -> DataFrame:
        return self.read_once(parse_records(stream))
