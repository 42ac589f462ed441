"""Detection and tagging as two queries that each read the topic and share only the registry."""

import time
from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botsieve import schemas
from botsieve.operators.counting import with_batch_clock
from botsieve.operators.journal import journal_to_changes
from botsieve.operators.parsing import parse_records
from botsieve.rules import WINDOWED, Rule
from botsieve.sources.change_log import ChangeLogConsumer
from botsieve.sources.replay import Replay
from botsieve.sources.stored import AppendTable, Sink, empty_dataframe
from botsieve.streaming.base import TRIGGER_SECONDS, await_caught_up
from botsieve.streaming.batching import TimeSlotJob, Step
from botsieve.streaming.detector import JournalingRegistryUpdater
from botsieve.streaming.live import serving
from botsieve.streaming.registry import RegistryReplica

_POLL_SECONDS = 0.05


class TopicRegistryUpdater(JournalingRegistryUpdater):
    """The detection query. Updates the registry and its journal from raw topic records."""

    def events_in(self, stream: DataFrame) -> DataFrame:
        return self.read_once(parse_records(stream))


class JournalTagger(TimeSlotJob):
    """The tagging query. Tags each batch against the registry as of the end of that batch.

    That state is rebuilt from the registry's journal, no matter how far ahead the detector is. If
    the tagger is ahead, it blocks while ``may_wait`` reports that the journal is being written.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        work: str,
        journal: str,
        may_wait: Callable[[], bool],
        rule: Rule = WINDOWED,
    ):
        schema = f"{schemas.RECORD_KEY}, batch_time TIMESTAMP, {schemas.TAGGED_EVENT}"
        event_schema = f"{schemas.RECORD_KEY}, {schemas.RECEIVED_EVENT}"
        super().__init__(
            spark, AppendTable(spark, output, schema), work, rule, event_schema
        )
        self._may_wait = may_wait
        self._journal = ChangeLogConsumer(
            AppendTable(spark, journal, schemas.JOURNAL), f"{work}/pending"
        )
        self._registry = RegistryReplica(spark, f"{work}/registry", rule)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_records(stream)

    def finish(self, df: DataFrame, step: Step) -> None:
        self._await_journal(step)
        journal_df = self._journal.take(
            step.id, F.unix_seconds("batch_time") <= step.span.last
        )
        tagged_df = self._registry.tag(
            with_batch_clock(df, self.rule),
            empty_dataframe(self.spark, schemas.REGISTRY),
            None if journal_df is None else journal_to_changes(journal_df),
            step.span,
            step,
        )
        self.output.write(
            tagged_df.withColumn("batch_time", F.timestamp_seconds("clock")), step.id
        )

    def _await_journal(self, step: Step) -> None:
        while True:
            is_writer_active = self._may_wait()
            end_offset = self._journal.unread(step.id).stop
            if (
                end_offset
                and self._journal.log.note(end_offset - 1)["clock"] >= step.span.last
            ):
                return
            if not is_writer_active:
                raise RuntimeError(
                    f"the detector stopped before the batch of {step.span.last}"
                )
            time.sleep(_POLL_SECONDS)


class ConcurrentDetector:
    """Runs the detection and tagging queries, each with its own checkpoint under ``work``.

    Records must be delivered in arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        work: str,
        rule: Rule = WINDOWED,
        registry: str | None = None,
        mirror: Sink | None = None,
    ):
        registry = registry or f"{work}/registry"
        journal_path = f"{registry}/_journal"
        self.work = work
        self.keeper = TopicRegistryUpdater(
            spark, journal_path, f"{work}/keeper", rule, registry, mirror
        )
        self.tagger = JournalTagger(
            spark,
            output,
            f"{work}/tagger",
            journal_path,
            lambda: self.keeper.is_running,
            rule,
        )
        self.registry = self.keeper.registry

    def holding(self, num_batches: int) -> Self:
        """See :meth:`botsieve.streaming.batching.TimeSlotJob.holding`."""
        self.keeper.holding(num_batches)
        self.tagger.holding(num_batches)
        return self

    def running(
        self, stream: DataFrame, every_seconds: int = TRIGGER_SECONDS
    ) -> AbstractContextManager[list[StreamingQuery]]:
        """Return a context manager that starts both queries and stops them on exit."""
        return serving(stream, self.keeper, self.tagger, every_seconds=every_seconds)

    def drain(self, stream: DataFrame) -> None:
        """Process all records available in ``stream`` since the last checkpoints, then stop."""
        with self.running(stream, every_seconds=0) as queries:
            await_caught_up(*queries)

    def play(self, replay: Replay) -> Self:
        """Run a replay to completion, resuming it if it was interrupted, then stop."""
        if replay.keeps_whole(self.keeper.rule.batch_seconds):
            self.holding(0)
        with replay.opened(f"{self.work}/replay") as inbox, self.running(
            inbox.stream, 0
        ) as queries:
            await_caught_up(*queries)
            while inbox.deliver_next():
                await_caught_up(*queries)
        self.flush()
        return self

    def flush(self) -> None:
        """Process the buffered batch once the input has ended."""
        self.keeper.flush()
        self.tagger.flush()

    def result(self) -> DataFrame:
        return self.tagger.result()
