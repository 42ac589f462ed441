"""Streaming jobs that replicate an externally maintained registry and tag events against it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve import schemas
from botsieve.operators import changes, tagging
from botsieve.operators.counting import with_batch_clock
from botsieve.operators.joins import broadcast_if_small
from botsieve.rules import WINDOWED, Rule
from botsieve.sources.change_log import ChangeLog, ChangeLogConsumer
from botsieve.sources.folded import KeyedTable, address_bucket
from botsieve.sources.stored import AppendTable, SnapshotTable
from botsieve.streaming.base import BatchwiseJob, Trigger


class RegistryMergeJob(BatchwiseJob):
    """Merges a stream of puts and deletes, in any order, into the registry at ``output``.

    The state holds the latest change per IP, so a stale put cannot undo a newer delete.
    """

    cached = True

    def __init__(self, spark: SparkSession, output: str, work: str):
        super().__init__(spark, SnapshotTable(spark, output, schemas.REGISTRY), work)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return changes.latest_changes(stream)

    def process(self, batch_df: DataFrame, trigger: Trigger) -> None:
        registry = self.output.read(before=trigger.id)
        self.output.replace(
            changes.apply_latest_changes(registry, batch_df), trigger.id
        )


class RegistryTagger(BatchwiseJob):
    """Tags each micro-batch against the current registry. Stored flags are never updated.

    ``read_registry`` is called on every trigger. Pass the ``read`` method of a registry maintained
    by a :class:`~botsieve.streaming.detector.RegistryUpdater` to run detection and tagging as two
    independent queries that do not block each other.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        work: str,
        read_registry: Callable[[], DataFrame],
    ):
        super().__init__(spark, AppendTable(spark, output, schemas.TAGGED_EVENT), work)
        self.read_registry = read_registry

    def process(self, batch_df: DataFrame, trigger: Trigger) -> None:
        self.output.write(
            tagging.tag_events(batch_df, self.read_registry()), trigger.id
        )


class RegistryReplica:
    """A tagger's local replica of a registry, holding the latest applied change per IP."""

    def __init__(self, spark: SparkSession, path: str, rule: Rule):
        self._deciding = KeyedTable(
            spark, path, schemas.REGISTRY_CHANGE, ["ip"], address_bucket()
        )
        self._rule = rule

    def tag(
        self,
        events: DataFrame,
        initial_registry: DataFrame,
        new_changes: DataFrame | None,
        span: tagging.ClockSpan,
        trigger: Trigger,
    ) -> DataFrame:
        """Tag ``events`` as of their ``clock`` and merge ``new_changes`` up to the last clock.

        ``initial_registry`` is the registry before any change. Only IPs present in the events or
        the new changes are shuffled, and only the changed IPs are written.
        """
        batch_ips = broadcast_if_small(trigger.keep(events.select("ip").distinct()))
        history = self._deciding.look_up(batch_ips, before=trigger.id)
        if new_changes is not None:
            new_changes = changes.valid_changes(new_changes).select(*history.columns)
            changed_ips = broadcast_if_small(new_changes.select("ip"))
            stored_changes = self._deciding.look_up(changed_ips, before=trigger.id)
            self._deciding.merge(
                changes.latest_changes(new_changes.unionByName(stored_changes)),
                trigger.id,
            )
            history = history.unionByName(new_changes)
        entries = initial_registry.join(batch_ips, "ip", "left_semi")
        periods = changes.change_periods(entries, history, span, self._rule)
        listing_bitmap = trigger.keep(
            tagging.build_listing_bitmap(periods, self._rule, needed_by=events)
        )
        return tagging.with_listed_flag_at_clock(events, listing_bitmap, self._rule)


class ChangeLogTagger(RegistryTagger):
    """Tags each batch against an initial registry plus exactly the changes made before its clock.

    Other writers append changes to ``log`` in any order, and each is read once by the next trigger.
    The flags depend on the timestamps in the data rather than on trigger boundaries, provided that
    events come in arrival order. The job fails if the batch clock moves backwards between triggers.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        work: str,
        read_registry: Callable[[], DataFrame],
        log: ChangeLog,
        rule: Rule = WINDOWED,
    ):
        super().__init__(spark, output, work, read_registry)
        self.rule = rule
        self._pending = ChangeLogConsumer(log, f"{work}/pending")
        self._registry = RegistryReplica(spark, f"{work}/registry", rule)
        self._reached = SnapshotTable(
            spark, f"{work}/reached", "clock BIGINT", retained=2
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_batch_clock(stream, self.rule)

    def process(self, batch_df: DataFrame, trigger: Trigger) -> None:
        span = tagging.get_clock_span(batch_df)
        if span is None:
            return
        previous_clock = self._reached.note(self._reached.newest(trigger.id)).get(
            "clock", span.first
        )
        if span.first < previous_clock:
            raise ValueError(
                f"a row arrived for the batch of {span.first} after that of {previous_clock}"
            )
        new_changes = self._pending.take(
            trigger.id, due=F.unix_seconds("changed_at") < span.last
        )
        tagged_events = self._registry.tag(
            batch_df, self.read_registry(), new_changes, span, trigger
        )
        self.output.write(tagged_events, trigger.id)
        self._reached.replace(None, trigger.id, clock=span.last)
