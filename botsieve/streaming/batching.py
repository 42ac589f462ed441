"""Jobs that process a stream in fixed time batches, independently of trigger boundaries.

A batch is the set of rows that arrive in one time slot. A trigger may end mid-slot, so these jobs
buffer the latest batch until a later one begins or the job is flushed. The complete batches in a
trigger are processed together as one *step*.
"""

from abc import abstractmethod
from dataclasses import asdict, dataclass, replace
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.functions.times import slot_end
from botsieve.operators.tagging import ClockSpan
from botsieve.rules import Rule
from botsieve.session import overriding
from botsieve.sources.folders import Folder
from botsieve.sources.replay import Replay
from botsieve.sources.stored import SnapshotTable, Table
from botsieve.streaming.base import (
    TRIGGER_SETTINGS,
    BatchwiseJob,
    BeforeDeliveryHook,
    Trigger,
)


class Step(Trigger):
    """A group of complete batches processed together. Step IDs are consecutive, starting at 0.

    Attributes:
        span: The clocks of the first and last batches.
        newest_before: The maximum event time of all earlier steps in epoch seconds, if any.
        newest: The maximum event time up to and including this step.
    """

    def __init__(
        self,
        step_id: int,
        span: ClockSpan,
        newest_before: int | None,
        step_max: int | None,
    ):
        super().__init__(step_id)
        self.span = span
        self.newest_before = newest_before
        self.newest = max({newest_before, step_max} - {None}, default=None)


@dataclass(frozen=True)
class _Progress:
    steps: int = 0
    finished: int | None = None
    newest: int | None = None
    holding: bool = False


class TimeSlotJob(BatchwiseJob):
    """A job whose result depends on each row's ``received_at``, not on trigger boundaries.

    Rows must be delivered in arrival order. A row for an already processed batch fails the job.

    Attributes:
        held_batches: The number of most recent slots to buffer. See :meth:`holding`.
        in_order: Whether to enforce arrival order.
    """

    cached = True
    held_batches = 1
    in_order: ClassVar[bool] = True

    def __init__(
        self, spark: SparkSession, output: Table, work: str, rule: Rule, schema: str
    ):
        super().__init__(spark, output, work)
        self.rule = rule
        # Trigger n writes version 2n, reserving 2n + 1 for a subsequent flush.
        self._held = SnapshotTable(spark, f"{work}/held", schema, retained=3)

    def holding(self, num_batches: int) -> Self:
        """Set the number of batches to buffer.

        Use 0 if triggers contain only complete batches, or several to tolerate out-of-order rows.
        """
        self.held_batches = num_batches
        return self

    def play(
        self, replay: Replay, before_delivery: BeforeDeliveryHook | None = None
    ) -> Self:
        if replay.keeps_whole(self.rule.batch_seconds):
            self.holding(0)
        super().play(replay, before_delivery)
        self.flush()
        return self

    def flush(self) -> None:
        """Process all buffered rows. Call this once the input has ended and the job is drained."""
        last_started = self.last_trigger("offsets")
        last_committed = self.last_trigger("commits")
        if self.is_running or last_started != last_committed:
            raise RuntimeError("drain the job before flushing it")
        version = 2 * last_committed + 1
        if self._progress(before=version + 1).holding:
            self._claim_tables()
            self._flush_marker(version).create()
            with overriding(self.spark, TRIGGER_SETTINGS):
                self._advance(None, version, held_batches=0)

    @abstractmethod
    def finish(self, df: DataFrame, step: Step) -> None:
        """Process the rows of complete batches. Implementations must be idempotent."""

    def split(self, df: DataFrame, is_pending: Column) -> tuple[DataFrame, DataFrame]:
        """Return the rows to process now and the rows to buffer."""
        return df.filter(~is_pending), df.filter(is_pending)

    def process(self, df: DataFrame, trigger: Trigger) -> None:
        # An interrupted flush may have published partial output, so it must be completed first.
        if self._flush_marker(2 * trigger.id - 1).exists():
            self._advance(None, 2 * trigger.id - 1, held_batches=0)
        self._advance(df, 2 * trigger.id, self.held_batches)

    def last_write(self, trigger_id: int) -> int:
        return self._progress().steps if trigger_id >= 0 else trigger_id

    def _advance(self, df: DataFrame | None, version: int, held_batches: int) -> None:
        if self._held.holds(version):
            return
        progress = self._progress(before=version)
        pending_df = None
        if progress.holding:
            buffered_df = self._held.read(before=version)
            df = buffered_df if df is None else df.unionByName(buffered_df)
        step = self._step_of(df, progress)
        if step and (held_batches or progress.holding):
            cutoff_clock = step.span.last - held_batches * self.rule.batch_seconds
            df, remaining_df = self.split(df, self._clock() > cutoff_clock)
            if held_batches:
                step = self._step_of(df, progress)
                pending_df = remaining_df
        if step:
            with step:
                self.finish(df, step)
            progress = _Progress(step.id + 1, step.span.last, step.newest)
        progress = replace(progress, holding=pending_df is not None)
        self._held.replace(pending_df, version, **asdict(progress))

    def _step_of(self, df: DataFrame, progress: _Progress) -> Step | None:
        bounds = [
            F.min(self._clock()),
            F.max(self._clock()),
            F.max(F.unix_seconds("unix_time")),
        ]
        first_clock, last_clock, max_event_time = df.agg(*bounds).collect()[0]
        if first_clock is None:
            return None
        if (
            self.in_order
            and progress.finished is not None
            and first_clock <= progress.finished
        ):
            raise ValueError(
                f"a row arrived for the batch that ends at {first_clock}, "
                f"but all batches up to {progress.finished} are finished"
            )
        return Step(
            progress.steps,
            ClockSpan(first_clock, last_clock),
            progress.newest,
            max_event_time,
        )

    def _clock(self) -> Column:
        return slot_end("received_at", self.rule.batch_seconds)

    def _progress(self, before: int | None = None) -> _Progress:
        return _Progress(**self._held.note(self._held.newest(before)))

    def _flush_marker(self, version: int) -> Folder:
        return Folder(self.spark, f"{self.work}/flushes/{version}")
