"""Jobs that publish request counts and the late events excluded from them."""

from abc import abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from botsieve import schemas
from botsieve.functions.times import HOUR, slot_start
from botsieve.operators import counting, lateness
from botsieve.operators.spreading import measure_key_distribution, shuffle_settings
from botsieve.rules import RUNNING, WINDOWED, Rule
from botsieve.session import overriding
from botsieve.sources.folded import KeyedTable
from botsieve.sources.stored import AppendTable, Table
from botsieve.streaming import counters
from botsieve.streaming.batching import TimeSlotJob, Step


class CountingJob(TimeSlotJob):
    """Base class for jobs that consume each step's events and the resulting window count updates.

    Attributes:
        event_schema: The event columns that the job requires.
        offences_only: Whether counts below the threshold may be omitted from the updates.
        times: The columns that order successive updates to the same count.
    """

    event_schema = "received_at TIMESTAMP, unix_time TIMESTAMP, ip STRING"
    offences_only: ClassVar[bool] = False
    times: ClassVar[list[str]] = ["clock"]

    def __init__(self, spark: SparkSession, output: Table, work: str, rule: Rule):
        schema = f"{self.event_schema}, window BIGINT, total BIGINT"
        super().__init__(spark, output, work, rule, schema)
        min_count = rule.least_offence if self.offences_only else 1
        if rule.lateness_seconds is None:
            self.counter = counters.UnboundedCounter(min_count)
        else:
            self.counter = counters.WatermarkedCounter(
                spark, f"{work}/open-windows", rule, min_count
            )

    def events_in(self, stream: DataFrame) -> DataFrame:
        """Extract the events to be batched from the input stream."""
        return counting.countable_events(stream)

    def read_once(self, events_df: DataFrame) -> DataFrame:
        """Avoid an expensive second read and parse of the events for the stateful aggregation.

        Both branches of the plan reuse the same shuffle, which Spark computes once. Packing each
        event into a single struct stops the optimizer from specializing the shuffle per branch.
        """
        if self.rule.lateness_seconds is not None:
            return events_df
        return (
            events_df.select(F.struct("*").alias("event"))
            .repartition("event")
            .select("event.*")
        )

    @abstractmethod
    def count(self, batched_df: DataFrame, updates_df: DataFrame, step: Step) -> None:
        """Process a step, given its on-time ``(ip, window, clock, added, requests, latest)`` rows."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = StructType.fromDDL(self.event_schema).fieldNames()
        window = slot_start("unix_time", self.rule.window_seconds).alias("window")
        return self.counter.prepare(self.events_in(stream).select(*columns, window))

    def split(self, df: DataFrame, is_pending: Column) -> tuple[DataFrame, DataFrame]:
        return self.counter.split(df, is_pending)

    def finish(self, df: DataFrame, step: Step) -> None:
        batched_df, totals_df = self._batched_and_totals(df)
        compute_deltas = partial(counting.gains, times=self.times)
        self.count(
            batched_df,
            self.counter.updates(
                batched_df, totals_df, compute_deltas, self.times, step
            ),
            step,
        )

    def _batched_and_totals(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        events_df, totals_df = counters.split_events_and_totals(df)
        return self._timed(events_df), totals_df

    def _timed(self, df: DataFrame) -> DataFrame:
        with_seconds_df = df.withColumn("second", F.unix_seconds("unix_time"))
        return counting.with_arrival_slot(
            counting.with_batch_clock(with_seconds_df, self.rule)
        )


class WindowCountJob(CountingJob):
    """Upserts the latest request counts into a table, keeping state only for open windows."""

    def __init__(
        self, spark: SparkSession, output: str, work: str, rule: Rule = WINDOWED
    ):
        schema = (
            "window_start TIMESTAMP, window_end TIMESTAMP, ip STRING, requests BIGINT"
        )
        hour = slot_start("window_start", HOUR)
        table = KeyedTable(spark, output, schema, ["window_start", "ip"], hour)
        super().__init__(spark, table, work, rule)

    def count(self, batched_df: DataFrame, updates_df: DataFrame, step: Step) -> None:
        latest_df = updates_df.filter("latest").select(
            "*", *counting.window_edges(self.rule)
        )
        self.output.merge(latest_df, step.id)


class CountUpdateJob(CountingJob):
    """Publishes every count update, so that bots are visible before their window closes."""

    def __init__(
        self, spark: SparkSession, output: str, work: str, rule: Rule = WINDOWED
    ):
        schema = "batch_time TIMESTAMP, window_start TIMESTAMP, ip STRING, added BIGINT, requests BIGINT"
        super().__init__(spark, AppendTable(spark, output, schema), work, rule)

    def count(self, batched_df: DataFrame, updates_df: DataFrame, step: Step) -> None:
        batch_time = F.timestamp_seconds("clock").alias("batch_time")
        time_columns = [batch_time, *counting.window_edges(self.rule)]
        self.output.write(updates_df.select("*", *time_columns), step.id)


class RunningCountJob(CountingJob):
    """Appends every event with the running count for its IP and window, in arrival order.

    By default, counts never expire. A rule with an allowed lateness bounds the state instead, and
    drops events that arrive after their window has closed.

    Each event is shuffled once, together with the total for its key, and numbered within that
    partition. Only events with hot keys are ranked separately, per arrival slot, so that no single
    task has to sort all events of a skewed key.
    """

    event_schema = schemas.RECEIVED_EVENT
    times = ["clock", "moment"]

    def __init__(
        self, spark: SparkSession, output: str, work: str, rule: Rule = RUNNING
    ):
        schema = f"time_from TIMESTAMP, time_to TIMESTAMP, {schemas.EVENT}, running_count BIGINT"
        super().__init__(spark, AppendTable(spark, output, schema), work, rule)

    def finish(self, df: DataFrame, step: Step) -> None:
        batched_df, _ = self._batched_and_totals(df)
        [(num_tasks, is_hot_key)] = measure_key_distribution(
            batched_df, ["ip", "window"]
        )
        compute_deltas = partial(
            counting.gains_by_arrival, times=self.times, crowded=is_hot_key
        )
        order_by = [*self.times, *counting.ARRIVAL_ORDER]
        with overriding(df.sparkSession, shuffle_settings(df, num_tasks)):
            updates_df = self.counter.updates(
                self._timed(df), None, compute_deltas, order_by, step
            )
            self.count(
                *(
                    input_df.withColumn("crowded", is_hot_key)
                    for input_df in (batched_df, updates_df)
                ),
                step,
            )

    def count(self, batched_df: DataFrame, updates_df: DataFrame, step: Step) -> None:
        regular_ranked_df = updates_df.filter("NOT crowded").selectExpr(
            "ip", *counting.EVENT_ORDER, "1L AS copies", "requests - 1 AS before"
        )
        hot_counts_df = updates_df.filter("crowded").drop(*counting.ARRIVAL_ORDER)
        hot_ranked_df = counting.ranked_by_arrival(
            batched_df.filter("crowded"), hot_counts_df, self.times
        )
        ranked_df = regular_ranked_df.unionByName(step.keep(hot_ranked_df))
        self.output.write(
            counting.expand_with_running_count(ranked_df, self.rule), step.id
        )


class LateEventJob(TimeSlotJob):
    """Writes events that arrive after their window has closed to a separate table."""

    def __init__(
        self, spark: SparkSession, output: str, work: str, rule: Rule = WINDOWED
    ):
        if rule.lateness_seconds is None:
            raise ValueError("no event is late under a rule without lateness_seconds")
        schema = (
            f"{schemas.RECEIVED_EVENT}, watermark_time TIMESTAMP, seconds_behind BIGINT"
        )
        table = AppendTable(spark, output, schema)
        super().__init__(spark, table, work, rule, schemas.RECEIVED_EVENT)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return counting.countable_events(stream).select("ip", *counting.ARRIVAL_ORDER)

    def finish(self, df: DataFrame, step: Step) -> None:
        batched_df = counting.assign_batches(df, self.rule)
        with_marks_df = counters.with_step_high_water_marks(
            batched_df, batched_df, step
        )
        self.output.write(lateness.late_events(with_marks_df, self.rule), step.id)
