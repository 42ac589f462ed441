"""Stateful request counters that persist across the steps of a stream.

A counter accumulates the ``added`` events per IP, window and batch into a running ``requests``
total. Results are therefore the same whether a step covers one batch or a whole day, and the cost
of a step does not depend on how long the job has been running.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.operators import counting, lateness
from botsieve.operators.joins import fits_broadcast
from botsieve.rules import Rule
from botsieve.sources.stored import SnapshotTable
from botsieve.streaming.batching import Step

# Converts countable events into count deltas (``added``) per IP and window.
CountDeltasFn = Callable[[DataFrame], DataFrame]
# The totals updated in a step, or ``None`` if they are still unioned with its events.
Totals = DataFrame | None

_KEY = ["ip", "window"]


def with_totals(events_df: DataFrame, min_count: int) -> DataFrame:
    """Union the streaming events with an ``(ip, window, total)`` row for each updated count.

    Spark's state store retains every total indefinitely. Totals below ``min_count`` are not emitted.
    """
    totals_df = (
        events_df.groupBy(*_KEY)
        .agg(F.count("*").alias("total"))
        .filter(F.col("total") >= min_count)
    )
    return events_df.unionByName(totals_df, allowMissingColumns=True)


def split_events_and_totals(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`with_totals` back into events and totals."""
    totals_df = df.filter("total IS NOT NULL").select(*_KEY, "total")
    return df.filter("total IS NULL").drop("total"), totals_df


def with_step_high_water_marks(
    df: DataFrame, batched_df: DataFrame, step: Step
) -> DataFrame:
    """Add ``newest_before``, the maximum event time (epoch seconds) before each row's batch."""
    if step.span.is_one_batch:
        return df.withColumn("newest_before", F.lit(step.newest_before).cast("bigint"))
    return lateness.with_high_water_marks(
        df, step.keep(lateness.advance_high_water_marks(batched_df, step.newest_before))
    )


class UnboundedCounter:
    """A counter for rules that never close a window, backed by Spark's state store.

    Each trigger contains its events and the totals they updated. The count after each batch in
    the trigger is derived from those totals by subtraction.
    """

    def __init__(self, min_count: int):
        self._least = min_count

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return with_totals(events_df, self._least)

    def split(self, df: DataFrame, is_pending: Column) -> tuple[DataFrame, DataFrame]:
        """Split the rows into ready and pending events, each with their totals.

        The state store already counted pending events, so they are subtracted from ready totals.
        """
        events_df, _ = split_events_and_totals(df)
        counts_df = df.groupBy(*_KEY).agg(
            F.max("total").alias("total"),
            F.count_if(is_pending).alias("waiting"),
            F.count_if(~is_pending).alias("ready"),
        )

        def build_split(condition: Column, totals_df: DataFrame) -> DataFrame:
            non_null_df = totals_df.filter("total IS NOT NULL").select(*_KEY, "total")
            return events_df.filter(condition).unionByName(
                non_null_df, allowMissingColumns=True
            )

        ready_df = counts_df.filter("ready > 0").withColumn(
            "total", F.expr("total - waiting")
        )
        return build_split(~is_pending, ready_df), build_split(
            is_pending, counts_df.filter("waiting > 0")
        )

    def updates(
        self,
        batched_df: DataFrame,
        totals_df: Totals,
        compute_deltas: CountDeltasFn,
        times: Sequence[str],
        step: Step,
    ) -> DataFrame:
        if totals_df is not None and self._least > 1 and fits_broadcast(totals_df):
            batched_df = batched_df.join(F.broadcast(totals_df), _KEY, "left_semi")
        return counting.add_running_totals(compute_deltas(batched_df), times, totals_df)


class WatermarkedCounter:
    """A counter for rules that close windows, backed by a table of open windows only.

    Spark's built-in watermark advances on every trigger, even mid-batch, so it would drop events
    that the rule still counts. The open windows hold only a few batches' worth of counts.
    """

    def __init__(self, spark: SparkSession, path: str, rule: Rule, min_count: int):
        schema = "ip STRING, window BIGINT, requests BIGINT"
        self.open_windows = SnapshotTable(spark, path, schema, retained=2)
        self._rule = rule
        self._least = min_count

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return events_df.withColumn("total", F.lit(None).cast("bigint"))

    def split(self, df: DataFrame, is_pending: Column) -> tuple[DataFrame, DataFrame]:
        return df.filter(~is_pending), df.filter(is_pending)

    def updates(
        self,
        batched_df: DataFrame,
        totals_df: Totals,
        compute_deltas: CountDeltasFn,
        times: Sequence[str],
        step: Step,
    ) -> DataFrame:
        on_time_df = with_step_high_water_marks(batched_df, batched_df, step).filter(
            ~lateness.is_late(self._rule)
        )
        state_df = self.open_windows.read(before=step.id).withColumnRenamed(
            "requests", "added"
        )
        deltas_df = (
            compute_deltas(on_time_df)
            .drop("total")
            .unionByName(state_df, allowMissingColumns=True)
        )
        keep_in_state = F.col("latest") & ~lateness.is_late(
            self._rule, F.lit(step.newest)
        )
        is_needed = keep_in_state | (F.col("requests") >= self._least)
        counts_df = step.keep(
            counting.add_running_totals(deltas_df, times).filter(is_needed)
        )
        self.open_windows.replace(counts_df.filter(keep_in_state), step.id)
        return counts_df.filter("clock IS NOT NULL")
