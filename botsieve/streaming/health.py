"""Per-batch detector health metrics: input volume, rejected records, late events and state size."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.functions.times import MIN_TIME_SENTINEL
from botsieve.operators import lateness
from botsieve.operators.joins import lookup_join
from botsieve.operators.parsing import parse_records_or_null
from botsieve.rules import WINDOWED, Rule
from botsieve.sources.stored import AppendTable, SnapshotTable
from botsieve.streaming.batching import Step
from botsieve.streaming.counts import CountingJob


class DetectorHealthJob(CountingJob):
    """Appends record counts and state size for each time slot that contains a topic record.

    A *counter* is an (IP, window) pair with at least one event. A rule that never closes windows
    retains all counters, while ``rule`` retains those whose window ends after its watermark. Only
    the number of counters per open window, plus one total for closed windows, is kept across steps.
    """

    def __init__(
        self, spark: SparkSession, output: str, work: str, rule: Rule = WINDOWED
    ):
        if rule.lateness_seconds is None:
            raise ValueError(
                "a rule without lateness_seconds has no watermark to report"
            )
        schema = (
            "batch_time TIMESTAMP, records BIGINT, rejected BIGINT, late_events BIGINT, "
            "watermark_second BIGINT, windowed_counters BIGINT, running_counters BIGINT"
        )
        unbounded_rule = replace(rule, lateness_seconds=None)
        super().__init__(
            spark, AppendTable(spark, output, schema), work, unbounded_rule
        )
        self._closing = rule
        self._counters = SnapshotTable(
            spark, f"{work}/counters", "window_end BIGINT, opened BIGINT", retained=2
        )

    def events_in(self, stream: DataFrame) -> DataFrame:
        return self.read_once(parse_records_or_null(stream))

    def count(self, batched_df: DataFrame, updates_df: DataFrame, step: Step) -> None:
        slots_df = step.keep(self._slots(batched_df, step))
        windows_df = step.keep(self._windows(updates_df, slots_df)).unionByName(
            self._counters.read(before=step.id), allowMissingColumns=True
        )
        self.output.write(_compute_health_metrics(slots_df, windows_df), step.id)
        is_open = F.col("window_end") + self._closing.lateness_seconds > F.lit(
            step.newest
        )
        window_end = (
            F.when(is_open, F.col("window_end"))
            .otherwise(MIN_TIME_SENTINEL)
            .alias("window_end")
        )
        self._counters.replace(
            windows_df.groupBy(window_end).agg(F.sum("opened").alias("opened")), step.id
        )

    def _slots(self, batched_df: DataFrame, step: Step) -> DataFrame:
        count_exprs = [
            F.count("*").alias("records"),
            F.expr("count_if(ip IS NULL) AS rejected"),
        ]
        watermark = (
            F.greatest("newest", "newest_before") - self._closing.lateness_seconds
        )
        marks_df = lateness.advance_high_water_marks(
            batched_df, step.newest_before, *count_exprs
        )
        return marks_df.withColumn("watermark", watermark)

    def _windows(self, updates_df: DataFrame, slots_df: DataFrame) -> DataFrame:
        """Count the new counters (``opened``) and ``late_events`` per batch and window."""
        deltas_df = updates_df.groupBy("clock", "window").agg(
            F.sum("added").alias("events"),
            F.expr("count_if(requests = added) AS opened"),
        )
        return lookup_join(deltas_df, slots_df, ["clock"]).select(
            "clock",
            "watermark",
            (F.col("window") + self.rule.window_seconds).alias("window_end"),
            "opened",
            F.when(lateness.is_late(self._closing), F.col("events")).alias(
                "late_events"
            ),
        )


def _compute_health_metrics(slots_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Compute per-batch metrics, with state sizes as cumulative sums in watermark order.

    A counter closes when the watermark reaches the end of its window.
    """
    is_open = "(window_end <= watermark) IS NOT TRUE"
    closed_df = windows_df.selectExpr(
        f"if({is_open}, window_end, watermark) AS watermark",
        f"if({is_open}, NULL, clock) AS clock",
        "opened AS closed",
    )
    metric_columns = ["records", "rejected", "late_events", "opened", "closed"]
    cumulative_window = Window.orderBy("watermark", "clock")
    return (
        slots_df.unionByName(windows_df, allowMissingColumns=True)
        .unionByName(closed_df, allowMissingColumns=True)
        .groupBy("watermark", "clock")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_columns)
        )
        .withColumns(
            {
                "batch_time": F.timestamp_seconds("clock"),
                "watermark_second": F.col("watermark"),
                "windowed_counters": F.sum(F.col("opened") - F.col("closed")).over(
                    cumulative_window
                ),
                "running_counters": F.sum("opened").over(cumulative_window),
            }
        )
        .filter("records > 0")
    )
