"""Watermarks and late event detection.

Spark's built-in watermark advances once per trigger, so the events it drops depend on micro-batch
boundaries. These operators advance the watermark once per arrival-time batch instead, which gives
the same result in a live job, a replay and a backtest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.times import DAY, floor_to
from botsieve.operators.joins import lookup_join
from botsieve.operators.ordered import with_preceding_aggregates
from botsieve.rules import WINDOWED, Rule


def compute_high_water_marks(events: DataFrame) -> DataFrame:
    """Return the max event second within (``newest``) and before (``newest_before``) each batch."""
    return _aggregate_high_water_marks(events, segments=[floor_to("clock", DAY)])


def advance_high_water_marks(
    events: DataFrame, previous_mark: int | None, *extra_aggs: Column
) -> DataFrame:
    """Compute high-water marks and ``extra_aggs`` for a few batches, resuming from ``previous_mark``."""
    marks = _aggregate_high_water_marks(events, [], *extra_aggs)
    return marks.withColumn(
        "newest_before", F.greatest("newest_before", F.lit(previous_mark))
    )


def _aggregate_high_water_marks(
    events: DataFrame, segments: list[Column], *extra_aggs: Column
) -> DataFrame:
    batches = events.groupBy("clock").agg(F.max("second").alias("newest"), *extra_aggs)
    return with_preceding_aggregates(
        batches, [], segments, ["clock"], maxima={"newest_before": "newest"}
    )


def with_high_water_marks(df: DataFrame, marks: DataFrame) -> DataFrame:
    """Add the ``newest_before`` high-water mark to each row, joining on ``clock``."""
    return lookup_join(df, marks.select("clock", "newest_before"), ["clock"])


def is_late(rule: Rule = WINDOWED, newest: Column | str = "newest_before") -> Column:
    """Return whether a row's ``window`` is closed once event time has reached ``newest``."""
    if rule.lateness_seconds is None:
        return F.lit(False)
    closes_at = F.col("window") + (rule.window_seconds + rule.lateness_seconds)
    max_event_time = F.col(newest) if isinstance(newest, str) else newest
    return F.coalesce(closes_at <= max_event_time, F.lit(False))


def late_events(events_with_marks: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Return late events with their batch's watermark and their lag behind it in seconds."""
    watermark = F.col("newest_before") - rule.lateness_seconds
    late_events = events_with_marks.filter(is_late(rule))
    return late_events.select(
        "received_at",
        "unix_time",
        "category_id",
        "ip",
        "type",
        F.timestamp_seconds(watermark).alias("watermark_time"),
        (watermark - F.col("second")).alias("seconds_behind"),
    )
