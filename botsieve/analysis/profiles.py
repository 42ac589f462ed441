"""Per-IP behavioural features that distinguish bots from human users."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.times import floor_to
from botsieve.operators.counting import countable_events, second_counts
from botsieve.rules import WINDOWED, Rule

_WINDOWS_PER_SEGMENT = 2160
_COUNT_COLUMNS = ["events", "clicks", "views"]
_EXACT_DECIMAL = "decimal(38, 0)"


def behaviour_profiles(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Compute per-IP event, click, view, category and window counts, and inter-event gap stats."""
    categories = countable_events(events).groupBy("ip")
    categories = categories.agg(F.count_distinct("category_id").alias("categories"))
    gap_count = F.nullif(F.col("events") - 1, F.lit(0))
    duration = F.col("last") - F.col("first")
    scaled_variance = (
        gap_count * F.col("squared_gaps") - duration.cast(_EXACT_DECIMAL) * duration
    )
    return (
        _inter_event_stats(events, rule)
        .join(categories, "ip")
        .select(
            "ip",
            "events",
            F.col("clicks").alias("click_count"),
            F.col("views").alias("view_count"),
            "categories",
            "active_windows",
            "peak_requests",
            F.timestamp_seconds("first").alias("first_seen"),
            F.timestamp_seconds("last").alias("last_seen"),
            (duration / gap_count).alias("gap_mean"),
            (F.sqrt(scaled_variance) / gap_count).alias("gap_stddev"),
        )
    )


def _inter_event_stats(events: DataFrame, rule: Rule) -> DataFrame:
    """Roll up each IP's counts and squared inter-event gaps from seconds to windows to segments.

    Gaps within a second are zero, so only the distinct seconds of one segment are ever sorted.
    """
    count_aggs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    time_range_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    previous_second = F.lag("second").over(
        Window.partitionBy("ip", "segment").orderBy("second")
    )
    windows = (
        second_counts(events)
        .withColumn(
            "segment", floor_to("second", rule.window_seconds * _WINDOWS_PER_SEGMENT)
        )
        .withColumn("gap", F.coalesce(F.col("second") - previous_second, F.lit(0)))
        .withColumns({"first": F.col("second"), "last": F.col("second")})
        .groupBy("ip", "segment", floor_to("second", rule.window_seconds))
        .agg(
            *count_aggs,
            *time_range_aggs,
            F.expr("sum(gap * gap)").alias("squared_gaps"),
        )
    )
    segments = windows.groupBy("ip", "segment").agg(
        *count_aggs,
        *time_range_aggs,
        F.sum("squared_gaps").alias("squared_gaps"),
        F.count("*").alias("active_windows"),
        F.max("events").alias("peak_requests"),
    )
    previous_end = F.lag("last").over(Window.partitionBy("ip").orderBy("segment"))
    return (
        segments.withColumn(
            "gap",
            F.coalesce(F.col("first") - previous_end, F.lit(0)).cast(_EXACT_DECIMAL),
        )
        .groupBy("ip")
        .agg(
            *count_aggs,
            *time_range_aggs,
            F.expr("sum(squared_gaps + gap * gap)").alias("squared_gaps"),
            F.sum("active_windows").alias("active_windows"),
            F.max("peak_requests").alias("peak_requests"),
        )
    )
