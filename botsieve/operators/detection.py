"""Bot detection from per-IP request counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.times import floor_to
from botsieve.operators.counting import segmented_seconds, window_counts
from botsieve.operators.ordered import with_session_number
from botsieve.rules import WINDOWED, Rule


def violates_threshold(rule: Rule = WINDOWED, count_column: str = "requests") -> Column:
    """Return a predicate that is true when a window count violates the rule's threshold."""
    return F.col(count_column) >= rule.least_offence


def filter_violations(counts: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Keep counts that reach the threshold or, under a strict rule, exceed it."""
    return counts.filter(violates_threshold(rule))


def max_requests_per_ip(counts: DataFrame) -> DataFrame:
    """Return ``(ip, requests)`` with the maximum count for each IP."""
    return counts.groupBy("ip").agg(F.max("requests").alias("requests"))


def find_offenders(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Return ``(ip, requests)`` for each IP that violates the threshold in any window."""
    return max_requests_per_ip(filter_violations(window_counts(events, rule), rule))


def with_added_time(bots: DataFrame, now: int | None = None) -> DataFrame:
    """Add ``added_time``, the processing time in epoch seconds. Defaults to the current time."""
    timestamp = (
        F.unix_seconds(F.current_timestamp())
        if now is None
        else F.lit(now).cast("bigint")
    )
    return bots.withColumn("added_time", timestamp)


def get_listed_seconds(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Return the seconds in which a listed IP sent events, based on event time only.

    An IP is detected in each second that ends with its window count violating the threshold. Each
    row has that second's ``events`` and ``clicks``, the latest detection up to and including it as
    ``detected_at``, and the latest one strictly before it as ``detected_before`` (null if expired).
    """
    counts = segmented_seconds(
        events, look_back=rule.ttl_seconds + rule.window_seconds, rule=rule
    )
    preceding = Window.partitionBy("ip", "segment").orderBy("window", "second")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
    detection_time = F.when(violates_threshold(rule, "so_far"), F.col("second"))
    within_ttl = F.col("second") - F.col("previous") <= rule.ttl_seconds
    return (
        counts.withColumn("previous", F.max(detection_time).over(preceding))
        .withColumn("detected_before", F.when(within_ttl, F.col("previous")))
        .withColumn("detected_at", F.coalesce(detection_time, "detected_before"))
        .filter("own AND detected_at IS NOT NULL")
        .select("ip", "second", "events", "clicks", "detected_at", "detected_before")
    )


def listing_periods(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Return each continuous period in which an IP was listed as a bot, with its event count."""
    partial_periods = (
        get_listed_seconds(events, rule)
        .groupBy("ip", floor_to("detected_at", rule.ttl_seconds).alias("piece"))
        .agg(
            F.min("detected_at").alias("first"),
            F.max("detected_at").alias("last"),
            F.sum("events").alias("events"),
        )
    )
    return (
        with_session_number(partial_periods, ["ip"], rule.ttl_seconds, "period_no")
        .groupBy("ip", "period_no")
        .agg(
            F.timestamp_seconds(F.min("first")).alias("listed_from"),
            F.timestamp_seconds(F.max("last") + rule.ttl_seconds).alias("listed_until"),
            F.sum("events").alias("events"),
        )
    )
