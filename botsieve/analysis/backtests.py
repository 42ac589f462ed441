"""Backtests of alternative rule settings against historical events.

Each backtest evaluates all of its settings in a few shared passes over the events.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.times import floor_to, slot_start
from botsieve.operators import counting, detection, lateness, tagging
from botsieve.operators.spreading import repartition_skew_aware
from botsieve.rules import RUNNING, WINDOWED, Rule
from botsieve.session import materialize


def _sum_or_zero(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the matching rows, returning 0 instead of null if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def _aggregate_per_report(
    df: DataFrame, reports: Sequence[dict[str, Column | int]]
) -> DataFrame:
    """Aggregate ``df`` into one output row per report, even if ``df`` is empty."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in report.items()))
        for report in reports
    ]
    return df.agg(F.array(*structs).alias("reports")).select(F.inline("reports"))


def threshold_backtest(
    events: DataFrame,
    window_lengths: Sequence[int] = (5, 10, 30, 60),
    thresholds: Sequence[int] = (10, 20, 21, 40, 80),
) -> DataFrame:
    """Count violations, offenders and total offender events per window length and threshold."""
    slot = slot_start("unix_time", math.gcd(*window_lengths)).alias("slot")
    length_array = F.lit(list(window_lengths))
    threshold_array = F.lit(list(thresholds))
    block = slot_start("unix_time", math.lcm(*window_lengths)).alias("block")
    slots = counting.countable_events(events).select("ip", block, slot)
    ip_stats = (
        # No window of any length spans partitions, so the window aggregation needs no extra shuffle.
        repartition_skew_aware(slots, ["ip", "block"])
        .groupBy("ip", "block", "slot")
        .agg(F.sum("copies").alias("count"))
        .withColumn("window_seconds", F.explode(length_array))
        .groupBy(
            "ip", "block", "window_seconds", floor_to("slot", F.col("window_seconds"))
        )
        .agg(F.sum("count").alias("requests"))
        .groupBy("ip", "window_seconds")
        .agg(
            F.sum("requests").alias("events"),
            F.array(*(F.expr(f"count_if(requests >= {t})") for t in thresholds)).alias(
                "counts"
            ),
        )
    )
    counts = F.arrays_zip(
        threshold_array.alias("threshold"), F.col("counts").alias("offences")
    )
    results = (
        ip_stats.select("window_seconds", "events", F.inline(counts))
        .filter("offences > 0")
        .groupBy("window_seconds", "threshold")
        .agg(
            F.sum("offences").alias("offences"),
            F.count("*").alias("offenders"),
            F.sum("events").alias("flagged_events"),
        )
    )
    settings = events.sparkSession.range(1).select(
        F.explode(length_array).alias("window_seconds")
    )
    settings = settings.withColumn("threshold", F.explode(threshold_array))
    return settings.join(results, ["window_seconds", "threshold"], "left").fillna(0)


def expiry_backtest(
    events: DataFrame,
    ttls: Sequence[int] = (60, 300, 600, 1800, 3600),
    rule: Rule = WINDOWED,
) -> DataFrame:
    """Count new listings, flagged events and flagged clicks for each TTL, using event time."""
    listed_seconds = detection.get_listed_seconds(
        events, replace(rule, ttl_seconds=max(ttls))
    )
    reports = []
    for ttl in ttls:
        is_flagged = F.expr(f"second - detected_at <= {ttl}")
        is_new = F.expr(
            f"second = detected_at AND (second - detected_before <= {ttl}) IS NOT TRUE"
        )
        reports.append(
            {
                "ttl_seconds": ttl,
                "listings": F.count_if(is_new),
                "flagged_events": _sum_or_zero("events", is_flagged),
                "flagged_clicks": _sum_or_zero("clicks", is_flagged),
            }
        )
    return _aggregate_per_report(listed_seconds, reports)


def lateness_backtest(
    events: DataFrame,
    delays: Sequence[int] = (0, 10, 20, 60, 300, 3600),
    rule: Rule = WINDOWED,
) -> DataFrame:
    """Count late events, missed violations and missed offenders for each watermark delay."""
    batched = counting.assign_batches(events, rule)
    with_marks = lateness.with_high_water_marks(
        batched, materialize(lateness.compute_high_water_marks(batched))
    )
    is_violation = detection.violates_threshold(rule)
    window_aggs, ip_aggs, reports = [], [], []
    for delay in delays:
        late, lost = f"late_{delay}", f"lost_{delay}"
        is_late = lateness.is_late(replace(rule, lateness_seconds=delay))
        below_threshold = F.col("requests") - F.col(late) < rule.least_offence
        window_aggs.append(F.count_if(is_late).alias(late))
        ip_aggs += [
            F.sum(late).alias(late),
            F.count_if(is_violation & below_threshold).alias(lost),
        ]
        reports.append(
            {
                "delay_seconds": delay,
                "late_events": _sum_or_zero(late),
                "lost_offences": _sum_or_zero(lost),
                "lost_offenders": F.expr(
                    f"count_if(offences > 0 AND {lost} = offences)"
                ),
            }
        )
    windows = with_marks.groupBy("ip", "window").agg(
        F.count("*").alias("requests"), *window_aggs
    )
    ip_stats = windows.groupBy("ip").agg(
        F.count_if(is_violation).alias("offences"), *ip_aggs
    )
    return _aggregate_per_report(ip_stats, reports)


def rule_accuracy(
    events: DataFrame,
    labels: DataFrame,
    max_threshold: int = 100,
    rule: Rule = WINDOWED,
) -> DataFrame:
    """Compute the count rule's confusion matrix over labelled IPs at each threshold."""
    peak = F.least(F.coalesce("requests", F.lit(0)), F.lit(max_threshold)).alias("peak")
    histogram = (
        labels.filter("bot_label IS NOT NULL")
        .join(
            detection.max_requests_per_ip(counting.window_counts(events, rule)),
            "ip",
            "left",
        )
        .groupBy("bot_label", peak)
        .count()
    )
    # A zero-count bin keeps every threshold in the result even if no IP is labelled.
    empty_bin = events.sparkSession.sql(
        "SELECT false AS bot_label, 0L AS peak, 0L AS count"
    )
    is_flagged = F.expr("peak >= threshold")
    is_bot = F.col("bot_label")
    return (
        histogram.unionByName(empty_bin)
        .withColumn("threshold", F.explode(F.sequence(F.lit(1), F.lit(max_threshold))))
        .groupBy("threshold")
        .agg(
            _sum_or_zero("count", is_flagged & is_bot).alias("true_pos"),
            _sum_or_zero("count", is_flagged & ~is_bot).alias("false_pos"),
            _sum_or_zero("count", ~is_flagged & is_bot).alias("false_neg"),
            _sum_or_zero("count", ~is_flagged & ~is_bot).alias("true_neg"),
        )
        .withColumn(
            "precision_rate", F.expr("try_divide(true_pos, true_pos + false_pos)")
        )
        .withColumn("recall_rate", F.expr("try_divide(true_pos, true_pos + false_neg)"))
    )


def rule_disagreement(
    events: DataFrame, windowed: Rule = WINDOWED, running: Rule = RUNNING
) -> DataFrame:
    """Return the IPs with events that only one of the two detectors would have flagged."""
    durations = (windowed.window_seconds, windowed.batch_seconds)
    if durations != (running.window_seconds, running.batch_seconds):
        raise ValueError("the two rules must have the same window and batch lengths")
    batched = counting.assign_batches(events, windowed)
    marks = materialize(lateness.compute_high_water_marks(batched))
    violates_any = detection.violates_threshold(
        windowed
    ) | detection.violates_threshold(running)
    updates = materialize(
        lateness.with_high_water_marks(
            counting.count_updates(batched).filter(violates_any), marks
        )
    )
    flagged = batched.select("ip", "clock")
    for name, rule in (("windowed", windowed), ("running", running)):
        detections = detection.filter_violations(
            updates.filter(~lateness.is_late(rule)), rule
        )
        bitmap = tagging.build_listing_bitmap(
            tagging.detections_to_listing_periods(detections, rule), rule
        )
        flagged = tagging.with_listed_flag_at_clock(
            flagged, materialize(bitmap), rule, name
        )
    return (
        flagged.groupBy("ip")
        .agg(
            F.count("*").alias("events"),
            F.expr("count_if(windowed AND NOT running)").alias("windowed_only"),
            F.expr("count_if(running AND NOT windowed)").alias("running_only"),
        )
        .filter("windowed_only + running_only > 0")
    )
