"""Per-IP reports: offenders, detection delay, evasion, clock skew and manual review samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.times import DAY, floor_to
from botsieve.operators import counting
from botsieve.operators.detection import (
    filter_violations,
    violates_threshold,
    max_requests_per_ip,
)
from botsieve.operators.joins import lookup_join
from botsieve.operators.lateness import is_late
from botsieve.operators.ordered import with_preceding_aggregates, with_rank
from botsieve.rules import RUNNING, WINDOWED, Rule
from botsieve.session import materialize


def offender_summary(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Return one row per offending IP, ranked by its number of offending windows."""
    violation_start = F.when(violates_threshold(rule), F.col("window_start"))
    peak_key = F.struct(-F.col("requests"), "window_start")
    summary = (
        counting.window_counts(events, rule)
        .groupBy("ip")
        .agg(
            F.max("requests").alias("requests"),
            F.min(F.when(violates_threshold(rule), peak_key)).window_start.alias(
                "peak_window"
            ),
            F.count(violation_start).alias("offences"),
            F.min(violation_start).alias("first_window"),
            F.max(violation_start).alias("last_window"),
            F.sum("requests").alias("events"),
        )
        .filter("offences > 0")
    )
    return with_rank(materialize(summary), "offences", "offence_rank")


def detection_delay(events: DataFrame, rule: Rule = RUNNING) -> DataFrame:
    """Return each bot's time to detection and its traffic before the batch that detected it.

    All events are counted, regardless of lateness.
    """
    batched = counting.assign_batches(events, rule)
    detections = filter_violations(counting.count_updates(batched), rule).groupBy("ip")
    detections = materialize(detections.agg(F.min("clock").alias("caught")))
    before_detection = F.col("clock") < F.col("caught")
    return (
        lookup_join(batched, detections, ["ip"], "inner")
        .groupBy("ip", "caught")
        .agg(
            F.timestamp_seconds("caught").alias("detected_at"),
            (F.col("caught") - F.min("clock")).alias("delay_seconds"),
            F.count_if(before_detection).alias("missed_events"),
            F.count_if(before_detection & counting.is_click()).alias("missed_clicks"),
        )
        .drop("caught")
    )


def boundary_evaders(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Return the IPs that violate the threshold in a sliding window but never in a tumbling one."""
    look_ahead = rule.window_seconds - 1
    seconds = counting.segmented_seconds(events, look_ahead=look_ahead, rule=rule)
    sliding = (
        Window.partitionBy("ip", "segment")
        .orderBy("second")
        .rangeBetween(0, look_ahead)
    )
    burst_key = F.when(
        violates_threshold(rule, "sliding"), F.struct(-F.col("sliding"), "second")
    )
    # A row replicated to an adjacent segment never has a higher count, so peaks are unaffected.
    return (
        seconds.withColumn("sliding", F.sum("events").over(sliding))
        .groupBy("ip")
        .agg(
            F.max("so_far").alias("aligned_peak"),
            F.max("sliding").alias("sliding_peak"),
            F.timestamp_seconds(F.min(burst_key).second).alias("burst_start"),
        )
        .filter(
            violates_threshold(rule, "sliding_peak")
            & ~violates_threshold(rule, "aligned_peak")
        )
    )


def clock_skew_impact(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Return the IPs whose clock skew closed windows early, with the number of events lost.

    One future-dated event advances the global watermark, so a single sender can make the windowed
    detector drop valid traffic. An event is lost if it is late although its window was still open
    in processing time. The loss is attributed to the IP with the maximum event time at that point.
    """
    batched = counting.assign_batches(events, rule)
    batches = batched.groupBy("clock").agg(
        F.max(F.struct("second", "ip")).alias("newest")
    )
    day_segments = [floor_to("clock", DAY)]
    skewed_batches = materialize(
        with_preceding_aggregates(
            batches, [], day_segments, ["clock"], maxima={"holder": "newest"}
        )
        .selectExpr("clock", "holder.second AS newest_before", "holder.ip AS pusher")
        .filter("newest_before > clock")
    )
    return (
        lookup_join(batched, skewed_batches, ["clock"], "inner")
        .filter(is_late(rule) & ~is_late(rule, newest="clock"))
        .groupBy("pusher")
        .agg(
            F.count("*").alias("lost_events"),
            F.timestamp_seconds(F.min("clock")).alias("first_loss"),
            F.timestamp_seconds(F.max("clock")).alias("last_loss"),
            F.expr("max(newest_before - clock)").alias("lead_seconds"),
        )
        .withColumnRenamed("pusher", "ip")
    )


def review_sample(
    events: DataFrame,
    labels: DataFrame,
    per_band: int = 50,
    seed: int = 0,
    rule: Rule = WINDOWED,
) -> DataFrame:
    """Return a stratified sample of unlabelled IPs far below, near and over the threshold.

    Sampling takes the ``per_band`` smallest seeded hashes in each stratum, so it is deterministic
    and needs only a top-k per task.
    """
    peak = F.col("peak_requests")
    band = (
        F.when(violates_threshold(rule, "peak_requests"), "over")
        .when(peak * 2 >= rule.threshold, "near")
        .otherwise("low")
    )
    candidates = materialize(
        max_requests_per_ip(counting.window_counts(events, rule))
        .join(labels.filter("bot_label IS NOT NULL"), "ip", "left_anti")
        .withColumnRenamed("requests", "peak_requests")
        .withColumn("band", band)
    )
    hash_order = Window.partitionBy("band").orderBy(F.xxhash64(F.lit(seed), "ip"), "ip")
    ranked = candidates.withColumn("turn", F.row_number().over(hash_order))
    band_sizes = candidates.groupBy("band").agg(F.count("*").alias("band_size"))
    sample = ranked.filter(F.col("turn") <= per_band).join(band_sizes, "band")
    return sample.select("ip", "band", "peak_requests", "band_size")
