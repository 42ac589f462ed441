"""Request counts per IP and event-time window. Identical events are not deduplicated.

Three helper columns are used throughout, all in epoch seconds: ``second`` is the event time,
``window`` is the start of the event's window, and ``clock`` is the end of the batch it arrived in.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.times import floor_to, slot_end, slot_start
from botsieve.operators.ordered import in_time_segments, explode_copies
from botsieve.operators.spreading import (
    MEASURABLE_TASKS,
    KeyDistribution,
    repartition_skew_aware,
    measure_key_distribution,
)
from botsieve.rules import WINDOWED, Rule

EVENT_ORDER = ["unix_time", "category_id", "type"]
ARRIVAL_ORDER = ["received_at", *EVENT_ORDER]

_MOMENT_MICROS = 5000


def is_click() -> Column:
    return F.expr("type <=> 'click'")


def is_view() -> Column:
    return F.expr("type <=> 'view'")


def countable_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null IP and event time."""
    return events.filter("ip IS NOT NULL AND unix_time IS NOT NULL")


def assign_windows(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Return the countable events with ``second`` and ``window`` columns added."""
    return countable_events(events).withColumns(
        {
            "second": F.unix_seconds("unix_time"),
            "window": slot_start("unix_time", rule.window_seconds),
        }
    )


def with_batch_clock(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Add the ``clock`` of the batch in which each event was received."""
    return events.withColumn("clock", slot_end("received_at", rule.batch_seconds))


def with_arrival_slot(events: DataFrame) -> DataFrame:
    """Add ``moment``, a fine-grained arrival-time bucket that splits a batch into many segments."""
    return events.withColumn(
        "moment", F.expr(f"unix_micros(received_at) DIV {_MOMENT_MICROS}")
    )


def assign_batches(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Return the countable events with ``second``, ``window`` and ``clock`` columns added."""
    return with_batch_clock(assign_windows(events, rule), rule)


def window_edges(rule: Rule = WINDOWED) -> list[Column]:
    """Return ``window`` as timestamps ``window_start`` (inclusive), ``window_end`` (exclusive)."""
    return [
        F.timestamp_seconds("window").alias("window_start"),
        F.timestamp_seconds(F.col("window") + rule.window_seconds).alias("window_end"),
    ]


def window_bounds(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Add ``time_from`` and ``time_to``, the first and last second of each row's window."""
    start = slot_start("unix_time", rule.window_seconds)
    return events.select(
        F.timestamp_seconds(start).alias("time_from"),
        F.timestamp_seconds(start + (rule.window_seconds - 1)).alias("time_to"),
        "*",
    )


def window_counts(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Count events per IP and non-empty window as ``(window_start, window_end, ip, requests)``."""
    start = F.timestamp_seconds(slot_start("unix_time", rule.window_seconds)).alias(
        "window_start"
    )
    end = F.timestamp_seconds(slot_end("window_start", rule.window_seconds)).alias(
        "window_end"
    )
    counts = (
        countable_events(events)
        .groupBy(start, "ip")
        .agg(F.count("*").alias("requests"))
    )
    return counts.select("window_start", end, "ip", "requests")


def second_counts(
    events: DataFrame, distribution: KeyDistribution | None = None
) -> DataFrame:
    """Aggregate events to one ``(ip, second, events, clicks, views)`` row per IP and second."""
    timed = countable_events(events).select(
        "ip", F.unix_seconds("unix_time").alias("second"), "type"
    )
    return (
        repartition_skew_aware(timed, ["ip", "second"], distribution)
        .groupBy("ip", "second")
        .agg(
            F.sum("copies").alias("events"),
            F.sum(F.when(is_click(), F.col("copies")).otherwise(0)).alias("clicks"),
            F.sum(F.when(is_view(), F.col("copies")).otherwise(0)).alias("views"),
        )
    )


def segmented_seconds(
    events: DataFrame, look_back: int = 0, look_ahead: int = 0, rule: Rule = WINDOWED
) -> DataFrame:
    """Return :func:`second_counts` in time segments, with the task count scaled to the input size.

    Each row also has its ``window`` and ``so_far``, the window's running event count within the
    segment. Hot IPs are pre-aggregated before the shuffle into segments to avoid skew. Other events
    are shuffled once and aggregated while their segment is sorted by window and second.
    """
    timed = countable_events(events).withColumn("second", F.unix_seconds("unix_time"))
    (num_tasks, is_hot_key), second_distribution = measure_key_distribution(
        timed, ["ip"], ["ip", "second"]
    )
    if num_tasks > MEASURABLE_TASKS:
        is_hot_key = F.lit(True)
    metrics = {"events": F.lit(1), "clicks": is_click(), "views": is_view()}
    unaggregated = timed.filter(~is_hot_key).select(
        "ip",
        "second",
        *(value.cast("bigint").alias(name) for name, value in metrics.items()),
    )
    partial_counts = unaggregated.unionByName(
        second_counts(events.filter(is_hot_key), second_distribution)
    )
    window_spec = Window.partitionBy("ip", "segment", "window").orderBy("second")
    same_second_frame = window_spec.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        in_time_segments(
            partial_counts, ["ip"], "second", look_back, look_ahead, num_tasks
        )
        .withColumn("window", floor_to("second", rule.window_seconds))
        .withColumns(
            {
                **{name: F.sum(name).over(same_second_frame) for name in metrics},
                "so_far": F.sum("events").over(window_spec),
                "repeated": F.lag("second")
                .over(window_spec)
                .eqNullSafe(F.col("second")),
            }
        )
        .filter("NOT repeated")
        .drop("repeated")
    )


def gains(batched: DataFrame, times: Sequence[str] = ("clock",)) -> DataFrame:
    """Return the count increment ``added`` per IP, window and value of the ``times`` columns."""
    return batched.groupBy("ip", "window", *times).agg(F.count("*").alias("added"))


def gains_by_arrival(
    batched: DataFrame, times: Sequence[str], crowded: Column
) -> DataFrame:
    """Like :func:`gains`, but aggregate only ``crowded`` rows; other events are increments of 1.

    Unaggregated rows keep their event columns, so a running total ordered by ``times`` and then
    ``ARRIVAL_ORDER`` also numbers those events in the same shuffle. Rows with a ``total`` are not
    events and are passed through for :func:`add_running_totals`.
    """
    value_exprs = ["1L AS added"]
    if "total" in batched.columns:
        value_exprs = ["if(total IS NULL, 1L, NULL) AS added", "total"]
        crowded &= F.col("total").isNull()
    unaggregated = batched.filter(~crowded).selectExpr(
        "ip", "window", "clock", *ARRIVAL_ORDER, *value_exprs
    )
    return unaggregated.unionByName(
        gains(batched.filter(crowded), times), allowMissingColumns=True
    )


def add_running_totals(
    increments: DataFrame,
    times: Sequence[str] = ("clock",),
    totals: DataFrame | None = None,
) -> DataFrame:
    """Add running ``requests`` and a ``latest`` flag per IP and window to :func:`gains` output.

    If the increments cover only the tail of a stream, pass ``(ip, window, total)`` counted from the
    start of the stream through that tail. Counts then continue from their earlier values, and
    windows without a total are dropped. Totals can also be supplied inline, as rows with a
    ``total`` and a null ``added``, which avoids a separate scan, shuffle and sort.
    """
    window_spec = Window.partitionBy("ip", "window").orderBy(*times)
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    requests = F.sum("added").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining = F.sum("added").over(full_frame) - requests
    has_inline_totals = totals is None and "total" in increments.columns
    if has_inline_totals:
        requests = F.max("total").over(full_frame) - remaining
    elif totals is not None:
        increments = increments.join(totals, ["ip", "window"])
        requests = F.col("total") - remaining
    counts = increments.withColumns(
        {"requests": requests, "latest": remaining == 0}
    ).drop("total")
    return (
        counts.filter("added IS NOT NULL AND requests IS NOT NULL")
        if has_inline_totals
        else counts
    )


def count_updates(batched: DataFrame) -> DataFrame:
    """Return ``(ip, window, clock, added, requests)`` for each count that increased in a batch."""
    return add_running_totals(gains(batched)).drop("latest")


def running_counts(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Number the events of each IP and window in event-time order, starting at 1."""
    keys = ["ip", "window"]
    repartitioned = repartition_skew_aware(
        assign_windows(events, rule).select(*keys, *EVENT_ORDER), keys
    )
    return expand_with_running_count(
        _rank_weighted_events(repartitioned, keys, EVENT_ORDER), rule
    )


def ranked_by_arrival(
    batched: DataFrame, updates: DataFrame, times: Sequence[str]
) -> DataFrame:
    """Rank the events counted in ``updates`` by arrival, for :func:`expand_with_running_count`.

    Each update's events are sorted independently and offset by the count before that update, so
    fine-grained ``times`` distribute even a single hot IP across all tasks.
    """
    keys = ["ip", "window", *times]
    # Pre-aggregate duplicates so that any number of identical events is shuffled as one row.
    deduplicated = batched.groupBy(*keys, *ARRIVAL_ORDER).agg(
        F.count("*").alias("copies")
    )
    return (
        _rank_weighted_events(deduplicated, keys, ARRIVAL_ORDER)
        .join(updates, keys)
        .selectExpr("ip", *EVENT_ORDER, "copies", "before + requests - added AS before")
    )


def _rank_weighted_events(
    events: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``before``, the sum of ``copies`` over the preceding rows with the same ``keys``."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return events.withColumn(
        "before", F.coalesce(F.sum("copies").over(preceding), F.lit(0))
    )


def expand_with_running_count(ranked: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Explode ranked events into one row per copy, with window bounds and ``running_count``."""
    events = ranked.select("unix_time", "category_id", "ip", "type", "before", "copies")
    return window_bounds(explode_copies(events, "running_count"), rule)


def get_window_peaks(
    events: DataFrame,
    order: Sequence[str] = tuple(ARRIVAL_ORDER),
    rule: Rule = WINDOWED,
) -> DataFrame:
    """Return the final ``requests`` count and the last event for each IP and window.

    The last event is determined by ``order``, which must include the ``EVENT_ORDER`` columns.
    """
    peaks = (
        assign_windows(events, rule)
        .groupBy("window", "ip")
        .agg(F.count("*").alias("requests"), F.max(F.struct(*order)).alias("last"))
    )
    last_event_columns = [f"last.{name}" for name in EVENT_ORDER]
    return window_bounds(peaks.select("ip", "requests", *last_event_columns), rule)
