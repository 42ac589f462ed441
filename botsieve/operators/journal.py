"""Compute the registry changes for a range of batches in a single pass.

Each batch applies external changes, upserts its offenders and then expires entries. The first two
steps are *writes*: rows ``(ip, clock, turn, cause, requests, added_time)`` applied in ``clock`` and
``turn`` order, where a null ``added_time`` marks a delete. An IP has at most a few writes per
batch, so they can be sorted in one task regardless of its event volume.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.times import floor_to, slot_end
from botsieve.operators.changes import valid_changes
from botsieve.operators.joins import is_auto_broadcast, lookup_join
from botsieve.operators.tagging import ClockSpan
from botsieve.rules import Expiry, Rule

# The cause assigned to entries that existed before the first batch.
SEEDED = "seeded"

_ORDER = ["clock", "turn", "requests"]


def registry_to_writes(registry: DataFrame, span: ClockSpan, rule: Rule) -> DataFrame:
    """Convert existing registry entries to writes dated one batch before ``span``."""
    clock_expr = f"{span.first - rule.batch_seconds}L AS clock"
    return registry.selectExpr(
        "ip", clock_expr, "0 AS turn", f"'{SEEDED}' AS cause", "requests", "added_time"
    )


def changes_to_writes(changes: DataFrame, span: ClockSpan, rule: Rule) -> DataFrame:
    """Return the latest change per IP and batch interval, clamped to the start of ``span``."""
    clock = F.greatest(slot_end("received_at", rule.batch_seconds), F.lit(span.first))
    change = F.struct(
        "received_at", "change_id", "change_kind", "changed_at", "requests"
    )
    latest = (
        valid_changes(changes)
        .groupBy("ip", clock.alias("clock"))
        .agg(F.max(change).alias("last"))
    )
    return latest.select("ip", "clock", "last.*").selectExpr(
        "ip",
        "clock",
        "1 AS turn",
        "change_kind AS cause",
        "if(change_kind = 'put', requests, NULL) AS requests",
        "if(change_kind = 'put', unix_seconds(changed_at), NULL) AS added_time",
    )


def detections_to_writes(offences: DataFrame) -> DataFrame:
    """Convert offending count updates to writes. Within a batch, the highest count sorts last."""
    return offences.selectExpr(
        "ip",
        "clock",
        "2 AS turn",
        "'detected' AS cause",
        "requests",
        "clock AS added_time",
    )


def requires_entry_shuffle(visits: DataFrame, rule: Rule) -> bool:
    """Return whether :func:`outcome` must shuffle the entries to join their last-seen times.

    If so, it reuses that shuffle for the upsert and scans the writes once instead of twice.
    """
    return rule.expiry == Expiry.ON_RETURN and not is_auto_broadcast(
        _get_last_seen(visits)
    )


def _get_last_seen(visits: DataFrame) -> DataFrame:
    return visits.groupBy("ip").agg(F.max("clock").alias("checked"))


def outcome(
    entries: DataFrame,
    writes: DataFrame,
    visits: DataFrame,
    span: ClockSpan,
    rule: Rule,
) -> DataFrame:
    """Return ``(ip, requests, added_time, deleted, changed)`` for each IP after the last batch.

    The last write per IP wins, and an entry that would expire in an earlier batch is also past its
    TTL in the last one. A single upsert and expiry pass therefore covers all batches. ``visits``
    holds the ``ip`` and ``clock`` of the events in those batches.
    """
    last_write = F.max(F.struct(*_ORDER, "cause", "added_time")).alias("last")
    latest_writes = writes.groupBy("ip").agg(last_write).select("ip", "last.*")
    if requires_entry_shuffle(visits, rule):
        last_turn = F.max("turn").over(Window.partitionBy("ip"))
        candidates = latest_writes.unionByName(entries).withColumn(
            "last_turn", last_turn
        )
        current = candidates.filter("turn = last_turn OR ip IS NULL")
    else:
        current = latest_writes.unionByName(entries.join(writes, "ip", "left_anti"))
    if rule.expiry == Expiry.SWEEP:
        current = current.withColumn("checked", F.lit(span.last).cast("bigint"))
    else:
        current = current.join(_get_last_seen(visits), "ip", "left")
    expired = (
        f"(checked >= clock AND added_time < checked - {rule.ttl_seconds}) IS TRUE"
    )
    deleted = f"added_time IS NULL OR {expired}"
    return current.selectExpr(
        "ip",
        "requests",
        "added_time",
        f"{deleted} AS deleted",
        f"turn > 0 OR {deleted} AS changed",
    )


def writes_to_listing_periods(
    writes: DataFrame, span: ClockSpan, rule: Rule
) -> DataFrame:
    """Return the ``(ip, listed_from, listed_until)`` clock ranges in which events are flagged."""
    next_write_clock = F.lead("clock").over(Window.partitionBy("ip").orderBy(*_ORDER))
    listed_until = F.least(
        _expiry_time(span, rule), next_write_clock - 1, F.lit(span.last)
    )
    return (
        writes.filter(f"turn > 0 OR added_time >= {span.first - rule.ttl_seconds}")
        .select(
            "*", F.col("clock").alias("listed_from"), listed_until.alias("listed_until")
        )
        .filter("added_time IS NOT NULL AND listed_from <= listed_until")
        .select("ip", "listed_from", "listed_until")
    )


def build_journal(
    writes: DataFrame,
    visits: DataFrame,
    span: ClockSpan,
    rule: Rule,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``(batch_time, ip, cause, requests, added_time)`` for each entry a batch changed.

    An interval with no ``visits`` triggers no batch, so its writes and expirations are deferred to
    the next batch. ``persist`` materializes a small DataFrame so that it is computed only once.
    """
    batches = persist(visits.select("clock").distinct())
    expiry_checks = (
        batches if rule.expiry == Expiry.SWEEP else visits.select("ip", "clock")
    )
    expiry_clock = (
        floor_to(_expiry_time(span, rule), rule.batch_seconds) + rule.batch_seconds
    )
    stale_at = F.when(
        F.col("added_time").isNotNull(), F.greatest(expiry_clock, "clock")
    )
    scheduled = _with_next_clock(
        writes.withColumn("stale", stale_at), "stale", expiry_checks, "expires", persist
    )
    scheduled = _with_next_clock(scheduled, "clock", batches, "at", persist)
    write_window = Window.partitionBy("ip").orderBy(*_ORDER)
    states_expr = """
        stack(2, if(at <=> replaced OR at <=> expires, NULL, at), cause, requests, added_time,
                 if(expires >= replaced, NULL, expires), 'expired', NULL, NULL)
        AS (at, cause, requests, added_time)
    """
    batch_window = Window.partitionBy("ip").orderBy("at")
    unchanged = [
        F.col(c).eqNullSafe(F.lag(c).over(batch_window))
        for c in ("requests", "added_time")
    ]
    return (
        scheduled.withColumn("at", F.expr("if(turn = 0, clock, at)"))
        .withColumn("replaced", F.lead("at").over(write_window))
        .selectExpr("ip", states_expr)
        .filter("at IS NOT NULL")
        .withColumn("same", unchanged[0] & unchanged[1])
        .filter("NOT same")
        .selectExpr(
            "timestamp_seconds(at) AS batch_time",
            "ip",
            "cause",
            "requests",
            "added_time",
        )
    )


def journal_to_changes(journal: DataFrame) -> DataFrame:
    """Convert :func:`build_journal` rows to puts and deletes dated just before their batch time."""
    return journal.selectExpr(
        "0L AS change_id",
        "timestamp_micros(unix_micros(batch_time) - 1) AS changed_at",
        "nvl2(added_time, 'put', 'del') AS change_kind",
        "ip",
        "requests",
    )


def _expiry_time(span: ClockSpan, rule: Rule) -> Column:
    return F.least("added_time", F.lit(span.last)) + rule.ttl_seconds


def _with_next_clock(
    df: DataFrame,
    time_col: str,
    clocks: DataFrame,
    name: str,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the first ``clock`` at or after ``time_col``. Other ``clocks`` columns are join keys."""
    keys = [column for column in clocks.columns if column != "clock"]
    candidates = clocks.select(
        *keys, F.col("clock").alias(time_col), F.col("clock").alias(name)
    )
    timeline = candidates.unionByName(
        df.select(*keys, time_col), allowMissingColumns=True
    )
    desc_window = Window.partitionBy(*keys).orderBy(F.desc(time_col))
    times = timeline.groupBy(*keys, time_col).agg(F.max(name).alias(name))
    return lookup_join(
        df,
        persist(times.withColumn(name, F.min(name).over(desc_window))),
        [*keys, time_col],
    )
