"""Change data capture (CDC) for registry puts and deletes from external writers.

Changes are applied in ``(changed_at, change_id)`` order, regardless of late or duplicate delivery.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.times import (
    MIN_TIME_SENTINEL,
    DAY,
    MINUTE,
    floor_to,
    slot_end,
    slot_start,
)
from botsieve.operators.ordered import with_preceding_aggregates
from botsieve.operators.registry import delete_entries
from botsieve.operators.tagging import ClockSpan
from botsieve.rules import WINDOWED, Rule

_SORT_COLUMNS = ["changed_at", "change_id"]


def _is_put() -> Column:
    return F.expr("change_kind = 'put'")


def valid_changes(changes: DataFrame) -> DataFrame:
    """Keep changes with a non-null IP and a ``change_kind`` of exactly ``put`` or ``del``."""
    return changes.filter("ip IS NOT NULL AND change_kind IN ('put', 'del')")


def first_arrivals(changes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Deduplicate valid, delivered changes and add the earliest ``received_at`` of each."""
    earliest = arrivals.groupBy("change_id").agg(
        F.min("received_at").alias("received_at")
    )
    return valid_changes(changes).distinct().join(earliest, "change_id")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per IP. When streaming, Spark's state also retains deletes."""
    latest = F.max(F.struct(*_SORT_COLUMNS, "change_kind", "requests")).alias("last")
    return valid_changes(changes).groupBy("ip").agg(latest).select("ip", "last.*")


def apply_latest_changes(registry: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the output of :func:`latest_changes` to the registry as upserts and deletes."""
    added_time = F.unix_seconds("changed_at").alias("added_time")
    puts = latest.filter(_is_put()).select("ip", "requests", added_time)
    return delete_entries(registry, latest).unionByName(puts)


def _with_initial_entries(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Union valid changes with the initial entries, as puts whose null timestamp sorts first."""
    entries = registry.select("ip", "requests", F.lit("put").alias("change_kind"))
    return valid_changes(changes).unionByName(entries, allowMissingColumns=True)


def _journal(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Return initial entries and deduplicated changes, with a ``minute`` to segment hot IPs by."""
    minute = F.coalesce(slot_start("changed_at", MINUTE), F.lit(MIN_TIME_SENTINEL))
    return _with_initial_entries(registry, changes.distinct()).withColumn(
        "minute", minute
    )


def change_periods(
    registry: DataFrame, changes: DataFrame, span: ClockSpan, rule: Rule = WINDOWED
) -> DataFrame:
    """Return listing periods within ``span`` as ``(ip, listed_from, listed_until)`` clock ranges.

    A batch sees the changes made before its clock. Changes are reduced to one per IP and batch
    before sorting.
    """
    visible_from = F.greatest(
        slot_end("changed_at", rule.batch_seconds), F.lit(span.first)
    )
    visible_changes = changes.filter(
        F.col("changed_at") < F.timestamp_seconds(F.lit(span.last))
    )
    states = (
        _with_initial_entries(registry, visible_changes)
        .withColumn("listed_from", visible_from)
        .groupBy("ip", "listed_from")
        .agg(F.max_by(_is_put(), F.struct(*_SORT_COLUMNS)).alias("listed"))
    )
    ip_window = Window.partitionBy("ip").orderBy("listed_from")
    listed_until = F.coalesce(
        F.lead("listed_from").over(ip_window) - 1, F.lit(span.last)
    )
    return (
        states.withColumn("was_listed", F.lag("listed", default=False).over(ip_window))
        .filter("listed != was_listed")
        .withColumn("listed_until", listed_until)
        .filter("listed")
        .select("ip", "listed_from", "listed_until")
    )


def version_history(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per initial entry or put.

    Each version has its validity interval and the kind of change that closed it.
    """
    changelog = with_preceding_aggregates(
        _journal(registry, changes),
        keys=["ip"],
        segments=[F.col("minute")],
        order=_SORT_COLUMNS,
        sums={"puts_before": _is_put().cast("bigint")},
    )
    # A change closes the previous version if it is still open; a put also opens a new one.
    affected_versions = F.sequence(
        "puts_before", F.col("puts_before") + _is_put().cast("bigint")
    )
    opens_version = F.col("version_no") > F.col("puts_before")
    return (
        changelog.withColumn("version_no", F.explode(affected_versions))
        .filter("version_no > 0")
        .groupBy("ip", "version_no")
        .agg(
            F.max(F.when(opens_version, F.col("requests"))).alias("requests"),
            F.max(F.when(opens_version, F.col("changed_at"))).alias("valid_from"),
            F.min(
                F.when(~opens_version, F.struct(*_SORT_COLUMNS, "change_kind"))
            ).alias("end"),
        )
        .withColumns(
            {"valid_to": F.col("end.changed_at"), "ended_by": F.col("end.change_kind")}
        )
        .drop("end")
    )


def size_timeline(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Return added, refreshed and removed counts and the resulting size per minute with changes."""
    changelog = with_preceding_aggregates(
        _journal(registry, changes),
        keys=["ip"],
        segments=[F.col("minute")],
        order=_SORT_COLUMNS,
        maxima={"previous": F.struct(*_SORT_COLUMNS, "change_kind")},
    )
    was_listed = F.expr("previous.change_kind <=> 'put'")
    minute_counts = changelog.groupBy("minute").agg(
        F.count_if(_is_put() & ~was_listed).alias("added"),
        F.count_if(_is_put() & was_listed).alias("refreshed"),
        F.count_if(~_is_put() & was_listed).alias("removed"),
    )
    net_change = F.col("added") - F.col("removed")
    sizes = with_preceding_aggregates(
        minute_counts, [], [floor_to("minute", DAY)], ["minute"], {"before": net_change}
    )
    return sizes.filter(F.col("minute") > MIN_TIME_SENTINEL).select(
        F.timestamp_seconds("minute").alias("minute_start"),
        "added",
        "refreshed",
        "removed",
        (F.col("before") + net_change).alias("listed"),
    )
