"""Per-IP behavioural features. No feature is derived from the IP address string itself."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.analysis.profiles import behaviour_profiles
from botsieve.operators.counting import ARRIVAL_ORDER, countable_events

BEHAVIOUR_FEATURES = {
    "volume": "ln(events)",
    "peak": "ln(peak_requests)",
    "density": "ln(events / active_windows)",
    "variety": "ln((1 + categories) / (1 + events))",
    # Smooth with four non-click pseudo-events so that a single click is not an extreme value.
    "click_share": "click_count / (events + 4)",
    "pace": "log1p(coalesce(gap_mean, 0))",
    "unevenness": "log1p(coalesce(gap_stddev / (1 + gap_mean), 0))",
}

_LOG_GAPS = (
    "transform(sequence(1, size(seconds) - 1), i -> log1p(seconds[i] - seconds[i - 1]))"
)
OPENING_FEATURES = {
    "click_share": "size(filter(opening, e -> e.type <=> 'click')) / size(opening)",
    "variety": "size(array_distinct(array_compact(opening.category_id))) / size(opening)",
    "narrowness": "1 / greatest(size(array_distinct(array_compact(opening.category_id))), 1)",
    "pace": "aggregate(gaps, 0D, (total, gap) -> total + gap) / size(gaps)",
    "typical_gap": "sort_array(gaps)[size(gaps) DIV 2]",
    "shortest_gap": "array_min(gaps)",
    "gap_variety": "size(array_distinct(gaps)) / size(gaps)",
}
OPENING_SCHEMA = (
    "ip STRING, opening ARRAY<STRUCT<"
    "received_at: TIMESTAMP, unix_time: TIMESTAMP, category_id: INT, type: STRING>>"
)


def behaviour_features(events: DataFrame) -> DataFrame:
    """Return the ``events`` count and the ``BEHAVIOUR_FEATURES`` for each IP."""
    features = [f"{expr} AS {name}" for name, expr in BEHAVIOUR_FEATURES.items()]
    return behaviour_profiles(events).selectExpr("ip", "events", *features)


def opening_events(events: DataFrame, length: int) -> DataFrame:
    """Return ``(ip, opening)`` with up to the first ``length`` events per IP, in arrival order.

    Spark applies the limit in each task before the shuffle, so high-volume IPs add no extra cost.
    """
    row_number = F.row_number().over(Window.partitionBy("ip").orderBy(*ARRIVAL_ORDER))
    return (
        countable_events(events)
        .withColumn("turn", row_number)
        .filter(F.col("turn") <= length)
        .groupBy("ip")
        .agg(F.sort_array(F.collect_list(F.struct(*ARRIVAL_ORDER))).alias("opening"))
    )


def opening_features(openings: DataFrame, length: int) -> DataFrame:
    """Compute ``OPENING_FEATURES`` and ``completed_at`` for openings with ``length`` events."""
    if length < 2:
        raise ValueError("an opening needs at least two events to have a gap")
    features = [f"{expr} AS {name}" for name, expr in OPENING_FEATURES.items()]
    return (
        openings.filter(F.size("opening") == length)
        .withColumn(
            "seconds", F.sort_array(F.transform("opening.unix_time", F.unix_seconds))
        )
        .withColumn("gaps", F.expr(_LOG_GAPS))
        .selectExpr(
            "ip", "element_at(opening, -1).received_at AS completed_at", *features
        )
    )
