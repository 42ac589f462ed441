"""Markov chain model of how normal visitors transition between ad categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.operators.counting import assign_windows
from botsieve.operators.detection import find_offenders
from botsieve.operators.joins import lookup_join
from botsieve.operators.ordered import with_preceding_aggregates
from botsieve.operators.tagging import with_listed_flag
from botsieve.rules import WINDOWED, Rule
from botsieve.session import materialize

_SORT_COLUMNS = ["unix_time", "received_at", "category_id"]


def category_transitions(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Count category-to-category transitions per IP as ``(ip, source, target, moves)``.

    An IP's first event counts as a transition with a null source.
    """
    visits = assign_windows(events, rule).filter("category_id IS NOT NULL")
    visits_with_previous = with_preceding_aggregates(
        visits.groupBy("ip", "window", *_SORT_COLUMNS).agg(
            F.count("*").alias("copies")
        ),
        keys=["ip"],
        segments=[F.col("window")],
        order=_SORT_COLUMNS,
        maxima={"previous": F.struct(*_SORT_COLUMNS)},
    )
    # The first duplicate transitions from the previous category; the rest are self-transitions.
    stack_expr = (
        "stack(2, previous.category_id, 1L, category_id, copies - 1) AS (source, moves)"
    )
    return (
        visits_with_previous.selectExpr("ip", "category_id AS target", stack_expr)
        .filter("moves > 0")
        .groupBy("ip", "source", "target")
        .agg(F.sum("moves").alias("moves"))
    )


def path_surprisal(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Compute each IP's mean negative log-probability per transition.

    The Markov chain is fitted on non-offenders, with add-one (Laplace) smoothing.
    """
    bots = materialize(find_offenders(events, rule))
    flagged = materialize(
        with_listed_flag(category_transitions(events, rule), bots, "offender")
    )
    num_categories = flagged.select("target").distinct().count()
    transitions = flagged.filter("source IS NOT NULL")
    baseline = transitions.filter("NOT offender").groupBy("source", "target")
    baseline = materialize(baseline.agg(F.sum("moves").alias("seen")))
    source_totals = baseline.groupBy("source").agg(F.sum("seen").alias("departures"))
    probability = F.expr(
        f"(coalesce(seen, 0) + 1) / (coalesce(departures, 0) + {num_categories})"
    )
    return (
        lookup_join(
            lookup_join(transitions, baseline, ["source", "target"]),
            source_totals,
            ["source"],
        )
        .groupBy("ip")
        .agg(
            F.sum("moves").alias("moves"),
            F.bool_or("offender").alias("offender"),
            (F.sum(F.col("moves") * -F.log(probability)) / F.sum("moves")).alias(
                "surprise"
            ),
        )
    )
