"""Risk score propagation from listed bots to IPs that click the same ad categories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.operators.counting import is_click
from botsieve.operators.joins import lookup_join
from botsieve.operators.tagging import with_listed_flag
from botsieve.session import with_default_settings, materialize

_COALESCE_CACHE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def propagate_risk_scores(
    events: DataFrame,
    registry: DataFrame,
    num_iterations: int = 10,
    prior_weight: float = 0.5,
) -> DataFrame:
    """Return ``(ip, listed, click_count, score)`` after ``num_iterations`` of propagation.

    Each iteration sets a category's risk to the click-weighted mean score of its IPs, then sets an
    IP's score to a weighted average of its listed flag and the mean risk of its clicks. The click
    graph stays cached and partitioned by IP, so an iteration shuffles only per-category sums.
    """
    ip_window = Window.partitionBy("ip")
    clicks = events.filter(is_click()).dropna(subset=["ip", "category_id"])
    edges = (
        with_listed_flag(clicks, registry, "listed")
        .groupBy("ip", "listed", "category_id")
        .agg(F.count("*").alias("clicks"))
        .withColumn("click_count", F.sum("clicks").over(ip_window))
    )
    # Each iteration runs one task per cached partition, so let Spark coalesce small partitions.
    with with_default_settings(events.sparkSession, {_COALESCE_CACHE: "true"}):
        edges.persist()
    prior = F.col("listed").cast("double")
    mean_risk = F.expr("sum(clicks * risk)").over(ip_window) / F.col("click_count")
    score = prior_weight * prior + (1 - prior_weight) * mean_risk
    risk = F.expr("sum(clicks * score) / sum(clicks)").alias("risk")
    try:
        scored = edges.withColumn("score", prior)
        for _ in range(num_iterations):
            risks = materialize(scored.groupBy("category_id").agg(risk))
            scored = lookup_join(edges, risks, ["category_id"], "inner").withColumn(
                "score", score
            )
        grouped_by_ip = scored.groupBy("ip", "listed", "click_count")
        return materialize(grouped_by_ip.agg(F.max("score").alias("score")))
    finally:
        edges.unpersist()
