"""Hourly distribution of per-window request counts, and the rate limits derived from it.

Both reports use a histogram. The distinct counts sum to at most the number of events, so an hour
of ``n`` events has fewer than ``sqrt(2 n)`` bins. This is as compact as a sketch, but exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsieve.functions.times import utc_hour
from botsieve.operators.counting import window_counts
from botsieve.rules import WINDOWED, Rule

_EXACT_DECIMAL = "decimal(38, 0)"


def rate_histogram(events: DataFrame, rule: Rule = WINDOWED) -> DataFrame:
    """Count per-IP windows by hour and request count, as ``(hour_start, requests, windows)``."""
    return (
        window_counts(events, rule)
        .groupBy(utc_hour("window_start").alias("hour_start"), "requests")
        .agg(F.count("*").alias("windows"))
    )


def rate_quantiles(
    histogram: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return the exact nearest-rank quantile of request counts for each hour and permille."""
    by_hour = Window.partitionBy("hour_start")
    return (
        histogram.withColumn(
            "reached", F.sum("windows").over(by_hour.orderBy("requests"))
        )
        .withColumn("total", F.sum("windows").over(by_hour))
        .withColumn("permille", F.explode(F.lit(list(permilles))))
        .filter("reached * 1000 >= total * permille")
        .groupBy("hour_start", "permille")
        .agg(F.min("requests").alias("requests"), F.max("total").alias("window_total"))
    )


def trimmed_limits(histogram: DataFrame, num_stddevs: int = 4) -> DataFrame:
    """Compute hourly limits by iteratively removing counts above mean + ``num_stddevs`` sigma.

    This sigma clipping always leaves a prefix of the sorted counts, so every prefix's limit is
    precomputed. A single fold in descending order then replaces one Spark job per iteration.
    """
    by_hour = _prefix_limits(histogram, num_stddevs).groupBy("hour_start")
    level = F.struct(
        "requests", "kept", "cutoff", "request_limit", F.lit(0).alias("rounds")
    )
    hourly_levels = by_hour.agg(
        F.sort_array(F.collect_list(level), asc=False).alias("levels")
    )

    def trim_outliers(acc: Column, candidate: Column) -> Column:
        is_new_max = (acc.requests > acc.cutoff) & (candidate.requests <= acc.cutoff)
        trimmed = candidate.withField("rounds", acc.rounds + 1)
        return F.when(is_new_max, trimmed).otherwise(acc)

    initial = F.col("levels")[0]
    return hourly_levels.withColumn(
        "final", F.aggregate("levels", initial, trim_outliers)
    ).select(
        "hour_start",
        "final.request_limit",
        "final.kept",
        (initial.kept - F.col("final.kept")).alias("trimmed"),
        "final.rounds",
    )


def _prefix_limits(histogram: DataFrame, num_stddevs: int) -> DataFrame:
    """Compute the window count, limit and ``cutoff`` for each prefix of the sorted histogram.

    ``cutoff`` is the largest integer within the limit. It is checked with exact integer arithmetic
    because a count equal to the limit must be retained.
    """
    prefix_window = Window.partitionBy("hour_start").orderBy("requests")
    weighted = F.col("requests").cast(_EXACT_DECIMAL) * F.col("windows")
    count = F.col("kept")
    total = F.col("total")
    scaled_variance = F.col("spread")
    rounded_limit = F.floor(F.col("request_limit") + 0.5)
    excess = rounded_limit.cast(_EXACT_DECIMAL) * count - total
    exceeds_limit = (excess > 0) & (excess * excess > scaled_variance * num_stddevs**2)
    return (
        histogram.withColumn("kept", F.sum("windows").over(prefix_window))
        .withColumn("total", F.sum(weighted).over(prefix_window))
        .withColumn("squares", F.sum(weighted * F.col("requests")).over(prefix_window))
        .withColumn("spread", count * F.col("squares") - total * total)
        .withColumn(
            "request_limit", (total + num_stddevs * F.sqrt(scaled_variance)) / count
        )
        .withColumn("cutoff", rounded_limit - exceeds_limit.cast("bigint"))
    )
