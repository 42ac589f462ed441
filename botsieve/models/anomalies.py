"""Unsupervised anomaly scoring for IP addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.models.features import behaviour_features
from botsieve.operators.ordered import with_rank
from botsieve.session import materialize

# Volume and pace are excluded: they vary too widely among human users to define a baseline.
_FEATURE_COLUMNS = ["peak", "density", "variety", "click_share"]

# Lower bound on the interquartile range, for features where most addresses have the same value.
_MIN_SPREAD = 0.05


def anomaly_scores(events: DataFrame) -> DataFrame:
    """Return ``(ip, events, score, anomaly_rank)``, scored by distance from the feature medians.

    Each feature is centred on its median and scaled by its interquartile range. Unlike the mean
    and variance, these statistics are robust to the bots present in the input.
    """
    features_df = materialize(behaviour_features(events))
    quartiles_df = features_df.agg(
        *(F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in _FEATURE_COLUMNS)
    )
    squared_deviations = []
    for name, quartiles in zip(
        _FEATURE_COLUMNS, quartiles_df.collect()[0], strict=True
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        squared_deviations.append(
            ((F.col(name) - median) / max(q3 - q1, _MIN_SPREAD)) ** 2
        )
    scores_df = features_df.select(
        "ip", "events", F.sqrt(sum(squared_deviations)).alias("score")
    )
    return with_rank(scores_df, "score", "anomaly_rank")
