"""Cluster IP addresses by behaviour to distinguish types of users, gateways and bots."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.analysis.profiles import behaviour_profiles
from botsieve.session import materialize

_PROFILE_EXPRS = [
    "ip",
    "events",
    "peak_requests",
    "categories",
    "click_count / events AS click_share",
]
_FEATURE_EXPRS = [
    "log1p(events)",
    "log1p(peak_requests)",
    "log1p(categories)",
    "click_share",
]
_MAX_ATTEMPTS = 5


def behaviour_clusters(
    events: DataFrame, n_clusters: int = 6, n_restarts: int = 4
) -> DataFrame:
    """Return each address with its behaviour profile and k-means ``cluster_id``.

    Fewer than ``n_clusters`` clusters are returned only if there are fewer distinct points. k-means
    can converge to a poor local optimum, so several initialisations run in parallel and the model
    with the lowest training cost is kept.
    """
    profiles_df = materialize(behaviour_profiles(events).selectExpr(*_PROFILE_EXPRS))
    features_df = _with_standardised_features(profiles_df)
    effective_k = features_df.select("features").distinct().limit(n_clusters).count()
    if effective_k < 2:
        return profiles_df.withColumn("cluster_id", F.lit(0))
    return (
        _fit_best_model(features_df, effective_k, n_restarts)
        .transform(features_df)
        .drop("features")
    )


def _with_standardised_features(profiles_df: DataFrame) -> DataFrame:
    """Add a ``features`` vector scaled to zero mean and unit variance. Constant features are 0."""
    stats_df = profiles_df.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRS)
    )
    scaled_features = [
        (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
        for expr, (mean, stddev) in zip(
            _FEATURE_EXPRS, stats_df.collect()[0], strict=True
        )
    ]
    return profiles_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )


def _fit_best_model(
    features_df: DataFrame, n_clusters: int, n_restarts: int
) -> KMeansModel:
    @inheritable_thread_target(features_df.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=0.02, predictionCol="cluster_id"
        )
        return kmeans.fit(features_df)

    with ThreadPoolExecutor(n_restarts) as pool:
        for attempt in range(_MAX_ATTEMPTS):
            models = pool.map(
                fit_kmeans, range(attempt * n_restarts, (attempt + 1) * n_restarts)
            )
            for model in sorted(models, key=lambda model: model.summary.trainingCost):
                if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
                    return model
    raise RuntimeError(f"k-means did not find {n_clusters} non-empty clusters")
