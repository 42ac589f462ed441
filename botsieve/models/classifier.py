"""Supervised bot classification of IP addresses, including bots below the request threshold."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.models import features
from botsieve.operators.joins import lookup_join
from botsieve.operators.ordered import with_preceding_aggregates
from botsieve.session import materialize

_LOG = logging.getLogger(__name__)

_REGULARISATION = 0.01
_SCORE_SEGMENTS = 10_000


class Classifier:
    """A saved logistic regression model over named feature columns."""

    def __init__(self, path: str, columns: Sequence[str]):
        self._model = LogisticRegressionModel.load(path)
        self._columns = list(columns)

    @staticmethod
    def train(
        features_df: DataFrame, labels: DataFrame, path: str, columns: Sequence[str]
    ) -> None:
        """Fit on labelled addresses outside the holdout set and save the model to a new ``path``."""
        train_labels_df = labels.filter("NOT holdout AND bot_label IS NOT NULL")
        train_labels_df = train_labels_df.select(
            "ip", F.col("bot_label").cast("double").alias("label")
        )
        train_df = materialize(
            _with_vector(features_df.join(train_labels_df, "ip"), columns)
        )
        if train_df.isEmpty():
            _LOG.warning(
                "no labelled address to learn from: the model will suspect nobody"
            )
            placeholder_df = features_df.sparkSession.range(1).select(
                F.lit(0.0).alias("label")
            )
            train_df = _with_vector(
                placeholder_df.withColumns(dict.fromkeys(columns, F.lit(0.0))), columns
            )
        LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(train_df).save(path)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability that the address is a bot."""
        predictions_df = self._model.transform(_with_vector(features_df, self._columns))
        return predictions_df.select(
            *features_df.columns, vector_to_array("probability")[1].alias("score")
        )


def _with_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*columns)))


def ranking_quality(scores_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the counts of labelled ``bots`` and ``humans`` and the exact ROC AUC.

    Scores are expected to lie between 0 and 1. Tied pairs count as 0.5.
    """
    score_counts_df = (
        scores_df.join(labels.filter("bot_label IS NOT NULL"), "ip")
        .groupBy("score")
        .agg(
            F.expr("count_if(bot_label) AS bots"),
            F.expr("count_if(NOT bot_label) AS humans"),
        )
    )
    segment = F.floor(F.col("score") * _SCORE_SEGMENTS)
    ranked_df = with_preceding_aggregates(
        score_counts_df, [], [segment], ["score"], sums={"humans_below": "humans"}
    )
    return ranked_df.selectExpr(
        "coalesce(sum(bots), 0) AS bots",
        "coalesce(sum(humans), 0) AS humans",
        "try_divide(sum(bots * (humans_below + humans / 2)), 1D * sum(bots) * sum(humans)) AS auc",
    )


def classify_addresses(
    events: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Train on full event histories and return ``(ip, events, score, is_bot)`` for every address.

    Writes the ``model``, which is reloaded for scoring, and a JSON ``quality`` report on the
    holdout set to ``output_dir``, which must be a new directory.
    """
    features_df = materialize(features.behaviour_features(events))
    columns = list(features.BEHAVIOUR_FEATURES)
    Classifier.train(features_df, labels, f"{output_dir}/model", columns)
    scores_df = Classifier(f"{output_dir}/model", columns).score(features_df)
    metrics_df = materialize(ranking_quality(scores_df, labels.filter("holdout")))
    metrics_df.write.json(f"{output_dir}/quality")
    _LOG.info(
        "model saved under %s; on held-out labels: %s",
        output_dir,
        metrics_df.first().asDict(),
    )
    return scores_df.select(
        "ip", "events", "score", (F.col("score") >= 0.5).alias("is_bot")
    )


def train_opening_model(
    events: DataFrame, labels: DataFrame, path: str, length: int = 10
) -> None:
    """Train and save a model that classifies an address using only its first ``length`` events."""
    labelled_events_df = lookup_join(events, labels.select("ip"), ["ip"], "left_semi")
    features_df = features.opening_features(
        features.opening_events(labelled_events_df, length), length
    )
    Classifier.train(features_df, labels, path, list(features.OPENING_FEATURES))
