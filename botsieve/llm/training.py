"""Shared classifier training utilities: bounded stratified sampling and an Adam optimiser."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.batches import sanitised_text
from botsieve.operators.joins import lookup_join
from botsieve.operators.ordered import with_preceding_aggregates
from botsieve.sources.folders import ScratchSpace, store

_HASH_RANGE = 2**62
_HASHES_PER_BUCKET = 128


def sample_texts(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Return ``text`` and ``label_col`` for at most ``limit`` distinct texts per non-null label.

    The texts with the lowest hashes are selected, so the sample is deterministic and duplicates do
    not raise a text's selection probability. Only hashes likely to be selected are ranked, in many
    small buckets, and only the selected texts are shuffled.
    """
    text_hash = F.pmod(F.xxhash64("text"), _HASH_RANGE).alias("ticket")
    texts_df = (
        df.select(sanitised_text().alias("text"), label_col)
        .dropna()
        .select("*", text_hash)
    )
    with ScratchSpace(df.sparkSession) as scratch:
        hashes_df = scratch.keep(texts_df.select(label_col, "ticket").distinct())
        with_counts_df = lookup_join(
            hashes_df,
            scratch.keep(hashes_df.groupBy(label_col).count()),
            [label_col],
            "inner",
        )
        expected_rank = F.col("ticket") / _HASH_RANGE * F.col("count")
        ranked_df = with_preceding_aggregates(
            with_counts_df.filter(expected_rank < 2 * limit + _HASHES_PER_BUCKET),
            keys=[label_col],
            segments=[F.floor(expected_rank / _HASHES_PER_BUCKET)],
            order=["ticket"],
            sums={"rank": F.lit(1)},
        )
        selected_by_label = ranked_df.filter(F.col("rank") < limit).groupBy(label_col)
        bounds_df = store(
            selected_by_label.agg(F.max("ticket").alias("last_winner")), "sample-bounds"
        )
    sample_df = lookup_join(texts_df, bounds_df, [label_col], "inner").filter(
        "ticket <= last_winner"
    )
    return sample_df.select("text", label_col).distinct()


class AdamOptimiser:
    """Updates parameter arrays in place. See Kingma and Ba, "Adam", ICLR 2015."""

    def __init__(
        self, parameters: list[np.ndarray], betas: tuple[float, float] = (0.9, 0.999)
    ):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._decays = betas
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        beta1, beta2 = self._decays
        learning_rate *= (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
