"""Language identification using a convolutional network over windows of UTF-8 bytes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.batches import lengths_to_offsets, map_texts
from botsieve.llm.byte_network import PADDING, ByteNetwork, as_windows
from botsieve.llm.survivors import unique_column_name
from botsieve.llm.training import AdamOptimiser, sample_texts

UNDETERMINED = "und"

_PREDICTION = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Network architecture and training hyperparameters.

    Training samples at most ``texts_per_language`` texts per language and at most
    ``windows_per_text`` evenly spaced windows per text. Inference uses every window.
    """

    texts_per_language: int = 5000
    windows_per_text: int = 6
    window_bytes: int = 192
    widths: tuple[int, ...] = (1, 2, 3, 5)
    filters_per_width: int = 16
    embedding_size: int = 8
    steps: int = 800
    batch_size: int = 48
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteNetwork
    window_bytes: int

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Return each text's top language and score, using a byte-weighted mean over windows."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        windows, counts = as_windows(
            [_as_bytes(text) for text in texts], self.window_bytes
        )
        weights = np.maximum((windows != PADDING[0]).sum(axis=1, keepdims=True), 1)
        weighted_probs = self.network.probabilities(windows) * weights
        totals = np.add.reduceat(weighted_probs, lengths_to_offsets(counts)[:-1])
        scores = (totals.max(axis=1) / totals.sum(axis=1)).tolist()
        return [
            (
                (self.languages[best], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best, score in zip(
                texts, totals.argmax(axis=1), scores, strict=True
            )
        ]


def train_language_model(
    documents: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows with a null language or no letters."""

    def extract_windows(texts: list[str]) -> list[list[bytes]]:
        return [[*_evenly_spaced_windows(_as_bytes(text), config)] for text in texts]

    with_letters_df = documents.filter(F.col("text").rlike(r"\p{L}"))
    sample_df = sample_texts(with_letters_df, "lang", config.texts_per_language)
    window = F.explode(
        map_texts(sample_df, extract_windows, pa.list_(pa.binary()))
    ).alias("window")
    table = sample_df.select("lang", window).toArrow()
    table = table.sort_by([("lang", "ascending"), ("window", "ascending")])
    return fit_language_model(
        table["window"].to_pylist(), table["lang"].to_pylist(), config
    )


def fit_language_model(
    examples: list[bytes], labels: list[str], config: LanguageTrainingConfig
) -> LanguageModel:
    """Train on byte windows, truncating every other batch to simulate very short texts."""
    rng = np.random.default_rng(config.seed)
    languages, targets = np.unique(labels, return_inverse=True)
    network = ByteNetwork(
        len(languages),
        config.widths,
        config.filters_per_width,
        config.embedding_size,
        rng,
    )
    windows, _ = as_windows(examples, config.window_bytes)
    optimiser = AdamOptimiser(network.parameters())
    for step in range(config.steps if examples else 0):
        batch_indices = rng.integers(len(windows), size=config.batch_size)
        batch = windows[batch_indices]
        if step % 2:
            length = (
                rng.integers(config.window_bytes // 24, config.window_bytes // 4) + 1
            )
            batch = batch[:, : length + 1]
            batch[:, length] = PADDING[0]
        learning_rate = config.learning_rate * (1 - step / config.steps)
        optimiser.step(network.gradients(batch, targets[batch_indices]), learning_rate)
    return LanguageModel(languages.tolist(), network, config.window_bytes)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's full text.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model
    had no training data. Ties resolve to the language that sorts first.
    """
    column = unique_column_name(documents, "prediction")
    pred_df = documents.withColumn(
        column, map_texts(documents, model.predict, _PREDICTION)
    )
    return pred_df.withColumns(
        {key: F.col(column)[key] for key in _PREDICTION.names}
    ).drop(column)


def _as_bytes(text: str) -> bytes:
    """Lowercase and encode the text. A leading space lets filters detect the first word's start."""
    return f" {text.lower()}".encode()


def _evenly_spaced_windows(
    text: bytes, config: LanguageTrainingConfig
) -> Iterator[bytes]:
    length = config.window_bytes
    n_windows = min(config.windows_per_text, -(-len(text) // length))
    for start in np.linspace(0, max(0, len(text) - length), n_windows, dtype=int):
        yield text[start : start + length]
