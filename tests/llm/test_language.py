import numpy as np
import pytest
from pyspark.sql import functions as F

from botsieve.llm import queries
from botsieve.llm.byte_network import ByteNetwork, as_windows
from botsieve.llm.language import (
    LanguageTrainingConfig,
    train_language_model,
    with_language,
)
from botsieve.llm.training import sample_texts
from tests.llm.brute_force import is_held_out
from tests.llm.corpus import make_documents_df, odd_rows, generate_text, read_table_rows
from tests.traffic import assert_rows, frame, collect_rows

FAST_TRAINING = LanguageTrainingConfig(steps=120)
LABELLED_SCHEMA = "text STRING, lang STRING"

# Two synthetic languages that differ only in letter order.
SYLLABLES = {"up": ["abc", "bcd", "cde"], "down": ["cba", "dcb", "edc"]}


def speech(language, n_words, seed=0):
    return generate_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (speech(language, 30, n), language) for language in SYLLABLES for n in range(40)
    ]
    return frame(
        spark,
        [*rows, (None, "void"), ("123", "digits"), ("abc", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, FAST_TRAINING)


def test_query_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = collect_rows(queries.document_languages(spark, medium_dir))
    assert sorted(row[:2] for row in rows) == [
        (i, is_held_out(i)) for i in sorted(labels)
    ]
    assert all(0 <= score <= 1 for *_, score in rows)
    assert (
        np.mean(
            [labels[i] == predicted for i, held_out, predicted, _ in rows if held_out]
        )
        > 0.98
    )


def test_prediction_uses_full_text_not_just_prefix(model):
    text = f"{speech('up', 3000)} {speech('down', 9000)}"
    [(language, score)] = model.predict([text])
    assert (language, score) == ("down", pytest.approx(0.75, abs=0.05))


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ["down", "up"]
    result = with_language(make_documents_df(spark, odd_rows()), model)
    assert_rows(result["doc_id", "text"], odd_rows())
    for text, language, score, extra in collect_rows(
        result["text", "lang_pred", "score", "prediction"]
    ):
        has_letters = any(character.isalpha() for character in text or "")
        assert (
            (language in SYLLABLES and 0.5 <= score <= 1)
            if has_letters
            else language == "und"
        )
        assert extra == "extra"
    assert_rows(with_language(make_documents_df(spark, []), model), [])


def test_model_without_training_data_predicts_undetermined(spark):
    assert train_language_model(frame(spark, [], LABELLED_SCHEMA)).predict(["abc"]) == [
        ("und", 0.0)
    ]


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = train_language_model(labelled.repartition(5), FAST_TRAINING)
    assert np.array_equal(retrained_model.network.filters, model.network.filters)


def test_sample_is_capped_per_label_and_deduplicated(spark):
    text = F.when(F.col("id") % 3 == 0, "copy").otherwise(F.col("id").cast("string"))
    df = spark.range(3000).select(text.alias("text"), (F.col("id") < 9).alias("rare"))
    sample_df = sample_texts(df, "rare", 20)
    assert_rows(sample_df.groupBy("rare").count(), [(True, 7), (False, 20)])
    assert sample_df.distinct().count() == 27


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, (1, 3), 4, 4, rng)
    for name in ("embeddings", "filters", "filter_biases", "weights", "biases"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    windows, _ = as_windows([b"first text", b"another", b"x"], 12)
    labels = np.array([0, 2, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(3), labels]).mean()

    gradients = network.gradients(windows, labels)
    for param, gradient in zip(network.parameters(), gradients, strict=True):
        perturbation = rng.normal(size=param.shape) * 1e-7 * (gradient != 0)
        baseline_loss = compute_loss()
        param += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        param -= perturbation
    assert not gradients[1][4:, :4].any()
