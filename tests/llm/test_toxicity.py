import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsieve.llm import queries, toxicity
from botsieve.llm.pu_learning import non_negative_risk, sigmoid
from tests.brute_force import area_under_curve
from tests.llm.brute_force import is_held_out
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    odd_rows,
    get_executed_plan,
    generate_text,
    read_table_rows,
)
from tests.traffic import assert_rows, collect_rows

# Synthetic toxic tokens. The last one is a stem that takes a random suffix.
INSULTS = ["grxk", "zwulf", "quorx{}"]


def insulting(seed, n_words=60):
    rng = random.Random(seed)
    words = generate_text(("toxic", seed), n_words).split()
    for _ in range(2):
        words.insert(
            rng.randrange(n_words), INSULTS[seed % 3].format(rng.randrange(1000))
        )
    return " ".join(words)


def train_model(spark, positive_texts, unlabelled_texts, prior):
    dfs = (
        make_documents_df(spark, enumerate(texts))
        for texts in (positive_texts, unlabelled_texts)
    )
    return toxicity.train_toxicity_model(*dfs, prior)


@pytest.fixture(scope="module")
def model(spark):
    """Train with most toxic texts unlabelled, so treating unlabelled as negative would fail."""
    unlabelled_texts = [
        insulting(n) if n < 300 else generate_text(n, 60) for n in range(1000)
    ]
    return train_model(
        spark,
        [*map(insulting, range(1000, 1060)), None],
        [*unlabelled_texts, None],
        0.3,
    )


def test_classifies_held_out_documents(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    rows = collect_rows(queries.toxicity_scores(spark, medium_dir))
    doc_ids = sorted(read_table_rows(medium_dir, "documents", "doc_id"))
    assert sorted(row[:2] for row in rows) == [(i, is_held_out(i)) for [i] in doc_ids]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for *_, score, predicted in rows
    )
    clean_scores, toxic_scores = (
        np.array(
            [
                score
                for i, held_out, score, _ in rows
                if held_out and labels.get(i) == label
            ]
        )
        for label in (0, 1)
    )
    assert area_under_curve(toxic_scores, clean_scores) > 0.9
    assert (toxic_scores >= 0.7).mean() > 0.65
    assert (clean_scores >= 0.7).mean() < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    corpus_df = queries.read_corpus_table(spark, small_dir)
    labels_df = queries.read_corpus_table(spark, small_dir, "labels")
    flipped_label = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    baseline = queries.toxicity_model(corpus_df, labels_df)
    retrained = queries.toxicity_model(
        corpus_df.repartition(3), labels_df.withColumn("toxic", flipped_label)
    )
    assert (baseline.weights.tolist(), baseline.bias) == (
        retrained.weights.tolist(),
        retrained.bias,
    )


def test_class_prior_corrects_for_unlabelled_positives(model):
    assert model.scores([insulting(n).upper() for n in range(2000, 2100)]).min() > 0.9
    assert model.scores([generate_text(n, 60) for n in range(2000, 2100)]).max() < 0.3


def test_detects_toxicity_at_end_of_long_text(model):
    assert model.scores([f"{generate_text(0, 3000)} {'grxk zwulf ' * 20}"])[0] > 0.9


def test_near_duplicates_do_not_displace_other_features(spark):
    near_duplicates = [apply_random_edits(insulting(0, 400), n, 1) for n in range(200)]
    positive_texts = [*near_duplicates, *map(insulting, range(90))]
    unlabelled_texts = [*positive_texts, *(generate_text(n, 60) for n in range(1160))]
    model = train_model(spark, positive_texts, unlabelled_texts, 0.2)
    assert model.scores([insulting(n) for n in range(2000, 2030)]).min() > 0.7


def test_edge_case_rows_are_scored_and_retained(spark, model):
    documents_df = make_documents_df(
        spark, [*odd_rows(), (1, insulting(1)), (None, insulting(2))]
    )
    scored_df = toxicity.with_toxicity(documents_df, model).filter(
        "score BETWEEN 0 AND 1"
    )
    assert_rows(
        scored_df["doc_id", "text"], collect_rows(documents_df["doc_id", "text"])
    )
    assert_rows(
        toxicity.drop_toxic(documents_df, model),
        collect_rows(make_documents_df(spark, odd_rows())),
    )
    assert_rows(toxicity.drop_toxic(make_documents_df(spark, []), model), [])


def test_filtering_does_not_shuffle(spark, small_dir, model):
    corpus_df = queries.read_corpus_table(spark, small_dir)
    assert "Exchange" not in get_executed_plan(toxicity.drop_toxic(corpus_df, model))


def test_scores_equal_prior_without_labelled_positives(spark):
    assert train_model(spark, [], ["some text"], 0.1).scores(
        ["", "grxk"]
    ) == pytest.approx(0.1)


def test_pu_risk_matches_supervised_risk():
    positives = np.array([2.0, -1.0])
    negatives = np.array([-3.0, 0.5, -1.0, -2.0, 1.0, -4.0])
    margins = np.concatenate([positives, positives, negatives])
    is_labelled = np.arange(10) < 2
    risk, gradient = non_negative_risk(margins, is_labelled, prior=0.25)
    assert risk == pytest.approx(
        (sigmoid(-positives).sum() + sigmoid(negatives).sum()) / 8
    )
    perturbed_risks = [
        non_negative_risk(margins + step, is_labelled, 0.25)[0]
        for step in np.eye(10) * 1e-7
    ]
    assert (np.array(perturbed_risks) - risk) * 1e7 == pytest.approx(gradient, abs=1e-6)


def test_negative_risk_term_is_clamped_with_zero_gradient():
    overfit_margins = np.array([3.0, -3.0, -3.0])
    risk, gradient = non_negative_risk(
        overfit_margins, np.array([True, False, False]), prior=0.5
    )
    assert risk == pytest.approx(0.5 * sigmoid(np.array(-3.0)))
    assert np.sign(gradient).tolist() == [-1, 0, 0]
