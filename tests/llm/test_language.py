"""Tests for the GRU model and language identification."""

import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.llm import gru, language, queries
from tests.compare import row_multiset
from tests.llm.corpus import (
    make_documents,
    conflicting_columns_preserved,
    read_sample_column,
    with_conflicting_columns,
)


def generate_synthetic_text(rng, alphabet, approx_length):
    """Generate text whose words cycle through the alphabet from random start offsets."""
    words = (
        (alphabet * 3)[rng.randrange(4) :][: rng.randint(3, 8)]
        for _ in range(approx_length // 6)
    )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two languages that share an alphabet and differ only in letter order."""
    rng = random.Random(1)
    texts = {
        doc_id: generate_synthetic_text(rng, ("abcd", "dcba")[doc_id % 2], 200)
        for doc_id in range(60)
    }
    lang = F.expr(
        "if(doc_id < 58, array('up', 'down')[doc_id % 2], if(doc_id > 59, 'x', NULL))"
    )
    docs_df = make_documents(spark, texts | {60: None, 61: "12 34"}).withColumn(
        "lang", lang
    )
    return language.fit_language_model(
        with_conflicting_columns(docs_df, "label"), steps=80
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.init_weights(4, 3, rng))
    )
    symbols = rng.integers(0, 5, (7, 4))
    labels = np.array([0, 1, 2, 1])
    symbols[3:, 0] = gru.PAD

    def compute_loss():
        label_probs = gru.predict_probabilities(weights, symbols)[
            :, labels, np.arange(4)
        ]
        return -np.log(label_probs[symbols != gru.PAD]).mean()

    for param, gradient in zip(
        weights, gru.compute_gradients(weights, symbols, labels)
    ):
        for i in rng.choice(np.flatnonzero(gradient), 25):
            base_loss = compute_loss()
            param.flat[i] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient.flat[i], abs=1e-5
            )
            param.flat[i] -= 1e-7


def test_predictions_are_bidirectional_and_ignore_padding():
    weights = gru.init_weights(8, 2, np.random.default_rng(0))
    unpadded = gru.predict_probabilities(
        weights, np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]]).T
    )
    assert len(set(unpadded[1, 0])) == 3
    padded = gru.predict_probabilities(
        weights, np.array([[1, 2, 3, gru.PAD, gru.PAD]]).T
    )
    np.testing.assert_allclose(padded[:3, :, 0], unpadded[:, :, 0], rtol=1e-5)
    assert not padded[3:].any()


def test_predicts_language_of_held_out_documents(spark, samples):
    labels = read_sample_column(samples, "documents", "doc_id", "lang")
    results = queries.document_languages(spark, str(samples / "sf0.01")).collect()
    assert len(results) == len(labels)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in results
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in results if row.held_out]
        )
        > 0.98
    )


def test_labels_edge_case_rows_and_pools_over_full_text(spark, model):
    rng = random.Random(2)
    up_text = generate_synthetic_text(rng, "abcd", 100)
    mixed_text = generate_synthetic_text(
        rng, "abcd", 200_000
    ) + generate_synthetic_text(rng, "dcba", 600_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 + 3! 🙂"),
        (None, up_text),
        (None, up_text),
        (4, mixed_text),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "score", "lang_pred", "lettered"
    )
    results = language.identify_language(docs_df, model).collect()
    assert model.languages == ["down", "up"] and conflicting_columns_preserved(results)
    assert [row.lang_pred for row in results] == [
        "und",
        "und",
        "und",
        "up",
        "up",
        "down",
    ]
    assert [row.score for row in results] == pytest.approx(
        [0, 0, 0, 1, 1, 0.75], abs=0.05
    )
    assert results[-1].lang_share == pytest.approx(0.75, abs=0.02)


def test_model_without_training_labels_predicts_undetermined(spark, model):
    empty_df = make_documents(spark, []).withColumn("lang", F.lit("en"))
    assert language.identify_language(empty_df, model).collect() == []
    labelled_df = language.identify_language(
        make_documents(spark, {1: "text"}), language.fit_language_model(empty_df)
    )
    assert row_multiset(labelled_df, "lang_pred", "score") == {("und", 0): 1}


def test_tie_resolves_to_first_language(spark, model):
    uniform_model = language.LanguageModel(
        ["a", "b"], gru.Weights(*map(np.zeros_like, model.weights))
    )
    labelled_df = language.identify_language(
        make_documents(spark, {1: "text"}), uniform_model
    )
    assert row_multiset(labelled_df, "lang_pred", "score") == {("a", 0.5): 1}
