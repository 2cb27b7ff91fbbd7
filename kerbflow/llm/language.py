"""Language identification with a byte-level bidirectional GRU.

The network classifies every byte of a text, and the per-byte probabilities are averaged over the
document. It is trained on a bounded sample and has about 30,000 parameters, which are serialized
with the task closure. Inference requires no shuffle.

Texts are processed in consecutive windows of `WINDOW_BYTES`, resetting the hidden state for each.
No text is truncated, and task memory does not depend on the length or skew of the texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import arrays, gru
from kerbflow.llm.frames import (
    Batches,
    rebatch_by_size,
    text_or_empty,
    with_computed_columns,
)
from kerbflow.llm.sampling import sample_texts, text_fingerprint_columns
from kerbflow.llm.texts import TextBatch

UNDETERMINED = "und"
WINDOW_BYTES = 96
TRAINING_BATCH_SIZE = 64
# Windows per batch, sized so that the arrays for one time step fit in the CPU cache.
INFERENCE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """The language labels in alphabetical order, and the classifier weights."""

    languages: list[str]
    weights: gru.Weights


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 1000,
    max_sample_bytes: int = 2**24,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit on at most ``rows_per_language`` texts per language and ``max_sample_bytes`` in total.

    Each step samples windows at random offsets in random texts, uniformly across languages. Rows
    with a null language or no letters are ignored, and duplicate texts count once. If no rows
    remain, the model predicts `UNDETERMINED` for every text.
    """
    docs_with_letters = docs.filter(text_or_empty(text_col).rlike(r"\p{L}"))
    labelled = docs_with_letters.select(
        F.col(lang_col).cast("string").alias("label"),
        *text_fingerprint_columns(text_col)
    )
    sample, _ = sample_texts(
        docs, text_col, labelled, rows_per_language, max_sample_bytes
    )

    languages = sorted(sample)
    rng = np.random.default_rng(seed)
    weights = gru.init_weights(units, max(len(languages), 1), rng)
    if len(languages) > 1:
        batches = _generate_training_batches(
            [sample[language] for language in languages], rng
        )
        gru.train(weights, batches, np.linspace(0.03, 0.002, steps).tolist())
    return LanguageModel(languages, weights)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add language prediction columns computed from each document's full text.

    - ``lang_pred``: the most likely language, with ties broken alphabetically;
    - ``score``: its probability;
    - ``lang_share``: the fraction of bytes classified as that language, which is low in mixed texts.

    A text that is null, empty or has no letters gets `UNDETERMINED` and zero scores. Predictions
    depend only on the text, so duplicate rows get the same result.
    """
    labels = np.array([*model.languages, UNDETERMINED])

    def kernel(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_size(batches):
            mean_probs, byte_fractions = _pool_predictions(
                model.weights, TextBatch(batch["text"])
            )
            is_classifiable = arrays.to_numpy_columns(batch, "lettered")[0] & bool(
                model.languages
            )
            predictions = mean_probs.argmax(axis=1)
            scores = (
                is_classifiable * metric[np.arange(len(predictions)), predictions]
                for metric in (mean_probs, byte_fractions)
            )
            yield [labels[np.where(is_classifiable, predictions, -1)], *scores]

    text = text_or_empty(text_col)
    schema = "lang_pred string, score double, lang_share double"
    return with_computed_columns(
        docs, kernel, schema, text=text, lettered=text.rlike(r"\p{L}")
    )


def _pool_predictions(weights: gru.Weights, texts: TextBatch) -> np.ndarray:
    """Return, per text, each language's mean probability and the fraction of bytes assigned to it."""
    window_counts = -(-texts.lengths // WINDOW_BYTES)
    doc_indices = arrays.lengths_to_parent_indices(window_counts)
    remaining_bytes = texts.lengths[doc_indices] - WINDOW_BYTES * arrays.concat_ranges(
        0, window_counts
    )
    windows = np.full((len(doc_indices), WINDOW_BYTES), gru.PAD, np.int16)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = np.frombuffer(
        texts.data, np.uint8
    )

    totals = np.zeros((2, len(window_counts), len(weights.bias)))
    for start in range(0, len(doc_indices), INFERENCE_BATCH_SIZE):
        batch_slice = slice(start, start + INFERENCE_BATCH_SIZE)
        byte_probs = gru.predict_probabilities(weights, windows[batch_slice].T)
        is_top_class = (byte_probs == byte_probs.max(axis=1, keepdims=True)) & (
            byte_probs > 0
        )
        for total, values in zip(totals, (byte_probs, is_top_class)):
            np.add.at(
                total, doc_indices[batch_slice], values.sum(axis=0, dtype=np.float32).T
            )
    return totals / np.maximum(totals.sum(axis=2, keepdims=True), 1e-9)


def _generate_training_batches(
    texts: list[list[bytes]], rng: np.random.Generator
) -> Iterator[tuple]:
    """Yield batches of windows and labels indefinitely, truncating some to simulate short texts."""
    while True:
        labels = rng.integers(len(texts), size=TRAINING_BATCH_SIZE)
        symbols = np.full((WINDOW_BYTES, TRAINING_BATCH_SIZE), gru.PAD, np.int16)
        for column, language in enumerate(labels):
            text = texts[language][rng.integers(len(texts[language]))]
            length = min(len(text), WINDOW_BYTES, rng.integers(1, 4 * WINDOW_BYTES))
            start = rng.integers(len(text) - length + 1)
            symbols[:length, column] = np.frombuffer(text, np.uint8, length, start)
        yield symbols, labels
