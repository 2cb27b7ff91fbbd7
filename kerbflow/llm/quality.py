"""Compression-based document quality classifier.

One Zstandard dictionary is trained on texts labelled good and another on texts labelled bad. A
document similar to the good texts compresses better with the first. The difference in compressed
size, normalised by document size, is converted to a probability by a logistic regression fitted on
labelled texts held out from dictionary training.

Highly repetitive text compresses to almost nothing with either dictionary, so the difference
carries little signal. The compression ratio without a dictionary is therefore also a feature.

Fitting uses a bounded sample. Scoring compresses each text in full and requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.frames import (
    Batches,
    rebatch_by_size,
    text_or_empty,
    with_computed_columns,
)
from kerbflow.llm.sampling import sample_texts, text_fingerprint_columns

BAD, GOOD = 0, 1
COMPRESSION_LEVEL = 3
RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class QualityModel:
    """The per-class compression dictionaries and the calibration weights."""

    bad_dictionary: bytes
    good_dictionary: bytes
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4000,
    max_sample_bytes: int = 2**25,
    dictionary_bytes: int = 2**16,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the classifier on the documents that ``labels`` marks as good (1) or bad (0).

    Samples at most ``rows_per_label`` full texts per class and ``max_sample_bytes`` in total. Half
    of the sample trains the dictionaries. The other half is used for calibration, reweighted to
    match the class proportions among all labelled texts.

    Other labels, null IDs and empty texts are ignored, and duplicate texts count once. A text with
    both labels counts towards both classes. If either class has fewer than two texts, the model
    predicts the smoothed fraction of good texts, which is 0.5 when there are no labels.
    """
    doc_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    fingerprints = docs.select(
        F.col(id_col).alias("id"), *text_fingerprint_columns(text_col)
    )
    labelled = fingerprints.join(
        doc_labels.filter(F.col("label").isin(BAD, GOOD)).distinct(), "id"
    )
    sample, totals = sample_texts(
        docs, text_col, labelled, rows_per_label, max_sample_bytes
    )
    bad_texts = sample.get(BAD, [])
    good_texts = sample.get(GOOD, [])
    if min(len(bad_texts), len(good_texts)) < 2:
        log_odds = np.log((totals.get(GOOD, 0) + 1) / (totals.get(BAD, 0) + 1))
        return QualityModel(b"", b"", np.array([0, 0, 0, log_odds]))

    dictionaries = [
        _train_dictionary(texts[::2], dictionary_bytes)
        for texts in (bad_texts, good_texts)
    ]
    counts = np.array([len(bad_texts[1::2]), len(good_texts[1::2])])
    class_priors = np.array([totals[BAD], totals[GOOD]]) / (totals[BAD] + totals[GOOD])
    weights = _fit_logistic_regression(
        _Compressors(*dictionaries).features(bad_texts[1::2] + good_texts[1::2]),
        targets=np.repeat([BAD, GOOD], counts),
        importance=np.repeat(class_priors * counts.sum() / counts, counts),
    )
    return QualityModel(*dictionaries, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is of good quality.

    Null and empty texts score 0. Scores depend only on the text, so duplicates get the same score.
    """

    def score_batches(batches: Batches) -> Iterator[list]:
        compressors = _Compressors(model.bad_dictionary, model.good_dictionary)
        for batch in rebatch_by_size(batches):
            texts = batch["text"].cast(pa.binary()).tolist()
            scores = _sigmoid(compressors.features(texts) @ model.weights)
            yield [np.where([bool(text) for text in texts], scores, 0.0)]

    return with_computed_columns(
        docs, score_batches, "score double", text=text_or_empty(text_col)
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, leaving their columns unchanged."""
    scored = score_quality(
        docs.select(F.struct("*").alias("row")), model, f"row.{text_col}"
    )
    return scored.filter(F.col("score") >= min_score).select("row.*")


class _Compressors:
    """Zstandard compressors using the bad dictionary, the good dictionary and no dictionary."""

    def __init__(self, bad_dictionary: bytes, good_dictionary: bytes) -> None:
        self.compressors = [
            zstandard.ZstdCompressor(
                level=COMPRESSION_LEVEL,
                dict_data=(
                    zstandard.ZstdCompressionDict(dictionary) if dictionary else None
                ),
                write_content_size=False,
                write_dict_id=False,
            )
            for dictionary in (bad_dictionary, good_dictionary, b"")
        ]

    def features(self, texts: Sequence[bytes]) -> np.ndarray:
        """Build the feature matrix, with one row per text.

        Columns are the compressed size difference per raw byte and per compressed byte, the log
        compression ratio without a dictionary, and an intercept.
        """
        bad_sizes, good_sizes, baseline_sizes = (
            np.array([len(compressor.compress(text)) for text in texts])
            for compressor in self.compressors
        )
        raw_sizes = np.maximum([len(text) for text in texts], baseline_sizes)
        size_diff = bad_sizes - good_sizes
        columns = [
            size_diff / raw_sizes,
            size_diff / baseline_sizes,
            np.log(baseline_sizes / raw_sizes),
            np.ones(len(texts)),
        ]
        return np.column_stack(columns)


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw texts if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, texts, k=256, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-size:]


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, importance: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using Newton's method with step halving."""
    penalty = RIDGE_PENALTY * features.var(axis=0) + 1e-9

    def loss(weights: np.ndarray) -> float:
        margins = (2 * targets - 1) * (features @ weights)
        return importance @ np.logaddexp(0, -margins) + penalty @ weights**2 / 2

    weights = np.zeros(features.shape[1])
    for _ in range(50):
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (importance * (scores - targets)) + penalty * weights
        hessian = (
            features.T * importance * scores * (1 - scores)
        ) @ features + np.diag(penalty)
        step = np.linalg.lstsq(hessian, gradient)[0]
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
