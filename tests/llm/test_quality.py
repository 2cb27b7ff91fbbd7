"""Tests for the compression-based quality classifier and its training data sampling."""

import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.llm import quality, queries, sampling
from tests.compare import row_multiset, collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    conflicting_columns_preserved,
    prose,
    read_sample_column,
    with_conflicting_columns,
)
from tests.rows import make_df


def make_labels(spark, pairs):
    rows = [{"doc_id": doc_id, "quality": label} for doc_id, label in pairs]
    return make_df(spark, "doc_id long, quality int", rows)


def junk(chance, words):
    # Generate synthetic spam text.
    return " ".join(
        chance.choices(["BUY!!", "NOW!!", "$$$", "WIN", "FREE", "|"], k=words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = {
        doc_id: (junk, prose)[doc_id % 2](rng, rng.randint(20, 200))
        for doc_id in range(200)
    }
    labels = [(doc_id, doc_id % 2) for doc_id in texts] * 2 + [
        (None, 1),
        (0, None),
        (1, 7),
        (999, 0),
        (200, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts | {200: None, None: "no id"}), "label", "quality"
    )
    return quality.fit_quality_model(
        docs_df, with_conflicting_columns(make_labels(spark, labels), "text")
    )


def test_predicts_held_out_labels_with_calibrated_scores(spark, samples):
    labels = read_sample_column(samples, "labels", "doc_id", "quality", "sf0.1")
    scores_pdf = queries.quality_scores(spark, str(samples / "sf0.1")).toPandas()
    assert list(scores_pdf.held_out) == [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = (
        scores_pdf[scores_pdf.held_out]
        .assign(label=scores_pdf.doc_id.map(labels))
        .dropna()
    )
    recall = (
        (held_out_pdf.predicted == held_out_pdf.label)
        .groupby(held_out_pdf.label)
        .mean()
    )
    assert recall[1] > 0.99 and recall[0] > 0.9
    assert np.mean((held_out_pdf.score - held_out_pdf.label) ** 2) < 0.02


def test_held_out_labels_do_not_affect_scores(spark, samples, tmp_path):
    input_dir = samples / "sf0.01"
    labels_df = spark.read.parquet(str(input_dir / "labels.parquet"))
    flipped_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = spark.read.parquet(str(input_dir / "documents.parquet")).drop(
        "lang", "source"
    )
    docs_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    before_df, after_df = (
        queries.quality_scores(spark, str(path)) for path in (input_dir, tmp_path)
    )
    assert collect_by_key(after_df, "doc_id", "score") == pytest.approx(
        collect_by_key(before_df, "doc_id", "score")
    )


def test_scores_edge_case_rows_and_uses_full_text(spark, model):
    rng = random.Random(2)
    good_text = prose(rng, 150)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, good_text),
        (None, good_text),
        (9, f"{good_text} {junk(rng, 500_000)}"),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows), "score")
    results = quality.score_quality(docs_df, model).collect()
    scores = [row.score for row in results]
    assert (
        scores[:2] == [0, 0]
        and all(0 <= score <= 1 for score in scores)
        and conflicting_columns_preserved(results)
    )
    assert scores[-3] == scores[-2] > 0.5 > scores[-1]

    filtered_df = quality.drop_low_quality(
        docs_df.where("doc_id IS NULL OR doc_id IN (0, 1, 9)"), model
    )
    assert filtered_df.columns == docs_df.columns and row_multiset(
        filtered_df, "text", "score"
    ) == {(good_text, "mine"): 2}
    assert quality.score_quality(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, marks, score):
    docs_df = make_documents(spark, {1: "one text", 2: "another"})
    fitted_model = quality.fit_quality_model(docs_df, make_labels(spark, marks))
    assert list(
        row_multiset(quality.score_quality(docs_df, fitted_model), "score")
    ) == [pytest.approx(score)]


def test_sample_respects_row_and_byte_limits_without_truncating_texts(spark):
    texts = {
        doc_id: f"{doc_id:04}" * (25 if doc_id < 2000 else 250)
        for doc_id in range(2100)
    } | {-1: "x" * 9000}
    docs_df = make_documents(spark, texts)
    labelled_df = docs_df.select(
        (F.length("text") > 100).alias("label"),
        *sampling.text_fingerprint_columns("text"),
    )
    sample, totals = sampling.sample_texts(
        docs_df, "text", labelled_df, rows_per_label=30, max_bytes=10_000
    )
    assert totals == {False: 2000, True: 101}
    assert {label: len(sampled_texts) for label, sampled_texts in sample.items()} == {
        False: 30,
        True: 5,
    }
    assert {
        text.decode() for sampled_texts in sample.values() for text in sampled_texts
    } <= set(texts.values())
