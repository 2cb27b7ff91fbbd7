"""Tests for benchmark decontamination against the reference implementation."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm import decontamination, queries
from kerbflow.llm.texts import NOT_ALPHANUMERIC, TextBatch, WordBatch
from tests.compare import row_multiset, collect_by_key
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    conflicting_columns_preserved,
    get_physical_plan,
    prose,
    read_sample_column,
    with_conflicting_columns,
)
from tests.rows import make_df


def make_benchmark(spark, pairs):
    rows = [{"item_id": item_id, "text": text} for item_id, text in pairs]
    return make_df(spark, "item_id long, text string", rows)


@pytest.mark.parametrize(
    "max_broadcast_bytes", [2**20, 400], ids=["one share", "several shares"]
)
def test_contamination_matches_reference(spark, max_broadcast_bytes):
    rng = random.Random(1)
    items = [(item_id, prose(rng, rng.randint(3, 12), 5)) for item_id in range(40)]
    items += [
        *enumerate(EDGE_CASE_TEXTS, 50),
        items[0],
        (None, "w1 w1"),
        (60, items[1][1].upper()),
    ]
    texts = [
        prose(rng, rng.randrange(30), 5).replace(" w0", ",-W0") for _ in range(200)
    ]
    texts = dict(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, "ÜNÏ ÇÖDÉ 日本語 🙂", prose(rng, 200_000, 12)]
        )
    )
    result_df = decontamination.mark_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        5,
        max_broadcast_bytes,
    )
    assert collect_by_key(
        result_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == plain.find_contamination(texts, items, 5)
    assert "Exchange" not in get_physical_plan(result_df)


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = with_conflicting_columns(
        make_benchmark(spark, [(10, "Two plus two?"), (9, "plus two is four")])
    )
    contaminated = "Ünd so: TWO plus two, is four! Then two plus two"
    rows = [
        (1, contaminated),
        (1, contaminated),
        (None, None),
        (2, "two plus"),
        (3, "two is"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "n_hit", "item_ids", "clean_text"
    )
    results = decontamination.mark_contamination(
        docs_df, benchmark_df, window=3
    ).collect()
    assert [row.clean_text for row in results] == ["Ünd so: ! Then "] * 2 + [
        None,
        "two plus",
        "two is",
    ]
    assert (results[0].item_ids, results[0].hit_spans) == (
        ["10", "9"],
        [(2, 7), (8, 11)],
    )
    assert conflicting_columns_preserved(results)

    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df, window=3)
    assert clean_df.columns == docs_df.columns
    assert row_multiset(clean_df, "doc_id", "n_hit") == {
        (doc_id, "mine"): 1 for doc_id in (None, 2, 3)
    }


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        WordBatch, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    index = decontamination._build_benchmark_index(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 2
    )
    words = WordBatch(TextBatch(pa.array(["a d", "x c d"])), NOT_ALPHANUMERIC)
    ((_, doc_indices, starts, _),) = decontamination._find_verified_hits(words, index)
    assert (doc_indices.tolist(), starts.tolist()) == ([1], [1])


def test_handles_empty_inputs(spark):
    docs_df = make_documents(spark, {1: "a b"})
    benchmark_df = make_benchmark(spark, [(1, "a b")])
    assert (
        decontamination.mark_contamination(docs_df.limit(0), benchmark_df).collect()
        == []
    )
    clean_df = decontamination.mark_contamination(docs_df, benchmark_df.limit(0))
    assert row_multiset(clean_df, "n_words", "n_hit", "clean_text") == {
        (2, 0, "a b"): 1
    }


def test_benchmark_overlap_query_reports_every_document(spark, samples):
    texts = read_sample_column(samples, "documents", "doc_id", "text")
    items = read_sample_column(samples, "benchmark", "item_id", "text").items()
    result_df = queries.benchmark_overlap(spark, str(samples / "sf0.01"))
    assert collect_by_key(result_df, *result_df.columns) == {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, item_ids) in plain.find_contamination(
            texts, items
        ).items()
    }
