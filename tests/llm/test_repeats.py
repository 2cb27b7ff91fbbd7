"""Tests for word- and byte-level substring deduplication against brute-force references."""

import random
from hashlib import sha256

import pytest

from kerbflow.llm import anchors, frames, queries, suffix_sort
from kerbflow.llm.substrings import remove_repeated_passages
from kerbflow.llm.suffixes import remove_repeated_bytes
from tests.compare import row_multiset, collect_by_key
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    conflicting_columns_preserved,
    prose,
    read_sample_column,
    with_conflicting_columns,
)
from tests.settings import configured


@pytest.fixture(scope="module")
def repetitive():
    """Build a corpus of exact and near duplicates and periodic texts; a third share a passage."""
    rng = random.Random(1)
    shared_passage = prose(rng, 60)
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(150):
        base_text = prose(rng, rng.randrange(150), rng.choice([2, 5000]))
        excerpt = shared_passage[rng.randrange(150) :][: rng.randrange(400)]
        texts += [
            base_text,
            apply_random_edits(rng, base_text, rng.randrange(4)),
            f"{prose(rng, 9)}\n{excerpt} é{base_text[:50]}",
        ]
    texts += ["a" * length for length in (199, 200)] + [
        "b" * 201,
        "é" * 150,
        "ab " * 20,
        "cd " * 21,
    ]
    texts += [
        (prose(rng, period) + " ") * (3 + 60 // period) for period in range(1, 45)
    ]
    texts += ["x" * 300_000, "y " * 50_000, prose(rng, 120_000) + f" {shared_passage}"]
    rng.shuffle(texts)
    return dict(enumerate(texts, -50))


@pytest.fixture(params=["as set", "mostly crowds"])
def spread_docs(request, spark, repetitive, monkeypatch):
    if request.param == "mostly crowds":
        monkeypatch.setattr(anchors, "CROWD_IN_BATCH", 2)
        monkeypatch.setattr(anchors, "CROWD", 2)
        monkeypatch.setattr(anchors, "ROUTING_BITS", 6)
        monkeypatch.setattr(frames, "SLICE_BYTES", 5000)
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    with configured(spark, spark_conf):
        yield make_documents(spark, repetitive).repartition(3)


def test_passage_deduplication_matches_reference(repetitive, spread_docs):
    actual = collect_by_key(
        remove_repeated_passages(spread_docs),
        "doc_id",
        "n_words",
        "n_removed",
        "kept_text",
    )
    assert actual == plain.without_repeated_passages(repetitive)


def test_byte_deduplication_matches_reference(repetitive, spread_docs):
    deduped_df = remove_repeated_bytes(spread_docs).selectExpr(
        "*", "size(removed_spans) AS runs"
    )
    actual = collect_by_key(
        deduped_df, "doc_id", "n_bytes", "n_removed", "runs", "kept_bytes"
    )
    assert actual == plain.without_repeated_bytes(repetitive)


def test_passage_shared_by_all_documents_does_not_skew_partitions(spark, monkeypatch):
    original_gather = anchors.gather_stretches
    partition_sizes = []

    def gather_spy(*args):
        spans_df = original_gather(*args)
        partition_sizes.extend(
            row_multiset(spans_df.selectExpr("spark_partition_id()")).values()
        )
        return spans_df

    monkeypatch.setattr(anchors, "gather_stretches", gather_spy)
    passage = prose(random.Random(2), 20)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        deduped_df = remove_repeated_passages(
            make_documents(spark, dict.fromkeys(range(3000), passage))
        )
    assert row_multiset(deduped_df, "n_removed") == {0: 1, 20: 2999}
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_keeps_first_passage_occurrence_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c d"),
        (2, "x a  b\nc y"),
        (2, "x a  b\nc y"),
        (1, "p q"),
        (3, "r p q r p q r"),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "n_words", "kept_text"
    )
    actual = remove_repeated_passages(docs_df, min_words=3, seed_words=2).collect()
    assert conflicting_columns_preserved(actual) and len(actual) == len(rows)
    assert {row.doc_id: (row.kept_text, row.removed_spans) for row in actual} == {
        None: ("d", [(0, 3)]),
        2: ("x a b c y", []),
        1: ("p q", []),
        3: ("r p q", [(3, 7)]),
    }


def test_byte_matches_include_duplicate_rows_and_respect_document_boundaries(spark):
    rows = [
        (1, "said twice"),
        (1, "said twice"),
        (None, "<12345678>"),
        (None, "12345678!"),
    ]
    rows += [(2, "abcd"), (3, "efgh"), (4, "abcdefgh")]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "n_bytes", "kept_bytes"
    )
    actual = remove_repeated_bytes(docs_df, min_bytes=8, anchor_bytes=8).collect()
    assert conflicting_columns_preserved(actual)
    assert sorted(row.kept_bytes for row in actual) == [
        b"",
        b"",
        b"!",
        b"<>",
        b"abcd",
        b"abcdefgh",
        b"efgh",
    ]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_handles_empty_input_and_null_or_empty_text(spark, remove):
    assert remove(make_documents(spark, [])).collect() == []
    assert row_multiset(
        remove(make_documents(spark, {1: None, 2: ""})), "n_removed"
    ) == {0: 2}


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\0\1\xff", bytes(range(256))], ids=len
)
def test_bucket_refinement_sorts_suffixes(alphabet, monkeypatch):
    monkeypatch.setattr(suffix_sort, "BATCH", 16)
    rng = random.Random(3)
    data = (
        bytes(rng.choices(alphabet, k=150)) * 3
        + bytes(rng.choices(alphabet, k=400))
        + b"z"
    )
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert suffix_sort.build_suffix_array(data, len(data)).tolist() == expected
    prefixes = [
        data[start : start + 40] for start in suffix_sort.build_suffix_array(data, 40)
    ]
    assert prefixes == sorted(prefixes)


def test_deduplication_queries_match_reference_for_all_documents(spark, samples):
    texts = read_sample_column(samples, "documents", "doc_id", "text")
    sample_dir = str(samples / "sf0.01")
    passages_df = queries.repeated_passages(spark, sample_dir)
    bytes_df = queries.repeated_bytes(spark, sample_dir)
    assert collect_by_key(passages_df, *passages_df.columns) == {
        doc_id: (*counts, sha256(deduped_text.encode()).hexdigest())
        for doc_id, (*counts, deduped_text) in plain.without_repeated_passages(
            texts
        ).items()
    }
    assert collect_by_key(bytes_df, *bytes_df.columns) == {
        doc_id: (*counts, sha256(deduped_bytes).hexdigest())
        for doc_id, (*counts, deduped_bytes) in plain.without_repeated_bytes(
            texts
        ).items()
    }
