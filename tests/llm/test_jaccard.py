"""Tests for near-duplicate grouping against an all-pairs reference implementation."""

import random

import pytest

from kerbflow.llm import jaccard, queries, set_join
from kerbflow.llm.components import find_component_roots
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


def find_duplicate_groups(spark, texts, **options):
    groups_df = jaccard.group_near_duplicates(
        make_documents(spark, texts).repartition(3), **options
    )
    return collect_by_key(groups_df, "doc_id", "n_shingles", "component_id")


@pytest.mark.parametrize(
    ("percent", "length", "vocabulary", "crowd"),
    [
        (80, 5, 5000, set_join.CROWD),
        (80, 1, 60, 2),
        (80, 1, 60, 10**9),
        (50, 2, 25, 10**9),
    ],
)
def test_groups_match_all_pairs_reference(
    spark, monkeypatch, percent, length, vocabulary, crowd
):
    monkeypatch.setattr(set_join, "CROWD", crowd)
    rng = random.Random(percent + length)
    texts = list(EDGE_CASE_TEXTS)
    footer = prose(rng, 25)
    for _ in range(250):
        variants = [prose(rng, int(2 ** rng.uniform(0, 8)), vocabulary)]
        variants[0] += rng.choice(["", f" {footer}"])
        for _ in range(rng.randrange(5)):
            base_text = rng.choice(variants)
            variants.append(
                apply_random_edits(
                    rng, base_text, rng.randint(0, 2 + len(base_text) // (25 * length))
                )
            )
        texts += variants
    rng.shuffle(texts)
    texts = dict(enumerate(texts, -100))
    groups = find_duplicate_groups(
        spark, texts, threshold=percent / 100, shingle_words=length
    )
    assert groups == plain.find_near_duplicates(texts, percent, length)


def test_similarity_threshold_is_inclusive_at_every_set_size(spark):
    texts = {}
    for size in [*range(1, 120), 20_000]:
        for case_index, overlap in enumerate((4 * size, 4 * size - 1)):
            words = [f"{size}-{case_index}-{i}" for i in range(5 * size)]
            offset = (5 * size - overlap) // (1 + size % 2)
            texts |= {
                len(texts): " ".join(words[: overlap + offset]),
                len(texts) + 1: " ".join(words[offset:]),
            }
    components = {
        doc_id: result[1]
        for doc_id, result in find_duplicate_groups(
            spark, texts, shingle_words=1
        ).items()
    }
    assert components == {doc_id: doc_id - (doc_id % 4 == 1) for doc_id in texts}


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(3)
    original_verify = set_join._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(set_join, "_verified", count_and_verify)
    base_text = prose(rng, 200)
    texts = {
        doc_id: apply_random_edits(rng, base_text, doc_id % 4) for doc_id in range(2000)
    }
    assert {
        component for _, component in find_duplicate_groups(spark, texts).values()
    } == {0}
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_null_ids_and_duplicate_rows(spark):
    first, second, third = (prose(random.Random(seed), 50) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first.upper()),
        (7, f"{first}\tmore"),
        (5, second),
    ]
    rows += [(None, third), (1, None), (2, None), (3, " "), (3, " ")]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "component_id", "leads"
    )
    results = jaccard.group_near_duplicates(docs_df).collect()
    assert conflicting_columns_preserved(results) and len(results) == len(rows)
    expected = [(5, 4)] * 4 + [(5, 1), (None, 1), (1, 1), (2, 1), (3, 2), (3, 2)]
    actual = {
        (row.doc_id, row.text): (row.component_id, row.component_size)
        for row in results
    }
    assert actual == dict(zip(rows, expected))

    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        rows[:1] + rows[4:], 1
    )


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(spark, {}) == {}


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(200, 700)),
        (7, 7),
        (800, 800),
    ]
    roots = collect_by_key(
        find_component_roots(spark.createDataFrame(edges, "a long, b long")),
        "node",
        "root",
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 700), 900], 200
    )


def test_near_duplicate_query_groups_every_document(spark, samples):
    result_df = queries.near_duplicate_groups(spark, str(samples / "sf0.01"))
    expected = plain.find_near_duplicates(
        read_sample_column(samples, "documents", "doc_id", "text")
    )
    assert collect_by_key(result_df, "doc_id", "n_shingles", "component_id") == expected
