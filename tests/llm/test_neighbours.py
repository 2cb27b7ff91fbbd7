"""Tests for graph-based approximate nearest neighbour search against brute force."""

from math import inf, nan

import numpy as np
import pytest

from kerbflow.llm import queries
from kerbflow.llm.neighbour_graph import build_index
from kerbflow.llm.neighbour_recall import measure_recall, search_to_recall
from kerbflow.llm.neighbour_search import search
from tests.llm.corpus import read_sample_column, with_conflicting_columns
from tests.rows import make_df
from tests.traffic import measured


def make_embeddings(spark, pairs, element_type="float"):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]
    return make_df(spark, f"vec_id long, embedding array<{element_type}>", rows)


def collect_neighbours(result_df):
    neighbours_by_query = {}
    for row in result_df.orderBy("query_id", "rank").collect():
        neighbours_by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def compute_recall(neighbours_by_query, vectors, query_vectors):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    hits = []
    assert neighbours_by_query.keys() == query_vectors.keys()
    for query_id, neighbours in neighbours_by_query.items():
        scores = np.where(
            ids == query_id, -inf, matrix @ np.array(query_vectors[query_id], float)
        )
        exact_scores = dict(zip(ids, scores))
        assert [score for _, score in neighbours] == pytest.approx(
            [exact_scores[n] for n, _ in neighbours], 1e-12
        )
        hits += list(
            np.isin(ids[np.lexsort((ids, -scores))[:20]], [n for n, _ in neighbours])
        )
    return np.mean(hits)


def test_nearest_neighbours_query_meets_recall_target(spark, samples):
    vectors = read_sample_column(samples, "embeddings", "vec_id", "embedding", "sf0.1")
    neighbours = collect_neighbours(
        queries.nearest_neighbours(spark, str(samples / "sf0.1"))
    )
    assert (
        compute_recall(
            neighbours, vectors, {k: v for k, v in vectors.items() if k % 20 == 0}
        )
        >= 0.95
    )


def test_recall_with_many_blocks_varied_norms_duplicates_and_unseen_queries(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1560, 12)) * rng.uniform(0.5, 2, (1560, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix[:1500].tolist()))
    query_vectors = dict(enumerate(matrix[1440:].tolist(), 1440))
    index = build_index(
        make_embeddings(spark, vectors.items(), "double"), degree=12, block_nodes=150
    )
    assert index.nodes.count() == 1001
    assert index.nodes.selectExpr("max(size(neighbours))").first()[0] <= 24
    queries_df = make_embeddings(spark, query_vectors.items(), "double")
    result_df = search(index, queries_df, beam=40, block_queries=25)
    assert compute_recall(collect_neighbours(result_df), vectors, query_vectors) >= 0.95
    top_10_df = result_df.filter("rank <= 10")
    assert measure_recall(index, queries_df, top_10_df) == compute_recall(
        collect_neighbours(top_10_df), vectors, query_vectors
    )


def test_widens_beam_until_recall_target_is_met(spark, caplog):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(1500, 48)).tolist()))
    embeddings_df = make_embeddings(spark, vectors.items(), "double")
    with caplog.at_level("INFO", "kerbflow"):
        result_df = search_to_recall(
            build_index(embeddings_df, degree=8),
            embeddings_df.filter("vec_id < 20"),
            beam=32,
        )
    assert "A beam of 64" in caplog.text
    assert (
        compute_recall(
            collect_neighbours(result_df),
            vectors,
            {vec_id: vectors[vec_id] for vec_id in range(20)},
        )
        >= 0.93
    )


def test_vectors_are_not_shuffled_to_every_node_or_query_block(spark):
    matrix = np.random.default_rng(3).normal(size=(2000, 256))
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = make_embeddings(spark, vectors.items(), "double")
    with measured(spark) as build_metrics:
        index = build_index(embeddings_df, max_rounds=2, block_nodes=125)
    with measured(spark) as search_metrics:
        neighbours = collect_neighbours(
            search(index, embeddings_df.filter("vec_id < 64"), beam=96, block_queries=2)
        )
    assert (
        compute_recall(
            neighbours, vectors, {vec_id: vectors[vec_id] for vec_id in range(64)}
        )
        >= 0.9
    )
    assert build_metrics.shuffled_bytes < 16 * matrix.nbytes
    assert search_metrics.shuffled_bytes < 30 * matrix.nbytes


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [nan, 1], [inf, 1], [1, 1, 1]]
    rows = [
        (5, [1, 0]),
        (3, [1, 0]),
        (3, [1, 0]),
        (4, [1, 1]),
        (4, [2, 2]),
        (-1, [-1, 0]),
        (None, [9, 9]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)]),
        "vector",
        "score",
        "rank",
    )
    assert collect_neighbours(search(build_index(embeddings_df), embeddings_df)) == {
        -1: [(3, -1), (4, -1), (5, -1)],
        3: [(4, 1), (5, 1), (-1, -1)],
        4: [(3, 1), (5, 1), (-1, -1)],
        5: [(3, 1), (4, 1), (-1, -1)],
    }


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["empty", "one row"])
def test_search_without_candidates_returns_no_neighbours(spark, rows):
    index = build_index(make_embeddings(spark, rows))
    queries_df = make_embeddings(spark, [(1, [1.0])])
    result_df = search(index, queries_df)
    assert (
        collect_neighbours(result_df) == {}
        and measure_recall(index, queries_df, result_df) is None
    )
