"""Measure search recall against brute force, and widen the beam to reach a target recall."""

import logging
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm import frames
from kerbflow.llm.neighbour_graph import NeighbourIndex, to_matrix, filter_valid_vectors
from kerbflow.llm.neighbour_search import (
    BEAM_WIDTH,
    rank_results,
    init_search,
    run_beam_search,
)
from kerbflow.session import settled

log = logging.getLogger(__name__)

SAMPLE_QUERIES = 200


def search_to_recall(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int = 20,
    min_recall: float = 0.93,
    beam: int = BEAM_WIDTH,
    **columns: str,
) -> DataFrame:
    """Search, doubling the beam width until recall (see `measure_recall`) reaches ``min_recall``.

    The required width depends on the number and distribution of the vectors. If recall stops
    improving, the last result is returned with a warning, and the index needs a higher degree.

    The last few nodes of a beam take as many hops as all the others, so they are deferred until
    the width is final. Visiting them can only increase recall.
    """
    previous_recall, beam = -1.0, max(beam, k + 1)
    ground_truth_df = settled(
        _find_exact_neighbours(index, queries, k, SAMPLE_QUERIES, **columns)
    )
    search_state = init_search(index, queries, beam, **columns)
    while True:
        search_state = run_beam_search(search_state, beam, slack=beam // 16)
        recall = _compute_recall(ground_truth_df, rank_results(search_state, k))
        log.info("A beam of %d has a recall of at least %s", beam, recall)
        if recall is None or recall >= min_recall:
            break
        if recall <= previous_recall:
            log.warning("The recall stays at %.3f, below %.3f", recall, min_recall)
            break
        previous_recall, beam = recall, 2 * beam
    return settled(rank_results(run_beam_search(search_state, beam), k))


def measure_recall(
    index: NeighbourIndex,
    queries: DataFrame,
    results_df: DataFrame,
    k: int = 20,
    max_queries: int = SAMPLE_QUERIES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float | None:
    """Return the recall@k of ``results_df``, or None if there are no true neighbours.

    Up to ``max_queries`` queries, sampled by a hash of their id, are scored against every row of
    the index. Each batch of rows emits only its top candidates per query.
    """
    return _compute_recall(
        _find_exact_neighbours(index, queries, k, max_queries, id_col, vector_col),
        results_df,
    )


def _find_exact_neighbours(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    max_queries: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    valid_queries = filter_valid_vectors(queries, id_col, vector_col).filter(
        F.size("vector") == index.dimensions
    )
    sample = valid_queries.orderBy(F.xxhash64("id")).limit(max_queries).toArrow()
    query_ids = sample["id"].to_numpy()
    query_vectors = to_matrix(sample["vector"]).astype(float)

    def score_batches(batches: frames.Batches) -> Iterator[list]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            vectors = to_matrix(batch["vector"]).astype(float)
            for query_id, query in zip(query_ids, query_vectors):
                scores = np.vecdot(vectors, query)
                selected = np.flatnonzero(~(scores < np.sort(scores)[-k - 1 :][0]))
                top_indices = selected[
                    np.lexsort((ids[selected], -scores[selected]))[: k + 1]
                ]
                yield [
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[top_indices],
                ]

    candidates_df = frames.map_partitions(
        index.rows, score_batches, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    non_self_df = candidates_df.filter("query_id != vec_id")
    return non_self_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _compute_recall(ground_truth_df: DataFrame, results_df: DataFrame) -> float | None:
    join_keys = ["query_id", "vec_id"]
    joined_df = ground_truth_df.join(
        results_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return joined_df.agg(F.try_divide(F.count("hit"), F.count("*"))).first()[0]
