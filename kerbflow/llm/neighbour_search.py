"""Greedy beam search for nearest neighbours over the graph built by `neighbour_graph`.

Each query keeps a beam of its top-scoring nodes. Each hop fetches the neighbours of the best
unvisited nodes and scores them on the shards that store them. Queries are sent to the indexed
vectors, so a request needs only a slot per candidate, and only candidates that meet the query's
score threshold are returned. A query finishes once it has visited its whole beam, and can be
resumed with a wider one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm import arrays, frames, parcels
from kerbflow.llm.neighbour_graph import (
    NO_NEIGHBOUR,
    Blocks,
    NeighbourIndex,
    to_matrix,
    filter_valid_vectors,
)
from kerbflow.llm.parcels import Messages
from kerbflow.session import settled

BEAM_WIDTH = 192
QUERIES_PER_BLOCK = 128
# Maximum number of nodes that a query visits in one hop.
MAX_NODES_PER_HOP = 512


class _Walk(NamedTuple):
    """Search state for one query: up to ``2 * beam`` candidates, in descending score order."""

    id: int
    vector: np.ndarray
    slots: np.ndarray
    scores: np.ndarray
    visited: np.ndarray

    def frontier(self, beam: int, stride: int) -> np.ndarray:
        """Return the beam positions of the next nodes to visit, at most ``stride`` of them."""
        return np.flatnonzero(~self.visited[:beam])[:stride]

    def floor(self, beam: int) -> float:
        """Return the score threshold below which candidates are pruned."""
        return self.scores[-1] if len(self.scores) >= 2 * beam else -np.inf

    def offered(self, slots: np.ndarray, scores: np.ndarray, beam: int) -> "_Walk":
        """Return a new state with the given candidates merged in. ``slots`` must be distinct."""
        is_new = ~np.isin(slots, self.slots, assume_unique=True)
        new_candidates = (slots[is_new], scores[is_new], np.zeros(is_new.sum(), bool))
        slots, scores, visited = parcels.concat_payloads([self[2:], new_candidates])
        top_indices = np.lexsort((slots, -scores))[: 2 * beam]
        return _Walk(
            self.id,
            self.vector,
            slots[top_indices],
            scores[top_indices],
            visited[top_indices],
        )


@dataclass(frozen=True)
class SearchState:
    """Search progress, stored as messages of query states with their query block as the sender."""

    index: NeighbourIndex
    state: DataFrame
    blocks: int


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int = 20,
    beam: int = BEAM_WIDTH,
    block_queries: int = QUERIES_PER_BLOCK,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    The score is the inner product of the original vectors in double precision, and ties go to the
    smaller id. A query starts from ``beam`` random nodes. If its id is in the index, it also starts
    from that row, which is excluded from its results. A wider beam increases recall, and a task
    holds the neighbours of up to ``MAX_NODES_PER_HOP * block_queries`` nodes.

    Queries that fail `filter_valid_vectors` or do not match the index dimension return no rows.
    Queries are deduplicated by id, and other columns are ignored. An empty index returns no rows.
    """
    beam = max(beam, k + 1)
    search_state = init_search(index, queries, beam, block_queries, id_col, vector_col)
    return rank_results(run_beam_search(search_state, beam), k)


def init_search(
    index: NeighbourIndex,
    queries: DataFrame,
    beam: int = BEAM_WIDTH,
    block_queries: int = QUERIES_PER_BLOCK,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> SearchState:
    """Seed each query with ``beam`` random entry points, plus its own node if its id is indexed."""
    valid_queries = filter_valid_vectors(queries, id_col, vector_col).filter(
        F.size("vector") == index.dimensions
    )
    indexed_df = index.rows.select("id", "slot", F.col("vector").alias("own"))
    nodes = index.rows.filter("id = node").orderBy(F.xxhash64("node"))
    entry_points = nodes.limit(beam).select("slot", "vector").toArrow()
    slots = entry_points["slot"].to_numpy()
    vectors = to_matrix(entry_points["vector"]).astype(float)

    def init_query_states(table: pa.Table) -> list[tuple]:
        states, table = [], table.sort_by("id")
        for row, vector in zip(
            table.drop_columns("vector").to_pylist(), to_matrix(table["vector"])
        ):
            state = _Walk(row["id"], vector, slots[:0], np.empty(0), np.empty(0, bool))
            if row["slot"] is not None:
                score = _compute_dot_products(np.array([row["own"]]), vector)
                state = state.offered(np.int32([row["slot"]]), score, beam)
            states.append(
                state.offered(slots, _compute_dot_products(vectors, vector), beam)
            )
        return list(map(tuple, states))

    cores = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(Blocks.of(valid_queries.count(), block_queries, cores).count, 1)
    block = F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
    assigned_df = valid_queries.join(indexed_df, "id", "left").withColumn(
        "block", block
    )
    return SearchState(
        index,
        settled(parcels.pack_blocks(assigned_df, init_query_states, num_blocks)),
        num_blocks,
    )


def run_beam_search(
    search_state: SearchState, beam: int, slack: int = 0
) -> SearchState:
    """Run hops until every query has at most ``slack`` unvisited nodes in its top ``beam``.

    Early hops visit fewer nodes because they replace most of the beam. Finished queries are
    routed to the sentinel block `NO_NEIGHBOUR` and excluded from later hops.
    """

    def resume_queries(block: int, mail: Messages) -> Messages:
        states = [
            state for _, payload in mail for state in _unpack_query_states(payload)
        ]
        return _route_query_states(
            block, sorted(states, key=lambda state: state.id), beam, slack
        )

    rerouted_df = search_state.state.withColumn("block", F.col("sender"))
    state_df = settled(
        parcels.shuffle_and_process([rerouted_df], resume_queries, search_state.blocks)
    )
    finished_dfs = []
    max_stride = min(beam // 2 + 1, MAX_NODES_PER_HOP)
    stride = max_stride // 4 + 1
    while True:
        finished_dfs.append(state_df.filter(F.col("block") == NO_NEIGHBOUR))
        active_df = state_df.filter(F.col("block") != NO_NEIGHBOUR)
        if active_df.isEmpty():
            return SearchState(
                search_state.index,
                reduce(DataFrame.union, finished_dfs),
                search_state.blocks,
            )
        state_df = settled(
            _run_hop(
                SearchState(search_state.index, active_df, search_state.blocks),
                beam,
                slack,
                stride,
            )
        )
        stride = min(2 * stride, max_stride)


def rank_results(search_state: SearchState, k: int) -> DataFrame:
    """Return each query's top ``k`` rows. Only a node's ``k + 1`` smallest ids can win a tie."""

    def extract_top_nodes(batches: frames.Batches) -> Iterator[list]:
        for _, _, payload in parcels.deserialize_messages(batches):
            top_nodes = (
                (s.id, s.vector.astype(float), s.slots[: k + 1])
                for s in _unpack_query_states(payload)
            )
            yield list(zip(*top_nodes))

    cores = search_state.state.sparkSession.sparkContext.defaultParallelism
    schema = "query_id long, asked array<double>, slots array<int>"
    top_nodes_df = frames.map_partitions(
        search_state.state.coalesce(cores), extract_top_nodes, schema
    )
    candidates_df = top_nodes_df.select(
        "query_id", "asked", F.explode("slots").alias("slot")
    )
    products = F.zip_with("asked", "vector", lambda x, y: x * y)
    score = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).alias("score")
    indexed_df = search_state.index.rows
    scored_df = candidates_df.join(indexed_df.filter("id = node"), "slot").select(
        "query_id", "node", score
    )

    rank_in_node = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    node_rows_df = (
        indexed_df.select("id", "node")
        .withColumn("turn", rank_in_node)
        .filter(F.col("turn") <= k + 1)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked_df = (
        scored_df.join(node_rows_df, "node")
        .filter("id != query_id")
        .withColumn("rank", rank)
    )
    return ranked_df.filter(F.col("rank") <= k).selectExpr(
        "query_id", "rank", "id AS vec_id", "score"
    )


def _run_hop(
    search_state: SearchState, beam: int, slack: int, stride: int
) -> DataFrame:
    """Visit up to ``stride`` nodes per query and merge their best neighbours into its beam."""
    index = search_state.index
    shards = search_state.index.shards

    def select_frontiers(block: int, payload: list[tuple]) -> Messages:
        states = _unpack_query_states(payload)
        frontiers = [state.slots[state.frontier(beam, stride)] for state in states]
        min_scores = np.array([state.floor(beam) for state in states])
        yield block, (
            np.stack([state.vector for state in states]),
            min_scores,
            frontiers,
        )

    def request_neighbours(_: int, payload: list[tuple]) -> Messages:
        frontiers = [
            state.slots[state.frontier(beam, stride)]
            for state in _unpack_query_states(payload)
        ]
        return parcels.split_by_block(
            shards.size, _deduplicate_slots(np.concatenate(frontiers))
        )

    adjacency_df = parcels.fetch_block_rows(
        index.links,
        parcels.map_blocks(search_state.state, request_neighbours),
        shards.count,
    )
    frontiers_df = parcels.map_blocks(search_state.state, select_frontiers)
    requests_df = parcels.shuffle_and_process(
        [frontiers_df, adjacency_df],
        partial(_request_scores, shards),
        search_state.blocks,
    )
    candidates_df = parcels.shuffle_and_process(
        [index.vectors, requests_df], _score_candidates, shards.count
    )
    advance = partial(_advance_beams, shards, beam, slack, stride)
    return parcels.shuffle_and_process(
        [search_state.state, candidates_df], advance, search_state.blocks
    )


def _request_scores(shards: Blocks, _: int, mail: Messages) -> Messages:
    """Send each shard the queries with candidates in it, and those candidates' local positions."""
    _, (vectors, min_scores, frontiers) = next(mail)
    (adjacency,) = parcels.concat_payloads(payload for _, payload in mail)
    frontier_slots = _deduplicate_slots(np.concatenate(frontiers))
    requests_by_shard: dict[int, dict[int, np.ndarray]] = {}
    for query_index, frontier in enumerate(frontiers):
        candidate_slots = _deduplicate_slots(
            adjacency[np.searchsorted(frontier_slots, frontier)]
        )
        for shard, (positions,) in parcels.split_by_block(shards.size, candidate_slots):
            requests_by_shard.setdefault(shard, {})[query_index] = positions
    for shard, requests in requests_by_shard.items():
        query_indices = np.array(list(requests))
        counts = np.array(list(map(len, requests.values())))
        positions = np.concatenate(list(requests.values())).astype(
            np.min_scalar_type(shards.size)
        )
        yield shard, (
            query_indices,
            vectors[query_indices],
            min_scores[query_indices],
            counts,
            positions,
        )


def _score_candidates(_: int, mail: Messages) -> Messages:
    """Score each query block's candidates and return those that meet their query's threshold."""
    vectors = next(mail)[1].astype(float)
    for block, (query_indices, queries, min_scores, counts, positions) in mail:
        positions_by_query = np.split(positions, np.cumsum(counts))
        scores = np.concatenate(
            [
                _compute_dot_products(vectors.take(candidates, axis=0), query)
                for query, candidates in zip(queries, positions_by_query)
            ]
        )
        selected = np.flatnonzero(~(scores < np.repeat(min_scores, counts)))
        ends = np.searchsorted(selected, np.cumsum(counts))
        yield block, (query_indices, ends, positions[selected], scores[selected])


def _advance_beams(
    shards: Blocks, beam: int, slack: int, stride: int, block: int, mail: Messages
) -> Messages:
    """Mark each query's frontier as visited and merge in the scored candidates from the shards."""
    states = _unpack_query_states(next(mail)[1])
    candidates_by_query = [[(state.slots[:0], state.scores[:0])] for state in states]
    for shard, (query_indices, ends, positions, scores) in mail:
        slots = positions.astype(np.int32) + shard * shards.size
        for query_index, start, end in zip(query_indices, [0, *ends], ends):
            candidates_by_query[query_index].append(
                (slots[start:end], scores[start:end])
            )

    updated_states = []
    for state, candidates in zip(states, candidates_by_query):
        state.visited[state.frontier(beam, stride)] = True
        updated_states.append(state.offered(*parcels.concat_payloads(candidates), beam))
    return _route_query_states(block, updated_states, beam, slack)


def _route_query_states(
    block: int, states: list[_Walk], beam: int, slack: int
) -> Messages:
    states_by_destination: dict[int, list[tuple]] = {}
    for state in states:
        destination = block if len(state.frontier(beam, beam)) > slack else NO_NEIGHBOUR
        states_by_destination.setdefault(destination, []).append(tuple(state))
    yield from states_by_destination.items()


def _unpack_query_states(payload: list[tuple]) -> list[_Walk]:
    """Rebuild query states, serialized as plain tuples because executors may lack this package."""
    return [_Walk(*fields) for fields in payload]


def _deduplicate_slots(slots: np.ndarray) -> np.ndarray:
    slots = np.sort(slots, axis=None)
    return slots[arrays.run_start_mask(slots) & (slots != NO_NEIGHBOUR)]


def _compute_dot_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute dot products row by row, so that a score does not depend on the other rows."""
    return np.vecdot(vectors, query.astype(float))
