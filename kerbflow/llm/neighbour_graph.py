"""Approximate inner-product k-NN graph, built with NN-descent (Dong et al., 2011).

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour. Each round shuffles
the vectors of a node's forward and reverse neighbours to its block, scores them pairwise (the local
join) and keeps the top-scoring edges per node. The first round uses random neighbourhoods.

Each node has a slot, a contiguous index assigned in id order, and a block is a bounded range of
slots. Blocks exchange messages (see `parcels`) with vectors quantized to int8. That is precise
enough to select edges, and search scores the original vectors. Rows with identical vectors are
deduplicated into one node.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import arrays, frames, parcels
from kerbflow.llm.parcels import Messages
from kerbflow.session import settled

# Number of top candidates proposed to a node from each neighbourhood it belongs to.
LOCAL_JOIN_CANDIDATES = 6
# The build stops when a round updates at most this fraction of the edges.
CONVERGENCE_THRESHOLD = 0.1
# Maximum combined size of the vectors and adjacency lists in one index shard.
SHARD_BYTES = 2**25
# Padding value for fixed-width rows of slots.
NO_NEIGHBOUR = -1

_HUB_BATCH_SIZE = 32
_EDGE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class Blocks:
    """Range partitioning of ``[0, slots)`` into blocks of ``size`` slots."""

    slots: int
    size: int

    @classmethod
    def of(cls, num_slots: int, max_size: int, cores: int) -> "Blocks":
        """Split the slots into equal blocks of at most ``max_size``, balanced across cores."""
        num_blocks = cores * (num_slots // (cores * max(max_size, 1)) + 1)
        return cls(num_slots, max(-(-num_slots // num_blocks), 1))

    @property
    def count(self) -> int:
        """The number of blocks."""
        return -(-self.slots // self.size)

    def slots_of(self, block: int) -> np.ndarray:
        """Return the slots in ``block``."""
        end = min((block + 1) * self.size, self.slots)
        return np.arange(block * self.size, end, dtype=np.int32)

    def assigned(self, nodes: DataFrame) -> DataFrame:
        """Add a ``block`` column derived from each row's ``slot``."""
        return nodes.withColumn("block", F.expr(f"int(slot div {self.size})"))


@dataclass(frozen=True)
class NeighbourIndex:
    """A sharded k-NN graph and the mapping from input rows to its nodes."""

    rows: DataFrame  # id, vector, and the node and slot that the vector maps to
    dimensions: int
    shards: Blocks
    vectors: DataFrame  # one message per shard: the vectors of its nodes
    links: DataFrame  # one message per shard: each node's adjacency list, as slots

    @property
    def nodes(self) -> DataFrame:
        """One row per node: ``node``, ``vector``, and its forward and reverse ``neighbours``."""
        shards = self.shards

        def extract_edges(batches: frames.Batches) -> Iterator[list]:
            for shard, _, (adjacency,) in parcels.deserialize_messages(batches):
                is_valid = adjacency != NO_NEIGHBOUR
                yield [
                    np.repeat(shards.slots_of(shard), is_valid.sum(axis=1)),
                    adjacency[is_valid],
                ]

        nodes = self.rows.filter("id = node")
        edges_df = frames.map_partitions(self.links, extract_edges, "hub int, slot int")
        adjacency_df = (
            edges_df.join(nodes, "slot").groupBy("hub").agg(F.collect_set("node"))
        )
        joined_df = nodes.join(adjacency_df.toDF("slot", "neighbours"), "slot", "left")
        return joined_df.select("node", "vector", "neighbours")


def build_index(
    df: DataFrame,
    degree: int = 32,
    max_rounds: int = 12,
    block_nodes: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> NeighbourIndex:
    """Index the rows that pass `filter_valid_vectors` and have the most common vector dimension.

    A task holds up to ``2 * degree * block_nodes`` vectors in memory at a time.
    """
    vectors = settled(filter_valid_vectors(df, id_col, vector_col))
    dimensions = (
        vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    )
    vectors = vectors.filter(F.size("vector") == dimensions)
    nodes, num_nodes = _assign_slots(
        vectors.groupBy("vector").agg(F.min("id").alias("node"))
    )

    cores = df.sparkSession.sparkContext.defaultParallelism
    blocks = Blocks.of(num_nodes, block_nodes, cores)
    graph = settled(
        parcels.pack_blocks(blocks.assigned(nodes), _init_graph_block, blocks.count)
    )
    neighbourhoods = parcels.map_blocks(
        graph, partial(_sample_random_neighbourhoods, blocks, degree)
    )
    for _ in range(max_rounds):
        graph = settled(_run_nn_descent_round(graph, neighbourhoods, blocks, degree))
        neighbourhoods = _build_neighbourhoods(graph, blocks, degree)
        if _count_new_edges(graph) <= CONVERGENCE_THRESHOLD * degree * num_nodes:
            break

    shards = Blocks.of(num_nodes, SHARD_BYTES // (8 * dimensions + 8 * degree), cores)
    shard_vectors = parcels.pack_blocks(
        shards.assigned(nodes), _vectors_by_slot, shards.count
    )
    neighbour_lists = parcels.map_blocks(
        neighbourhoods, partial(_emit_neighbour_lists, blocks, shards)
    )
    adjacency_df = parcels.shuffle_and_process(
        [neighbour_lists], _merge_block_messages, shards.count
    )
    # Use a hash as the leading join key so the join sorts numbers instead of arrays.
    hashed_vectors, hashed_nodes = (
        side.withColumn("digest", F.xxhash64("vector")) for side in (vectors, nodes)
    )
    indexed_df = settled(
        hashed_vectors.join(hashed_nodes, ["digest", "vector"]).drop("digest")
    )
    return NeighbourIndex(
        indexed_df, dimensions, shards, settled(shard_vectors), settled(adjacency_df)
    )


def filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector``, dropping null ids and null, all-zero or non-finite vectors.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    selected_df = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    if dict(selected_df.dtypes)["vector"] != "array<float>":
        selected_df = selected_df.withColumn(
            "vector", F.col("vector").cast("array<double>")
        )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    valid_df = selected_df.filter(
        is_finite & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix with one vector per row."""
    values, lengths = arrays.flatten_lists(vectors)
    return values.to_numpy().reshape(len(lengths), lengths.max(initial=0))


def _assign_slots(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Assign a contiguous, zero-based ``slot`` in id order and return the nodes and their count."""
    position = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    position_cols = {"part": F.spark_partition_id(), "position": position}
    sorted_df = settled(nodes.orderBy("node").withColumns(position_cols))
    sizes = dict(sorted_df.groupBy("part").count().collect())
    offsets = arrays.lengths_to_offsets(
        [sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)]
    )
    if offsets[-1] >= 2**31:
        raise ValueError(
            f"An index takes fewer than 2**31 different vectors, not {offsets[-1]}"
        )
    slot = (F.lit(offsets.tolist())[F.col("part")] + F.col("position")).cast("int")
    return sorted_df.select("vector", "node", slot.alias("slot")), int(offsets[-1])


def _vectors_by_slot(nodes: pa.Table) -> np.ndarray:
    return to_matrix(nodes.sort_by("slot")["vector"])


def _init_graph_block(nodes: pa.Table) -> tuple:
    """Return a block's int8 codes, their scales, and empty edge arrays for `_select_top_edges`."""
    vectors = _vectors_by_slot(nodes).astype(float)
    max_abs = np.abs(vectors).max(axis=1)
    codes = np.rint(vectors / max_abs[:, None] * 127).astype(np.int8)
    # Clip the scales so that products stay within the float32 range.
    scales = np.clip(max_abs, 1e-18, 1e14).astype(np.float32)
    return (
        codes,
        scales,
        [np.empty(0, dtype) for dtype in (np.int32, np.int32, np.float32, bool)],
    )


def _sample_random_neighbourhoods(
    blocks: Blocks, degree: int, block: int, _: tuple
) -> Messages:
    """Group each node with up to ``degree`` others, at slot offsets sampled once per block."""
    max_offset = blocks.slots - 1
    offsets = 1 + np.random.default_rng(block).choice(
        max_offset, min(degree, max_offset), replace=False
    )
    members = (blocks.slots_of(block)[:, None] + np.append(0, offsets)) % blocks.slots
    yield block, (members.astype(np.int32), np.ones(members.shape, bool))


def _build_neighbourhoods(graph: DataFrame, blocks: Blocks, degree: int) -> DataFrame:
    """Group each node with its forward neighbours and its top ``degree`` reverse neighbours."""

    def emit_reverse_edges(block: int, graph_block: tuple) -> Messages:
        src, dst, scores, is_new = graph_block[-1]
        in_edges = _select_top_edges(
            [dst, src + block * blocks.size, scores, is_new], degree
        )
        return parcels.split_by_block(blocks.size, *in_edges)

    def merge_neighbours(block: int, mail: Messages) -> Messages:
        _, (*_, out_edges) = next(mail)
        in_edges = _merge_top_edges([column[:0] for column in out_edges], mail, degree)
        src, dst, scores, is_new = parcels.concat_payloads([out_edges, in_edges])
        src, dst, _, is_old = _deduplicate_edges([src, dst, scores, ~is_new])
        block_slots = blocks.slots_of(block)
        positions = arrays.concat_ranges(1, arrays.find_runs(src)[1])
        members = np.full((len(block_slots), 2 * degree + 1), NO_NEIGHBOUR, np.int32)
        new_mask = np.zeros(members.shape, bool)
        members[:, 0], members[src, positions], new_mask[src, positions] = (
            block_slots,
            dst,
            ~is_old,
        )
        yield block, (members, new_mask)

    return settled(
        parcels.shuffle_and_process(
            [graph, parcels.map_blocks(graph, emit_reverse_edges)],
            merge_neighbours,
            blocks.count,
        )
    )


def _run_nn_descent_round(
    graph: DataFrame, neighbourhoods: DataFrame, blocks: Blocks, degree: int
) -> DataFrame:
    """Run one NN-descent round over ``neighbourhoods``, flagging the edges it adds as new."""

    def build_node_lookup(block: int, graph_block: tuple) -> Messages:
        codes, scales, (src, _, scores, _) = graph_block
        starts, counts = arrays.find_runs(src)
        worst_edges = starts[counts == degree] + degree - 1
        min_scores = np.full(len(codes), -np.inf, np.float32)
        min_scores[src[worst_edges]] = scores[worst_edges]
        yield block, (codes, scales, min_scores)

    def request_members(_: int, circle: tuple) -> Messages:
        slots = np.sort(circle[0][circle[0] != NO_NEIGHBOUR])
        return parcels.split_by_block(blocks.size, slots[arrays.run_start_mask(slots)])

    def merge_candidates(block: int, mail: Messages) -> Messages:
        _, (codes, scales, (*edges, is_new)) = next(mail)
        yield block, (
            codes,
            scales,
            _merge_top_edges([*edges, np.zeros_like(is_new)], mail, degree),
        )

    lookup_df = parcels.map_blocks(graph, build_node_lookup)
    requests_df = parcels.map_blocks(neighbourhoods, request_members)
    fetched_df = parcels.fetch_block_rows(lookup_df, requests_df, blocks.count)
    candidates_df = parcels.shuffle_and_process(
        [neighbourhoods, fetched_df],
        partial(_run_local_join, blocks, degree),
        blocks.count,
    )
    return parcels.shuffle_and_process(
        [graph, candidates_df], merge_candidates, blocks.count
    )


def _run_local_join(blocks: Blocks, degree: int, _: int, mail: Messages) -> Messages:
    """Score each neighbourhood's pairs that include a new member, and emit the top candidates."""
    _, (members, new_mask) = next(mail)
    codes, scales, min_scores = parcels.concat_payloads(payload for _, payload in mail)
    valid_mask = members != NO_NEIGHBOUR
    member_indices = np.zeros(members.shape, int)
    width = members.shape[1]
    slots, member_indices[valid_mask] = np.unique(
        members[valid_mask], return_inverse=True
    )

    candidates = []
    off_diagonal = ~np.eye(width, dtype=bool)
    for start in range(0, len(member_indices), _HUB_BATCH_SIZE):
        batch = slice(start, start + _HUB_BATCH_SIZE)
        indices = member_indices[batch]
        is_new = new_mask[batch]
        is_valid = valid_mask[batch]
        pair_mask = (
            (is_new[:, :, None] | is_new[:, None])
            & is_valid[:, :, None]
            & is_valid[:, None]
            & off_diagonal
        )
        vectors = codes.take(indices, axis=0) * scales[indices][:, :, None]
        scores = np.where(pair_mask, vectors @ vectors.mT, -np.inf)
        thresholds = np.sort(scores, axis=2)[:, :, -min(LOCAL_JOIN_CANDIDATES, width)]
        thresholds = np.maximum(thresholds, np.nextafter(min_scores[indices], np.inf))
        selected = np.flatnonzero(scores >= thresholds[:, :, None])
        rows, src_pos, dst_pos = np.unravel_index(selected, scores.shape)
        candidates.append(
            (
                slots[indices[rows, src_pos]],
                slots[indices[rows, dst_pos]],
                scores.take(selected),
            )
        )

    src, dst, scores = parcels.concat_payloads(candidates)
    top_edges = _select_top_edges([src, dst, scores, np.ones(len(src), bool)], degree)
    return parcels.split_by_block(blocks.size, *top_edges)


def _count_new_edges(graph: DataFrame) -> int:
    def count_per_block(batches: frames.Batches) -> Iterator[list]:
        for _, _, (*_, edges) in parcels.deserialize_messages(batches):
            yield [[int(edges[-1].sum())]]

    return sum(
        row.fresh
        for row in frames.map_partitions(graph, count_per_block, "fresh long").collect()
    )


def _emit_neighbour_lists(
    blocks: Blocks, shards: Blocks, block: int, circle: tuple
) -> Messages:
    for shard, (_, members) in parcels.split_by_block(
        shards.size, blocks.slots_of(block), circle[0]
    ):
        yield shard, [members[:, 1:]]


def _merge_block_messages(block: int, mail: Messages) -> Messages:
    yield block, parcels.concat_payloads(payload for _, payload in mail)


def _merge_top_edges(
    edges: list[np.ndarray], mail: Messages, k: int
) -> list[np.ndarray]:
    """Merge incoming edges with ``edges`` in bounded memory, keeping the top ``k`` per source."""
    buffer, num_buffered = [edges], 0
    for _, incoming_edges in mail:
        buffer.append(incoming_edges)
        num_buffered += len(incoming_edges[0])
        if num_buffered >= _EDGE_BATCH_SIZE:
            buffer = [_select_top_edges(parcels.concat_payloads(buffer), k)]
            num_buffered = 0
    return _select_top_edges(parcels.concat_payloads(buffer), k)


def _select_top_edges(edges: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Return the top ``k`` distinct edges per source, sorted by source and descending score."""
    src, _, scores, _ = edges = _deduplicate_edges(edges)
    # Floats viewed as integers keep their sort order if negatives have their non-sign bits flipped.
    bits = scores.view(np.int32)
    order = np.argsort(
        (src.astype(np.int64) << 32) - (bits ^ (bits >> 31 & 0x7FFFFFFF))
    )
    selected = order[arrays.concat_ranges(0, arrays.find_runs(src)[1]) < k]
    return [column[selected] for column in edges]


def _deduplicate_edges(edges: list[np.ndarray]) -> list[np.ndarray]:
    """Sort and deduplicate ``[src, dst, scores, is_new]`` by (src, dst), preferring old edges."""
    src, dst, _, is_new = edges
    keys = src.astype(np.int64) << 32 | dst.astype(np.int64) << 1 | is_new
    order = np.argsort(keys)
    selected = order[arrays.run_start_mask(keys[order] >> 1)]
    return [column[selected] for column in edges]
