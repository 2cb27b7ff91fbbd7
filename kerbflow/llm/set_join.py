"""Cluster similar sets with a partition-based set similarity join (Deng et al., 2015).

1. *Index* each set's segments and their one-deletion neighbourhoods.
2. *Allocate* probes. A segment's first lookup step finds the sets that match it exactly; a second
   step finds those that differ in it by one element. Any set not found differs by at least one
   element per step taken, so a probe needs only the cheapest (maximum distance + 1) steps.
3. *Verify* candidate pairs by set intersection, then compute the connected components.

A large cluster of near-duplicates has no cheap steps, but its pairs are never fully enumerated.
Its oversized posting lists are split on their members' rarest shingles, without losing matches. A
probe is first verified against a pivot, the most central member of its lists, and then only
against members of other components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm import arrays, frames
from kerbflow.llm.components import find_component_roots
from kerbflow.llm.frames import Batches, prepare_for_skew_join
from kerbflow.llm.partitioned_sets import PartitionScheme, Sets
from kerbflow.llm.sharing import FLUSH_BYTES, count_shared_signatures
from kerbflow.llm.texts import TextBatch
from kerbflow.session import settled

# Posting lists longer than this are split instead of being scanned by each probe.
CROWD = 8

# A posting list holds the sets that have a signature, either as a full segment or after a deletion.
_POSTING_LIST_KEY = ["signature", "deleted"]


def find_similarity_components(sets: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Return the ``digest`` and connected component ``root`` of each set that may have a match.

    ``sets`` has ``digest``, ``size`` and packed ``shingles`` columns, and may contain duplicates.
    """
    sets = _deduplicate_sets(sets, scheme)
    return _with_root(sets, _connect_similar_sets(sets, scheme)).select(
        "digest", "root"
    )


def _deduplicate_sets(sets: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Deduplicate the sets, adding a ``node`` ID and the maximum match size, ``largest``.

    Shingles unique to one set cannot be in an intersection, which bounds the size of a match. This
    bound avoids verifying heavily edited copies of a text against all the other copies.
    """
    sets = sets.select("digest", "size", "shingles").distinct()
    sets = settled(sets.withColumn("node", F.monotonically_increasing_id()))

    def iter_shingles(batches: Batches) -> Iterator[tuple]:
        for batch in frames.rebatch_by_size(batches, "shingles", FLUSH_BYTES):
            unpacked = _unpack_sets(batch["shingles"])
            yield unpacked.values, np.repeat(batch["node"].to_numpy(), unpacked.sizes)

    total_shingles = sets.agg(F.sum("size")).first()[0] or 0
    shared_counts = count_shared_signatures(
        sets.select("node", "shingles"), iter_shingles, total_shingles
    ).toDF("node", "common")
    return settled(_with_max_match_size(sets.join(shared_counts, "node"), scheme))


def _with_max_match_size(sets: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Convert the overlap bound ``common`` to ``largest`` and drop rows that cannot match."""
    max_match_size = F.expr(
        f"common * {scheme.whole + scheme.part} DIV {scheme.part} - size"
    )
    sets = sets.withColumn("largest", max_match_size).drop("common")
    return sets.filter(F.col("largest") * scheme.whole >= F.col("size") * scheme.part)


def _connect_similar_sets(sets: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Build the similarity graph and return its roots, as computed by `find_component_roots`."""
    entries = _build_index_entries(sets, scheme)
    # A set is only matched by probes at least as large as itself.
    postings = entries.filter("largest >= size").select(
        *_POSTING_LIST_KEY, "node", "size", "largest"
    )
    probes = _allocate_probes(entries.filter("spare IS NOT NULL"), postings)
    is_oversized = F.col("length") > CROWD
    split_postings = _split_posting_lists(
        probes.filter(is_oversized), postings, sets, scheme
    )

    candidates = _apply_size_filter(
        probes.filter(~is_oversized).join(
            _rename_as_other(postings), _POSTING_LIST_KEY
        ),
        scheme,
    )
    roots = find_component_roots(
        _verified(candidates.union(_select_pivots(split_postings)), sets, scheme)
    )
    new_edges = settled(
        _verified(
            _find_cross_component_pairs(split_postings, roots, scheme), sets, scheme
        )
    )
    return find_component_roots(roots.union(new_edges)) if new_edges.count() else roots


def _build_index_entries(sets: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Return all segment signatures, plus the one-deletion signatures that match any of them.

    A set probes only in its own size band, where ``spare`` is the number of steps it may skip.
    """

    def build_signatures(deleted: bool) -> DataFrame:
        def process_batches(batches: Batches) -> Iterator[list]:
            for batch in frames.rebatch_by_size(batches, "shingles"):
                signatures = scheme.signatures(_unpack_sets(batch["shingles"]), deleted)
                node, size, max_match_size = arrays.to_numpy_columns(
                    batch, "node", "size", "largest"
                )
                required_steps = (
                    scheme.distance(size, np.minimum(size, max_match_size)) + 1
                )
                skippable_steps = (
                    2 * scheme.segments[scheme.band(size)] - required_steps
                )
                skippable_steps = pa.array(
                    skippable_steps[signatures.sets], mask=signatures.above
                )
                set_columns = (
                    column[signatures.sets] for column in (node, size, max_match_size)
                )
                yield [
                    signatures.values,
                    signatures.segments,
                    skippable_steps,
                    *set_columns,
                ]

        schema = (
            "signature long, segment int, spare int, node long, size long, largest long"
        )
        return frames.map_partitions(sets, process_batches, schema).withColumn(
            "deleted", F.lit(deleted)
        )

    segment_entries = build_signatures(deleted=False)
    segment_signatures = prepare_for_skew_join(
        segment_entries.select("signature").distinct()
    )
    deletion_entries = build_signatures(deleted=True).join(
        segment_signatures, "signature", "semi"
    )
    return settled(segment_entries.unionByName(deletion_entries))


def _allocate_probes(entries: DataFrame, postings: DataFrame) -> DataFrame:
    """Select the posting lists that each set must probe for matches no larger than itself.

    A step's cost is the total length of its lists. Steps with no candidates have no row and always
    count as taken. Of the rest, the ``spare`` most expensive are skipped, with a segment's second
    step skipped before its first.
    """
    list_stats = postings.groupBy(_POSTING_LIST_KEY).agg(
        F.expr("count(*) length"), F.expr("min(size) smallest")
    )
    steps = F.expr(
        "inline(if(deleted, array((2, false)), array((1, false), (2, true))))"
    )
    probe_cols = ("signature", "segment", "spare", "node", "size", "largest")
    lookups = entries.select(*probe_cols, steps.alias("step", "deleted")).join(
        prepare_for_skew_join(list_stats), _POSTING_LIST_KEY
    )
    has_other_members = "length > int(step = 1 AND largest >= size)"
    lookups = lookups.filter(has_other_members).filter(
        "smallest <= least(size, largest)"
    )

    segment_window = Window.partitionBy("node", "segment")
    first_cost, second_cost = (
        F.expr(f"sum(if(step = {n}, length, 0))").over(segment_window) for n in (1, 2)
    )
    is_first_step = F.col("step") == 1
    lookup_costs = lookups.repartition("node").withColumns(
        {
            "cost": F.when(is_first_step, first_cost).otherwise(
                F.greatest(first_cost, second_cost)
            ),
            # Count each step once. Skipping a first step also skips a second step that has no row.
            "lost": F.when(is_first_step, 1 + (second_cost == 0).cast("int")).otherwise(
                (F.row_number().over(segment_window.orderBy(F.desc("step"))) == 1).cast(
                    "int"
                )
            ),
        }
    )
    cost_window = Window.partitionBy("node").orderBy(
        F.desc("cost"), F.desc("step"), "segment"
    )
    selected = lookup_costs.withColumn("lost", F.sum("lost").over(cost_window)).filter(
        "lost > spare"
    )
    return settled(
        selected.select(*_POSTING_LIST_KEY, "node", "size", "largest", "length")
    )


def _split_posting_lists(
    probes: DataFrame, postings: DataFrame, sets: DataFrame, scheme: PartitionScheme
) -> DataFrame:
    """Split the probed posting lists by shingle, so that similar sets still share a list.

    This is prefix filtering: two sets co-occur in the list of their rarest shared shingle. No rarer
    shingle is in their intersection, which bounds the match size (``largest``) in that list and
    quickly prunes more frequent shingles. ``centrality`` is proportional to the cosine similarity
    between a set and the sum of all the sets involved, counting only shared shingles as overlap.
    """

    def explode_shingles(batches: Batches) -> Iterator[list]:
        for batch in frames.rebatch_by_size(batches, "shingles"):
            unpacked = _unpack_sets(batch["shingles"])
            set_columns = arrays.to_numpy_columns(batch, "node", "size")
            yield [
                unpacked.values.view(np.int64),
                *(np.repeat(column, unpacked.sizes) for column in set_columns),
            ]

    members = postings.join(
        prepare_for_skew_join(probes.select(*_POSTING_LIST_KEY).distinct()),
        _POSTING_LIST_KEY,
        "semi",
    )
    nodes = probes.select("node").union(members.select("node")).distinct()
    candidate_sets = settled(sets.join(nodes, "node", "semi"))
    shingles = frames.map_partitions(
        candidate_sets, explode_shingles, "shingle long, node long, size long"
    )
    counts = shingles.groupBy("shingle").count().filter("count > 1")
    shared_shingles = shingles.join(prepare_for_skew_join(counts), "shingle")

    node_window = Window.partitionBy("node")
    ranked = shared_shingles.withColumns(
        {
            "common": F.row_number()
            .over(node_window.orderBy(F.desc("count"), "shingle"))
            .cast("long"),
            "centrality": F.sum("count").over(node_window) / F.sqrt("size"),
        }
    )
    return settled(_with_max_match_size(ranked.drop("count"), scheme))


def _select_pivots(postings: DataFrame) -> DataFrame:
    """Pair each set with the most central member across its lists from `_split_posting_lists`."""
    centres = postings.groupBy("shingle").agg(
        F.max(F.struct("centrality", "node")).alias("centre")
    )
    pivot = F.max("centre")["node"].alias("other")
    pivots = (
        postings.join(prepare_for_skew_join(centres), "shingle")
        .groupBy("node")
        .agg(pivot)
    )
    return pivots.filter("node != other")


def _find_cross_component_pairs(
    postings: DataFrame, roots: DataFrame, scheme: PartitionScheme
) -> DataFrame:
    """Find candidate pairs across components without enumerating pairs within a component."""
    probes = settled(_with_root(postings.drop("centrality"), roots))
    members = _rename_as_other(probes.filter("largest >= size")).withColumnRenamed(
        "root", "camp"
    )
    components = members.groupBy("shingle", "camp").agg(
        F.min("other_size").alias("smallest")
    )
    cross_probes = probes.join(prepare_for_skew_join(components), "shingle").filter(
        "root != camp"
    )
    cross_probes = cross_probes.filter("smallest <= least(size, largest)")
    return _apply_size_filter(cross_probes.join(members, ["shingle", "camp"]), scheme)


def _rename_as_other(members: DataFrame) -> DataFrame:
    return members.withColumnsRenamed(
        {"node": "other", "size": "other_size", "largest": "other_largest"}
    )


def _apply_size_filter(pairs: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Keep pairs whose sizes allow a match and where ``other`` is smaller, breaking ties by ID."""
    return pairs.filter(
        "(other_size < size OR other_size = size AND other < node)"
        " AND other_size <= largest AND size <= other_largest"
        f" AND other_size * {scheme.whole} >= size * {scheme.part}"
    ).select("node", "other")


def _verified(pairs: DataFrame, sets: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Return the distinct (``node``, ``other``) pairs that meet the Jaccard threshold."""

    def verify_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            is_similar = np.empty(len(batch), bool)
            for i, (left, right) in enumerate(zip(batch["ours"], batch["theirs"])):
                merged = np.sort(np.frombuffer(left.as_py() + right.as_py(), np.uint64))
                overlap = np.count_nonzero(merged[1:] == merged[:-1])
                is_similar[i] = (
                    overlap * scheme.whole >= (len(merged) - overlap) * scheme.part
                )
            yield [
                ids[is_similar]
                for ids in arrays.to_numpy_columns(batch, "node", "other")
            ]

    pairs = pairs.select("node", "other").distinct()
    pairs = pairs.join(sets.selectExpr("node AS other", "shingles AS theirs"), "other")
    pairs = pairs.join(sets.selectExpr("node", "shingles AS ours"), "node")
    return frames.map_partitions(pairs, verify_batches, "node long, other long")


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _unpack_sets(column: pa.Array) -> Sets:
    packed = TextBatch(column)
    return Sets(np.frombuffer(packed.data, np.uint64), packed.lengths // 8)
