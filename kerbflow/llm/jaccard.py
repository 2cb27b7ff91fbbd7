"""Near-duplicate detection using an exact, partition-based Jaccard similarity join.

Each document's shingles are hashed into segments (see `partitioned_sets`). By the pigeonhole
principle, a set that shares too few segments with the rest of the corpus cannot have a match.
This prefilter prunes most documents. Identical sets are collapsed into one, and `set_join` links
the remaining candidates.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import arrays, frames
from kerbflow.llm.frames import ROW_KEY, Batches
from kerbflow.llm.partitioned_sets import PartitionScheme, build_shingle_sets
from kerbflow.llm.set_join import find_similarity_components
from kerbflow.llm.sharing import FLUSH_BYTES, count_shared_signatures
from kerbflow.llm.texts import TextBatch, split_at_offsets
from kerbflow.session import settled


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the group's smallest id) and ``component_size``.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least
    ``threshold``, and each connected component is a group. Words are split on ASCII whitespace,
    with A-Z folded to a-z. A text with too few words for a shingle is treated as a single shingle.

    A text that is null or has no words is never linked. Every row counts as a document, even if its
    id is null or duplicated. A group with only null ids has a null ``component_id``.
    """
    groups = _compute_duplicate_groups(
        docs, PartitionScheme(threshold), shingle_words, id_col, text_col
    )
    output_cols = ("n_shingles", "component_id", "component_size")
    results = groups.select(*ROW_KEY, F.struct(*output_cols))
    docs, result_col = frames.join_lookup(
        docs, frames.build_row_key(id_col, text_col), results
    )
    return docs.withColumns(
        {name: F.col(result_col)[name] for name in output_cols}
    ).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group: the one with the smallest id.

    Columns are unchanged. Ties between rows with the same id and text are broken arbitrarily.
    """
    groups = _compute_duplicate_groups(
        docs, PartitionScheme(threshold), shingle_words, id_col, text_col
    )
    keyed = docs.select(
        *frames.build_row_key(id_col, text_col), F.struct("*").alias("row")
    )
    key_cols = list(ROW_KEY)
    return (
        keyed.dropDuplicates(key_cols)
        .join(groups.filter("NOT leads"), key_cols, "anti")
        .select("row.*")
    )


def _compute_duplicate_groups(
    docs: DataFrame,
    scheme: PartitionScheme,
    shingle_words: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return one row per `ROW_KEY` with its group. ``leads`` flags the group's representative."""
    columns = (
        F.col(id_col).cast("long").alias("id"),
        frames.text_or_empty(text_col).alias("text"),
    )
    texts = docs.select(*frames.build_row_key(id_col, text_col), *columns)
    profiles = _prefilter_candidates(texts, scheme, shingle_words)
    components = find_similarity_components(
        profiles.filter("shingles IS NOT NULL"), scheme
    )

    group_key = F.coalesce(F.col("root").cast("string").cast("binary"), "digest").alias(
        "group"
    )
    members = (
        profiles.join(components, "digest", "left")
        .groupBy(*ROW_KEY, "id", "size", group_key)
        .count()
    )
    representative = F.min(F.struct(*ROW_KEY, "id")).alias("leader")
    group_stats = members.groupBy("group").agg(
        representative, F.sum("count").alias("component_size")
    )
    return settled(
        members.join(frames.prepare_for_skew_join(group_stats), "group").select(
            *ROW_KEY,
            F.col("size").alias("n_shingles"),
            F.col("leader.id").alias("component_id"),
            "component_size",
            F.expr("place = leader.place AND variant = leader.variant").alias("leads"),
        )
    )


def _prefilter_candidates(
    texts: DataFrame, scheme: PartitionScheme, shingle_words: int
) -> DataFrame:
    """Return each document's set ``size`` and ``digest``, plus ``shingles`` if it is a candidate.

    A signature's ``owner`` is the text hash with its lowest bit replaced by the band.
    """
    texts = texts.withColumn("owner", F.xxhash64("text").bitwiseAND(~1))

    def generate_signatures(batches: Batches) -> Iterator[tuple]:
        for batch in frames.rebatch_by_size(batches, size=FLUSH_BYTES):
            signatures = scheme.signatures(
                build_shingle_sets(TextBatch(batch["text"]), shingle_words)
            )
            yield signatures.values, batch["owner"].to_numpy()[
                signatures.sets
            ] | signatures.above

    def build_profiles(batches: Batches) -> Iterator[list]:
        for batch in frames.rebatch_by_size(batches):
            sets = build_shingle_sets(TextBatch(batch["text"]), shingle_words)
            own_band_counts, upper_band_counts = (
                batch[name].fill_null(0).to_numpy() for name in ("own", "above")
            )
            is_candidate = own_band_counts >= scheme.least_agreement(
                sets.sizes, above=False
            )
            is_candidate |= upper_band_counts >= scheme.least_agreement(
                sets.sizes, above=True
            )
            packed = split_at_offsets(
                sets.values, arrays.lengths_to_offsets(8 * sets.sizes)
            )
            digests = list(map(xxhash.xxh3_128_digest, packed.tolist()))
            candidate_shingles = packed.take(
                pa.array(np.arange(len(batch)), mask=~is_candidate)
            )
            yield [
                *(batch[name] for name in (*ROW_KEY, "id")),
                sets.sizes,
                digests,
                candidate_shingles,
            ]

    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sorted_texts = texts.select("owner", "text").sortWithinPartitions("owner")
    counts = count_shared_signatures(sorted_texts, generate_signatures, text_bytes // 8)
    counts = counts.selectExpr("owner & ~1 AS owner", "owner & 1 AS band", "shared")
    band_sums = (
        F.expr("sum(shared * (1 - band)) AS own"),
        F.expr("sum(shared * band) AS above"),
    )
    shared_counts = settled(counts.groupBy("owner").agg(*band_sums))

    schema = (
        f"{frames.ROW_KEY_SCHEMA}, id long, size long, digest binary, shingles binary"
    )
    profiles = frames.map_partitions(
        texts.join(shared_counts, "owner", "left"), build_profiles, schema
    )
    fallback_digest = F.concat_ws(" ", *ROW_KEY).cast("binary")
    digest = F.when(F.col("size") > 0, F.col("digest")).otherwise(fallback_digest)
    return settled(profiles.withColumn("digest", digest))
