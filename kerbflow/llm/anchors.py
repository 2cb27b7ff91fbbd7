"""Co-locate duplicate passages in a corpus without shuffling every sliding window.

A window's *anchor* is its n-gram with the smallest hash (winnowing). Identical windows have the
same anchor, as do most adjacent ones. Adjacent windows that share an anchor form a *segment* (the
``stretch`` column). A segment with a unique anchor cannot contain a duplicate, so only segments
with shared anchors are extracted and partitioned by anchor.

Anchors can be heavily skewed: one may occur in a third of all documents. Such a *hot* anchor (the
``crowded`` column) is never sent to a single partition. Its segments are salted across all tasks.
Each task resolves duplicates locally and emits one 128-bit digest per distinct window, and a final
shuffle compares those digests.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbflow.llm import arrays, frames
from kerbflow.llm.frames import ROW_KEY, ROW_KEY_SCHEMA, Batches
from kerbflow.llm.texts import TextBatch
from kerbflow.session import settled

# An anchor is hot if its count exceeds the per-batch or the corpus-wide threshold.
# This limits the segments that must be compared together to a few megabytes.
CROWD_IN_BATCH = 128
CROWD = 8192

# Once an anchor is known to be shared it is only a partition key, so fewer bits are enough.
ROUTING_BITS = 32

_BATCH_ROWS = 2**14


class AnchoredSegments(NamedTuple):
    """The segments in a batch of texts. Positions are in the caller's units: words or bytes."""

    owners: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray  # offset within the text
    leads: np.ndarray  # offset of the anchor within the segment
    bounds: np.ndarray  # start and end offsets in `TextBatch.data`


# The segments found in a text must not depend on the other texts in the batch.
SegmentFinder = Callable[[TextBatch], AnchoredSegments]


def winnow(
    ngrams: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> tuple:
    """Return each segment's text index and its start, anchor and end positions in ``ngrams``.

    Ties go to the leftmost n-gram, so identical windows have their anchor at the same offset.
    """
    min_hashes = arrays.mix_hash64(ngrams) >> 32 << 32 | np.arange(
        len(ngrams), dtype=np.uint64
    )
    covered, width = 1, window - ngram_size + 1
    while covered < width:
        step = min(covered, width - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    boundaries = np.sort(np.concatenate([arrays.find_runs(min_hashes)[0], offsets]))
    boundaries = boundaries[arrays.run_start_mask(boundaries)]
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    starts, ends = boundaries[:-1], np.minimum(
        boundaries[1:] + window - 1, offsets[text_indices + 1]
    )
    text_indices, starts, ends = [
        values[ends - starts >= window] for values in (text_indices, starts, ends)
    ]
    return text_indices, starts, (min_hashes[starts] & 0xFFFFFFFF).view(np.int64), ends


def gather_stretches(texts: DataFrame, find: SegmentFinder) -> DataFrame:
    """Return segments with shared anchors, including their bytes, in partitions sorted by anchor.

    ``texts`` must have the `ROW_KEY` and ``text`` columns. Unless an anchor is hot, all its
    segments go to one partition. Segments are recomputed, which is cheaper than shuffling them.
    """

    def extract_segments(batches: Batches) -> Iterator[list]:
        for batch in frames.rebatch_by_size(batches):
            text_batch, (encoded_starts, counts) = TextBatch(
                batch["text"]
            ), arrays.flatten_lists(batch["marks"])
            segments, (starts, hot_flags) = find(text_batch), np.divmod(
                encoded_starts.to_numpy(), 2
            )
            segment_keys = segments.owners << 32 | segments.starts
            shared_indices = np.searchsorted(
                segment_keys, arrays.lengths_to_parent_indices(counts) << 32 | starts
            )
            for offset in range(0, len(shared_indices), _BATCH_ROWS):
                chunk = slice(offset, offset + _BATCH_ROWS)
                selected = AnchoredSegments(
                    *(field[shared_indices[chunk]] for field in segments)
                )
                keys = (batch[name].take(selected.owners) for name in ROW_KEY)
                segment_bytes = [
                    text_batch.data[start:end]
                    for start, end in selected.bounds.tolist()
                ]
                anchors = selected.anchors >> 64 - ROUTING_BITS
                yield [
                    *keys,
                    anchors,
                    hot_flags[chunk] > 0,
                    selected.starts,
                    selected.leads,
                    segment_bytes,
                ]

    candidate_docs = texts.join(_find_shared_segments(texts, find), list(ROW_KEY))
    schema = f"{ROW_KEY_SCHEMA}, anchor long, crowded boolean, start int, lead int, stretch binary"
    salt = F.when(F.col("crowded"), F.hash(*ROW_KEY, "start"))
    segments_df = frames.map_partitions(
        candidate_docs, extract_segments, schema
    ).repartition("anchor", salt)
    # A total ordering keeps hot segments out of other groups and gives task retries the same blocks.
    return segments_df.sortWithinPartitions("anchor", "crowded", *ROW_KEY, "start")


def find_repeated_spans(
    segments_df: DataFrame,
    compare: Callable[[pa.RecordBatch], tuple],
    window: int,
    is_duplicate: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Return the ``spans`` covered by duplicate windows for each `ROW_KEY`. Spans may overlap.

    ``compare`` receives a size-bounded block of segments. It returns the rows, starts and ends of
    duplicates, followed by the rows, starts and digests of the distinct windows in hot segments.
    ``is_duplicate`` evaluates each of the latter over a window spec partitioned by digest.
    """

    def compare_partition(batches: Batches) -> Iterator[list]:
        split_batches = map(_split_hot_groups, batches)
        for block in frames.rebatch_by_group(
            split_batches, ["anchor", "apart"], "stretch", frames.SLICE_BYTES
        ):
            block = block.sort_by([(name, "ascending") for name in (*ROW_KEY, "start")])
            keys = arrays.to_numpy_columns(block, *ROW_KEY)
            doc_first_rows = np.repeat(*arrays.find_runs(*keys))
            (rows, starts, ends), (unresolved_rows, unresolved_starts, digests) = (
                compare(block)
            )
            rows, starts, ends = arrays.merge_spans(doc_first_rows[rows], starts, ends)
            yield [*(key[rows] for key in keys), starts, ends, pa.nulls(len(rows))]
            yield [
                *(key[unresolved_rows] for key in keys),
                unresolved_starts,
                unresolved_starts + window,
                digests,
            ]

    schema = f"{ROW_KEY_SCHEMA}, start long, end long, digest binary"
    is_resolved = F.col("digest").isNull()
    candidates = frames.map_partitions(segments_df, compare_partition, schema)
    digest_window = Window.partitionBy("digest", F.when(is_resolved, F.hash(*ROW_KEY)))
    duplicates = candidates.withColumn(
        "repeats", is_resolved | is_duplicate(digest_window)
    ).filter("repeats")
    spans = F.collect_set(F.struct("start", "end")).alias("spans")
    return settled(duplicates.groupBy(*ROW_KEY).agg(spans))


def merge_repeated_spans(
    span_lists: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans from `find_repeated_spans` into (rows, starts, ends)."""
    spans, counts = arrays.flatten_lists(span_lists)
    starts, ends = (field.to_numpy() for field in spans.flatten())
    return arrays.merge_spans(arrays.lengths_to_parent_indices(counts), starts, ends)


def _find_shared_segments(texts: DataFrame, find: SegmentFinder) -> DataFrame:
    """Return each document's segments with a shared anchor, encoded as ``2 * start + is_hot``."""

    def extract_anchors(batches: Batches) -> Iterator[list]:
        for batch in batches:
            chunk_results = []
            for chunk in frames.rebatch_by_size([batch]):
                segments = find(TextBatch(chunk["text"]))
                keys = (
                    key[segments.owners]
                    for key in arrays.to_numpy_columns(chunk, *ROW_KEY)
                )
                chunk_results.append(
                    [*keys, segments.starts, segments.anchors.view(np.int64)]
                )
            *location_columns, anchors = map(np.concatenate, zip(*chunk_results))
            _, first_indices, inverse_indices, counts = np.unique_all(anchors)
            is_hot = counts[inverse_indices] > CROWD_IN_BATCH
            # Salt hot anchors, leaving one row unsalted to carry the flag to the anchor's main task.
            salt = np.where(is_hot, np.arange(1, len(anchors) + 1), 0)
            salt[first_indices] = 0
            yield [*location_columns, anchors, is_hot, salt]

    # A row's salt depends on its batch, so a retried task must receive the same batches.
    schema = f"{ROW_KEY_SCHEMA}, start long, anchor long, crowded boolean, salt int"
    anchors_df = frames.map_partitions(
        texts.sortWithinPartitions(*ROW_KEY), extract_anchors, schema
    )
    anchor_window = Window.partitionBy("anchor", "salt")
    anchor_count = F.count("*").over(anchor_window)
    is_hot = F.max("crowded").over(anchor_window) | (anchor_count > CROWD)
    shared_df = anchors_df.withColumns(
        {"total": anchor_count, "crowded": is_hot}
    ).filter("crowded OR total > 1")
    encoded_start = 2 * F.col("start") + F.col("crowded").cast("int")
    return settled(
        shared_df.groupBy(*ROW_KEY).agg(F.collect_set(encoded_start).alias("marks"))
    )


def _split_hot_groups(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Give each hot segment its own group, so that a hot anchor can be split across blocks."""
    (is_hot,) = arrays.to_numpy_columns(batch, "crowded")
    return batch.append_column("apart", pa.array(is_hot * np.arange(len(batch))))
