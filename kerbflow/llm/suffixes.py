"""Remove all occurrences of repeated byte strings using a sharded suffix array.

A substring is repeated if it is a common prefix of adjacent entries in the suffix array. Suffixes
can only share such a prefix if their leading bytes have the same anchor (see `anchors`), so the
array is sharded by anchor. Each task sorts its shards in bounded blocks using bucket-pointer
refinement. Shards with a single suffix need no sorting.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import anchors, arrays, frames
from kerbflow.llm.suffix_sort import matches_previous_prefix, build_suffix_array
from kerbflow.llm.texts import (
    TextBatch,
    split_at_offsets,
    read_uint64_windows,
    find_window_starts,
)

_RESULT_SCHEMA = f"n_bytes long, n_removed long, removed_spans {frames.SPANS_TYPE}, kept_bytes binary"
_CHUNK_BYTES = 2**18


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    anchor_bytes: int = 48,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove all occurrences of every ``min_bytes``-byte substring that appears more than once.

    Text is treated as UTF-8 bytes. Substrings never cross document boundaries, occurrences may
    overlap or share a document, and all matching is done against the original input.
    ``anchor_bytes`` only affects performance. Adds ``n_bytes``, ``n_removed``, ``removed_spans``
    (maximal byte ranges, zero-based, end exclusive) and ``kept_bytes``, which is binary because a
    span boundary may split a multi-byte character.

    Null text is treated as empty. Ids do not affect the result, so they may be null or duplicated.
    Duplicate rows count as repeats of each other, like any other matching text.
    """
    if anchor_bytes % 8 or not 0 < anchor_bytes <= min_bytes:
        raise ValueError("anchor_bytes must be a multiple of 8, and min_bytes at most")
    key = frames.build_row_key(id_col, text_col)
    text = frames.text_or_empty(text_col)
    texts = docs.select(*key, text.alias("text"))
    segments = anchors.gather_stretches(
        texts, partial(_find_anchored_segments, min_bytes, anchor_bytes)
    )
    spans = anchors.find_repeated_spans(
        segments,
        partial(_find_repeats_in_block, min_bytes),
        min_bytes,
        lambda window_spec: F.count("*").over(window_spec) > 1,
    )
    docs, spans_col = frames.join_lookup(docs, key, spans)
    return frames.with_computed_columns(
        docs, _remove, _RESULT_SCHEMA, text=text, spans=F.col(spans_col)
    ).drop(spans_col)


def _find_anchored_segments(
    length: int, gram: int, texts: TextBatch
) -> anchors.AnchoredSegments:
    """Return text segments with their anchors. Long texts are winnowed in overlapping chunks.

    Periodic text produces one segment per period. These are merged, except for the first, which
    stays separate so that the anchor is still detected as repeated.
    """
    n_splits = texts.lengths // _CHUNK_BYTES
    split_offsets = np.repeat(
        texts.offsets[:-1], n_splits
    ) + _CHUNK_BYTES * arrays.concat_ranges(1, n_splits)
    chunks = []
    for chunk_start, chunk_end in pairwise([0, *split_offsets, len(texts.data)]):
        data = texts.data[chunk_start : chunk_end + length - 1]
        ngram_hashes = arrays.hash_ngrams(
            arrays.mix_hash64(read_uint64_windows(data)), gram // 8, step=8
        )
        offsets = np.clip(texts.offsets - chunk_start, 0, len(data))
        text_indices, starts, anchor_starts, ends = anchors.winnow(
            ngram_hashes, offsets, length, gram
        )
        chunks.append(
            (
                text_indices,
                ngram_hashes[anchor_starts],
                chunk_start + starts,
                anchor_starts - starts,
                chunk_start + ends,
            )
        )
    text_indices, hashes, starts, anchor_offsets, ends = map(
        np.concatenate, zip(*chunks)
    )

    local_starts = starts - texts.offsets[text_indices]
    first, count = arrays.find_runs(
        text_indices,
        hashes,
        arrays.run_start_mask(text_indices, hashes),
        local_starts // length,
    )
    bounds = np.column_stack([starts[first], ends[first + count - 1]])
    return anchors.AnchoredSegments(
        text_indices[first],
        hashes[first],
        local_starts[first],
        anchor_offsets[first],
        bounds,
    )


def _find_repeats_in_block(length: int, block: pa.RecordBatch) -> tuple:
    """Find repeats in a block by sorting its suffixes and comparing adjacent entries.

    Used as the callback for `anchors.find_repeated_spans`. Segments are deduplicated before
    sorting, and their suffixes are weighted by the segment's occurrence count.
    """
    start, is_hot_key = arrays.to_numpy_columns(block, "start", "crowded")
    encoded = block["stretch"].dictionary_encode()
    distinct = TextBatch(encoded.dictionary)
    _, first_row, row_segment_ids, segment_counts = np.unique_all(
        encoded.indices.to_numpy()
    )

    segment_ids, positions = find_window_starts(distinct.offsets, length)
    window_by_position = np.full(len(distinct.data), -1)
    window_by_position[positions] = np.arange(len(positions))
    order = window_by_position[build_suffix_array(distinct.data, length)]
    order = order[order >= 0]
    is_group_start = ~matches_previous_prefix(distinct.data, positions[order], length)
    group_ids = np.cumsum(is_group_start) - 1
    occurrences = np.empty(len(positions))
    occurrences[order] = np.bincount(group_ids, segment_counts[segment_ids[order]])[
        group_ids
    ]

    local_starts = positions - distinct.offsets[segment_ids]
    is_repeated = occurrences > 1
    spans = arrays.merge_spans(
        segment_ids[is_repeated],
        local_starts[is_repeated],
        local_starts[is_repeated] + length,
    )
    rows, starts, ends = anchors.merge_repeated_spans(
        arrays.to_span_lists(*spans, len(segment_counts)).take(row_segment_ids)
    )
    unresolved = order[is_group_start & is_hot_key[first_row[segment_ids[order]]]]
    unresolved_rows = first_row[segment_ids[unresolved]]
    substrings = (
        distinct.data[pos : pos + length] for pos in positions[unresolved].tolist()
    )
    return (
        (rows, start[rows] + starts, start[rows] + ends),
        (
            unresolved_rows,
            start[unresolved_rows] + local_starts[unresolved],
            [*map(xxhash.xxh3_128_digest, substrings)],
        ),
    )


def _remove(batches: frames.Batches) -> Iterator[list]:
    for batch in frames.rebatch_by_size(batches):
        texts = TextBatch(batch["text"])
        text_indices, starts, ends = anchors.merge_repeated_spans(batch["spans"])
        removed_ranges = (
            np.column_stack([starts, ends]) + texts.offsets[text_indices, None]
        )
        kept_ranges = np.concatenate(
            [[0], removed_ranges.ravel(), [len(texts.data)]]
        ).reshape(-1, 2)
        kept_buffer = b"".join(
            texts.data[start:end] for start, end in kept_ranges.tolist()
        )
        n_removed = np.bincount(text_indices, ends - starts, len(batch)).astype(
            np.int64
        )
        kept_bytes = split_at_offsets(
            kept_buffer, arrays.lengths_to_offsets(texts.lengths - n_removed)
        )
        yield [
            texts.lengths,
            n_removed,
            arrays.to_span_lists(text_indices, starts, ends, len(batch)),
            kept_bytes,
        ]
