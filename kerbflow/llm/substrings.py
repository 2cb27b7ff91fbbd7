"""Deduplicate repeated word sequences using seed-and-extend, keeping the first occurrence.

Documents are joined on winnowed anchors (see `anchors`), which serve as seeds. Each occurrence of a
seed is then extended word by word in both directions. A match that reaches the length threshold is
a duplicate, and overlapping duplicates are merged into maximal spans.

Candidate pairs are never enumerated. Sorting by the words on one side makes occurrences that match
to any given depth adjacent, so comparing neighbours extends all matches at once. Two occurrences
share a window if and only if they match far enough on both sides.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import anchors, arrays, frames
from kerbflow.llm.texts import WHITE_SPACE, TextBatch, WordBatch

_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {frames.SPANS_TYPE}, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    seed_words: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that has an earlier occurrence.

    An occurrence is earlier if its document has a smaller id, or if it starts earlier in the same
    document. Words are split on ASCII whitespace without normalisation, and all matching is done
    against the original input. ``seed_words`` only affects performance. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (maximal word ranges, zero-based, end exclusive) and
    ``kept_text`` (the remaining words, joined by spaces).

    Null or empty text has no words and yields an empty ``kept_text``. Null ids sort last. Different
    texts with the same id are ordered by hash. Rows with the same id and text tie, so they get the
    same result.
    """
    if not 0 < seed_words <= min_words:
        raise ValueError("seed_words must lie between 1 and min_words")
    key = frames.build_row_key(id_col, text_col)
    text = frames.text_or_empty(text_col)
    texts = docs.select(*key, text.alias("text"))
    segments = anchors.gather_stretches(
        texts, partial(_find_seeds, min_words, seed_words)
    )
    spans = anchors.find_repeated_spans(
        segments,
        partial(_extend_seeds, min_words, seed_words),
        min_words,
        lambda window_spec: F.rank().over(window_spec.orderBy(*frames.ROW_KEY, "start"))
        > 1,
    )
    docs, spans_col = frames.join_lookup(docs, key, spans)
    return frames.with_computed_columns(
        docs, _remove, _RESULT_SCHEMA, text=text, spans=F.col(spans_col)
    ).drop(spans_col)


def _find_seeds(window: int, seed: int, texts: TextBatch) -> anchors.AnchoredSegments:
    """Select seeds by winnowing and return the text segment around each one."""
    words = WordBatch(texts, WHITE_SPACE)
    ngram_hashes = arrays.hash_ngrams(words.hashes(), seed)
    text_indices, starts, seed_starts, ends = anchors.winnow(
        ngram_hashes, words.offsets, window, seed
    )
    bounds = np.column_stack([words.starts[starts], words.ends[ends - 1]])
    return anchors.AnchoredSegments(
        text_indices,
        ngram_hashes[seed_starts],
        starts - words.offsets[text_indices],
        seed_starts - starts,
        bounds,
    )


def _extend_seeds(window: int, seed: int, block: pa.RecordBatch) -> tuple:
    """Extend the seeds in a block, which must be sorted in corpus order.

    Used as the callback for `anchors.find_repeated_spans`.
    """
    words = WordBatch(TextBatch(block["stretch"]), WHITE_SPACE)
    max_extension = window - seed
    word_values = words.take(np.arange(words.offsets[-1]))
    start, seed_offset, is_hot_key = arrays.to_numpy_columns(
        block, "start", "lead", "crowded"
    )
    corpus_rank = np.cumsum(
        arrays.run_start_mask(*arrays.to_numpy_columns(block, *frames.ROW_KEY), start)
    )

    # Build one row of dictionary-encoded words per occurrence, with seeds aligned in the middle.
    aligned = np.full((len(block), seed + 2 * max_extension), -1, np.int32)
    cells = arrays.lengths_to_parent_indices(words.counts), arrays.concat_ranges(
        max_extension - seed_offset, words.counts
    )
    aligned[cells] = word_values.dictionary_encode().indices.to_numpy()
    left_classes = _compute_match_classes(aligned[:, window - 1 :: -1], seed)
    right_classes = _compute_match_classes(aligned[:, max_extension:], seed)

    matches = []
    for left in range(max_extension + 1):
        rows = np.flatnonzero(
            (left <= seed_offset) & (seed_offset - left + window <= words.counts)
        )
        match_keys = (
            left_classes[left, rows] << 32 | right_classes[max_extension - left, rows]
        )
        _, first_indices, inverse, _ = np.unique_all(match_keys)
        matches.append((rows, seed_offset[rows] - left, rows[first_indices[inverse]]))
    rows, local_starts, first_rows = map(np.concatenate, zip(*matches))

    positions = start[rows] + local_starts
    is_duplicate = corpus_rank[first_rows] < corpus_rank[rows]
    unresolved = is_hot_key[rows] & (first_rows == rows)
    word_indices = np.add.outer(
        (words.offsets[rows] + local_starts)[unresolved], np.arange(window)
    )
    passages = _join_words(
        word_values.take(word_indices.ravel()), np.full(len(word_indices), window)
    ).tolist()
    digests = list(map(xxhash.xxh3_128_digest, passages))
    return (
        rows[is_duplicate],
        positions[is_duplicate],
        positions[is_duplicate] + window,
    ), (rows[unresolved], positions[unresolved], digests)


def _compute_match_classes(word_ids: np.ndarray, seed: int) -> np.ndarray:
    """Group rows into equivalence classes by common prefix.

    Two rows share a class in ``result[n]`` if and only if their first ``seed + n`` words match.
    """
    word_ids = np.ascontiguousarray(word_ids)
    order = np.argsort(word_ids.view(f"S{word_ids[0].nbytes}").ravel())
    equal = word_ids[order[1:]] == word_ids[order[:-1]]
    prefix_lengths = np.append(0, np.logical_and.accumulate(equal, axis=1).sum(axis=1))
    depths = np.arange(seed, word_ids.shape[1] + 1)
    classes = np.empty((len(depths), len(word_ids)), np.int64)
    classes[:, order] = np.cumsum(prefix_lengths < depths[:, None], axis=1)
    return classes


def _remove(batches: frames.Batches) -> Iterator[list]:
    for batch in frames.rebatch_by_size(batches):
        words = WordBatch(TextBatch(batch["text"]), WHITE_SPACE)
        text_indices, starts, ends = anchors.merge_repeated_spans(batch["spans"])
        keep_mask = np.ones(words.offsets[-1], bool)
        keep_mask[
            arrays.concat_ranges(words.offsets[text_indices] + starts, ends - starts)
        ] = False
        n_removed = np.bincount(text_indices, ends - starts, len(batch)).astype(
            np.int64
        )
        text = _join_words(
            words.take(np.flatnonzero(keep_mask)), words.counts - n_removed
        )
        yield [
            words.counts,
            n_removed,
            arrays.to_span_lists(text_indices, starts, ends, len(batch)),
            text,
        ]


def _join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    return pc.binary_join(
        arrays.to_list_array(words, counts), pa.scalar(b" ", words.type)
    )
