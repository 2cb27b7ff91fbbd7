"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are hashed and broadcast. Each task looks up every n-gram in its
documents and verifies each match word by word, so hash collisions cause no false positives. The
documents are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z folded to a-z. An item
that has at least one word but fewer than the window size is treated as a single n-gram.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import arrays
from kerbflow.llm.frames import (
    SPANS_TYPE,
    Batches,
    rebatch_by_size,
    text_or_empty,
    with_computed_columns,
)
from kerbflow.llm.texts import (
    NOT_ALPHANUMERIC,
    TextBatch,
    WordBatch,
    find_window_starts,
)
from kerbflow.session import checkpoint_dataframe

_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, hit_spans {SPANS_TYPE}, clean_text string"
_FILTER_BITS = 22


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_broadcast_bytes: int = 2**23,
    text_col: str = "text",
) -> DataFrame:
    """Add columns describing each full text's overlap with ``benchmark`` (``item_id``, ``text``).

    - ``n_words`` and ``n_hit``: total words, and words covered by any matching benchmark n-gram;
    - ``item_ids``: the ids of the matched items, as sorted, distinct strings;
    - ``hit_spans``: the spans of matched words, zero-based and end-exclusive;
    - ``clean_text``: the text with those spans removed.

    The benchmark size is computed first. If it exceeds ``max_broadcast_bytes``, the items are
    hash-partitioned into shards of about that size, and the documents are scanned once per shard.

    Null and empty texts have no words and are left unchanged. Duplicate documents each get a
    result, and duplicate items count once. An item with a null id still matches but is omitted
    from ``item_ids``. An empty benchmark matches nothing.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_shards = -(-total_bytes // max_broadcast_bytes)

    inputs = {
        "items": F.array().cast("array<string>"),
        "spans": F.array().cast(SPANS_TYPE),
    }
    for shard_id in range(num_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        )
        index = docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(shard_items.toArrow(), window)
        )
        docs = checkpoint_dataframe(docs) if shard_id else docs
        docs = with_computed_columns(
            docs,
            partial(_scan_index_shard, index),
            _RESULT_SCHEMA,
            text=text_or_empty(text_col),
            **inputs,
        )
        inputs = {"items": F.col("item_ids"), "spans": F.col("hit_spans")}
    return docs.withColumn(
        "clean_text", F.coalesce("clean_text", F.col(text_col).cast("string"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Return the rows in which `mark_contamination` finds no match, with columns unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"))
    marked = mark_contamination(
        wrapped, benchmark, text_col=f"row.{text_col}", **options
    )
    return marked.filter(F.col("n_hit") == 0).select("row.*")


def _build_benchmark_index(items: pa.Table, window: int) -> dict:
    """Build an index of the items' ids, words and distinct n-grams, grouped by n-gram length."""
    words = WordBatch(
        TextBatch(items["text"].combine_chunks()), NOT_ALPHANUMERIC, fold_case=True
    )
    tokens = words.take(np.arange(words.offsets[-1]))
    hashes = words.hashes()
    token_ids = tokens.dictionary_encode().indices.to_numpy()
    lengths = np.minimum(words.counts, window)

    ngrams_by_length = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_indices, starts = find_window_starts(words.offsets, length)
        item_indices, starts = (
            item_indices[lengths[item_indices] == length],
            starts[lengths[item_indices] == length],
        )
        sort_keys = [token_ids[starts + offset] for offset in range(length)]
        sort_keys.append(arrays.hash_ngrams(hashes, length)[starts])
        order = np.lexsort(sort_keys)
        run_starts, run_lengths = arrays.find_runs(*(key[order] for key in sort_keys))
        hash_filter = np.zeros(2**_FILTER_BITS, bool)
        hash_filter[sort_keys[-1] >> 64 - _FILTER_BITS] = True
        ngrams_by_length[length] = {
            "present": hash_filter,
            "hashes": sort_keys[-1][order[run_starts]],
            "starts": starts[order[run_starts]],
            "items": arrays.to_list_array(item_indices[order], run_lengths),
        }
    return {
        "item_ids": items["item_id"].to_pylist(),
        "words": tokens,
        "windows": ngrams_by_length,
    }


def _find_verified_hits(words: WordBatch, index: dict) -> Iterator[tuple]:
    """Yield ``(length, document indices, word offsets, n-gram ids)`` of hits per n-gram length."""
    hashes = words.hashes()
    for length, ngrams in index["windows"].items():
        ngram_hashes = arrays.hash_ngrams(hashes, length)
        starts = np.flatnonzero(
            ngrams["present"][(ngram_hashes >> 64 - _FILTER_BITS).view(np.int64)]
        )
        lower_bounds = np.searchsorted(ngrams["hashes"], ngram_hashes[starts], "left")
        counts = (
            np.searchsorted(ngrams["hashes"], ngram_hashes[starts], "right")
            - lower_bounds
        )
        starts = np.repeat(starts, counts)
        ngram_ids = arrays.concat_ranges(lower_bounds, counts)
        doc_indices = np.searchsorted(words.offsets, starts, "right") - 1

        doc_words = words.take(np.add.outer(starts, np.arange(length)).ravel())
        benchmark_positions = np.add.outer(
            ngrams["starts"][ngram_ids], np.arange(length)
        ).ravel()
        words_equal = pc.equal(
            doc_words, index["words"].take(benchmark_positions)
        ).to_numpy(zero_copy_only=False)
        is_match = words_equal.reshape(-1, length).all(1) & (
            starts + length <= words.offsets[doc_indices + 1]
        )
        yield length, doc_indices[is_match], starts[is_match] - words.offsets[
            doc_indices[is_match]
        ], ngram_ids[is_match]


def _scan_index_shard(shared: Broadcast, batches: Batches) -> Iterator[list]:
    """Merge one shard's hits into the ``items`` and ``spans`` found by previous shards."""
    for batch in rebatch_by_size(batches):
        index, texts = shared.value, TextBatch(batch["text"])
        words = WordBatch(texts, NOT_ALPHANUMERIC, fold_case=True)
        matched_ids = [set(previous_ids) for previous_ids in batch["items"].tolist()]
        previous_spans, counts = arrays.flatten_lists(batch["spans"])
        spans = [
            (
                arrays.lengths_to_parent_indices(counts),
                *(field.to_numpy() for field in previous_spans.flatten()),
            )
        ]
        for length, doc_indices, starts, ngram_ids in _find_verified_hits(words, index):
            spans.append((doc_indices, starts, starts + length))
            doc_indices, ngram_ids = np.unique([doc_indices, ngram_ids], axis=1)
            items_per_hit = index["windows"][length]["items"].take(ngram_ids).tolist()
            for doc_index, item_indices in zip(doc_indices, items_per_hit):
                matched_ids[doc_index].update(
                    index["item_ids"][item_index] for item_index in item_indices
                )

        doc_indices, starts, ends = arrays.merge_spans(
            *map(np.concatenate, zip(*spans))
        )
        yield [
            words.counts,
            np.bincount(doc_indices, ends - starts, len(batch)).astype(np.int64),
            [sorted(ids - {None}) for ids in matched_ids],
            arrays.to_span_lists(doc_indices, starts, ends, len(batch)),
            _remove_word_spans(texts, words, doc_indices, starts, ends),
        ]


def _remove_word_spans(
    texts: TextBatch,
    words: WordBatch,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> list[bytes | None]:
    """Return each text with the given word spans removed, or None if it has no spans."""
    byte_starts = words.starts[words.offsets[doc_indices] + starts]
    byte_ends = words.ends[words.offsets[doc_indices] + ends - 1]
    cleaned: list[bytes | None] = [None] * len(texts.lengths)
    for run_start, run_length in zip(*arrays.find_runs(doc_indices)):
        doc_index = doc_indices[run_start]
        span_slice = slice(run_start, run_start + run_length)
        doc_start, doc_end = texts.offsets[doc_index : doc_index + 2]
        clean_ranges = zip(
            [doc_start, *byte_ends[span_slice]], [*byte_starts[span_slice], doc_end]
        )
        cleaned[doc_index] = b"".join(
            texts.data[start:end] for start, end in clean_ranges
        )
    return cleaned
