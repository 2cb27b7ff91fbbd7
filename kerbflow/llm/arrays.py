"""NumPy helpers for hashing and for ragged lists stored as flat values with offsets."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct inputs never collide."""
    hashes = values.astype(np.uint64) + _GOLDEN
    hashes ^= hashes >> 30
    hashes *= _MIX_A
    hashes ^= hashes >> 27
    hashes *= _MIX_B
    hashes ^= hashes >> 31
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int, step: int = 1) -> np.ndarray:
    """Hash every complete n-gram of ``ngram_size`` elements spaced ``step`` apart."""
    num_ngrams = max(len(hashes) - (ngram_size - 1) * step, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(step, ngram_size * step, step):
        ngram_hashes *= _GOLDEN
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return ngram_hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def merge_spans(
    parent_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans and merge overlapping or adjacent ones that have the same parent index."""
    base = parent_indices.astype(np.int64) << 32
    order = np.argsort(base + starts)
    sorted_starts = (base + starts)[order]
    max_ends = np.maximum.accumulate((base + ends)[order])
    is_start = np.ones(len(sorted_starts), bool)
    is_start[1:] = sorted_starts[1:] > max_ends[:-1]
    return (
        sorted_starts[is_start] >> 32,
        sorted_starts[is_start] & 0xFFFFFFFF,
        max_ends[np.roll(is_start, -1)] & 0xFFFFFFFF,
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_span_lists(
    parent_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Build an ``array<struct<start: long, end: long>>`` column from spans sorted by parent."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(spans, np.bincount(parent_indices, minlength=num_rows))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return a list column's flattened values and list lengths. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def to_numpy_columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
