"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007).

Suffixes are first bucketed by their leading q-gram. Each suffix has a bucket pointer: the index of
its bucket's first slot in the array. Suffixes in a bucket share a common prefix, so they are sorted
further by the pointers of the suffixes that follow that prefix. Pointers are updated in place, so
later buckets in the same pass already sort by the refined values.
"""

import numpy as np

from kerbflow.llm.arrays import find_runs
from kerbflow.llm.texts import read_uint64_windows

GRAM_BYTES = 8
# Approximate number of suffixes per refinement batch, sized to fit in the CPU cache.
BATCH = 2**15


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes."""
    suffixes = np.arange(len(data))
    pointers = np.full(len(data) + 1, -1)
    grams = read_uint64_windows(data, ">").astype(np.uint64)
    unsorted = _refine_buckets(suffixes, pointers, suffixes.copy(), grams)
    offset = GRAM_BYTES
    while offset < depth and len(unsorted):
        bucket_starts, _ = find_runs(pointers[suffixes[unsorted]])
        remaining = []
        for slots in np.split(
            unsorted, bucket_starts[find_runs(bucket_starts // BATCH)[0][1:]]
        ):
            members = suffixes[slots]
            keys = (
                pointers[members] << 32
                | pointers.take(members + offset, mode="clip") + 1
            )
            remaining.append(_refine_buckets(suffixes, pointers, slots, keys))
        unsorted = np.concatenate(remaining)
        offset = 2 * offset
    return suffixes


def matches_previous_prefix(
    data: bytes, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``length`` bytes match the previous suffix.

    All ``suffixes`` must be at least ``length`` bytes long.
    """
    grams = read_uint64_windows(data) << 8 * max(GRAM_BYTES - length, 0)
    candidates = np.arange(1, len(suffixes))
    for offset in [
        max(length - GRAM_BYTES, 0),
        *range(0, length - GRAM_BYTES, GRAM_BYTES),
    ]:
        candidates = candidates[
            grams[suffixes[candidates] + offset]
            == grams[suffixes[candidates - 1] + offset]
        ]
    is_match = np.zeros(len(suffixes), bool)
    is_match[candidates] = True
    return is_match


def _refine_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort whole buckets by ``keys``, update their pointers, and return the slots still tied."""
    order = np.argsort(keys)
    suffixes[slots] = members = suffixes[slots[order]]
    starts, sizes = find_runs(keys[order])
    pointers[members] = np.repeat(slots[starts], sizes)
    return slots[np.repeat(sizes > 1, sizes)]
