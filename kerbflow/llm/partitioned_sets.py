"""Word shingle sets and partition-based signatures for set similarity joins.

Two sets that meet the similarity threshold differ in at most `PartitionScheme.distance` elements.
If the universe is partitioned into more segments than that, the sets must match exactly on at least
one segment (Deng et al., 2015). Sets of similar size form a *band* and use the same segments.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np

from kerbflow.llm import arrays
from kerbflow.llm.texts import WHITE_SPACE, TextBatch, WordBatch, find_window_starts

BAND_GROWTH = Fraction(3, 2)
# Multiplier on the minimum segment count, so that a probe can skip its most expensive segments.
SEGMENT_SLACK = 1.2


@dataclass(frozen=True)
class Sets:
    """Sets of 64-bit shingle hashes stored in one flat array, each sorted in ascending order."""

    values: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Sets":
        """Return the sets at ``indices``."""
        starts = arrays.lengths_to_offsets(self.sizes)[indices]
        sizes = self.sizes[indices]
        return Sets(self.values[arrays.concat_ranges(starts, sizes)], sizes)


def build_shingle_sets(texts: TextBatch, shingle_size: int) -> Sets:
    """Return each text's distinct shingles of ``shingle_size`` words.

    A shorter text yields a single shingle, or none if it has no words.
    """
    words = WordBatch(texts, WHITE_SPACE, fold_case=True)
    padded_counts = np.where(
        words.counts > 0, np.maximum(words.counts, shingle_size), 0
    )
    offsets = arrays.lengths_to_offsets(padded_counts)
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()

    text_indices, starts = find_window_starts(offsets, shingle_size)
    hashes = arrays.mix_hash64(arrays.hash_ngrams(padded_hashes, shingle_size)[starts])
    for text_hashes in np.split(hashes, arrays.find_runs(text_indices)[0]):
        text_hashes.sort()
    is_distinct = arrays.run_start_mask(text_indices, hashes)
    return Sets(
        hashes[is_distinct],
        np.bincount(text_indices[is_distinct], minlength=len(words.counts)),
    )


@dataclass(frozen=True)
class Signatures:
    """Signature hashes, each with its set, its segment and whether it is for the next band up."""

    values: np.ndarray
    sets: np.ndarray
    segments: np.ndarray
    above: np.ndarray


class PartitionScheme:
    """Size bands and segment counts for one Jaccard similarity threshold.

    A pair is compared in the band of its larger set. Each set therefore has signatures in its own
    band, and in the next band up if that band could contain a match.
    """

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The similarity threshold must be above 0, and 1 at most")
        exact_threshold = Fraction(str(threshold))
        self.part, self.whole = exact_threshold.as_integer_ratio()
        upper_bounds = [8]
        while upper_bounds[-1] < 2**32 / exact_threshold:
            upper_bounds.append(
                ceil(upper_bounds[-1] * max(BAND_GROWTH, 1 / exact_threshold))
            )
        self.tops = np.array(upper_bounds)
        min_segments = self.distance(self.tops, self.tops) + 1
        self.segments = np.ceil(SEGMENT_SLACK * min_segments).astype(np.int64) + 2

    def distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for two similar sets of these sizes."""
        return (
            (size + other_size) * (self.whole - self.part) // (self.whole + self.part)
        )

    def band(self, sizes: np.ndarray) -> np.ndarray:
        """Return the band index for each set size."""
        return np.searchsorted(self.tops, sizes)

    def least_agreement(self, sizes: np.ndarray, above: bool) -> np.ndarray:
        """Return the minimum number of segments a set shares with any match in the given band."""
        band = self.band(sizes) + above
        max_match_size = np.minimum(self.tops[band], sizes * self.whole // self.part)
        return self.segments[band] - self.distance(sizes, max_match_size)

    def signatures(self, sets: Sets, deletions: bool = False) -> Signatures:
        """Hash each segment of each set or, with ``deletions``, its single-deletion variants."""
        own_band = self.band(sets.sizes)
        max_band = self.band(sets.sizes * self.whole // self.part)
        set_indices, above = np.nonzero(
            np.column_stack([sets.sizes > 0, max_band > own_band])
        )
        bands = own_band[set_indices] + above
        banded_sets = sets.take(set_indices)
        segment_counts = self.segments[bands]
        parent_indices = arrays.lengths_to_parent_indices(segment_counts)
        segment_ids = arrays.concat_ranges(0, segment_counts)

        buckets = (banded_sets.values >> 33).view(np.int64) * np.repeat(
            segment_counts, banded_sets.sizes
        ) >> 31
        buckets += np.repeat(
            arrays.lengths_to_offsets(segment_counts)[:-1], banded_sets.sizes
        )
        hash_sums = arrays.mix_hash64(bands[parent_indices] << 32 | segment_ids)
        np.add.at(hash_sums, buckets, banded_sets.values)
        if deletions:
            hash_sums = hash_sums[buckets] - banded_sets.values
            parent_indices = parent_indices[buckets]
            segment_ids = segment_ids[buckets]
        return Signatures(
            hash_sums.view(np.int64),
            set_indices[parent_indices],
            segment_ids,
            above[parent_indices] > 0,
        )
