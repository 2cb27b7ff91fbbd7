"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from itertools import takewhile
from operator import eq

import numpy as np


def find_lcs_positions(source: list[int], target: list[int]) -> list[int]:
    """Return the indices in ``source`` of a longest common subsequence with ``target``.

    Ties are resolved in favor of a subsequence that includes the common prefix and suffix.
    """
    prefix_len = _common_prefix_length(source, target)
    suffix_len = _common_prefix_length(
        source[prefix_len:][::-1], target[prefix_len:][::-1]
    )
    middle = _hirschberg_lcs(
        source[prefix_len : len(source) - suffix_len],
        target[prefix_len : len(target) - suffix_len],
    )
    return [
        *range(prefix_len),
        *(prefix_len + i for i in middle),
        *range(len(source) - suffix_len, len(source)),
    ]


def _common_prefix_length(source: list[int], target: list[int]) -> int:
    return sum(takewhile(bool, map(eq, source, target)))


def _hirschberg_lcs(source: list[int], target: list[int]) -> list[int]:
    common_items = set(source).intersection(target)
    positions = [i for i, item in enumerate(source) if item in common_items]
    source, target = [source[i] for i in positions], [
        item for item in target if item in common_items
    ]
    if len(source) < 2 or source == target:
        return positions

    mid = len(source) // 2
    forward = _compute_lcs_lengths(source[:mid], target)
    backward = _compute_lcs_lengths(source[mid:][::-1], target[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    left_positions = find_lcs_positions(source[:mid], target[:split])
    right_positions = find_lcs_positions(source[mid:], target[split:])
    return [positions[i] for i in left_positions] + [
        positions[mid + i] for i in right_positions
    ]


def _compute_lcs_lengths(source: list[int], target: list[int]) -> np.ndarray:
    """Return the LCS length between ``source`` and each prefix of ``target``."""
    target_array = np.array(target)
    lengths = np.zeros(len(target) + 1, np.int32)
    for item in source:
        extended = lengths[:-1] + (target_array == item)
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], extended))
    return lengths
