"""Text batches stored in a contiguous byte buffer, with words represented as offsets into it."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from kerbflow.llm.arrays import (
    mix_hash64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBatch:
    """A batch of UTF-8 texts in one contiguous buffer.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Null text is treated as empty.
    """

    def __init__(self, column: pa.Array) -> None:
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.data: bytes = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
        self.offsets = offsets - offsets[0]
        self.lengths = np.diff(offsets)


class WordBatch:
    """A text batch split into words, defined as maximal runs of bytes not in ``separators``.

    The words of text ``i`` have indices ``offsets[i]`` to ``offsets[i + 1]`` (exclusive). If
    ``fold_case`` is set, ASCII letters are lowercased.
    """

    def __init__(
        self, texts: TextBatch, separators: Iterable[int], fold_case: bool = False
    ) -> None:
        self.data = texts.data.lower() if fold_case else texts.data
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        is_continuation = np.zeros(len(is_word_byte) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[texts.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        word_indices = lengths_to_parent_indices(chunk_counts)
        chunk_offsets = 8 * concat_ranges(0, chunk_counts)
        remaining = lengths[word_indices] - chunk_offsets
        chunks = (
            read_uint64_windows(self.data)[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTES[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            mix_hash64(mix_hash64(chunks) + remaining.view(np.uint64)),
            lengths_to_offsets(chunk_counts)[:-1],
        )

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a binary array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return split_at_offsets(self.data, bounds).take(2 * indices)


def split_at_offsets(
    data: bytes | pa.Buffer | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return the slices of ``data`` between consecutive offsets as a binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def read_uint64_windows(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Read the 8-byte window at each byte offset as a uint64, zero-padding past the end."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


def find_window_starts(
    offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start offset of each window of size ``length`` within one text."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    return lengths_to_parent_indices(counts), concat_ranges(offsets[:-1], counts)
