"""Vectorized helpers for processing a batch of texts as one byte buffer within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")


@dataclass(frozen=True)
class StringBuffer:
    """Byte strings in a contiguous buffer, where string `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> StringBuffer:
        """Create a buffer from an Arrow string or binary array. Nulls become empty strings."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = array.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each string."""
        return np.diff(self.bounds)

    def part(self, rows: slice) -> StringBuffer:
        """Return a zero-copy slice of consecutive strings."""
        offsets = self.bounds[rows.start : rows.stop + 1]
        return StringBuffer(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def arrow(self) -> pa.Array:
        """Return the strings as an Arrow `large_binary` array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def chunk_slices(
    sizes: np.ndarray, max_size: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Yield row slices with a total size of at most `max_size`. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        num_rows = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right"))
            - 1
            - start
        )
        stop = start + max(1, min(num_rows, max_rows or num_rows))
        yield slice(start, stop)
        start = stop


def split_words(
    texts: StringBuffer, separators: bytes
) -> tuple[StringBuffer, np.ndarray]:
    """Split texts into ASCII-lowercased words, and return the words with each text's offsets into them.

    A word is a maximal run of bytes that are neither a space nor one of `separators`.
    """
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(texts.data.tobytes().translate(translation_table), np.uint8)
    in_word = np.concatenate([[False], data != _SPACE, [False]])
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.bounds] = True
    starts = np.flatnonzero(in_word[1:] & (~in_word[:-1] | is_text_boundary))
    stops = np.flatnonzero(in_word[:-1] & (~in_word[1:] | is_text_boundary))
    return StringBuffer(
        data[in_word[1:-1]], sizes_to_offsets(stops - starts)
    ), np.searchsorted(starts, texts.bounds)
