"""NumPy helpers for ragged arrays, whose variable-length rows are stored in one flat buffer."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_batch_ranges(
    offsets: np.ndarray, batch_size: int
) -> Iterator[tuple[int, int]]:
    """Yield half-open row ranges ``(start, stop)`` of at most ``batch_size`` elements.

    A row longer than ``batch_size`` gets its own batch.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + batch_size, "right")) - 1,
        )
        yield start, stop
        start = stop
