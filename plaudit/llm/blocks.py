"""NumPy and Arrow helpers for processing text in blocks. Null text is treated as empty."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = sizes_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.empty(len(values) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def run_starts(values: np.ndarray) -> np.ndarray:
    return run_bounds(values)[:-1]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; oversized items get their own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def text_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offset in that buffer."""
    _, offsets, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array with one value per pair of adjacent element offsets."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text word counts."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), words.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )
