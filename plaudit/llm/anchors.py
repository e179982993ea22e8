"""Content-defined chunking in which identical windows always fall in chunks with the same anchor.

A window's anchor is the minimum hash of its k-grams, as in winnowing (Schleimer, Wilkerson and
Aiken, 2003). It depends only on the window's bytes and is usually shared by consecutive windows.
A chunk is the byte range covered by a run of windows with the same anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from plaudit.llm.blocks import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    slice_by_size,
    text_bytes,
)

_BLOCK_WINDOWS = 1 << 16
_PIECE_WINDOWS = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_texts(
    texts: pa.Array, window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of chunks with their ``row``, ``start``, ``length``, ``anchor`` and ``digest``.

    Every window of every text starts in exactly one chunk. ``recurs`` flags all chunks in which the
    anchor occurs more than once, since only those can contain duplicate windows. It may include
    false positives.
    """
    data, offsets = text_bytes(texts)
    # Split long texts into segments that overlap by window - 1 bytes.
    row_indices, segment_starts, window_counts = _split_ranges(
        np.maximum(np.diff(offsets) - window + 1, 0), _BLOCK_WINDOWS
    )
    for block in slice_by_size(window_counts + window, _BLOCK_WINDOWS):
        sizes, starts = (
            window_counts[block] + window - 1,
            offsets[row_indices[block]] + segment_starts[block],
        )
        block_data = np.concatenate(
            [data[start : start + size] for start, size in zip(starts, sizes)]
        )
        segment_offsets = sizes_to_offsets(sizes)
        chunk_starts, lengths, anchors, has_repeated_anchor = _find_chunks(
            block_data, segment_offsets, window, anchor_bytes
        )

        segment_ids = np.searchsorted(segment_offsets, chunk_starts, "right") - 1
        spans = zip(chunk_starts.tolist(), (chunk_starts + lengths).tolist())
        block_bytes = block_data.tobytes()
        yield pa.record_batch(
            {
                "row": row_indices[block][segment_ids],
                "start": (
                    segment_starts[block][segment_ids]
                    + chunk_starts
                    - segment_offsets[segment_ids]
                ).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors.view(np.int64),
                "digest": [
                    xxhash.xxh3_128_digest(block_bytes[start:end])
                    for start, end in spans
                ],
                "recurs": has_repeated_anchor,
            }
        )


def _find_chunks(
    data: np.ndarray, segment_offsets: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find the chunks in concatenated text segments delimited by ``segment_offsets``."""
    hashes_per_window = window - anchor_bytes + 1
    hashes = _rolling_hashes(data, anchor_bytes)
    anchors = _sliding_reduce(np.minimum, hashes, hashes_per_window)

    # Windows starting between a segment's limit and the next segment would cross a text boundary.
    limits = segment_offsets[1:] - window + 1
    bounds = np.unique(
        np.concatenate([run_starts(anchors), segment_offsets[:-1], limits])
    )
    in_segment = (
        bounds[:-1] < limits[np.searchsorted(segment_offsets, bounds[:-1], "right") - 1]
    )
    run_ids, offsets_in_run, window_counts = _split_ranges(
        np.diff(bounds)[in_segment], _PIECE_WINDOWS
    )
    chunk_starts = bounds[:-1][in_segment][run_ids] + offsets_in_run

    selected_hashes = np.sort(
        hashes[
            hashes
            == _sliding_reduce(
                np.maximum, np.pad(anchors, hashes_per_window - 1), hashes_per_window
            )
        ]
    )
    anchors = anchors[chunk_starts]
    has_repeated_anchor = (
        np.searchsorted(selected_hashes, anchors, "right")
        - np.searchsorted(selected_hashes, anchors)
        > 1
    )
    return chunk_starts, window_counts + window - 1, anchors, has_repeated_anchor


def _split_ranges(
    sizes: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into parts of at most ``limit``; return each part's range index, start and size."""
    part_counts = -(-sizes // limit)
    range_indices = np.arange(len(sizes)).repeat(part_counts)
    starts = concat_ranges(np.zeros_like(part_counts), part_counts) * limit
    return range_indices, starts, np.minimum(sizes[range_indices] - starts, limit)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` bytes."""

    def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += right
        return mixed

    width = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    return (
        _sliding_reduce(mix, words.astype(np.uint64), length, width) * _HASH_MULTIPLIER
    )


def _sliding_reduce(
    combine, values: np.ndarray, width: int, current_width: int = 1
) -> np.ndarray:
    """Reduce sliding windows of ``width`` positions by combining possibly overlapping pairs."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
