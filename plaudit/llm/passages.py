"""Split texts into passages and extract language-agnostic features from each."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from plaudit.llm.blocks import sizes_to_offsets, concat_ranges, text_bytes

PASSAGE_BYTES = 512

_WORD_LENGTH_BINS = 16
# Byte frequencies, word-length frequencies, three repetition metrics and the passage size.
NUM_FEATURES = 256 + _WORD_LENGTH_BINS + 4

_BLOCK_PASSAGES = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def passage_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the number of passages for each text size. Empty text counts as one empty passage."""
    return np.maximum(-(-sizes.astype(np.int64) // PASSAGE_BYTES), 1)


def passage_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield feature matrices of bounded size, with one row per passage in input order.

    Each text is split evenly to avoid a trailing passage too short to be meaningful.
    """
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = passage_counts(sizes)
    ordinals = concat_ranges(np.zeros_like(counts), counts)
    starts = offsets[:-1].repeat(counts) + ordinals * sizes.repeat(
        counts
    ) // counts.repeat(counts)
    bounds = np.append(starts, len(data))
    for block_start in range(0, len(starts), _BLOCK_PASSAGES):
        block_bounds = bounds[block_start : block_start + _BLOCK_PASSAGES + 1]
        yield _compute_features(
            data[block_bounds[0] : block_bounds[-1]], np.diff(block_bounds)
        )


def _compute_features(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    num_passages = len(sizes)
    byte_bins = np.arange(0, 256 * num_passages, 256).repeat(sizes) + data
    byte_counts = np.bincount(byte_bins, minlength=256 * num_passages).reshape(
        num_passages, 256
    )

    passage_ids, lengths, word_hashes = _words(data, sizes)
    length_bins = (
        passage_ids * _WORD_LENGTH_BINS + np.minimum(lengths, _WORD_LENGTH_BINS) - 1
    )
    length_counts = np.bincount(
        length_bins, minlength=_WORD_LENGTH_BINS * num_passages
    ).reshape(num_passages, -1)
    same_passage = passage_ids[1:] == passage_ids[:-1]
    bigram_passage_ids = passage_ids[1:][same_passage]
    left_hashes = word_hashes[:-1][same_passage]
    right_hashes = word_hashes[1:][same_passage]
    repetition_counts = [
        np.bincount(
            bigram_passage_ids[left_hashes == right_hashes], minlength=num_passages
        ),
        _count_duplicates(passage_ids, word_hashes, num_passages),
        _count_duplicates(
            bigram_passage_ids,
            (left_hashes * _HASH_MULTIPLIER + right_hashes) * _HASH_MULTIPLIER,
            num_passages,
        ),
    ]

    word_counts = np.maximum(length_counts.sum(axis=1, keepdims=True), 1)
    ratios = [
        byte_counts / np.maximum(sizes, 1)[:, None],
        np.column_stack([length_counts, *repetition_counts]) / word_counts,
        sizes[:, None] / PASSAGE_BYTES,
    ]
    # The square root stabilizes variance across rare and common symbols.
    return np.sqrt(np.hstack(ratios, dtype=np.float32))


def _words(
    data: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's passage index, length, and a hash of its length and first eight bytes."""
    offsets = sizes_to_offsets(sizes)
    in_word = data > ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    prefixes = np.ndarray(len(data), "<u8", padded, strides=(1,))[starts]
    unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    hashes = (
        (prefixes << unused_bits >> unused_bits) * _HASH_MULTIPLIER
        + lengths.astype(np.uint64)
    ) * _HASH_MULTIPLIER
    passage_ids = np.arange(len(sizes)).repeat(
        np.diff(np.searchsorted(starts, offsets))
    )
    return passage_ids, lengths, hashes


def _count_duplicates(
    passage_ids: np.ndarray, hashes: np.ndarray, num_passages: int
) -> np.ndarray:
    """Count duplicate hashes in each passage, excluding first occurrences."""
    keys = np.sort(passage_ids << 40 | (hashes >> np.uint64(24)).astype(np.int64))
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=num_passages)
