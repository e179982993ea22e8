"""Suffix array and longest common prefix (LCP) construction for a single shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time
Suffix Array Construction", 2011). LCP computation follows Kaerkkaeinen, Manzini and Puglisi,
"Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from plaudit.llm.blocks import sizes_to_offsets, concat_ranges, run_bounds

# Sentinel with all bits set, marking a slot that an induction pass has not filled yet.
_PENDING = -1
_MIN_STRIDE = 2048


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    text = np.zeros(len(data) + 1, np.int32)
    np.add(data, 1, out=text[:-1], dtype=np.int32)
    return _sort_suffixes(text)[1:]


def permuted_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its suffix array predecessor, in text order.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining, irreducible values require a direct comparison.
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    # Unique sentinels precede the first byte and the empty suffix, so neither matches anything.
    prev_bytes = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    irreducible = np.flatnonzero(prev_bytes[:size] != prev_bytes[predecessors])
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence of small integers ending in a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    sorter = _InducedSorter(text, is_s_type)

    order = sorter.sort(lms_positions)
    lms_indices = np.empty(len(text), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_indices.take(order.compress(is_lms.take(order)))
    ranks = _rank_lms_substrings(text, lms_positions, lms_order)
    if ranks.max() + 1 < len(ranks):
        lms_order = _sort_suffixes(ranks)
    return sorter.sort(lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (those smaller than the next). The last suffix is S-type."""
    runs = run_bounds(text)
    return np.append(np.diff(text.take(runs[:-1])) > 0, True).repeat(np.diff(runs))


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the substrings between leftmost S-type (LMS) positions."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=len(text) - 1) + 1)[lms_order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    positions = concat_ranges(starts[same_length], lengths[same_length])
    mismatches = (
        text[positions]
        != text[positions + np.diff(starts)[same_length].repeat(lengths[same_length])]
    )
    is_new_rank = np.ones(len(lms_order), bool)
    is_new_rank[same_length + 1] = np.logical_or.reduceat(
        mismatches, sizes_to_offsets(lengths[same_length])[:-1]
    )
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = np.cumsum(is_new_rank) - 1
    return ranks


class _InducedSorter:
    """Induces the order of all suffixes from the order of the LMS suffixes in two passes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        slot_counts = np.bincount(2 * text + is_s_type, minlength=2 * text.max() + 2)
        bucket_sizes = slot_counts[::2] + slot_counts[1::2]
        bucket_ends = np.cumsum(bucket_sizes)
        self._starts = bucket_ends - bucket_sizes
        self._starts_from_back = len(text) - bucket_ends
        self._larger_slots = np.tile(np.int32([_PENDING, 0]), len(bucket_sizes)).repeat(
            slot_counts
        )
        # Use the smallest dtype, since NumPy radix sorts integers of 16 bits or fewer.
        self._text = text.astype(np.min_scalar_type(len(bucket_sizes)))
        # The preceding symbol if it starts an L-type (larger) or S-type (smaller) suffix, else 0.
        self._before_if_larger = np.roll(self._text * ~is_s_type, 1)
        self._before_if_smaller = np.roll(self._text * is_s_type, 1)

    def sort(self, lms_positions: np.ndarray) -> np.ndarray:
        order = self._larger_slots.copy()
        reversed_lms = lms_positions[::-1]
        _distribute_to_buckets(
            order[::-1],
            self._starts_from_back.copy(),
            reversed_lms,
            self._text.take(reversed_lms),
        )
        order[0] = len(order) - 1
        _induce_pass(order, self._starts.copy(), self._before_if_larger)
        order[1:] |= ~self._larger_slots[1:]
        _induce_pass(
            order[::-1], self._starts_from_back.copy(), self._before_if_smaller
        )
        return order


def _induce_pass(
    order: np.ndarray, bucket_heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan ``order`` and, for each suffix ``i``, add suffix ``i - 1`` to bucket ``prev_symbols[i]``.

    Slots up to the next pending one are processed in a single vectorized step.
    """
    position, stride = 0, _MIN_STRIDE
    while position < len(order):
        block = order[position : position + stride]
        if block[stop := block.argmin()] == _PENDING:
            block = block[:stop]
        _distribute_to_buckets(order, bucket_heads, block - 1, prev_symbols.take(block))
        position = position + len(block)
        stride = 2 * len(block) + _MIN_STRIDE


def _distribute_to_buckets(
    order: np.ndarray,
    bucket_heads: np.ndarray,
    suffixes: np.ndarray,
    symbols: np.ndarray,
) -> None:
    """Append each suffix to its symbol's bucket, preserving input order and skipping symbol 0."""
    sort_indices = symbols.argsort(kind="stable")[
        len(symbols) - np.count_nonzero(symbols) :
    ]
    if len(sort_indices):
        symbols = symbols.take(sort_indices)
        bounds = run_bounds(symbols)
        run_starts = bounds[:-1]
        buckets = symbols.take(run_starts)
        offsets = bucket_heads.take(buckets) - run_starts
        slots = offsets.repeat(bounds[1:] - run_starts) + np.arange(len(symbols))
        order[slots] = suffixes.take(sort_indices)
        bucket_heads.put(buckets, offsets + bounds[1:])


def _match_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of positions, comparing 8 bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lengths = max_lengths.copy()
    active = np.arange(len(left_starts))
    offset = 0
    while len(active := active[max_lengths[active] > offset]):
        diff_bits = (
            words[left_starts[active] + offset] ^ words[right_starts[active] + offset]
        )
        is_mismatch = diff_bits != 0
        diff_bits = diff_bits[is_mismatch]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        lengths[active[is_mismatch]] = offset + equal_bytes.astype(np.int64)
        active, offset = active[~is_mismatch], offset + 8
    return np.minimum(lengths, max_lengths)
