"""Task-local indexing and search for one segment of the positional index.

A segment holds a few megabytes of whole documents. Word positions are zero-based and continue
across document boundaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plaudit.llm.blocks import (
    as_binary,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    split_words,
    text_bytes,
)

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_CANDIDATE_BATCH_SIZE = 1 << 20
_POSITION_MASK = (1 << 32) - 1


def build_inverted_index(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct terms in ``texts`` and their sorted, delta-encoded positions.

    A trailing null term marks the end of each text, so its gaps are the word counts.
    """
    data, offsets = text_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    words, word_counts = split_words(
        as_binary(normalized, offsets).view(pa.large_string())
    )
    words = words.dictionary_encode()
    term_ids = words.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))) & _POSITION_MASK

    frequencies = np.bincount(term_ids)
    list_starts = sizes_to_offsets(frequencies)[:-1]
    gaps = np.diff(positions, prepend=0)
    gaps[list_starts] = positions[list_starts]
    terms = pa.concat_arrays(
        [words.dictionary.cast(pa.string()), pa.nulls(1, pa.string())]
    )
    list_offsets = sizes_to_offsets(np.append(frequencies, len(texts)))
    return terms, pa.ListArray.from_arrays(
        list_offsets, np.append(gaps, word_counts).astype(np.int32)
    )


class Segment:
    """A subset of a segment's postings, as one sorted array of packed (term id, position) keys."""

    def __init__(self, terms: pa.Array, gaps: pa.ListArray, word_counts: np.ndarray):
        self.text_starts = sizes_to_offsets(word_counts)
        self._terms = terms
        # Terms missing from the segment map to a trailing sentinel id with no postings.
        self._frequencies = np.append(gaps.value_lengths().to_numpy(), 0).astype(
            np.int64
        )
        self._heads = sizes_to_offsets(self._frequencies)[:-1]
        prefix_sums = sizes_to_offsets(gaps.flatten().to_numpy())
        bases = (np.arange(len(self._heads)) << 32) - prefix_sums[self._heads]
        postings = prefix_sums[1:] + bases.repeat(self._frequencies)
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def search(
        self, plans: pa.ListArray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as (phrase index, document index, start in document) arrays.

        A phrase's plan lists its ``term`` and ``offset`` pairs, rarest term first.
        """
        steps = plans.flatten()
        term_ids = pc.index_in(steps.field("term"), self._terms).fill_null(
            len(self._terms)
        )
        term_ids = term_ids.to_numpy().astype(np.int64)
        offsets = steps.field("offset").to_numpy()
        term_slop = np.where(offsets > 0, slop, 0)
        lengths = plans.value_lengths().to_numpy()
        plan_starts = sizes_to_offsets(lengths)[:-1]

        candidate_counts = self._frequencies[term_ids[plan_starts]] * (2 * slop + 1)
        for batch in slice_by_size(candidate_counts, _CANDIDATE_BATCH_SIZE):
            first_steps = plan_starts[batch]
            phrase_idx, starts = self._candidates(
                term_ids[first_steps], offsets[first_steps], slop
            )
            phrase_idx += batch.start
            doc_idx = np.searchsorted(self.text_starts, starts, "right") - 1
            for depth in range(lengths[batch].max()):
                step = plan_starts[phrase_idx] + np.minimum(
                    depth, lengths[phrase_idx] - 1
                )
                is_match = self._occurs(
                    term_ids[step], starts + offsets[step], term_slop[step], doc_idx
                )
                phrase_idx = phrase_idx[is_match]
                starts = starts[is_match]
                doc_idx = doc_idx[is_match]
            yield phrase_idx, doc_idx, starts - self.text_starts[doc_idx]

    def _candidates(
        self, term_ids: np.ndarray, offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (phrase index, start) candidates, using one term from each phrase."""
        counts = self._frequencies[term_ids]
        positions = (
            self._postings[concat_ranges(self._heads[term_ids], counts)]
            & _POSITION_MASK
        )
        starts = (positions - offsets.repeat(counts))[:, None] + np.arange(
            -slop, slop + 1
        )
        pairs = (np.arange(len(counts)).repeat(counts) << 32)[:, None] + starts
        pairs = np.unique(pairs[(starts >= 0) & (starts < self.text_starts[-1])])
        return pairs >> 32, pairs & _POSITION_MASK

    def _occurs(
        self,
        term_ids: np.ndarray,
        positions: np.ndarray,
        term_slop: np.ndarray,
        doc_idx: np.ndarray,
    ) -> np.ndarray:
        """Check whether each term occurs in its document within ``term_slop`` of its position."""
        low = (term_ids << 32) + np.maximum(
            positions - term_slop, self.text_starts[doc_idx]
        )
        high = (term_ids << 32) + np.minimum(
            positions + term_slop, self.text_starts[doc_idx + 1] - 1
        )
        return self._postings[np.searchsorted(self._postings, low)] <= high
