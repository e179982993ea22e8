"""Encoding texts with a published tokenizer, within a task."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plaudit.llm.blocks import (
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    split_words,
    text_sizes,
)

_MEMORY_BYTES = 64 << 20
_ENCODE_BATCH_BYTES = 32 << 10
_PROBE_TEXT = " Two  words,\tit's\n\n42 (naïve) \r\nend "


class TextEncoder:
    """Gives exactly the tokenizer's ids, without special tokens added.

    If the tokenizer drops white space, a text's ids are those of its words. Each word is then
    encoded once and remembered, in bounded memory, which is several times faster.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        whole, by_word = (
            self._tokenize(pa.array(text))[0]
            for text in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._drops_white_space = np.array_equal(whole, by_word)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts end to end, and how many each text has. Null text has none."""
        if not self._drops_white_space:
            return self._tokenize(texts.fill_null(""))
        words, word_counts = split_words(texts)
        words = words.dictionary_encode()
        entries = self._entries(words.dictionary.cast(pa.large_string()))[
            words.indices.to_numpy()
        ]
        starts = self._offsets[entries]
        lengths = self._offsets[entries + 1] - starts
        id_counts = np.diff(sizes_to_offsets(lengths)[sizes_to_offsets(word_counts)])
        return self._ids[concat_ranges(starts, lengths)], id_counts

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Where distinct words are in the memory, to which the unknown ones are added."""
        if self._words.nbytes + self._offsets.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        known = np.flatnonzero(matches >= 0)
        entries = np.full(len(words), -1)
        entries[matches[known]] = known

        unknown = np.flatnonzero(entries < 0)
        entries[unknown] = len(self._words) + np.arange(len(unknown))
        ids, counts = self._tokenize(new_words := words.take(unknown))
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.cumsum(counts)]
        )
        self._ids = np.concatenate([self._ids, ids])
        return entries

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts, counts = [np.zeros(0, np.uint32)], []
        for block in slice_by_size(text_sizes(texts), _ENCODE_BATCH_BYTES):
            batch = texts[block].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            parts.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            counts += map(len, ids)
        return np.concatenate(parts), np.array(counts, np.int64)
