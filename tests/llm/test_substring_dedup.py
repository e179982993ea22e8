import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plaudit.llm import anchors, substring_dedup
from plaudit.llm.queries import dedup_substrings
from plaudit.llm.substring_dedup import remove_repeated_substrings
from plaudit.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.support import (
    assert_rows,
    make_documents_df,
    make_edge_case_documents,
    generate_prose,
)

REPETITIVE_STRATEGY = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=5), st.integers(1, 20)
    ),
    max_size=8,
).map(lambda parts: b"".join(bytes(pattern) * repeats for pattern, repeats in parts))


def brute_force(documents, window: int) -> list[tuple]:
    """Return (doc_id, removed_spans, kept_bytes) for each document by counting every window."""
    contents = [(text or "").encode() for _, text in documents]
    starts_per_doc = [range(len(content) - window + 1) for content in contents]
    window_counts = Counter(
        text[start : start + window]
        for text, starts in zip(contents, starts_per_doc)
        for start in starts
    )
    rows = []
    for (doc_id, _), content, starts in zip(documents, contents, starts_per_doc):
        duplicate_mask = bytearray(len(content))
        for start in starts:
            if window_counts[content[start : start + window]] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                kept_bytes,
            )
        )
    return rows


@settings(max_examples=300, deadline=None, database=None)
@given(st.binary(max_size=200) | REPETITIVE_STRATEGY)
def test_suffix_and_lcp_arrays_match_naive_sort(content):
    data = np.frombuffer(content, np.uint8)
    expected_order = sorted(range(len(content)), key=lambda start: content[start:])
    assert (suffixes := suffix_array(data)).tolist() == expected_order
    adjacent_pairs = zip([len(data), *expected_order], expected_order)
    expected_lcp = [
        len(commonprefix([content[a:], content[b:]])) for a, b in adjacent_pairs
    ]
    assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected_lcp


@pytest.mark.parametrize("window, anchor_bytes", [(12, 4), (30, 10), (9, 9), (1, 1)])
def test_each_window_is_in_one_chunk_with_content_defined_anchor(
    monkeypatch, window, anchor_bytes
):
    monkeypatch.setattr(anchors, "_BLOCK_WINDOWS", 100)
    monkeypatch.setattr(anchors, "_PIECE_WINDOWS", 16)
    rng = random.Random(1)
    texts = [
        bytes(rng.choices(b"ab", k=size)) for size in (0, window - 1, window, 40, 700)
    ]
    texts += [b"a" * 150, b"abc" * 50, texts[-1][33:]]
    starts, anchor_by_window = [], {}
    for batch in anchors.chunk_texts(pa.array(texts), window, anchor_bytes):
        for row, start, length, anchor, _, may_have_repeats in zip(
            *batch.to_pydict().values()
        ):
            offsets = range(start, start + length - window + 1)
            windows = [texts[row][offset : offset + window] for offset in offsets]
            starts += [(row, offset) for offset in offsets]
            assert all(
                anchor_by_window.setdefault(substring, anchor) == anchor
                for substring in windows
            )
            assert may_have_repeats or len(set(windows)) == len(windows)
    assert starts == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]


def test_removes_repeated_substrings_within_and_across_edge_case_rows(spark):
    passage = generate_prose(1, 200).encode("ascii", "ignore").decode()
    documents = make_edge_case_documents() + [
        (1, passage[:400]),
        (2, "é" + passage[:400] + "#" + passage[500:899]),
        (3, "è" + passage[:401] + "%" + passage[500:899]),
        (4, "a" * 400),
        (5, "b" * 401),
        (6, "cd" * 1000 + "end"),
        (7, generate_prose(2, 30)),
        (8, generate_prose(2, 30) * 2),
    ]
    result_df = remove_repeated_substrings(make_documents_df(spark, documents))
    assert_rows(
        result_df,
        ["doc_id", "removed_spans", "kept_bytes"],
        brute_force(documents, 400),
    )
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


def test_skewed_anchor_exceeding_shard_size_is_split_without_losing_matches(
    spark, monkeypatch
):
    anchor_sizes = []
    original_candidates = substring_dedup._candidates

    def candidates_spy(texts, window, anchor_bytes):
        anchor_sizes.append(anchor_bytes)
        return original_candidates(texts, window, anchor_bytes)

    monkeypatch.setattr(substring_dedup, "_candidates", candidates_spy)
    rng = random.Random(1)

    def generate_noise() -> str:
        return "".join(rng.choices("abcdefghijklmnop", k=30))

    documents = [
        (
            doc_id,
            f"{generate_noise()}A passage that all documents share{generate_noise()}",
        )
        for doc_id in range(150)
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, documents), window=36, shard_bytes=1000
    )
    assert_rows(
        result_df, ["doc_id", "removed_spans", "kept_bytes"], brute_force(documents, 36)
    )
    assert anchor_sizes == [12, 33, 36]


def test_report_matches_brute_force(spark, tiny_site, sample_documents):
    sizes = {doc_id: len(text.encode()) for doc_id, text in sample_documents}
    assert sorted(dedup_substrings(spark, tiny_site).collect()) == sorted(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force(sample_documents, 400)
    )
