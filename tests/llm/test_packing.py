import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plaudit.llm import tokens
from plaudit.llm.packing import (
    OpenWindows,
    Piece,
    assemble_sequences,
    pack_documents,
    pack_lane,
)
from plaudit.llm.queries import pack_sequences
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_prose,
)


def tokenizer_file(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def reference_token_ids(texts, name: str = "word_bpe_49k.json") -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_lengths(pieces) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


def make_document_pieces(sizes):
    return [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 20_000)
    rng = random.Random(1)
    fragments = [
        *"aZ9 \t\n\v\x1c\x85\xa0 ́Σİ.'",
        "'s",
        "<|endoftext|>",
        "\U0001f600",
        "word",
    ]
    encoder = tokens.TextEncoder(tokenizer_file(name).read_text())
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(60)
        ] + [None]
        ids, counts = encoder.encode(pa.array(texts))
        ids_per_text = np.split(ids, counts.cumsum()[:-1])
        assert [text_ids.tolist() for text_ids in ids_per_text] == reference_token_ids(
            texts, name
        )


def test_each_placement_minimises_sum_of_squares():
    rng, windows = random.Random(2), OpenWindows(20)

    def compute_placement_cost(level: int, size: int) -> int:
        counts = windows.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for piece in make_document_pieces(rng.choices(range(2, 21), k=500)):
        levels = [
            level
            for level in range(21 - piece.doc_tokens)
            if level == 0 or windows.counts[level]
        ]
        min_cost = min(
            compute_placement_cost(level, piece.doc_tokens) for level in levels
        )
        windows.place(piece)
        assert (windows.counts**2).sum() == min_cost


def test_short_documents_are_split_only_to_reduce_padding():
    padded_windows = list(
        pack_lane(make_document_pieces([60] * 50), window=100, max_padding=1.0)
    )
    assert [len(window) for window in padded_windows] == [1] * 50
    full_windows = list(
        pack_lane(make_document_pieces([60] * 50), window=100, max_padding=0)
    )
    assert [sum(len(piece.ids) for piece in window) for window in full_windows] == [
        100
    ] * 30


def test_packing_edge_case_rows_emits_each_token_exactly_once(spark):
    documents = make_edge_case_documents() + [
        (doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(1, 60)
    ]
    docs_df = make_documents_df(spark, documents)
    packed_df = pack_documents(docs_df, window=128, lane_documents=20)
    pieces = packed_df.collect()

    actual = Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    assert actual == Counter(
        (doc_id, len(ids) + 1, position, token)
        for (doc_id, _), ids in zip(
            documents, reference_token_ids(text for _, text in documents)
        )
        for position, token in enumerate([*ids, 1])
    )
    assert max(sequence_lengths(pieces)) == 128
    repacked_df = pack_documents(docs_df.repartition(5), window=128, lane_documents=20)
    assert sorted(map(repr, repacked_df.collect())) == sorted(map(repr, pieces))
    assert pack_documents(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("words, padding", [(3, 0), (4, 11)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, words, padding):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, "the " * words)]), window=16
    )
    (sequence,) = assemble_sequences(pieces_df, window=16, pad_id=7).collect()
    assert sequence["ids"] == [
        *reference_token_ids(["the " * words])[0],
        1,
        *[7] * padding,
    ]
    assert sequence["offsets"] == [0]


def test_report_covers_all_documents_with_low_padding_overhead(
    spark, tiny_site, sample_documents
):
    doc_ids, texts = zip(*sample_documents)
    remaining_tokens = {
        doc_id: [*ids, 1] for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
    }
    pieces = pack_sequences(spark, tiny_site).collect()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = remaining_tokens[piece["doc_id"]]
        assert piece["start"] + len(ids) == piece["doc_tokens"]
        assert piece["ids_crc32"] == zlib.crc32(np.array(ids[: piece["length"]], "<u4"))
        del ids[: piece["length"]]
    assert not any(remaining_tokens.values())
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and 2048 * (len(lengths) - 1) <= 1.005 * sum(lengths)
