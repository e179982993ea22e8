import random
import re

import pytest

from plaudit.execution import create_small_dataframe
from plaudit.llm.decontamination import drop_contaminated, with_contamination
from plaudit.llm.positional_index import PositionalIndex
from plaudit.llm.queries import find_contamination
from plaudit.llm.queries_sql import BENCHMARK_OVERLAP_SQL
from plaudit.storage.folders import Folder
from tests.llm.support import (
    ascii_lower,
    assert_rows,
    make_documents_df,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_matches_sql


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_items_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def brute_force(text: str | None, items) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        terms = split_words(item_text)
        n = min(len(terms), 10)
        ngrams = {tuple(terms[i : i + n]) for i in range(len(terms) - n + 1) if terms}
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_matches_full_scan(spark, tmp_path, slop):
    rng = random.Random(slop)

    def sample_words(count: int) -> list[str]:
        return rng.choices("abcdefg", weights=[30, 10, 5, 3, 2, 1, 1], k=count)

    def get_slop_window(words: list[str], position: int) -> list[str]:
        return words[max(position - slop, 0) : position + slop + 1]

    words_by_doc = {i: sample_words(rng.randrange(40)) for i in range(40)}
    phrases = [(str(i), sample_words(rng.randint(1, 5))) for i in range(40)]
    expected = {
        (doc_id, phrase_id, start)
        for doc_id, words in words_by_doc.items()
        for phrase_id, terms in phrases
        for start, word in enumerate(words)
        if word == terms[0]
        and all(
            term in get_slop_window(words, position)
            for position, term in enumerate(terms, start)
        )
    }

    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_doc.items()]
    )
    PositionalIndex.build(
        docs_df, folder := Folder(spark, str(tmp_path)), segment_bytes=200
    )
    phrases += [
        ("absent", ["a", "z"]),
        ("hole", ["a", None]),
        ("empty", []),
        ("null", None),
    ]
    phrases_df = create_small_dataframe(
        spark, phrases, "phrase_id string, terms array<string>"
    )
    rows = (
        PositionalIndex.load(folder)
        .search(phrases_df, slop, block_phrases=15)
        .collect()
    )
    actual = [
        (key["doc_id"], phrase_id, start)
        for key, phrase_id, _, starts in rows
        for start in starts
    ]
    assert sorted(actual) == sorted(expected)


def test_contamination_matches_brute_force_on_edge_cases(spark):
    quote = generate_prose(1, 30).split()
    items = [
        (9, " ".join(quote)),
        (10, " ".join(quote[15:])),
        (10, "Short item!"),
        (11, "?!"),
    ]
    items += [
        (12, None),
        (None, "x"),
        (13, generate_prose(10_650, 40)),
        (14, generate_prose(904, 120)),
        items[0],
    ]
    documents = make_edge_case_documents() + [
        (1, "before " + " ".join(quote[:9])),
        (2, " ".join(quote[9:18]) + " after"),
        (3, "-\n".join(quote[3:13])),
        (4, " ".join(quote * 2)),
        (None, "a SHORT_item, short items"),
    ]
    docs_df = make_documents_df(spark, documents)
    benchmark_df = make_items_df(spark, items)
    expected = [(doc_id, *brute_force(text, items)) for doc_id, text in documents]
    columns = ["doc_id", "n_words", "hit_words", "items", "contaminated"]
    assert_rows(with_contamination(docs_df, benchmark_df), columns, expected)

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df, ["doc_id"], [row[:1] for row in expected if not row[-1]])


def test_handles_empty_inputs(spark):
    assert (
        with_contamination(
            make_documents_df(spark, []), make_items_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    result_df = with_contamination(
        make_documents_df(spark, [(1, "a b")]), make_items_df(spark, [])
    )
    assert_rows(result_df, ["n_words", "contaminated"], [(2, False)])


def test_report_matches_reference_sql(spark, site):
    assert_matches_sql(
        report := find_contamination(spark, site), site, BENCHMARK_OVERLAP_SQL
    )
    assert not report.filter("contaminated").isEmpty()
