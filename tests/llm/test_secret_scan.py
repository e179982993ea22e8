"""Tests for secret scanning. All credentials in this file are synthetic."""

import hashlib
import math
import random
import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from plaudit.execution import create_small_dataframe
from plaudit.llm.queries import scan_secrets
from plaudit.llm.randomness import (
    ALPHABETS,
    P_VALUE_COLUMNS,
    infer_encoding,
    with_p_values,
)
from plaudit.llm.secret_scan import filter_random_tokens, with_secret_spans
from tests.llm.support import assert_rows, make_documents_df, make_edge_case_documents
from tests.support import physical_plan, read_rows

SECRET_PATTERNS = {
    "assign": (
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "", re.A | re.I * (kind == "assign"))
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_token(encoding: str, length: int, seed: int) -> str:
    return "".join(
        random.Random(f"{encoding}{seed}").choices(ALPHABETS[encoding], k=length)
    )


def p_values(spark, tokens) -> dict:
    tokens_df = create_small_dataframe(spark, zip(tokens), "token string")
    p_values_df = with_p_values(
        tokens_df.withColumn("encoding", infer_encoding(F.col("token")))
    )
    return {row["token"]: row for row in p_values_df.collect()}


def test_detects_known_patterns_with_code_point_offsets(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "toKen",
        "secret",
        "=",
        "=",
        ": ",
        " ",
        '"',
    ]
    fragments += [
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        "0123456789ab",
        "abc",
        "\U0001f600",
        "é",
        "\n",
    ]
    documents = [
        (doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(150)
    ]
    documents += [
        *make_edge_case_documents(),
        documents[0],
        (None, "token=token: abcdefgh"),
    ]
    documents += [
        (1, "f" * 24),
        (2, "f" * 23),
        (3, "secret=123456 " * 3000),
        (4, "a" * 200_000),
    ]
    expected = [(doc_id, find_pattern_spans(text)) for doc_id, text in documents]
    assert {span[0] for _, spans in expected[:150] for span in spans} == set(
        SECRET_PATTERNS
    )

    scanned_df = with_secret_spans(make_documents_df(spark, documents))
    pattern_matches_df = scanned_df.withColumn(
        "secrets", F.filter("secrets", lambda span: span["kind"] != "random")
    )
    assert_rows(pattern_matches_df, ["doc_id", "secrets"], expected)
    assert with_secret_spans(make_documents_df(spark, [])).count() == 0


def test_flags_random_tokens_and_ignores_non_random_tokens(spark):
    non_random_tokens = [
        "internationalizations",
        "AbstractSingletonProxyFactoryBean",
        "src/main/java/org/example/service",
        "0123456789abcdefghijklmnopqrstuvwxyz",
        "a1a1a1a1a1a1a1a1a1a1a1",
        "-" * 60,
        "mixed+and_matched/alphabets-0",
    ]
    random_tokens = [
        generate_random_token(encoding, length, length)
        for encoding in ALPHABETS
        for length in range(20, 70, 2)
    ]
    documents = [
        (doc_id, f"é {token} é")
        for doc_id, token in enumerate(non_random_tokens + random_tokens)
    ]
    rows = with_secret_spans(make_documents_df(spark, documents)).collect()
    flagged_tokens = {
        row["text"][start:end]
        for row in rows
        for kind, start, end in row["secrets"]
        if kind == "random"
    }
    assert flagged_tokens <= set(random_tokens) and len(flagged_tokens) >= 0.97 * len(
        random_tokens
    )


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    encoding_by_token = {
        generate_random_token(encoding, 64, seed): encoding
        for encoding in ALPHABETS
        for seed in range(150)
    }
    rows = p_values(spark, encoding_by_token).values()
    assert sum(
        row["encoding"] == encoding_by_token[row["token"]] for row in rows
    ) > 0.95 * len(rows)
    for column in (*P_VALUE_COLUMNS, "p_value"):
        assert 0.02 < sum(row[column] < 0.05 for row in rows) / len(rows) < 0.08


def test_each_randomness_test_rejects_tokens_the_others_miss(spark):
    rng = random.Random(2)
    few_symbols = "".join(rng.choices("03579bde", k=200))
    alternating = "".join(
        rng.choice("01234567") + rng.choice("89abcdef") for _ in range(100)
    )
    letters_only = "".join(rng.sample(ALPHABETS["base36"][10:], 24))
    rows = p_values(spark, [few_symbols, alternating, letters_only])
    assert rows[few_symbols]["p_symbols"] < 1e-9 < 0.01 < rows[few_symbols]["p_runs"]
    assert rows[alternating]["p_runs"] < 1e-9 < 0.01 < rows[alternating]["p_symbols"]
    assert (
        rows[letters_only]["p_classes"] < 1e-6 < 0.01 < rows[letters_only]["p_symbols"]
    )

    values = [(int(symbol, 16) - 7.5) / math.sqrt(255 / 12) for symbol in few_symbols]
    z = sum(a * b for a, b in pairwise(values)) / math.sqrt(199)
    assert rows[few_symbols]["p_serial"] == pytest.approx(
        math.erfc(abs(z) / 2**0.5), abs=1e-6
    )


def test_applies_benjamini_hochberg_per_length_bucket(spark):
    # At a false discovery rate of 0.1, the thresholds for four tokens are 0.025, 0.05, 0.075 and 0.1.
    short_tokens = {"a" * 20: 0.03, "b" * 21: 0.04, "c" * 22: 0.07, "d" * 31: 0.5}
    long_tokens = {"a" * 32: 0.001, "b" * 40: 0.07, "c" * 50: 0.08, "d" * 63: 0.5}
    rows = [(token, "hex", p) for token, p in (short_tokens | long_tokens).items()]
    p_values_df = create_small_dataframe(
        spark, rows, "token string, encoding string, p_value double"
    )
    assert sorted(
        len(row["token"]) for row in filter_random_tokens(p_values_df, 0.1).collect()
    ) == [31, 40, 50, 63]


def test_report_matches_brute_force_without_python_udfs(spark, site, written_plans):
    texts = {row["doc_id"]: row["text"] for row in read_rows(site, "documents")}
    report_df = scan_secrets(spark, site)
    rows = {row["doc_id"]: row for row in report_df.collect()}
    assert len(rows) == len(texts) and any(row["n_hex"] for row in rows.values())
    for doc_id, text in texts.items():
        spans, row = find_pattern_spans(text), rows[doc_id]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        )
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
    for plan in (*written_plans, physical_plan(report_df)):
        assert not re.search("Python|Arrow|Pandas|RDD", plan)
