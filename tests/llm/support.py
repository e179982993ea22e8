"""Small synthetic corpora for the tests."""

import random
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import create_small_dataframe

Document = tuple[int | None, str | None]

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "document",
    "_document",
    "_found",
    "_salt",
    "row",
    "record",
    "content",
    "LINE",
    "a.b",
)

_SYLLABLES = "ka lo mi ne pu ra si to ve zu ché ön".split()
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, empty and very long texts, duplicate IDs and duplicate rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\n"),
        (None, None),
        (None, generate_prose(903, 120)),
        (904, generate_prose(904, 120)),
        (904, generate_prose(904, 120)),
        (905, generate_prose(905, 120)),
        (905, generate_prose(906, 120)),
        (-(2**63), "x"),
        (2**63 - 1, "İSTANBUL \U0001f600 É\x00 end"),
        (907, "\n".join(generate_prose(seed, 40) for seed in range(10_000, 10_700))),
    ]


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame coalesced to three partitions, with ``COLLIDING_COLUMNS`` added."""
    df = create_small_dataframe(spark, documents, "doc_id long, text string").coalesce(
        3
    )
    return df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})


def assert_rows(
    result_df: DataFrame, columns: list[str], expected: Iterable[tuple]
) -> None:
    """Assert that the result has the expected rows, in any order, and preserves the caller's columns."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    rows = result_df.collect()
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
    actual = Counter(to_hashable([row[name] for name in columns]) for row in rows)
    assert actual == Counter(map(to_hashable, expected))
