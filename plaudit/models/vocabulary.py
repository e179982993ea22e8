"""Vocabulary selection and TF-IDF weighting for the topic model."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import create_small_dataframe

VOCAB_SIZE = 250
MIN_DOC_FREQ = 2

SCHEMA = "term string, term_index int, occurrences bigint, doc_freq bigint, idf double"

# Spark vectors cannot be empty. Tokens never contain spaces, so this placeholder never matches.
_PLACEHOLDER_TERM = " "


class Term(NamedTuple):
    term: str
    term_index: int
    occurrences: int
    doc_freq: int
    idf: float


def count_terms(documents_df: DataFrame) -> DataFrame:
    """Compute ``occurrences`` and ``doc_freq`` for each term in the ``terms`` column.

    Each document's distinct terms are prepended to its full term list, so one aggregation with
    map-side combining yields both counts. The null term's ``doc_freq`` is the document count.
    """
    distinct_terms = F.array_prepend(
        F.array_distinct("terms"), F.lit(None).cast("string")
    )
    exploded_df = documents_df.select(
        "terms", distinct_terms.alias("once_each")
    ).select(
        F.size("once_each").alias("distinct"),
        F.posexplode(F.concat("once_each", "terms")).alias("place", "term"),
    )
    in_distinct_prefix = F.col("place") < F.col("distinct")
    return exploded_df.groupBy("term").agg(
        F.count_if(~in_distinct_prefix).alias("occurrences"),
        F.count_if(in_distinct_prefix).alias("doc_freq"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent terms, in descending order of frequency.

    Ties are broken lexicographically. Spark's ``CountVectorizer`` breaks them nondeterministically,
    which makes every downstream model irreproducible.
    """

    terms: tuple[Term, ...]

    @classmethod
    def fit(cls, documents_df: DataFrame, size: int = VOCAB_SIZE) -> "Vocabulary":
        """Fit a vocabulary on the ``terms`` column. Expects one row per document."""
        return cls.from_counts(count_terms(documents_df), size)

    @classmethod
    def from_counts(cls, counts_df: DataFrame, size: int = VOCAB_SIZE) -> "Vocabulary":
        """Build a vocabulary from ``count_terms`` output, collecting at most ``size + 1`` rows."""
        is_total = F.col("term").isNull()
        rows = (
            counts_df.filter(is_total | (F.col("doc_freq") >= MIN_DOC_FREQ))
            .orderBy(is_total.desc(), F.desc("occurrences"), "term")
            .select("term", "occurrences", "doc_freq")
            .take(size + 1)
        )
        num_docs = rows[0]["doc_freq"] if rows else 0
        return cls(
            tuple(
                Term(
                    term,
                    index,
                    occurrences,
                    doc_freq,
                    math.log((num_docs + 1) / (doc_freq + 1)),
                )
                for index, (term, occurrences, doc_freq) in enumerate(rows[1:])
            )
        )

    @classmethod
    def from_frame(cls, vocab_df: DataFrame) -> "Vocabulary":
        """Restore a vocabulary from ``to_frame`` output."""
        terms = map(Term._make, vocab_df.select(*Term._fields).collect())
        return cls(tuple(sorted(terms, key=lambda term: term.term_index)))

    def head(self, size: int) -> "Vocabulary":
        """Return the vocabulary truncated to its ``size`` most frequent terms."""
        return Vocabulary(self.terms[:size])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(spark, self.terms, SCHEMA)

    def with_weights(self, documents_df: DataFrame) -> DataFrame:
        """Add the sparse vector columns ``term_counts`` and ``term_weights`` (TF-IDF)."""
        vectorizer = CountVectorizerModel.from_vocabulary(
            [term.term for term in self.terms] or [_PLACEHOLDER_TERM],
            "terms",
            "term_counts",
        )
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense([term.idf for term in self.terms] or [0.0]),
            inputCol="term_counts",
            outputCol="term_weights",
        )
        return idf_scaler.transform(vectorizer.transform(documents_df))

    def with_known_terms(self, documents_df: DataFrame, *vector_cols: str) -> DataFrame:
        """Add ``known``: each in-vocabulary term's ``term_index`` and ``term_count``, sorted by index.

        ``vector_cols`` names ``with_weights`` columns to include as well, reusing the same counts.
        """
        vector = F.unwrap_udt("term_counts")
        known_terms = F.arrays_zip(
            vector["indices"].alias("term_index"),
            vector["values"].cast("array<int>").alias("term_count"),
        ).alias("known")
        return self.with_weights(documents_df).select(
            *documents_df.columns, known_terms, *vector_cols
        )

    def term_uses(self, documents_df: DataFrame) -> DataFrame:
        """Return one row per document and in-vocabulary term, with ``term_index`` and ``term_count``."""
        passthrough_cols = documents_df.drop("terms").columns
        # With a non-outer generator, Spark would add a filter that recomputes the term counts twice.
        exploded_df = self.with_known_terms(documents_df).select(
            *passthrough_cols, F.inline_outer("known")
        )
        return exploded_df.filter(F.col("term_index").isNotNull())

    def describe(self, df: DataFrame) -> DataFrame:
        """Add ``term`` and ``idf`` by joining the vocabulary on ``term_index``."""
        vocab_df = self.to_frame(df.sparkSession).select("term_index", "term", "idf")
        return df.join(F.broadcast(vocab_df), "term_index")
