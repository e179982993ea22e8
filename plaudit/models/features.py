"""Feature stages that convert ``review_text`` into regressor input columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

import numpy as np
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.sql import DataFrame

from plaudit.execution import create_small_dataframe
from plaudit.functions.splits import SEED
from plaudit.functions.text import raw_tokens, token_count
from plaudit.models.layout import stable_layout, task_count
from plaudit.models.online_topics import fit_topics, with_mixtures
from plaudit.models.vocabulary import SCHEMA as VOCABULARY_SCHEMA
from plaudit.models.vocabulary import VOCAB_SIZE, Vocabulary
from plaudit.operators.linguistics import (
    FEATURES,
    RuleTagger,
    SentimentScorer,
    measure_texts,
)
from plaudit.sources.tables import read_table, table_path
from plaudit.storage.folders import Folder

TOPICS = 30
TOPIC_ITERATIONS = 10


class FeatureStage(Protocol):
    """A stage that replaces ``review_text`` with ``columns`` and is saved under ``name``.

    The other input columns must be small and must uniquely identify the text. A stage may
    deduplicate rows.
    """

    name: ClassVar[str]
    columns: ClassVar[tuple[str, ...]]

    def transform(self, df: DataFrame) -> DataFrame: ...

    def save(self, folder: Folder) -> None: ...

    @classmethod
    def load(cls, folder: Folder) -> "FeatureStage": ...


@dataclass(frozen=True)
class TextLength:
    """Computes only the token count. Requires no lexicon."""

    name = "length"
    columns = ("num",)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("num", token_count("review_text")).drop("review_text")

    def save(self, folder: Folder) -> None:
        folder.touch("_STATELESS")

    @classmethod
    def load(cls, folder: Folder) -> "TextLength":
        return cls()


@dataclass(frozen=True)
class SentimentFeatures:
    """Computes the token count, four sentiment scores and four part-of-speech counts.

    The lexicons are saved with the stage, so editing them later cannot change a fitted model.
    """

    name = "sentiment"
    columns = FEATURES

    scorer: SentimentScorer
    tagger: RuleTagger

    def transform(self, df: DataFrame) -> DataFrame:
        return measure_texts(df, [self.scorer, self.tagger])

    def save(self, folder: Folder) -> None:
        self.scorer.lexicon.write.parquet(table_path(folder.path, "sentiment_lexicon"))
        self.tagger.lexicon.write.parquet(table_path(folder.path, "tag_lexicon"))

    @classmethod
    def load(cls, folder: Folder) -> "SentimentFeatures":
        """Load from any folder containing the ``sentiment_lexicon`` and ``tag_lexicon`` tables."""
        return cls(
            SentimentScorer(read_table(folder.spark, folder.path, "sentiment_lexicon")),
            RuleTagger(read_table(folder.spark, folder.path, "tag_lexicon")),
        )


@dataclass(frozen=True)
class TopicFeatures:
    """Computes each text's LDA topic distribution (``mixture``) from TF-IDF weights.

    A text with no weighted terms gets an all-zero distribution.
    """

    name = "topics"
    columns = ("mixture",)

    vocabulary: Vocabulary
    lda: LocalLDAModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        vocab_size: int = VOCAB_SIZE,
        topics: int = TOPICS,
        seed: int = SEED,
        vocabulary: Vocabulary | None = None,
    ) -> "TopicFeatures":
        """Fit on documents with one row per ``review_id`` and a ``terms`` column.

        To skip term counting, pass a ``vocabulary`` fitted on the same documents with at least the
        requested size. The documents may then carry its ``term_weights`` instead of ``terms``.
        """
        (fitted,) = cls.fit_several(documents, [(topics, vocab_size)], seed, vocabulary)
        return fitted

    @classmethod
    def fit_several(
        cls,
        documents: DataFrame,
        sizes: Sequence[tuple[int, int]],
        seed: int = SEED,
        vocabulary: Vocabulary | None = None,
    ) -> list["TopicFeatures"]:
        """Like ``fit`` for each (topic count, vocabulary size), sharing passes over the data."""
        max_vocab_size = max(vocab_size for _, vocab_size in sizes)
        vocabulary = (vocabulary or Vocabulary.fit(documents, max_vocab_size)).head(
            max_vocab_size
        )
        vocabs = [vocabulary.head(vocab_size) for _, vocab_size in sizes]
        shapes = [
            (topics, max(len(vocab.terms), 1))
            for (topics, _), vocab in zip(sizes, vocabs)
        ]
        count = documents.count()
        if count == 0:
            # Fitting on a single empty document leaves the topics at their initial values.
            schema = "review_id string, terms array<string>"
            documents = create_small_dataframe(
                documents.sparkSession, [("", [])], schema
            )
            count = 1
        # Every iteration reads the full corpus, regardless of size. Spark still weights each
        # document by a Poisson sample with mean 1 in each iteration.
        lda = LDA(
            maxIter=TOPIC_ITERATIONS,
            subsamplingRate=1.0,
            seed=seed,
            featuresCol="term_weights",
            topicDistributionCol="mixture",
        )
        weights_df = _with_term_weights(documents, vocabulary).select(
            "review_id", "term_weights"
        )
        with stable_layout(weights_df, count) as corpus:
            return list(map(cls, vocabs, fit_topics(lda, corpus, count, shapes)))

    def transform(self, df: DataFrame) -> DataFrame:
        # No need to remove stop words here, since the vocabulary excludes them.
        return self.mix(
            df.withColumn("terms", raw_tokens("review_text")).drop("review_text")
        )

    def mix(self, documents: DataFrame, as_array: bool = False) -> DataFrame:
        """Replace ``terms`` (or, if absent, ``term_weights``) with the inferred ``mixture``."""
        topic_df = with_mixtures(
            self.lda, _with_term_weights(documents, self.vocabulary), as_array
        )
        return topic_df.drop("terms", "term_counts", "term_weights")

    def mix_evenly(self, documents: DataFrame) -> DataFrame:
        """Run ``mix`` on materialized documents, repartitioned by ``review_id`` across all cores.

        A file scan assigns some tasks twice as many files as others, and inference costs far more
        than shuffling the weights.
        """
        num_tasks = task_count(documents.sparkSession, documents.count())
        weights_df = _with_term_weights(documents, self.vocabulary).drop(
            "terms", "term_counts"
        )
        return self.mix(weights_df.repartition(num_tasks, "review_id"))

    def term_probabilities(self) -> np.ndarray:
        """Return each topic's distribution over the vocabulary, one row per topic."""
        weights = self.lda.topicsMatrix().toArray().T
        return (weights / weights.sum(axis=1, keepdims=True))[
            :, : len(self.vocabulary.terms)
        ]

    def save(self, folder: Folder) -> None:
        terms_df = self.vocabulary.to_frame(folder.spark)
        terms_df.write.parquet((folder / "vocabulary").path)
        self.lda.save((folder / "lda").path)

    @classmethod
    def load(cls, folder: Folder) -> "TopicFeatures":
        terms_df = folder.spark.read.schema(VOCABULARY_SCHEMA).parquet(
            (folder / "vocabulary").path
        )
        return cls(
            Vocabulary.from_frame(terms_df), LocalLDAModel.load((folder / "lda").path)
        )


def add_features(
    df: DataFrame, reviews: DataFrame, stages: Sequence[FeatureStage]
) -> DataFrame:
    """Compute each stage's features from ``reviews`` and join them to ``df`` on ``review_id``."""
    texts_df = reviews.select("review_id", "review_text")
    for stage in stages:
        df = df.join(stage.transform(texts_df).distinct(), "review_id")
    return df


def _with_term_weights(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return (
        vocabulary.with_weights(documents)
        if "terms" in documents.columns
        else documents
    )


STAGES: tuple[type[FeatureStage], ...] = (TextLength, SentimentFeatures, TopicFeatures)
