"""Trainers for usefulness models.

Training has two steps. ``prepare`` runs the expensive text preprocessing, which is independent of
the labels and the train/test split, and materializes the result. ``fit`` trains on the prepared
rows with ``is_train`` set and a non-null ``label``, then scores every prepared row. Hyperparameter
tuning repeats only the second step.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.execution import ensure_min_partitions
from plaudit.functions.splits import SEED
from plaudit.models.features import TOPICS, FeatureStage, TopicFeatures, add_features
from plaudit.models.layout import stable_layout
from plaudit.models.linear import formula_model
from plaudit.models.regressors import (
    RANDOM_FOREST,
    Regressor,
    check_regressor,
    make_regressor,
)
from plaudit.models.usefulness import UsefulnessModel
from plaudit.models.vocabulary import VOCAB_SIZE, Vocabulary
from plaudit.operators.stop_words import StopWords
from plaudit.storage.folders import ScratchFolder
from plaudit.storage.workspace import materialize

log = logging.getLogger(__name__)

MAX_CATEGORIES = 4


class TrainingResult(NamedTuple):
    """A fitted model and the prepared rows with their features and ``prediction`` column."""

    model: UsefulnessModel
    scored: DataFrame


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the labelled rows of the training split, the only rows used for fitting."""
    return df.filter(F.col("is_train") & F.col("label").isNotNull())


@dataclass(frozen=True, kw_only=True)
class Trainer(ABC):
    """Base trainer. ``regressor`` is the model's final stage: a name or any Spark ML regressor."""

    regressor: Regressor = RANDOM_FOREST
    seed: int = SEED

    def __post_init__(self):
        check_regressor(self.regressor)

    @abstractmethod
    def prepare(self, reviews_df: DataFrame) -> DataFrame:
        """Replace ``review_text`` with the columns that ``fit`` needs, and deduplicate rows."""

    @abstractmethod
    def fit(self, prepared_df: DataFrame) -> TrainingResult:
        """Fit on the training rows and score all rows."""

    def train(self, reviews_df: DataFrame) -> TrainingResult:
        """Prepare and fit on rows with ``review_id``, ``review_text``, ``label`` and ``is_train``."""
        return self.fit(self.prepare(reviews_df))

    def variants(
        self, prepared_df: DataFrame, param_name: str, values: Sequence
    ) -> list["Trainer"]:
        """Return one trainer per parameter value. They may share state specific to ``prepared_df``."""
        return [replace(self, **{param_name: value}) for value in values]

    def shared_rows(self, prepared_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Return the input to ``fit``, with the preprocessing common to all ``variants`` applied."""
        return prepared_df

    @staticmethod
    def with_shared_fits(
        variants: list["Trainer"], shared_df: DataFrame
    ) -> list["Trainer"]:
        """Return the variants after fitting any stages that can share passes over ``shared_df``."""
        return variants

    def _fit_predictor(self, df: DataFrame, vector_stages: Sequence) -> PipelineModel:
        """Fit the feature vector stages, followed by the regressor."""
        regressor = make_regressor(
            self.regressor, vector_stages[-1].getOutputCol(), self.seed
        )
        has_features_col = regressor.getFeaturesCol() in df.columns
        stages = [regressor] if has_features_col else [*vector_stages, regressor]
        train_df = filter_training_rows(df)
        num_rows = train_df.count()
        if num_rows == 0:
            log.warning(
                "No training review has a label, so every prediction will be null"
            )
            return PipelineModel([formula_model("NULL")])
        if not regressor.hasParam("seed"):
            return Pipeline(stages=stages).fit(train_df)
        # Assemble vectors before caching to avoid rebuilding them on every training pass.
        assemblers = list(
            takewhile(lambda stage: isinstance(stage, VectorAssembler), stages)
        )
        train_df = PipelineModel(assemblers).transform(train_df)
        if assemblers and isinstance(self.regressor, str):
            # Prune the other columns, which only a user-supplied regressor might read.
            train_df = train_df.select(
                "review_id", "label", assemblers[-1].getOutputCol()
            )
        # Boosting runs a job for every level of every tree, whereas a forest runs one per level.
        with stable_layout(
            train_df, num_rows, coarse=regressor.hasParam("maxIter")
        ) as ordered_df:
            pipeline_model = Pipeline(stages=stages[len(assemblers) :]).fit(ordered_df)
        return PipelineModel([*assemblers, *pipeline_model.stages])


@dataclass(frozen=True)
class SentimentTrainer(Trainer):
    """Trains a model that predicts votes from numeric text features.

    Features with at most ``max_categories`` distinct training values are treated as categorical,
    and values unseen during training are assigned to an extra category.
    """

    features: FeatureStage
    max_categories: int = MAX_CATEGORIES

    def prepare(self, reviews_df: DataFrame) -> DataFrame:
        # Deduplicate last, so that only a few numeric features are shuffled rather than the text.
        return materialize(self.features.transform(reviews_df).distinct())

    def fit(self, prepared_df: DataFrame) -> TrainingResult:
        predictor = self._fit_predictor(prepared_df, self._vector_stages())
        return TrainingResult(
            UsefulnessModel((self.features,), predictor),
            predictor.transform(prepared_df),
        )

    def _vector_stages(self) -> list:
        assembler = VectorAssembler(
            inputCols=list(self.features.columns), outputCol="features"
        )
        return [assembler, build_category_indexer(self.max_categories)]


@dataclass(frozen=True)
class TopicTrainer(Trainer):
    """Trains a model that predicts votes from topic distributions and any ``extra_features``.

    The vocabulary, IDF weights and topics are fitted on the same rows as the regressor. ``counted``
    and ``learned`` optionally supply a vocabulary and a topic model already fitted on those rows.
    """

    stop_words: StopWords
    vocab_size: int = VOCAB_SIZE
    topics: int = TOPICS
    extra_features: tuple[FeatureStage, ...] = ()
    counted: Vocabulary | None = None
    learned: TopicFeatures | None = None

    def prepare(self, reviews_df: DataFrame) -> DataFrame:
        documents_df = self.stop_words.documents(reviews_df)
        return ensure_min_partitions(
            materialize(add_features(documents_df, reviews_df, self.extra_features))
        )

    def variants(
        self, prepared_df: DataFrame, param_name: str, values: Sequence
    ) -> list[Trainer]:
        trainers = super().variants(prepared_df, param_name, values)
        vocabulary = Vocabulary.fit(
            filter_training_rows(prepared_df),
            max(trainer.vocab_size for trainer in trainers),
        )
        return [replace(trainer, counted=vocabulary) for trainer in trainers]

    def shared_rows(self, prepared_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
        if self.counted is None:
            return prepared_df
        # Each variant's vocabulary is a prefix of the shared one, with the same IDF weights.
        weighted_df = self.counted.with_weights(prepared_df).drop(
            "terms", "term_counts"
        )
        return ensure_min_partitions(materialize(weighted_df, scratch))

    @staticmethod
    def with_shared_fits(
        variants: list[Trainer], shared_df: DataFrame
    ) -> list[Trainer]:
        first = variants[0]
        # Different seeds sample different documents, so their passes cannot be shared.
        if any(trainer.seed != first.seed for trainer in variants):
            return variants
        sizes = [(trainer.topics, trainer.vocab_size) for trainer in variants]
        topic_models = TopicFeatures.fit_several(
            filter_training_rows(shared_df), sizes, first.seed, first.counted
        )
        return [
            replace(trainer, learned=topic_model)
            for trainer, topic_model in zip(variants, topic_models)
        ]

    def fit(self, prepared_df: DataFrame) -> TrainingResult:
        topic_model = self.learned or TopicFeatures.fit(
            filter_training_rows(prepared_df),
            self.vocab_size,
            self.topics,
            self.seed,
            self.counted,
        )
        # Materialize: topic inference is the costliest step, and both fitting and scoring need it.
        features_df = materialize(topic_model.mix_evenly(prepared_df))
        feature_stages = (*self.extra_features, topic_model)
        feature_cols = [name for stage in feature_stages for name in stage.columns]
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        predictor = self._fit_predictor(features_df, [assembler])
        return TrainingResult(
            UsefulnessModel(feature_stages, predictor), predictor.transform(features_df)
        )


def build_category_indexer(max_categories: int = MAX_CATEGORIES) -> VectorIndexer:
    """Build an indexer that encodes low-cardinality ``features`` and outputs ``indexed_features``."""
    return VectorIndexer(
        inputCol="features",
        outputCol="indexed_features",
        maxCategories=max_categories,
        handleInvalid="keep",
    )
