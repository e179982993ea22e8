"""Resumable LDA training with checkpointing and early stopping on held-out perplexity.

Spark's LDA supports neither warm starts nor per-iteration reporting. Here each iteration is one
Spark job: tasks compute partial sums per topic and term, and Spark aggregates them.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from plaudit.execution import cached, create_small_dataframe
from plaudit.functions.splits import SEED
from plaudit.models import topic_inference
from plaudit.models.features import TOPIC_ITERATIONS, TOPICS
from plaudit.models.layout import partition_count
from plaudit.models.online_topics import add_up, sparse_parts
from plaudit.models.vocabulary import Vocabulary
from plaudit.storage.folders import Folder
from plaudit.storage.stored_table import StoredTable

log = logging.getLogger(__name__)

TOLERANCE = 2e-3

_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class TrainingState:
    """The topic-by-term weight matrix (``masses``) and the perplexity of each iteration.

    Each perplexity is measured before that iteration's topic update.
    """

    masses: np.ndarray
    perplexities: tuple[float | None, ...] = ()

    def improvement(self, iteration: int) -> float | None:
        """Return the relative decrease in perplexity at ``iteration`` (1-based)."""
        if iteration < 2 or self.perplexities[iteration - 1] is None:
            return None
        return 1 - self.perplexities[iteration - 1] / self.perplexities[iteration - 2]

    def converged(self, iteration: int, tolerance: float) -> bool:
        return (
            iteration > TOPIC_ITERATIONS
            and (self.improvement(iteration) or 0) < tolerance
        )


class ResumableTopicTrainer:
    """Checkpoints to the ``vocabulary`` and ``progress`` tables in a folder and resumes from them.

    The output is the ``topics`` table, which holds each topic's term probabilities.
    """

    def __init__(self, folder: Folder, topics: int = TOPICS, seed: int = SEED):
        self._spark = folder.spark
        self._vocabulary = StoredTable(folder / "vocabulary")
        self._progress = StoredTable(folder / "progress")
        self._result = StoredTable(folder / "topics")
        self._topics = topics
        self._seed = seed

    def train(
        self,
        documents: DataFrame,
        tolerance: float = TOLERANCE,
        max_iterations: int | None = None,
    ) -> TrainingState:
        """Train on the ``terms`` of documents where ``is_train`` is true and evaluate on the rest.

        If ``max_iterations`` is reached before convergence, a checkpoint is saved but no topics
        are published.
        """
        if not self._vocabulary.exists():
            fitted_vocab = Vocabulary.fit(documents.filter("is_train"))
            self._vocabulary.replace(fitted_vocab.to_frame(self._spark))
        vocabulary = Vocabulary.from_frame(self._vocabulary.read())
        progress = self._saved() if self._progress.exists() else self._start(vocabulary)

        def should_stop() -> bool:
            num_iterations = len(progress.perplexities)
            limit_reached = (
                max_iterations is not None and num_iterations >= max_iterations
            )
            return limit_reached or progress.converged(num_iterations, tolerance)

        sparse_cols = sparse_parts("term_weights")
        weights_df = vocabulary.with_weights(documents).select("is_train", *sparse_cols)
        # Repartition, as the scan's few, uneven splits would leave cores idle in every iteration.
        with cached(
            weights_df.repartition(partition_count(documents.count()))
        ) as corpus:
            while not should_stop():
                progress = _iterate(corpus, progress)
                if (
                    should_stop()
                    or len(progress.perplexities) % _CHECKPOINT_INTERVAL == 0
                ):
                    self._save(progress)
        if progress.converged(len(progress.perplexities), tolerance):
            self._publish(progress, vocabulary)
        else:
            log.warning("The topics have not converged yet, and are not published")
        return progress

    def _saved(self) -> TrainingState:
        row = self._progress.read().first()
        return TrainingState(np.array(row["masses"]), tuple(row["perplexities"]))

    def _start(self, vocabulary: Vocabulary) -> TrainingState:
        shape = self._topics, max(len(vocabulary.terms), 1)
        return TrainingState(
            np.random.default_rng(self._seed).gamma(100, 1 / 100, shape)
        )

    def _save(self, progress: TrainingState) -> None:
        row = progress.masses.tolist(), progress.perplexities
        schema = "masses array<array<double>>, perplexities array<double>"
        self._progress.replace(create_small_dataframe(self._spark, [row], schema))
        log.info("Saved the topics of iteration %d", len(progress.perplexities))

    def _publish(self, progress: TrainingState, vocabulary: Vocabulary) -> None:
        probabilities = progress.masses / progress.masses.sum(axis=1, keepdims=True)
        rows = (
            (topic, term.term, weight)
            for topic, weights in enumerate(probabilities)
            for term, weight in zip(vocabulary.terms, weights)
        )
        schema = "topic int, term string, weight double"
        self._result.replace(create_small_dataframe(self._spark, rows, schema))


def _iterate(corpus: DataFrame, progress: TrainingState) -> TrainingState:
    prior = 1 / len(progress.masses)
    task = partial(topic_inference.partial_sums, masses=progress.masses, prior=prior)
    sums = add_up(corpus, task, progress.masses.size + 2)

    likelihood_bound, total_weight = sums[-2:]
    perplexity = (
        math.exp(-likelihood_bound / total_weight) if total_weight > 0 else None
    )
    masses = prior + sums[:-2].reshape(progress.masses.shape)
    return TrainingState(masses, (*progress.perplexities, perplexity))
