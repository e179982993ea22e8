"""Online LDA training and inference, vectorized over batches of documents.

Implements Hoffman, Blei and Bach, "Online Learning for Latent Dirichlet Allocation" (2010).
Spark's ``LDA`` uses the same algorithm but infers one document at a time, which is too slow for
large corpora. This module reuses Spark's parameters, random sampling and model format, so for up to
``PLAIN_DOCUMENTS`` documents a given seed reproduces Spark's topics up to rounding error. Larger
corpora use extrapolated updates to reach the same tolerance, so a few documents converge to a
different but equally good topic distribution.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import Matrices, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.models import topic_inference
from plaudit.models.layout import task_count

# Pickle the task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(topic_inference)

PLAIN_DOCUMENTS = 100_000

_INIT_GAMMA_SHAPE = 100.0
# Spark's LDA models initialize every topic distribution from this seed, whatever the training seed.
_SCORING_SEED = 1_421_925_485


def fit_topics(
    settings: LDA, corpus: DataFrame, num_docs: int, shapes: Sequence[tuple[int, int]]
) -> list[LocalLDAModel]:
    """Fit one model per shape on ``num_docs`` cached sparse vectors, in one job per iteration.

    Each shape is ``(num_topics, num_terms)``. Results match fitting each model separately.
    ``settings`` supplies the features column, iteration count, rates and seed. Both priors are
    initialized to ``1 / num_topics``, and the document-topic prior is optimized. Vectors longer
    than a model's ``num_terms`` are truncated, in both training and scoring.
    """
    spark = corpus.sparkSession
    fraction = settings.getSubsamplingRate()
    rng = spark._jvm.java.util.Random(settings.getSeed())
    seed, models = rng.nextLong(), []
    for num_topics, num_terms in shapes:
        masses = _starts(spark, [seed], num_topics * num_terms).reshape(
            num_topics, num_terms
        )
        models.append((masses, np.full(num_topics, 1 / num_topics)))
    offsets = np.cumsum([masses.size + len(prior) + 1 for masses, prior in models])
    max_topics = max(num_topics for num_topics, _ in shapes)
    scale = num_docs / math.ceil(fraction * num_docs)
    online_sums = partial(
        topic_inference.online_sums, extrapolate=num_docs > PLAIN_DOCUMENTS
    )

    doc_id = F.monotonically_increasing_id().alias("document")
    documents = corpus.select(doc_id, *sparse_parts(settings.getFeaturesCol()))
    num_partitions = documents.rdd.getNumPartitions()
    # Sampling depends on the partitioning. Coalesce afterwards, because starting a Python task
    # takes as long as running inference on thousands of documents.
    num_tasks = task_count(spark, num_docs)
    num_updates, sample_seed = 0, rng.nextLong()
    for _ in range(settings.getMaxIter()):
        sample_df = documents.sample(True, fraction, sample_seed)
        seed = rng.nextLong()
        initial_gammas = _starts(spark, range(seed, seed + num_partitions), max_topics)
        task = partial(online_sums, models=models, starts=initial_gammas)
        *sums, (num_sampled,) = np.split(
            add_up(sample_df.coalesce(num_tasks), task, offsets[-1] + 1), offsets
        )
        # As in Spark, an empty sample doesn't count as an update or consume its seed.
        num_updates, sample_seed = (
            (num_updates + 1, rng.nextLong()) if num_sampled else (num_updates, seed)
        )
        rate = (
            settings.getLearningOffset() + num_updates
        ) ** -settings.getLearningDecay()
        models = [
            _update_model(*model, stats, scale, rate)
            for model, stats in zip(models, sums)
        ]
    return [_as_model(spark, settings, *model) for model in models]


def with_mixtures(
    model: LocalLDAModel, documents: DataFrame, as_array: bool = False
) -> DataFrame:
    """Add the topic distribution for each sparse weight vector, matching ``model.transform``.

    With ``as_array``, the output is an array column, which avoids a round trip through a vector.
    """
    masses, prior = (
        model.topicsMatrix().toArray().T,
        model.estimatedDocConcentration().toArray(),
    )
    masses = np.ascontiguousarray(masses)
    (initial_gamma,) = _starts(documents.sparkSession, [_SCORING_SEED], len(masses))

    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in topic_inference.coalesce_batches(batches):
            yield topic_inference.infer_topic_distributions(
                vectors, masses, prior, initial_gamma
            )

    distribution = F.arrow_udf(infer, "array<double>")(
        F.unwrap_udt(model.getFeaturesCol())
    )
    if as_array:
        return documents.withColumn(model.getTopicDistributionCol(), distribution)
    metadata = {"ml_attr": {"num_attrs": len(masses)}}
    vector = array_to_vector(distribution).alias(
        model.getTopicDistributionCol(), metadata=metadata
    )
    return documents.select("*", vector)


def sparse_parts(vector_col: str) -> list[Column]:
    """Extract the ``indices`` and ``values`` fields from a sparse vector column."""
    return [
        F.unwrap_udt(vector_col)[name].alias(name) for name in ("indices", "values")
    ]


def add_up(documents: DataFrame, task: Callable, size: int) -> np.ndarray:
    """Run ``task`` per partition and aggregate its partial sums into a length-``size`` array."""
    totals_df = (
        documents.mapInArrow(task, topic_inference.SUMS_SCHEMA)
        .groupBy("cell")
        .sum("value")
    )
    indices, values = totals_df.toArrow().columns
    sums = np.zeros(size)
    sums[indices.to_numpy()] = values.to_numpy()
    return sums


def _starts(spark: SparkSession, seeds: Iterable[int], size: int) -> np.ndarray:
    """Sample one row of gamma values near 1 per seed, using the same RNG as Spark's ``LDA``."""
    rng = spark._jvm.org.apache.commons.math3.random.MersenneTwister()
    dists = spark._jvm.breeze.stats.distributions
    gamma = dists.Gamma(_INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, dists.RandBasis(rng))
    # Pass the seed as two 32-bit halves. A small seed would otherwise reach the JVM as an int and
    # produce a different random sequence.
    seed_parts = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    samples = []
    for seed in seeds:
        seed_parts[0], seed_parts[1] = struct.unpack(
            ">ii", struct.pack(">Q", seed % 2**64)
        )
        rng.setSeed(seed_parts)
        samples.append(gamma.sample(size).mkString(" ").split())
    return np.array(samples, float)


def _update_model(
    masses: np.ndarray, prior: np.ndarray, stats: np.ndarray, scale: float, rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return updated topic-term weights and prior, unchanged if all sampled documents are empty."""
    expected_counts, log_theta, (num_nonempty,) = np.split(stats, [masses.size, -1])
    if not num_nonempty:
        return masses, prior
    target = scale * expected_counts.reshape(masses.shape) + 1 / len(prior)
    return (1 - rate) * masses + rate * target, _update_prior(
        prior, log_theta / num_nonempty, rate
    )


def _update_prior(
    prior: np.ndarray, mean_log_theta: np.ndarray, rate: float
) -> np.ndarray:
    """Apply a damped Newton step, as in Minka, "Estimating a Dirichlet distribution" (2000)."""
    gradient = mean_log_theta - topic_inference.dirichlet_expectation(prior)
    curvature = _trigamma(prior)
    offset = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(prior.sum())
    )
    new_prior = prior + rate * (gradient - offset) / curvature
    return new_prior if (new_prior > 0).all() else prior


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Approximate trigamma using the asymptotic series at x + 50 and the recurrence relation."""
    inverse = 1 / (x + 50)
    series = (
        inverse + inverse**2 / 2 + inverse**3 / 6 - inverse**5 / 30 + inverse**7 / 42
    )
    return series + sum((x + step) ** -2 for step in range(50))


def _as_model(
    spark: SparkSession, settings: LDA, masses: np.ndarray, prior: np.ndarray
) -> LocalLDAModel:
    """Build the model in the JVM, since PySpark has no constructor that takes a topics matrix."""
    jvm_pkg, (num_topics, num_terms) = spark._jvm.org.apache.spark, masses.shape
    model_args = (
        Matrices.dense(num_terms, num_topics, masses.ravel()),
        Vectors.dense(prior),
        1 / num_topics,
    )
    constructor = jvm_pkg.mllib.clustering.LocalLDAModel
    mllib_model = callJavaFunc(
        spark.sparkContext, constructor, *model_args, _INIT_GAMMA_SHAPE
    )
    java_model = jvm_pkg.ml.clustering.LocalLDAModel(
        settings.uid, num_terms, mllib_model, spark._jsparkSession
    )
    model = LocalLDAModel(java_model)
    for param in filter(settings.isSet, settings.params):
        model.set(model.getParam(param.name), settings.getOrDefault(param))
    model.set(model.k, num_topics)
    return model
