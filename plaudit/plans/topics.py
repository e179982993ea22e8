"""Topic modelling jobs for review text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import create_small_dataframe
from plaudit.functions.splits import SEED
from plaudit.models.features import TOPICS, TopicFeatures
from plaudit.models.resumable_topics import TOLERANCE, ResumableTopicTrainer
from plaudit.plans.common import read_documents
from plaudit.storage.versions import new_version
from plaudit.storage.workspace import output_folder


def topic_features(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = TOPICS,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a topic model on all reviews, save it, and return each review's topic mixture."""
    documents = read_documents(spark, data_dir)
    model = TopicFeatures.fit(documents, topics=topics, seed=seed)
    with new_version(output_folder(spark, output_dir) / "topics") as target:
        model.save(target)
    known_count = F.aggregate(
        "known", F.lit(0), lambda acc, term: acc + term["term_count"]
    )
    weighted = model.vocabulary.with_known_terms(documents, "term_weights").select(
        "review_id", known_count.alias("known_terms"), "term_weights"
    )
    return model.mix(weighted, as_array=True)


def topic_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 10,
    topics: int = TOPICS,
    seed: int = SEED,
) -> DataFrame:
    """Fit a topic model and return the most probable terms for each topic."""
    model = TopicFeatures.fit(read_documents(spark, data_dir), topics=topics, seed=seed)
    terms = [term.term for term in model.vocabulary.terms]
    rows = []
    for topic, weights in enumerate(model.term_probabilities()):
        top_terms = sorted(zip(terms, weights), key=lambda pair: (-pair[1], pair[0]))[
            :top
        ]
        rows += [(topic, position, *pair) for position, pair in enumerate(top_terms, 1)]
    return create_small_dataframe(
        spark, rows, "topic int, position int, term string, weight double"
    )


def business_topic_profiles(
    spark: SparkSession, data_dir: str, *, topics: int = TOPICS, seed: int = SEED
) -> DataFrame:
    """Compute the mean topic mixture per business, ignoring reviews with an all-zero mixture."""
    documents = read_documents(spark, data_dir, "business_id")
    model = TopicFeatures.fit(documents, topics=topics, seed=seed)
    mixtures = model.mix(
        documents.filter(F.col("business_id").isNotNull()), as_array=True
    )
    nonzero_count = F.count_if(F.array_max("mixture") > 0)
    divisor = F.greatest(nonzero_count, F.lit(1))
    means = (F.sum(F.col("mixture")[topic]) / divisor for topic in range(topics))
    dominant_topic = (F.array_position("profile", F.array_max("profile")) - 1).cast(
        "int"
    )
    return (
        mixtures.groupBy("business_id")
        .agg(
            F.count("*").alias("reviews"),
            nonzero_count.alias("topical_reviews"),
            F.array(*means).alias("profile"),
        )
        .withColumn("main_topic", F.when(F.col("topical_reviews") > 0, dominant_topic))
    )


def topics_to_convergence(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = TOPICS,
    tolerance: float = TOLERANCE,
    max_iterations: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a topic model until held-out perplexity falls by less than ``tolerance`` per iteration.

    Rerunning with the same ``output_dir`` resumes from the last checkpoint. The model is published
    there only once it has converged. Returns one row per iteration.
    """
    trainer = ResumableTopicTrainer(
        output_folder(spark, output_dir) / "topic_training", topics
    )
    progress = trainer.train(
        read_documents(spark, data_dir, "is_train"), tolerance, max_iterations
    )
    rows = (
        (
            step,
            perplexity,
            progress.improvement(step),
            progress.converged(step, tolerance),
        )
        for step, perplexity in enumerate(progress.perplexities, 1)
    )
    return create_small_dataframe(
        spark,
        rows,
        "iteration int, perplexity double, improvement double, converged boolean",
    )
