"""Streaming jobs over the review change feed: latest state, features, scores and top reviews."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import run_concurrently, create_small_dataframe
from plaudit.operators import changes
from plaudit.operators.leaderboard import Leaderboard
from plaudit.plans import common
from plaudit.sources.tables import SCHEMAS, as_model_input, stream_table
from plaudit.storage.workspace import output_folder
from plaudit.streaming.runner import upsert_aggregates, append_log, run_available_now


def stream_review_upserts(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest state of every changed review, handling late and duplicate events."""
    updates = stream_table(spark, data_dir, "review_updates", files_per_batch)
    states = as_model_input(changes.updates_to_states(updates)).select(
        "review_id",
        "update_id",
        "changed_at",
        "deleted",
        "business_id",
        "review_text",
        "label",
    )

    def merge_column(name: str) -> Column:
        return (
            F.sum(name)
            if name == "changes"
            else F.max_by(name, F.struct(*changes.VERSION_COLUMNS))
        )

    job_folder = output_folder(spark, output_dir) / "review_states"
    return upsert_aggregates(
        states, job_folder, changes.KEY_COLUMNS, changes.last_states, merge_column
    )


def stream_sentiment_features(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Log the nine sentiment features of each new or changed review as it arrives."""
    features = common.build_text_features(spark, data_dir)
    texts = (
        as_model_input(stream_table(spark, data_dir, "review_updates", files_per_batch))
        .filter(F.col("op") != "delete")
        .select("update_id", "review_id", "changed_at", "review_text")
    )
    job_folder = output_folder(spark, output_dir) / "feature_log"
    return append_log(texts, job_folder, features.transform)


def stream_score_reviews(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Log both models' predictions for each new review as it arrives.

    Uses the ``sentiment_model`` and ``topic_model`` saved in ``output_dir``, training a model only
    if it is missing.
    """
    output_root = output_folder(spark, output_dir)
    trainers = {
        name: build_trainer(spark, data_dir)
        for name, build_trainer in common.TRAINERS.items()
    }
    load_tasks = [
        partial(common.frozen_model, output_root / f"{name}_model", trainer, data_dir)
        for name, trainer in trainers.items()
    ]
    models = dict(zip(trainers, run_concurrently(spark, load_tasks)))

    def score_batch(batch_df: DataFrame) -> DataFrame:
        sentiment_scores, topic_scores = (
            model.transform(batch_df).withColumnRenamed(
                "prediction", f"{name}_prediction"
            )
            for name, model in models.items()
        )
        return sentiment_scores.join(
            topic_scores.select("update_id", "topic_prediction"), "update_id"
        )

    new_reviews = (
        as_model_input(stream_table(spark, data_dir, "review_updates", files_per_batch))
        .filter(F.col("op") == "insert")
        .select("update_id", "review_id", "business_id", "review_text")
    )
    return append_log(new_reviews, output_root / "score_log", score_batch)


def stream_top_reviews(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each business's top review in the change feed, ranked by the length model."""
    output_root = output_folder(spark, output_dir)
    model = common.frozen_model(
        output_root / "length_model", common.build_length_trainer(), data_dir
    )
    job_folder = output_root / "feed_leaderboard"
    leaderboard = Leaderboard(job_folder, model)
    leaderboard.initialize(create_small_dataframe(spark, [], SCHEMAS["reviews"]))
    updates = stream_table(spark, data_dir, "review_updates", files_per_batch)
    run_available_now(
        updates, job_folder, lambda batch_df, _: leaderboard.apply(batch_df)
    )
    return leaderboard.picks.read()
