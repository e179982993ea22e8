"""Input readers, default trainers and reporting helpers shared across jobs."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import create_small_dataframe, ensure_min_partitions
from plaudit.models.features import SentimentFeatures, TextLength
from plaudit.models.linear import LineRegressor
from plaudit.models.regressors import Regressor
from plaudit.models.trainers import (
    SentimentTrainer,
    TopicTrainer,
    Trainer,
    filter_training_rows,
)
from plaudit.models.usefulness import UsefulnessModel
from plaudit.operators.evaluation import build_holdout_report
from plaudit.operators.linguistics import RuleTagger, SentimentScorer
from plaudit.operators.ranking import with_rank
from plaudit.operators.sampling import with_split
from plaudit.operators.stop_words import StopWords
from plaudit.sources.tables import as_model_input, read_table
from plaudit.storage.folders import Folder
from plaudit.storage.stored_table import StoredTable
from plaudit.storage.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


def read_reviews(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``review_id`` and ``columns`` using the model input schema, without deduplicating."""
    reviews = read_table(spark, data_dir, "reviews")
    if "review_text" in columns:
        reviews = ensure_min_partitions(reviews)
    return with_split(as_model_input(reviews)).select("review_id", *columns)


def read_training_input(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the columns required for training, plus any passthrough ``columns``."""
    return read_reviews(spark, data_dir, *columns, "is_train", "label", "review_text")


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated reviews with ``terms`` and ``columns``, materialized for reuse."""
    reviews = read_reviews(spark, data_dir, *columns, "review_text")
    return topic_trainer(spark, data_dir).prepare(reviews)


def load_sentiment_scorer(spark: SparkSession, data_dir: str) -> SentimentScorer:
    return SentimentScorer(read_table(spark, data_dir, "sentiment_lexicon"))


def load_rule_tagger(spark: SparkSession, data_dir: str) -> RuleTagger:
    return RuleTagger(read_table(spark, data_dir, "tag_lexicon"))


def stop_words(spark: SparkSession, data_dir: str) -> StopWords:
    return StopWords(read_table(spark, data_dir, "stop_words"))


def build_text_features(spark: SparkSession, data_dir: str) -> SentimentFeatures:
    return SentimentFeatures(
        load_sentiment_scorer(spark, data_dir), load_rule_tagger(spark, data_dir)
    )


def sentiment_trainer(
    spark: SparkSession, data_dir: str, **settings
) -> SentimentTrainer:
    return SentimentTrainer(build_text_features(spark, data_dir), **settings)


def topic_trainer(spark: SparkSession, data_dir: str, **settings) -> TopicTrainer:
    return TopicTrainer(stop_words(spark, data_dir), **settings)


TRAINERS = {"sentiment": sentiment_trainer, "topic": topic_trainer}


def build_length_trainer(regressor: Regressor | None = None) -> SentimentTrainer:
    """Build a trainer that fits votes to token count alone, using linear regression by default."""
    return SentimentTrainer(TextLength(), regressor=regressor or LineRegressor("num"))


def frozen_model(folder: Folder, trainer: Trainer, data_dir: str) -> UsefulnessModel:
    """Load the model from ``folder``, training and saving one first if none exists."""
    if not UsefulnessModel.is_saved(folder):
        with scratch_scope():
            trainer.train(
                filter_training_rows(read_training_input(folder.spark, data_dir))
            ).model.save(folder)
    return UsefulnessModel.load(folder)


def score_with_saved_model(
    folder: Folder, trainer: SentimentTrainer, reviews: DataFrame
) -> DataFrame:
    """Return deduplicated reviews scored by the model saved in ``folder``.

    If no model exists, train and save one first, reusing the same features for scoring.
    """
    if UsefulnessModel.is_saved(folder):
        return UsefulnessModel.load(folder).transform(reviews).distinct()
    features_df = trainer.prepare(reviews)
    trainer.fit(features_df).model.save(folder)
    return UsefulnessModel.load(folder).predictor.transform(features_df)


def held_out(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_train"))


def filter_labelled(df: DataFrame) -> DataFrame:
    return df.filter(F.col("label").isNotNull())


def rank_by_business(scored: DataFrame) -> DataFrame:
    """Add ``rank`` by ``prediction`` within each business and materialize the result."""
    ranked = with_rank(materialize(scored), ["business_id"], "prediction", "review_id")
    return materialize(ranked.withColumn("rank", F.col("rank").cast("int")))


def write_and_reload(folder: Folder, df: DataFrame) -> DataFrame:
    """Write ``df`` as the table's latest version and read it back."""
    return StoredTable(folder).replace(df).read()


def read_or_build_table(folder: Folder, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the table in ``folder``, building and writing it first if it does not exist."""
    table = StoredTable(folder)
    return table.read() if table.exists() else write_and_reload(folder, build())


def report_errors(output_folder: Folder, scored: DataFrame, **parameters) -> Row:
    """Log a run's row counts and held-out errors and write them to the ``report`` table."""
    parameter_cols = {name: F.lit(value) for name, value in parameters.items()}
    report = write_and_reload(
        output_folder / "report",
        build_holdout_report(scored).withColumns(parameter_cols),
    ).first()
    log.info("Run report: %s", report.asDict())
    return report


def fill_missing_groups(
    summary: DataFrame,
    group_col: str,
    group_names: Sequence[str],
    count_cols: Sequence[str] = (),
) -> DataFrame:
    """Add missing groups to a summary with at most one row each, zero-filling ``count_cols``."""
    expected_groups = create_small_dataframe(
        summary.sparkSession, ([name] for name in group_names), f"{group_col} string"
    )
    joined_df = expected_groups.join(F.broadcast(summary), group_col, "left")
    return joined_df.withColumns({name: F.zeroifnull(name) for name in count_cols})
