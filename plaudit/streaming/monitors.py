"""Running aggregates over the review change feed. Late rows count toward their event date."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.sentiment import classify_polarity
from plaudit.functions.text import raw_tokens
from plaudit.models.trainers import filter_training_rows
from plaudit.models.vocabulary import Vocabulary, count_terms
from plaudit.operators.linguistics import measure_texts
from plaudit.plans import common
from plaudit.sources.tables import as_model_input, stream_table
from plaudit.storage.workspace import output_folder
from plaudit.streaming.runner import upsert_aggregates


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    allowed_hours: int = 24,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Track the daily sentiment of each business's new reviews.

    Reviews that arrive more than ``allowed_hours`` late are counted separately. Lateness is computed
    from each row's own timestamps, since a watermark would depend on micro-batch boundaries.
    """
    scorer = common.load_sentiment_scorer(spark, data_dir)
    delay = F.col("received_at") - F.col("changed_at")
    new_reviews = (
        stream_table(spark, data_dir, "review_updates", files_per_batch)
        .filter((F.col("op") == "insert") & F.col("business_id").isNotNull())
        .select(
            "update_id",
            "business_id",
            F.to_date("changed_at").alias("day"),
            (delay > timedelta(hours=allowed_hours)).alias("late"),
            "text",
        )
    )
    key_columns = ["business_id", "day"]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        compound = F.when(~F.col("late"), F.col("sentiment_compound"))
        grouped = measure_texts(batch_df, [scorer], "text").groupBy(key_columns)
        return grouped.agg(
            F.count(compound).alias("reviews"),
            F.count_if("late").alias("late_reviews"),
            F.sum(compound).alias("compound"),
            F.count_if(classify_polarity(compound) == "negative").alias("complaints"),
        )

    job_folder = output_folder(spark, output_dir) / "daily_sentiment"
    mean_compound = F.try_divide("compound", "reviews").alias("mean_compound")
    totals = upsert_aggregates(new_reviews, job_folder, key_columns, aggregate_batch)
    return totals.select(
        *key_columns, "reviews", "late_reviews", mean_compound, "complaints"
    )


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Monitor the frozen length model's daily error against the baseline to show when to retrain."""
    output_root = output_folder(spark, output_dir)
    job_folder = output_root / "daily_errors"
    model = common.frozen_model(
        output_root / "length_model", common.build_length_trainer(), data_dir
    )

    def fit_baseline() -> DataFrame:
        training_df = filter_training_rows(
            common.read_reviews(spark, data_dir, "is_train", "label")
        )
        return training_df.distinct().agg(F.avg("label").alias("mean"))

    baseline = F.lit(
        common.read_or_build_table(job_folder / "baseline", fit_baseline).first()[
            "mean"
        ]
    )
    updates = as_model_input(
        stream_table(spark, data_dir, "review_updates", files_per_batch)
    )
    labelled_df = common.filter_labelled(updates).filter(F.col("op") != "delete")
    day = F.to_date("changed_at").alias("day")
    error = F.col("prediction") - F.col("label")
    baseline_error = baseline - F.col("label")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("day").agg(
            F.count("*").alias("observations"),
            F.sum(error).alias("errors"),
            F.sum(error**2).alias("squares"),
            F.sum(baseline_error**2).alias("baseline_squares"),
        )

    def mean(sum_column: str) -> Column:
        return F.col(sum_column) / F.col("observations")

    scored_df = model.transform(labelled_df).select(
        "update_id", day, "label", "prediction"
    )
    return upsert_aggregates(scored_df, job_folder, ["day"], aggregate_batch).select(
        "day",
        "observations",
        mean("errors").alias("bias"),
        F.sqrt(mean("squares")).alias("rmse"),
        F.sqrt(mean("baseline_squares")).alias("baseline_rmse"),
    )


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the vocabulary of new reviews and compare it with the stored one."""
    job_folder = output_folder(spark, output_dir) / "term_counts"
    stop_words = common.stop_words(spark, data_dir)

    def fit_vocabulary() -> DataFrame:
        reviews = common.read_reviews(spark, data_dir, "review_text")
        return Vocabulary.fit(stop_words.documents(reviews)).to_frame(spark)

    stored_vocab = common.read_or_build_table(
        job_folder / "stored_vocabulary", fit_vocabulary
    )
    updates = stream_table(spark, data_dir, "review_updates", files_per_batch)
    new_reviews = updates.filter(F.col("op") == "insert").select("update_id", "text")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return count_terms(stop_words.with_terms(batch_df, raw_tokens("text")))

    feed_vocab = Vocabulary.from_counts(
        upsert_aggregates(new_reviews, job_folder, ["term"], aggregate_batch)
    ).to_frame(spark)
    stored_index = stored_vocab.select(
        "term", F.col("term_index").alias("stored_index")
    )
    return feed_vocab.drop("idf").join(F.broadcast(stored_index), "term", "left")
