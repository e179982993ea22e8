"""Profile the sentiment features before training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit.execution import ensure_min_partitions
from plaudit.functions.sentiment import classify_polarity
from plaudit.models.trainers import filter_training_rows
from plaudit.operators.linguistics import FEATURES, measure_texts
from plaudit.plans import common, loading
from plaudit.plans.common import read_reviews
from plaudit.storage.workspace import scratch_folder

# A percentile's rank error is at most the number of reviews divided by this value.
_QUANTILE_ACCURACY = 2000


def feature_vote_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's summary statistics and its correlation with usefulness votes."""
    reviews = common.filter_labelled(
        read_reviews(spark, data_dir, "label", "review_text")
    )
    stddev_product = F.stddev_pop("value") * F.stddev_pop("label")
    profile = (
        common.build_text_features(spark, data_dir)
        .transform(reviews)
        .unpivot("label", FEATURES, "feature", "value")
        .groupBy("feature")
        .agg(
            F.count("*").alias("reviews"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.try_divide(F.covar_pop("value", "label"), stddev_product).alias(
                "correlation"
            ),
        )
    )
    return common.fill_missing_groups(profile, "feature", FEATURES, ["reviews"])


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the nine features for binning and outlier detection."""
    probabilities = [percentile / 100 for percentile in percentiles]
    percentile_values = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), "value"
    )
    return (
        common.build_text_features(spark, data_dir)
        .transform(read_reviews(spark, data_dir, "review_text"))
        .unpivot([], FEATURES, "feature", "value")
        .groupBy("feature")
        .agg(
            F.percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
                "value"
            )
        )
        .select("feature", F.inline(percentile_values))
    )


def feature_drift(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Measure per-feature drift between the training reviews and a new data dump.

    ``distance`` is the exact Kolmogorov-Smirnov distance, and ``out_of_range`` counts the new
    reviews outside the training range. ``path`` optionally points to the dump's review files.
    """
    loaded = loading.load_reviews_json(
        spark, data_dir, path=path, output_dir=scratch_folder(spark).path
    )
    train_df = filter_training_rows(common.read_training_input(spark, data_dir))
    columns = "is_train", "review_id", "review_text"
    new_df = ensure_min_partitions(loaded).withColumn("is_train", F.lit(False))
    is_train = F.col("is_train")
    value = F.col("value")
    value_counts = (
        common.build_text_features(spark, data_dir)
        .transform(train_df.select(*columns).union(new_df.select(*columns)))
        .unpivot("is_train", FEATURES, "feature", "value")
        .groupBy("feature", "value")
        .agg(F.count_if(is_train).alias("train"), F.count_if(~is_train).alias("new"))
    )
    # Features are per-text scores and word counts, so each has low cardinality.
    window = Window.partitionBy("feature")

    def compute_cdf(count_col: str) -> Column:
        return F.try_divide(
            F.sum(count_col).over(window.orderBy("value")),
            F.sum(count_col).over(window),
        )

    def compute_mean(count_col: str) -> Column:
        return F.try_divide(F.sum(value * F.col(count_col)), F.sum(count_col)).alias(
            f"{count_col}_mean"
        )

    train_value = F.when(F.col("train") > 0, value)
    is_out_of_range = ~value.between(
        F.min(train_value).over(window), F.max(train_value).over(window)
    )
    cdf_diff = F.abs(compute_cdf("train") - compute_cdf("new"))
    drift = (
        value_counts.withColumns(
            {"gap": cdf_diff, "outside": F.when(is_out_of_range, F.col("new"))}
        )
        .groupBy("feature")
        .agg(
            F.sum("train").alias("n_train"),
            F.sum("new").alias("n_new"),
            compute_mean("train"),
            compute_mean("new"),
            F.max("gap").alias("distance"),
            F.sum("outside").alias("out_of_range"),
        )
    )
    return common.fill_missing_groups(
        drift, "feature", FEATURES, ["n_train", "n_new", "out_of_range"]
    )


def sentiment_by_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sentiment scores and usefulness votes by star rating and polarity."""
    reviews = read_reviews(spark, data_dir, "stars", "label", "review_text")
    rated = reviews.filter(F.col("stars").isNotNull())
    review_count = F.count("*")
    return (
        measure_texts(rated, [common.load_sentiment_scorer(spark, data_dir)])
        .groupBy("stars", classify_polarity(F.col("sentiment_compound")).alias("tone"))
        .agg(
            review_count.alias("reviews"),
            (
                review_count / F.sum(review_count).over(Window.partitionBy("stars"))
            ).alias("share"),
            F.avg("sentiment_compound").alias("mean_compound"),
            F.avg("label").alias("mean_useful"),
        )
    )
