"""Jobs that evaluate model accuracy and recommendation quality."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import run_concurrently, create_small_dataframe
from plaudit.functions.metrics import METRICS, mae, rmse
from plaudit.functions.text import token_count
from plaudit.models.linear import Line, Moments
from plaudit.models.trainers import filter_training_rows
from plaudit.operators import evaluation
from plaudit.operators.evaluation import FittedModel
from plaudit.operators.linguistics import FEATURES
from plaudit.plans import common
from plaudit.plans.common import (
    held_out,
    filter_labelled,
    read_reviews,
    read_training_input,
)
from plaudit.sources.tables import read_table
from plaudit.storage.workspace import materialize

NO_CATEGORY = "(none)"


def baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the held-out error of always predicting the mean training label."""
    reviews = filter_labelled(
        read_reviews(spark, data_dir, "is_train", "label")
    ).distinct()
    baseline = evaluation.MeanBaseline.fit(reviews.filter("is_train"))
    scored = baseline.transform(held_out(reviews))
    return evaluation.regression_metrics(scored, "baseline_prediction").select(
        F.lit(baseline.count).cast("bigint").alias("n_train"),
        "n_test",
        baseline.prediction.alias("baseline_prediction"),
        *METRICS,
    )


def prediction_error(
    spark: SparkSession,
    data_dir: str,
    *,
    model: FittedModel | None = None,
    prediction: str = "prediction",
    metric: str | None = None,
) -> DataFrame:
    """Evaluate a fitted model, by default the text-length regression, on the held-out reviews.

    Returns all five metrics unless ``metric`` is given. Use ``operators.evaluation.evaluate`` to
    get the scored rows as well.
    """
    reviews = filter_labelled(read_training_input(spark, data_dir))
    if model is None:
        trainer = common.build_length_trainer()
        input_df = trainer.prepare(reviews)
        model = trainer.fit(input_df).model.predictor
    else:
        input_df = reviews.distinct()
    result = evaluation.evaluate(
        model, held_out(input_df), metric or "rmse", prediction
    )
    return result.metrics.select("n_test", *([metric] if metric else METRICS))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline and both models by held-out error and mean votes of their top picks."""
    reviews = filter_labelled(read_training_input(spark, data_dir, "business_id"))
    trainers = common.sentiment_trainer(spark, data_dir), common.topic_trainer(
        spark, data_dir
    )
    sentiment, topic = run_concurrently(
        spark, [partial(trainer.train, reviews) for trainer in trainers]
    )
    baseline = evaluation.MeanBaseline.fit(
        filter_training_rows(sentiment.scored)
    ).prediction

    topic_predictions = held_out(topic.scored).select(
        "review_id", F.col("prediction").alias("by_topic")
    )
    scores = {
        "baseline": baseline,
        "sentiment": F.col("prediction"),
        "topic": F.col("by_topic"),
    }
    candidates = materialize(
        evaluation.explode_by_ranker(
            held_out(sentiment.scored).join(topic_predictions, "review_id"), scores
        )
    )
    label, score = F.col("label"), F.col("score")
    errors = candidates.groupBy("ranker").agg(
        F.count("*").alias("n_test"),
        rmse(label, baseline).alias("baseline_rmse"),
        rmse(label, score).alias("rmse"),
        mae(label, score).alias("mae"),
    )
    pick_votes = evaluation.evaluate_top_picks(candidates).select(
        "ranker", "mean_votes"
    )
    column_renames = {"ranker": "model", "mean_votes": "pick_votes"}
    summary = errors.join(pick_votes, "ranker", "left").withColumnsRenamed(
        column_renames
    )
    return common.fill_missing_groups(summary, "model", list(scores), ["n_test"])


def recommendation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare votes for the text-length regression's picks with newest, random and ideal picks."""
    reviews = filter_labelled(
        read_training_input(spark, data_dir, "business_id", "date")
    )
    scored = held_out(common.build_length_trainer().train(reviews).scored)
    scores = {
        "model": F.col("prediction"),
        "newest": F.unix_date("date"),
        "ideal": F.col("label"),
        "random": F.lit(0),
    }
    quality = evaluation.evaluate_top_picks(
        evaluation.explode_by_ranker(scored, scores)
    )
    return common.fill_missing_groups(quality, "ranker", list(scores), ["businesses"])


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the text-length regression's predictions with actual votes by prediction decile."""
    scored = (
        common.build_length_trainer()
        .train(filter_labelled(read_training_input(spark, data_dir)))
        .scored
    )
    return evaluation.compute_calibration(held_out(scored), bins=10).withColumnRenamed(
        "bin", "decile"
    )


def error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the held-out RMSE of the sentiment model and the baseline by business category."""
    reviews = filter_labelled(read_training_input(spark, data_dir, "business_id"))
    scored = common.sentiment_trainer(spark, data_dir).train(reviews).scored
    baseline = evaluation.MeanBaseline.fit(filter_training_rows(scored)).prediction

    # Pre-aggregate by business so the join is one-to-one.
    label = F.col("label")
    prediction = F.col("prediction")
    business_totals = (
        held_out(scored)
        .groupBy("business_id")
        .agg(
            F.count("*").alias("reviews"),
            F.sum(label).alias("labels"),
            F.sum(prediction).alias("predictions"),
            F.sum((label - baseline) ** 2).alias("baseline_squares"),
            F.sum((label - prediction) ** 2).alias("squares"),
        )
    )

    def mean_per_review(total_col: str) -> Column:
        return F.sum(total_col) / F.sum("reviews")

    return (
        business_totals.join(
            read_table(spark, data_dir, "businesses"), "business_id", "left"
        )
        .withColumn(
            "listed", F.explode_outer(F.array_distinct(F.array_compact("categories")))
        )
        .groupBy(F.coalesce("listed", F.lit(NO_CATEGORY)).alias("category"))
        .agg(
            F.sum("reviews").alias("reviews"),
            mean_per_review("labels").alias("mean_label"),
            F.sqrt(mean_per_review("baseline_squares")).alias("baseline_rmse"),
            mean_per_review("predictions").alias("mean_prediction"),
            F.sqrt(mean_per_review("squares")).alias("rmse"),
        )
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the text-length regression on each year, training on all earlier years.

    All fits and errors are derived from per-year moments, so the reviews are read only once.
    """
    reviews = filter_labelled(
        read_reviews(spark, data_dir, "date", "label", "review_text")
    )
    lengths = reviews.filter(F.col("date").isNotNull()).select(
        "review_id", "date", token_count("review_text").alias("num"), "label"
    )
    moments_by_year = Moments.by(lengths.distinct(), F.year("date"), ["num", "label"])

    rows, train = [], None
    for year in sorted(moments_by_year):
        test = moments_by_year[year]
        if train is not None:
            model = Line.fit(train)
            baseline = Line(train.means[-1])
            coefficients = float(model.intercept), float(model.slope)
            rows.append(
                (
                    year,
                    train.count,
                    test.count,
                    *coefficients,
                    model.rmse(test),
                    baseline.rmse(test),
                )
            )
        train = test if train is None else train + test
    return create_small_dataframe(
        spark,
        rows,
        "year int, n_train bigint, n_test bigint, intercept double, slope double, rmse double, "
        "baseline_rmse double",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the sentiment model's held-out RMSE when each feature is ablated.

    A feature is ablated by setting it to its training median. All variants of a review are
    scored in the same pass.
    """
    trainer = common.sentiment_trainer(spark, data_dir)
    features_df = trainer.prepare(filter_labelled(read_training_input(spark, data_dir)))
    predictor = trainer.fit(features_df).model.predictor

    # An exact percentile keeps one count per distinct value; these features have low cardinality.
    median_exprs = [
        f"int(percentile_disc(0.5) WITHIN GROUP (ORDER BY {name}))" for name in FEATURES
    ]
    medians = dict(
        zip(
            FEATURES,
            filter_training_rows(features_df).selectExpr(*median_exprs).first(),
        )
    )

    variants = held_out(features_df).withColumn(
        "without", F.explode(F.lit(["", *FEATURES]))
    )
    ablated_df = variants.withColumns(
        {
            name: F.when(F.col("without") == name, value).otherwise(F.col(name))
            for name, value in medians.items()
        }
    )
    by_variant = predictor.transform(ablated_df).groupBy("without")
    errors = dict(by_variant.agg(rmse(F.col("label"), F.col("prediction"))).collect())
    return create_small_dataframe(
        spark,
        (
            (name, value, errors.get(""), errors.get(name))
            for name, value in medians.items()
        ),
        "feature string, neutral_value int, rmse double, rmse_without double",
    ).withColumn("importance", F.col("rmse_without") - F.col("rmse"))
