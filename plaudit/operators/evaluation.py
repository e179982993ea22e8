"""Evaluate predictions and the top picks derived from them. Metrics exclude unlabelled rows."""

from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.metrics import METRICS, rmse
from plaudit.operators.ranking import with_rank
from plaudit.storage.folders import Folder
from plaudit.storage.stored_table import StoredTable
from plaudit.storage.workspace import materialize


class FittedModel(Protocol):
    """Any fitted model from Spark ML or this library."""

    def transform(self, dataset: DataFrame, /) -> DataFrame: ...


class Evaluation(NamedTuple):
    """Scored rows, their single-row ``regression_metrics``, and the requested metric name."""

    scored: DataFrame
    metrics: DataFrame
    metric: str

    def value(self) -> float | None:
        return self.metrics.first()[self.metric]


@dataclass(frozen=True)
class MeanBaseline:
    """Baseline model that always predicts the mean of the ``count`` training labels."""

    count: int
    mean: float | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> "MeanBaseline":
        return cls(*train_df.agg(F.count("label"), F.avg("label")).first())

    @property
    def prediction(self) -> Column:
        return F.lit(self.mean).cast("double")

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("baseline_prediction", self.prediction)


def regression_metrics(
    scored_df: DataFrame, prediction_col: str = "prediction"
) -> DataFrame:
    """Return a single row with the labelled row count (``n_test``) and all five metrics."""
    label = F.col("label")
    prediction = F.col(prediction_col)
    masked_label = F.when(prediction.isNotNull(), label)
    return scored_df.filter(label.isNotNull()).agg(
        F.count("*").alias("n_test"),
        *(
            metric_fn(masked_label, prediction).alias(name)
            for name, metric_fn in METRICS.items()
        ),
    )


def check_metric(metric: str) -> None:
    if metric not in METRICS:
        raise ValueError(f"Unknown metric {metric!r}; choose from {', '.join(METRICS)}")


def evaluate(
    model: FittedModel,
    df: DataFrame,
    metric: str = "rmse",
    prediction_col: str = "prediction",
) -> Evaluation:
    """Score ``df`` with the model and return the scored rows with their metrics."""
    check_metric(metric)
    scored_df = model.transform(df)
    return Evaluation(scored_df, regression_metrics(scored_df, prediction_col), metric)


def store_evaluation(
    folder: Folder,
    scored_df: DataFrame,
    metric: str = "rmse",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Write scored rows with their ``residual`` to the ``rows`` table, and the metric to ``metric``.

    Return the stored rows with ``n_test`` and the metric value added as constant columns.
    """
    check_metric(metric)
    residual = F.col("label") - F.col(prediction_col)
    stored_df = (
        StoredTable(folder / "rows")
        .replace(scored_df.withColumn("residual", residual))
        .read()
    )
    metric_df = regression_metrics(stored_df, prediction_col).select("n_test", metric)
    n_test, value = StoredTable(folder / "metric").replace(metric_df).read().first()
    summary_cols = {
        "n_test": F.lit(n_test).cast("bigint"),
        metric: F.lit(value).cast("double"),
    }
    return stored_df.withColumns(summary_cols)


def build_holdout_report(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the train and test sizes and the baseline and model holdout RMSE.

    The baseline RMSE is derived from the label mean and variance, so one pass is enough.
    """
    train_label = F.when(F.col("is_train"), F.col("label"))
    test_label = F.when(~F.col("is_train"), F.col("label"))
    mean_diff = F.avg(test_label) - F.avg(train_label)
    return scored_df.agg(
        F.count("*").alias("reviews"),
        F.count(train_label).alias("n_train"),
        F.count(test_label).alias("n_test"),
        F.avg(train_label).alias("baseline_prediction"),
        F.sqrt(F.var_pop(test_label) + mean_diff * mean_diff).alias("baseline_rmse"),
        rmse(test_label, F.col("prediction")).alias("rmse"),
    )


def compute_calibration(scored_df: DataFrame, bins: int = 10) -> DataFrame:
    """Compare predicted and actual votes in ``bins`` prediction quantiles, numbered from the lowest.

    Tied predictions share a bin, so bins may differ in size or be missing.
    """
    residual = F.col("label") - F.col("prediction")
    valid_df = materialize(
        scored_df.filter(residual.isNotNull()).select(
            "review_id", "label", "prediction", (-F.col("prediction")).alias("lowness")
        )
    )
    ranked_df = with_rank(valid_df, [], "lowness", "review_id")
    bin_number = (
        F.call_function("div", (F.col("rank") - 1) * bins, F.lit(valid_df.count())) + 1
    )
    return ranked_df.groupBy(bin_number.cast("int").alias("bin")).agg(
        F.count("*").alias("reviews"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg("label").alias("mean_label"),
        rmse(F.col("label"), F.col("prediction")).alias("rmse"),
    )


def explode_by_ranker(df: DataFrame, scores: dict[str, Column]) -> DataFrame:
    """Explode each labelled review into one row per ranker, with ``ranker`` and ``score``."""
    ranker_structs = [
        F.struct(F.lit(name).alias("ranker"), score.cast("double").alias("score"))
        for name, score in scores.items()
    ]
    labelled_df = df.filter(F.col("label").isNotNull())
    return labelled_df.select(
        "business_id", "label", F.inline(F.array(*ranker_structs))
    )


def evaluate_top_picks(candidates_df: DataFrame) -> DataFrame:
    """Evaluate each ranker's top picks over businesses with at least two labelled reviews.

    ``candidates_df`` is the output of ``explode_by_ranker``. A business's picks are its reviews
    tied for the top score. ``mean_votes`` is their mean label, ``hit_rate`` the fraction with any
    votes and ``best_rate`` the fraction with the business's highest vote count.
    Every step uses partial aggregation, so large businesses do not cause skew.
    """
    label, count = F.col("label"), F.col("count")
    score_stats_df = (
        candidates_df.filter(F.col("business_id").isNotNull())
        .groupBy("ranker", "business_id", "score", "label")
        .count()
        .groupBy("ranker", "business_id", "score")
        .agg(
            F.sum(count).alias("reviews"),
            F.sum(count * label).alias("votes"),
            F.sum(F.when(label > 0, count).otherwise(0)).alias("hits"),
            F.max(label).alias("top_label"),
            F.max_by(count, label).alias("at_top_label"),
        )
    )
    score_struct = F.struct(
        "score", "reviews", "votes", "hits", "top_label", "at_top_label"
    )
    business_stats_df = score_stats_df.groupBy("ranker", "business_id").agg(
        F.max(score_struct).alias("picks"),
        F.max("top_label").alias("best_label"),
        F.sum("reviews").alias("choices"),
    )
    picks = F.col("picks")
    best_pick_count = F.when(
        picks["top_label"] == F.col("best_label"), picks["at_top_label"]
    ).otherwise(0)
    return (
        business_stats_df.filter(F.col("choices") >= 2)
        .groupBy("ranker")
        .agg(
            F.count("*").alias("businesses"),
            F.avg(picks["votes"] / picks["reviews"]).alias("mean_votes"),
            F.avg(picks["hits"] / picks["reviews"]).alias("hit_rate"),
            F.avg(best_pick_count / picks["reviews"]).alias("best_rate"),
        )
    )
