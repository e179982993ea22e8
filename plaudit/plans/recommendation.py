"""Recommend the top reviews and tips for each business."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import ensure_min_partitions
from plaudit.functions.sentiment import classify_polarity
from plaudit.models.regressors import RANDOM_FOREST, Regressor, check_regressor
from plaudit.operators.key_filter import filter_by_keys
from plaudit.operators.linguistics import measure_texts
from plaudit.operators.ranking import keep_voted, top_ranks
from plaudit.operators.sampling import limit_by_key, with_split
from plaudit.operators.skew import join_lookup
from plaudit.plans import common, loading
from plaudit.plans.common import held_out, write_and_reload, read_training_input
from plaudit.sources.tables import as_model_input, read_table
from plaudit.storage.workspace import materialize, output_folder

_LOADERS = {
    "json": loading.load_reviews_json,
    "collection": loading.load_reviews_collection,
    "mongodb": partial(loading.load_reviews_collection, live=True),
}
SOURCES = ("table", *_LOADERS)

_PICK_COLUMNS = ("review_id", "business_id", "prediction", "label", "rank")


def recommend_by_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = "collection",
    path: str | None = None,
    limit: int | None = None,
    regressor: Regressor = RANDOM_FOREST,
    k: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Load reviews, train on sentiment features to predict votes, and rank the held-out reviews.

    ``source`` is "collection" (an export), "json", "mongodb" or "table", and ``path`` optionally
    points to its files. ``limit`` keeps the reviews with the smallest ids. Rows in the top ``k``
    ranks are written to ``recommendations``, row counts and error metrics to ``report``, and the
    model to ``sentiment_model``.
    """
    return _recommend(
        spark, data_dir, "sentiment", source, path, limit, regressor, k, output_dir
    )


def recommend_by_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = "json",
    path: str | None = None,
    limit: int | None = None,
    regressor: Regressor = RANDOM_FOREST,
    k: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Load reviews, train on topic features to predict votes, and rank the held-out reviews.

    Options and outputs match ``recommend_by_sentiment``, but the model is saved as ``topic_model``.
    """
    return _recommend(
        spark, data_dir, "topic", source, path, limit, regressor, k, output_dir
    )


def recommend_voted_reviews(
    spark: SparkSession,
    data_dir: str,
    *,
    regressor: Regressor = RANDOM_FOREST,
    k: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Select each business's top held-out review by the sentiment model, if it has votes."""
    trainer = common.sentiment_trainer(spark, data_dir, regressor=regressor)
    scored = trainer.train(read_training_input(spark, data_dir, "business_id")).scored
    output = output_folder(spark, output_dir)
    common.report_errors(output, scored)
    recommendations = keep_voted(top_ranks(held_out(scored), k=k))
    return write_and_reload(
        output / "recommendations", recommendations.select(*_PICK_COLUMNS)
    )


def filter_useful(
    spark: SparkSession,
    data_dir: str,
    *,
    regressor: Regressor | None = None,
    k: int = 1,
) -> DataFrame:
    """Select each business's top held-out review by the review-length model, if it has votes."""
    reviews = read_training_input(spark, data_dir, "business_id")
    scored = common.build_length_trainer(regressor).train(reviews).scored
    return keep_voted(top_ranks(held_out(scored), k=k)).select(*_PICK_COLUMNS)


def top_k_per_group(
    spark: SparkSession,
    data_dir: str,
    *,
    group: str = "business_id",
    score: str = "useful",
    k: int = 3,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the reviews in the top ``k`` ranks of each group, including ties.

    ``group``, ``score`` and ``carry`` name columns of the review table.
    """
    passthrough_cols = [
        "review_id",
        *(name for name in carry if name not in ("review_id", group)),
    ]
    reviews = read_table(spark, data_dir, "reviews").select(
        *passthrough_cols, group, F.col(score).cast("double").alias("score")
    )
    return top_ranks(reviews.distinct(), group, "score", k, passthrough_cols)


def recommend_tips(
    spark: SparkSession,
    data_dir: str,
    *,
    regressor: Regressor = RANDOM_FOREST,
    k: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on the sentiment features of all tips to predict likes, and rank tips per business."""
    tips = ensure_min_partitions(read_table(spark, data_dir, "tips"))
    # Tips have no id, so use a hash of all columns as a surrogate key.
    keyed_tips = tips.withColumn(
        "review_id", F.unhex(F.sha2(F.to_json(F.struct(*tips.columns)), 256))
    )
    model_input = keyed_tips.select(
        "review_id",
        F.col("text").alias("review_text"),
        F.col("likes").cast("double").alias("label"),
        F.lit(True).alias("is_train"),
    )
    trainer = common.sentiment_trainer(spark, data_dir, regressor=regressor)
    scored = keyed_tips.dropDuplicates(["review_id"]).join(
        trainer.train(model_input).scored, "review_id"
    )
    columns = *tips.columns, "prediction"
    ranked = common.rank_by_business(scored.select("review_id", *columns)).drop(
        "review_id"
    )
    write_and_reload(
        output_folder(spark, output_dir) / "recommended_tips",
        ranked.filter(F.col("rank") <= k),
    )
    return ranked


def best_praise_and_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each business's top positive and top negative review by the review-length model."""
    reviews = read_training_input(spark, data_dir, "business_id")
    featurized = materialize(
        measure_texts(reviews, [common.load_sentiment_scorer(spark, data_dir)])
    )
    scored = common.build_length_trainer().fit(featurized).scored

    count_exprs, top_review_exprs = [], []
    for kind, polarity in (("praise", "positive"), ("complaint", "negative")):
        matches_polarity = classify_polarity(F.col("sentiment_compound")) == polarity
        top_review = F.min_by(
            F.struct("review_id", "prediction"),
            F.when(matches_polarity, _prediction_sort_key()),
        )
        count_exprs.append(F.count_if(matches_polarity).alias(f"{kind}s"))
        top_review_exprs += [
            top_review[name].alias(f"{kind}_{name}")
            for name in ("review_id", "prediction")
        ]
    return (
        scored.dropna(subset="business_id")
        .groupBy("business_id")
        .agg(*count_exprs, *top_review_exprs)
    )


def publish_featured_reviews(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish one featured review per open business, with the business and author names.

    Scores with the ``sentiment_model`` saved in ``output_dir``, training it first if it is missing.
    """
    output = output_folder(spark, output_dir)
    scored = common.score_with_saved_model(
        output / "sentiment_model",
        common.sentiment_trainer(spark, data_dir),
        read_training_input(spark, data_dir, "business_id"),
    )
    top_reviews = scored.groupBy("business_id").agg(
        F.count("*").alias("candidates"),
        F.min_by("review_id", _prediction_sort_key()).alias("review_id"),
        F.max("prediction").alias("prediction"),
    )
    selected_reviews = materialize(
        read_table(spark, data_dir, "businesses")
        .filter(F.col("is_open") == 1)
        .select("business_id", F.col("name").alias("business_name"), "city")
        .join(top_reviews, "business_id")
    )
    if not selected_reviews.filter(F.col("prediction").isNull()).isEmpty():
        raise ValueError(
            "The sentiment model was trained without any label; nothing is published"
        )

    # Filter before joining so that only the selected reviews' texts are shuffled.
    reviews = filter_by_keys(
        read_table(spark, data_dir, "reviews"), selected_reviews.select("review_id")
    )
    texts = (
        as_model_input(reviews).select("review_id", "user_id", "review_text").distinct()
    )
    featured = materialize(selected_reviews.join(texts, "review_id"))
    users = read_table(spark, data_dir, "reviewers")
    authors = users.select("user_id", F.col("name").alias("author_name"))
    enriched = join_lookup(featured, authors, "user_id", spread_by=["business_id"])
    business_cols = "business_id", "business_name", "city", "candidates"
    review_cols = "review_id", "author_name", "review_text", "prediction"
    return write_and_reload(
        output / "featured_reviews", enriched.select(*business_cols, *review_cols)
    )


def _recommend(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    source: str,
    path: str | None,
    limit: int | None,
    regressor: Regressor,
    k: int,
    output_dir: str | None,
) -> DataFrame:
    if source not in SOURCES:
        raise ValueError(f"Unknown source {source!r}; choose from {', '.join(SOURCES)}")
    if k < 1 or (limit is not None and limit < 1):
        raise ValueError("k and the row limit must be at least 1")
    check_regressor(regressor)

    output = output_folder(spark, output_dir)
    if source == "table":
        raw_reviews = (
            spark.read.parquet(path) if path else read_table(spark, data_dir, "reviews")
        )
        reviews = as_model_input(raw_reviews)
    else:
        reviews = _LOADERS[source](spark, data_dir, path=path, output_dir=output.path)
    if limit is not None:
        reviews = limit_by_key(reviews, "review_id", limit)
    reviews = with_split(
        ensure_min_partitions(
            reviews.select("review_id", "business_id", "label", "review_text")
        )
    )

    model, scored = common.TRAINERS[kind](spark, data_dir, regressor=regressor).train(
        reviews
    )
    model.save(output / f"{kind}_model")
    baseline = F.lit(common.report_errors(output, scored)["baseline_prediction"]).cast(
        "double"
    )
    ranked = common.rank_by_business(
        held_out(scored).select(
            "review_id",
            "business_id",
            "label",
            baseline.alias("baseline_prediction"),
            "prediction",
        )
    )
    write_and_reload(output / "recommendations", ranked.filter(F.col("rank") <= k))
    return ranked


def _prediction_sort_key() -> Column:
    """Return a sort key that orders by prediction descending, then by review id ascending."""
    return F.struct(-F.col("prediction"), "review_id")
