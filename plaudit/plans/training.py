"""Jobs that fit usefulness models on the training split and score reviews."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import create_small_dataframe
from plaudit.functions.splits import SEED
from plaudit.models.counts import fit_poisson
from plaudit.models.linear import Moments, ridge_coefficients
from plaudit.models.offsets import DAMPING, SWEEPS, OffsetModel
from plaudit.models.regressors import BOOSTED_TREES, RANDOM_FOREST, Regressor
from plaudit.models.trainers import Trainer, filter_training_rows
from plaudit.operators.linguistics import FEATURES, measure_texts
from plaudit.plans import common
from plaudit.plans.common import held_out, read_training_input
from plaudit.storage.folders import Folder
from plaudit.storage.workspace import materialize, output_folder


def sentiment_model(
    spark: SparkSession,
    data_dir: str,
    *,
    regressor: Regressor = RANDOM_FOREST,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a model on length, sentiment and POS features, and score every review."""
    trainer = common.sentiment_trainer(spark, data_dir, regressor=regressor, seed=seed)
    return _train_and_save(
        trainer, data_dir, output_folder(spark, output_dir) / "sentiment_model"
    )


def topic_model(
    spark: SparkSession,
    data_dir: str,
    *,
    regressor: Regressor = RANDOM_FOREST,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a model on topic mixtures, and score every review."""
    trainer = common.topic_trainer(spark, data_dir, regressor=regressor, seed=seed)
    return _train_and_save(
        trainer, data_dir, output_folder(spark, output_dir) / "topic_model"
    )


def custom_regressor(
    spark: SparkSession, data_dir: str, *, regressor: Regressor | None = None
) -> DataFrame:
    """Fit ``regressor`` (linear regression by default) on review length and score every review."""
    reviews = read_training_input(spark, data_dir, "business_id")
    scored = common.build_length_trainer(regressor).train(reviews).scored
    return scored.select(
        "review_id", "business_id", "is_train", "label", "num", "prediction"
    )


def boosted_combined_model(
    spark: SparkSession, data_dir: str, *, regressor: Regressor = BOOSTED_TREES
) -> DataFrame:
    """Train on both sentiment features and topic mixtures, and score the held-out reviews."""
    features = (common.build_text_features(spark, data_dir),)
    trainer = common.topic_trainer(
        spark, data_dir, extra_features=features, regressor=regressor
    )
    scored = trainer.train(read_training_input(spark, data_dir, "business_id")).scored
    return held_out(scored).select("review_id", "business_id", "label", "prediction")


def ridge_sentiment_model(
    spark: SparkSession, data_dir: str, *, penalty: float = 0.1
) -> DataFrame:
    """Fit a ridge regression on the nine standardized features and return its coefficients."""
    train_df = filter_training_rows(read_training_input(spark, data_dir))
    features = common.build_text_features(spark, data_dir).transform(train_df)
    moments = Moments.of(features, [*FEATURES, "label"])
    if moments is None:
        coefficients = [0.0] * len(FEATURES) + [None]
    else:
        coefficients = [*ridge_coefficients(moments, penalty), float(moments.means[-1])]
    rows = zip([*FEATURES, "intercept"], coefficients)
    return create_small_dataframe(spark, rows, "feature string, coefficient double")


def poisson_vote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict votes for held-out reviews using Poisson regression on length and sentiment."""
    scorer = common.load_sentiment_scorer(spark, data_dir)
    features = materialize(
        measure_texts(read_training_input(spark, data_dir), [scorer])
    )
    reviews = features.withColumn("log_length", F.log1p("num"))
    feature_cols = [
        "log_length",
        "sentiment_neg",
        "sentiment_pos",
        "sentiment_compound",
    ]
    model = fit_poisson(
        filter_training_rows(reviews).filter(F.col("label") >= 0), feature_cols
    )
    return model.transform(held_out(reviews)).select("review_id", "label", "prediction")


def vote_classifier(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Predict the probability that each held-out review gets at least one usefulness vote."""
    forest = RandomForestClassifier(
        numTrees=20, maxDepth=5, minInstancesPerNode=10, seed=seed
    )
    trainer = common.sentiment_trainer(spark, data_dir, regressor=forest)
    prepared = trainer.prepare(read_training_input(spark, data_dir))
    # Declare both classes in the metadata in case the training data contains only one.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    has_votes = F.col("label") > 0
    binarized = prepared.withColumns(
        {"voted": has_votes, "label": has_votes.cast("double")}
    )
    scored = trainer.fit(binarized.withMetadata("label", label_metadata)).scored
    probability = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else F.lit(0.5)
    )
    return held_out(scored).select(
        "review_id", "voted", probability.alias("probability")
    )


def reviewer_business_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    sweeps: int = SWEEPS,
    damping: float = DAMPING,
) -> DataFrame:
    """Predict votes for held-out reviews from the global mean plus user and business offsets."""
    columns = "business_id", "user_id", "is_train", "label"
    reviews = materialize(common.read_reviews(spark, data_dir, *columns).distinct())
    model = OffsetModel.fit(filter_training_rows(reviews), sweeps, damping)
    return model.transform(held_out(reviews)).select(
        "review_id", "label", "business_offset", "user_offset", "prediction"
    )


def _train_and_save(trainer: Trainer, data_dir: str, folder: Folder) -> DataFrame:
    model, scored = trainer.train(
        read_training_input(folder.spark, data_dir, "business_id")
    )
    model.save(folder)
    return scored.select("review_id", "business_id", "is_train", "label", "prediction")
