import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from plaudit.execution import create_small_dataframe
from plaudit.models.linear import LineRegressor
from plaudit.models.usefulness import UsefulnessModel
from plaudit.operators.evaluation import MeanBaseline, evaluate
from plaudit.operators.linguistics import FEATURES
from plaudit.plans import common, training
from plaudit.storage.folders import Folder
from tests.support import (
    assert_same_rows,
    to_pandas_by_review_id,
    copy_site,
    read_rows,
    rmse,
)

BOTH_MODELS = pytest.mark.parametrize("kind", ["sentiment", "topic"])


@BOTH_MODELS
def test_model_scores_every_review_and_beats_baseline(request, features, kind):
    scored = request.getfixturevalue(f"by_{kind}")
    train = scored[scored.is_train]
    test = scored[~scored.is_train]
    assert scored.is_train.equals(features.is_train)
    assert scored.prediction.between(train.label.min(), train.label.max()).all()
    assert rmse(test.label, test.prediction) < 0.95 * rmse(
        test.label, train.label.mean()
    )
    assert (
        scored.groupby(features.text.fillna("").str.lower()).prediction.nunique().max()
        == 1
    )


@BOTH_MODELS
def test_reloaded_model_gives_identical_predictions(
    spark, request, site, models_dir, kind
):
    scored = request.getfixturevalue(f"by_{kind}")
    model = UsefulnessModel.load(Folder(spark, str(models_dir / f"{kind}_model")))
    rescored = to_pandas_by_review_id(
        model.transform(common.read_reviews(spark, site, "review_text")).distinct()
    )
    assert rescored.prediction.equals(scored.prediction)


@BOTH_MODELS
def test_fit_is_independent_of_row_order_and_held_out_labels(
    spark, request, site, tmp_path, kind
):
    scored = request.getfixturevalue(f"by_{kind}")
    reviews = [
        row if scored.is_train[row["review_id"]] else {**row, "useful": 500}
        for row in reversed(read_rows(site, "reviews"))
    ]
    job = getattr(training, f"{kind}_model")
    rescored = to_pandas_by_review_id(
        job(spark, copy_site(site, tmp_path, reviews=reviews))
    )
    assert rescored.prediction.equals(scored.prediction)


@pytest.mark.parametrize(
    ("make_trainer", "width"),
    [(common.sentiment_trainer, 9), (common.topic_trainer, 30)],
)
def test_trainer_uses_custom_regressor_as_final_stage(
    spark, awkward, make_trainer, width
):
    stump = DecisionTreeRegressor(maxDepth=1, seed=1)
    trainer = make_trainer(spark, awkward, regressor=stump)
    result = trainer.train(common.read_training_input(spark, awkward))
    final_stage = result.model.predictor.stages[-1]
    assert (final_stage.depth, final_stage.numFeatures) == (1, width)
    assert result.scored.select("prediction").distinct().count() == 2
    assert not stump.isSet("featuresCol")


@pytest.mark.parametrize(
    ("points", "at_ten"),
    [
        ([(1, 3.0), (2, 5.0), (3, None)], 21.0),
        ([(4, 1.0), (4, 2.0)], 1.5),
        ([(1, 1.0), (2, 0.0), (3, 1.0)], 2 / 3),
        ([(1, None)], None),
    ],
    ids=["sloped", "constant feature", "no covariance", "no label"],
)
def test_line_regressor_fits_least_squares_line(spark, points, at_ten):
    model = LineRegressor().fit(
        create_small_dataframe(spark, points, "num int, label double")
    )
    assert (
        model.transform(create_small_dataframe(spark, [[10]], "num int")).first()[
            "prediction"
        ]
        == at_ten
    )


def test_evaluate_accepts_model_metric_and_prediction_column(spark):
    labels_df = create_small_dataframe(
        spark, [[0.0], [2.0], [4.0], [10.0], [None]], "label double"
    )
    result = evaluate(MeanBaseline(4, 2.0), labels_df, "mae", "baseline_prediction")
    assert (result.scored.count(), result.value()) == (5, 3.0)
    with pytest.raises(ValueError, match="Unknown metric"):
        evaluate(MeanBaseline(4, 2.0), labels_df, "accuracy")


def test_combined_model_beats_baseline(spark, site, features):
    test = to_pandas_by_review_id(training.boosted_combined_model(spark, site))
    assert test.index.equals(features.index[~features.is_train])
    baseline = features.label[features.is_train].mean()
    assert rmse(test.label, test.prediction) < 0.95 * rmse(test.label, baseline)


def test_combined_model_is_saved_with_all_stages(spark, awkward, tmp_path):
    extra_features = (common.build_text_features(spark, awkward),)
    reviews_df = common.read_training_input(spark, awkward)
    trainer = common.topic_trainer(
        spark, awkward, extra_features=extra_features, regressor="linear"
    )
    model, scored_df = trainer.train(reviews_df)
    model.save(Folder(spark, str(tmp_path)))
    rescored_df = UsefulnessModel.load(Folder(spark, str(tmp_path))).transform(
        reviews_df
    )
    assert_same_rows(
        rescored_df.collect(), scored_df.select(rescored_df.columns).collect()
    )


def test_ridge_coefficients_minimize_regularized_loss(spark, site, features):
    train = features[features.is_train & features.label.notna()]
    inputs = train[list(FEATURES)].to_numpy(float)
    inputs = (inputs - inputs.mean(axis=0)) / inputs.std(axis=0)

    coefficients = dict(training.ridge_sentiment_model(spark, site).collect())
    slopes = np.array([coefficients[name] for name in FEATURES])
    residuals = inputs @ slopes + coefficients["intercept"] - train.label.to_numpy()
    assert residuals.mean() == pytest.approx(0, abs=1e-10)
    assert inputs.T @ residuals / len(train) + 0.1 * slopes == pytest.approx(
        0, abs=1e-10
    )


def test_poisson_predictions_match_newtons_method(spark, site, features):
    scores = features[["sentiment_neg", "sentiment_pos", "sentiment_compound"]]
    inputs = np.column_stack([np.ones(len(features)), np.log1p(features.num), scores])
    train_mask = (features.is_train & (features.label >= 0)).to_numpy()
    x = inputs[train_mask]
    y = features.label[train_mask].to_numpy()
    weights = np.zeros(5)
    for _ in range(50):
        means = np.exp(x @ weights)
        weights += np.linalg.solve(x.T * means @ x, x.T @ (y - means))

    test = to_pandas_by_review_id(training.poisson_vote_model(spark, site))
    expected = np.exp(inputs[~features.is_train] @ weights)
    assert test.prediction.to_numpy() == pytest.approx(expected, rel=1e-8)


def test_vote_classifier_separates_voted_from_unvoted_reviews(spark, site, features):
    test = to_pandas_by_review_id(training.vote_classifier(spark, site))
    labels = features.label[~features.is_train]
    assert test.voted.isna().equals(labels.isna())
    assert test.probability.between(0, 1).all()

    voted, unvoted = (
        test.probability[mask].to_numpy() for mask in (labels > 0, labels <= 0)
    )
    roc_auc = (np.sign(voted[:, None] - unvoted).mean() + 1) / 2
    assert roc_auc > 0.65
