"""Check model evaluation reports against metrics recomputed from the models' predictions."""

import math

import pandas as pd
import pytest

from plaudit.models.usefulness import UsefulnessModel
from plaudit.operators.linguistics import FEATURES
from plaudit.plans import assessment
from plaudit.storage.folders import Folder
from tests.support import assert_same_rows, read_rows, rmse


@pytest.fixture(scope="module")
def test_set(by_sentiment) -> pd.DataFrame:
    test = by_sentiment[~by_sentiment.is_train & by_sentiment.label.notna()]
    return test.assign(baseline=by_sentiment.label[by_sentiment.is_train].mean())


def test_compare_models(spark, site, test_set, by_topic):
    def compute_metrics(model_name: str, predictions: pd.Series) -> tuple:
        test = test_set.assign(prediction=predictions)
        grouped = test.groupby("business_id").prediction
        top = test[
            (test.prediction == grouped.transform("max"))
            & (grouped.transform("size") > 1)
        ]
        rmses = rmse(test.label, test.baseline), rmse(test.label, test.prediction)
        mae = (test.label - test.prediction).abs().mean()
        return (
            model_name,
            len(test),
            *rmses,
            mae,
            top.groupby("business_id").label.mean().mean(),
        )

    expected = [
        compute_metrics("baseline", test_set.baseline),
        compute_metrics("sentiment", test_set.prediction),
        compute_metrics("topic", by_topic.prediction),
    ]
    assert_same_rows(assessment.compare_models(spark, site).collect(), expected)


def test_error_by_category(spark, site, test_set):
    category_map = {
        business["business_id"]: set(business["categories"] or []) - {None}
        for business in read_rows(site, "businesses")
    }
    categories = [
        category_map.get(business_id) or {"(none)"}
        for business_id in test_set.business_id
    ]
    exploded = test_set.assign(category=categories).explode("category")
    expected = [
        (
            category,
            len(group),
            group.label.mean(),
            rmse(group.label, group.baseline),
            group.prediction.mean(),
            rmse(group.label, group.prediction),
        )
        for category, group in exploded.groupby("category")
    ]
    assert_same_rows(assessment.error_by_category(spark, site).collect(), expected)


def test_feature_importance(spark, site, test_set, features, models_dir):
    predictor = UsefulnessModel.load(
        Folder(spark, str(models_dir / "sentiment_model"))
    ).predictor
    train = features[features.is_train & features.label.notna()]
    inputs = features.loc[test_set.index, ["label", *FEATURES]]
    full_rmse = rmse(test_set.label, test_set.prediction)

    expected = []
    for name in FEATURES:
        median = sorted(train[name])[math.ceil(len(train) / 2) - 1]
        scored_df = predictor.transform(
            spark.createDataFrame(inputs.assign(**{name: median}))
        )
        ablated = scored_df.select("label", "prediction").toPandas()
        ablated_rmse = rmse(ablated.label, ablated.prediction)
        expected.append(
            (name, median, full_rmse, ablated_rmse, ablated_rmse - full_rmse)
        )
    assert max(row[-1] for row in expected) > 0
    assert_same_rows(assessment.feature_importance(spark, site).collect(), expected)
