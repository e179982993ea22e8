import re
import shutil

import pytest

from plaudit.models.usefulness import UsefulnessModel
from plaudit.plans import loading_sql, recommendation
from plaudit.plans.common_sql import IS_TRAIN
from plaudit.storage.folders import Folder
from tests.support import (
    assert_same_rows,
    to_pandas_by_review_id,
    read_rows,
    rmse,
    run_sql,
    stopped_at,
    read_stored_table,
)


def reference_ranks(scored):
    predictions_by_business = scored.groupby("business_id", dropna=False).prediction
    return predictions_by_business.rank(method="min", ascending=False)


@pytest.mark.parametrize(
    ("job", "loaded"),
    [
        (recommendation.recommend_by_sentiment, loading_sql.COLLECTION_REVIEWS),
        (recommendation.recommend_by_topic, loading_sql.JSON_REVIEWS),
    ],
    ids=["sentiment", "topic"],
)
def test_recommendation_pipeline_end_to_end(spark, site, tmp_path, job, loaded):
    ranked = to_pandas_by_review_id(job(spark, site, output_dir=tmp_path))
    aggregates_sql = (
        f"list(review_id) FILTER (NOT {IS_TRAIN}), avg(label) FILTER ({IS_TRAIN})"
    )
    _, [(held_out_ids, train_mean)] = run_sql(
        site, f"SELECT {aggregates_sql} FROM ({loaded})"
    )
    assert list(ranked.index) == sorted(held_out_ids)
    assert ranked.baseline_prediction.to_numpy() == pytest.approx(train_mean)
    assert ranked.prediction.corr(ranked.label) > 0.1
    assert list(ranked["rank"]) == list(reference_ranks(ranked))

    recommended = to_pandas_by_review_id(
        read_stored_table(spark, tmp_path / "recommendations")
    )
    assert recommended.equals(ranked[ranked["rank"] == 1])
    report = read_stored_table(spark, tmp_path / "report").first()
    assert report.n_test == ranked.label.count()
    assert report.rmse == pytest.approx(rmse(ranked.label, ranked.prediction))
    assert report.baseline_rmse == pytest.approx(rmse(ranked.label, train_mean))

    (model_path,) = tmp_path.glob("*_model")
    model = UsefulnessModel.load(Folder(spark, str(model_path)))
    rescored = to_pandas_by_review_id(
        model.transform(read_stored_table(spark, tmp_path / "review"))
    )
    assert rescored.prediction[ranked.index].equals(ranked.prediction)


def test_source_limit_regressor_and_top_k_are_configurable(
    spark, site, features, tmp_path
):
    ranked_df = recommendation.recommend_by_sentiment(
        spark,
        site,
        source="table",
        limit=500,
        regressor="linear",
        k=2,
        output_dir=tmp_path,
    )
    limited = features[:500]
    assert to_pandas_by_review_id(ranked_df).index.equals(
        limited.index[~limited.is_train]
    )
    assert set(
        read_stored_table(spark, tmp_path / "recommendations").toPandas()["rank"]
    ) == {1, 2}


@pytest.mark.parametrize(
    "job", [recommendation.recommend_by_sentiment, recommendation.recommend_by_topic]
)
@pytest.mark.parametrize(
    "option", [{"source": "csv"}, {"regressor": "forest"}, {"k": 0}, {"limit": 0}]
)
def test_invalid_options_fail_fast(job, option):
    with pytest.raises(ValueError):
        job(None, "no such folder", **option)


def test_voted_recommendations_are_top_ranked_by_sentiment_model(
    spark, site, by_sentiment
):
    test = by_sentiment[~by_sentiment.is_train]
    expected = test[(reference_ranks(test) == 1) & (test.label > 0)]
    recommended = to_pandas_by_review_id(
        recommendation.recommend_voted_reviews(spark, site)
    )
    assert recommended.prediction.equals(expected.prediction)


@pytest.mark.parametrize("tables", ["site", "awkward"])
def test_every_distinct_tip_is_ranked(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = recommendation.recommend_tips(spark, data_dir, output_dir=tmp_path)
    _, tips = run_sql(data_dir, "SELECT DISTINCT * FROM tips")
    assert_same_rows(result_df.drop("prediction", "rank").collect(), tips)

    ranked = result_df.toPandas()
    assert list(ranked["rank"]) == list(reference_ranks(ranked))
    assert rmse(ranked.likes, ranked.prediction) < ranked.likes.std(ddof=0)
    assert (
        read_stored_table(spark, tmp_path / "recommended_tips").count()
        == (ranked["rank"] == 1).sum()
    )


def test_featured_reviews_use_saved_model(
    spark, site, by_sentiment, features, models_dir, tmp_path, no_fitting, written_plans
):
    shutil.copytree(models_dir / "sentiment_model", tmp_path / "sentiment_model")
    authors = {user["user_id"]: user["name"] for user in read_rows(site, "reviewers")}
    expected = []
    for business in read_rows(site, "businesses"):
        scores = by_sentiment.prediction[
            by_sentiment.business_id == business["business_id"]
        ]
        if business["is_open"] == 1 and len(scores):
            best = features.loc[scores.idxmax()]
            listing = (
                business["business_id"],
                business["name"],
                business["city"],
                len(scores),
            )
            expected.append(
                (
                    *listing,
                    best.name,
                    authors.get(best.user_id),
                    best.text,
                    scores.max(),
                )
            )

    recommendation.publish_featured_reviews(spark, site, output_dir=tmp_path)
    with stopped_at("featured_reviews/"):
        recommendation.publish_featured_reviews(spark, site, output_dir=tmp_path)
    assert_same_rows(
        read_stored_table(spark, tmp_path / "featured_reviews").collect(), expected
    )

    # The review text scan must be semi-joined with the top-ranked review IDs before any shuffle.
    scan_re = r"FileScan parquet \[review_id#\d+,user_id#\d+,text#"
    above_scan = next(
        re.split(scan_re, plan)[0] for plan in written_plans if re.search(scan_re, plan)
    )
    assert re.findall("Exchange|BroadcastHashJoin.*LeftSemi", above_scan)[-1].endswith(
        "LeftSemi"
    )
