"""Tests for the Spark workload generated by model training. All test data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from plaudit.execution import create_small_dataframe
from plaudit.models import features, layout
from plaudit.models.regressors import RANDOM_FOREST, make_regressor
from plaudit.models.trainers import TopicTrainer
from plaudit.operators.linguistics import RuleTagger
from plaudit.operators.stop_words import StopWords
from plaudit.plans import common


@pytest.fixture
def lengths(spark):
    columns = "string(id) AS review_id", "true AS is_train", "int(id % 9) AS num"
    return spark.range(400).selectExpr(*columns, "id % 9 + id % 2 * 1d AS label")


@pytest.fixture
def documents(lengths):
    terms_expr = "transform(sequence(0, num), at -> string(pmod(xxhash64(review_id, at), 12 + num)))"
    return lengths.withColumn("terms", F.expr(terms_expr))


@pytest.fixture
def topic_trainer(spark):
    return TopicTrainer(StopWords.english(spark), topics=3, regressor="linear")


def get_num_partitions(df) -> int:
    return df.rdd.getNumPartitions()


def record_fit_calls(monkeypatch, regressor_cls: type, summarize) -> list:
    """Patch ``regressor_cls.fit`` and return a list that records ``summarize(df)`` per call."""
    calls, original_fit = [], regressor_cls.fit

    def spy_fit(estimator, df):
        calls.append(summarize(df))
        return original_fit(estimator, df)

    monkeypatch.setattr(regressor_cls, "fit", spy_fit)
    return calls


def test_gbt_trains_on_all_rows_with_fewer_partitions(lengths, monkeypatch):
    monkeypatch.setattr(layout, "FIRST_STEP_ROWS", 4)
    fit_calls = record_fit_calls(
        monkeypatch, GBTRegressor, lambda df: (df.count(), get_num_partitions(df))
    )
    common.build_length_trainer(GBTRegressor(maxIter=2, maxDepth=1, seed=1)).fit(
        lengths
    )
    assert layout.partition_count(400) == 80 and fit_calls == [(400, 24)]


def test_random_forest_on_precomputed_vectors_matches_pipeline(lengths, monkeypatch):
    trainer = common.build_length_trainer(RANDOM_FOREST)
    stages = [
        *trainer._vector_stages(),
        make_regressor(RANDOM_FOREST, "indexed_features"),
    ]
    with layout.stable_layout(lengths, 400) as ordered_df:
        expected = Pipeline(stages=stages).fit(ordered_df).transform(lengths).collect()
    fit_calls = record_fit_calls(
        monkeypatch, RandomForestRegressor, lambda df: df.columns
    )
    assert trainer.fit(lengths).scored.collect() == expected
    assert fit_calls == [["review_id", "label", "features", "indexed_features"]]


def test_tagger_selects_only_words_with_counted_pos_tags(spark):
    lexicon = [("the", "DT"), ("we", "PRP"), ("best", "JJS"), ("ate", "VBD")]
    tagger = RuleTagger(
        create_small_dataframe(spark, lexicon, "word string, tag string")
    )
    token_pairs = [
        ("we", None),
        ("ate", "we"),
        ("the", "ate"),
        ("best", "the"),
        ("pie", "best"),
    ]
    tokens_df = create_small_dataframe(
        spark, token_pairs, "_last_use string, _before_last_use string"
    )
    tagged_df, is_counted = tagger.look_up(tokens_df)
    assert {row["_last_use"] for row in tagged_df.filter(is_counted).collect()} == {
        "ate",
        "best",
        "pie",
    }


def test_topic_inference_is_balanced_across_cores(
    spark, documents, topic_trainer, monkeypatch
):
    sizes = []
    original_with_mixtures = features.with_mixtures

    def spy_with_mixtures(model, df, as_array):
        sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_with_mixtures(model, df, as_array)

    monkeypatch.setattr(features, "with_mixtures", spy_with_mixtures)
    model, scored_df = topic_trainer.fit(documents.coalesce(1))
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(
        sizes
    ) < 1.5 * min(sizes)
    expected_df = model.features[0].mix(documents)
    assert sorted(scored_df.select(expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )
