import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from plaudit.execution import create_small_dataframe
from plaudit.models import layout, resumable_topics, topic_inference
from plaudit.models.features import TopicFeatures
from plaudit.models.vocabulary import Vocabulary
from plaudit.plans import topics
from plaudit.plans.terms_sql import TERM_WEIGHTS
from plaudit.storage.folders import Folder
from plaudit.storage.versions import current_folder
from tests.support import (
    to_pandas_by_review_id,
    copy_site,
    read_rows,
    run_sql,
    stopped_at,
    read_stored_table,
)


@pytest.fixture(scope="module")
def mixtures(spark, site, models_dir) -> pd.DataFrame:
    return to_pandas_by_review_id(
        topics.topic_features(spark, site, output_dir=models_dir)
    )


def mean_pair_product(groups: list[np.ndarray]) -> float:
    dot_product_sum = sum(
        (group.sum(axis=0) ** 2).sum() - (group**2).sum() for group in groups
    )
    return dot_product_sum / sum(len(group) * (len(group) - 1) for group in groups)


def test_vocabulary_breaks_ties_by_code_point(spark):
    terms = ["😋", "ａ", "yy", "xx"]
    documents_df = create_small_dataframe(
        spark, [[terms], [terms + ["once"] * 9], [[]]], "terms array<string>"
    )
    vocab_terms = Vocabulary.fit(documents_df, size=3).terms
    assert [term.term for term in vocab_terms] == ["xx", "yy", "ａ"]
    assert vocab_terms[0].idf == math.log(4 / 3)


def test_mixture_sums_to_one_unless_review_has_no_known_terms(site, mixtures):
    _, rows = run_sql(
        site, f"SELECT review_id, sum(term_count) FROM ({TERM_WEIGHTS}) GROUP BY 1"
    )
    assert mixtures.known_terms[mixtures.known_terms > 0].to_dict() == dict(rows)
    matrix = np.stack(mixtures.mixture)
    assert matrix.shape[1] == 30 and matrix.min() >= 0
    assert matrix.sum(axis=1) == pytest.approx(
        (mixtures.known_terms > 0).to_numpy(float)
    )


def test_reviews_of_same_business_have_similar_topics(mixtures, features):
    business_mixtures = [
        np.stack(group) for _, group in mixtures.mixture.groupby(features.business_id)
    ]
    assert mean_pair_product(business_mixtures) > 1.2 * mean_pair_product(
        [np.stack(mixtures.mixture)]
    )


def test_business_profile_is_mean_of_review_mixtures(spark, site, mixtures, features):
    profiles = topics.business_topic_profiles(spark, site).collect()
    mixtures_by_business = dict(list(mixtures.mixture.groupby(features.business_id)))
    assert len(profiles) == len(mixtures_by_business)
    for business_id, num_reviews, num_with_topics, profile, main_topic in profiles:
        matrix = np.stack(mixtures_by_business[business_id])
        assert (num_reviews, num_with_topics) == (len(matrix), matrix.any(axis=1).sum())
        assert profile == pytest.approx(matrix.sum(axis=0) / max(num_with_topics, 1))
        assert main_topic == (np.argmax(profile) if num_with_topics else None)


def test_topic_terms_match_top_weighted_terms_of_saved_model(
    spark, site, mixtures, models_dir
):
    saved_model = TopicFeatures.load(
        current_folder(Folder(spark, str(models_dir / "topics")))
    )
    terms = [term.term for term in saved_model.vocabulary.terms]
    top_terms = (
        topics.topic_terms(spark, site).toPandas().sort_values(["topic", "position"])
    )
    assert top_terms.term.nunique() >= 30
    for topic, weights in enumerate(saved_model.term_probabilities()):
        expected = pd.Series(weights, terms).nlargest(10)
        actual = top_terms[top_terms.topic == topic]
        assert list(actual.term) == list(expected.index)
        assert list(actual.weight) == pytest.approx(list(expected))


def test_lda_does_not_subsample_reviews(spark, mixtures, models_dir):
    saved_model = TopicFeatures.load(
        current_folder(Folder(spark, str(models_dir / "topics")))
    )
    assert len(mixtures) > 1000 and saved_model.lda.getSubsamplingRate() == 1


def test_fit_over_many_partitions_is_deterministic(
    spark, tiny_site, tmp_path, monkeypatch
):
    assert [layout.partition_count(10**power) for power in (0, 4, 6, 8)] == [
        8,
        8,
        80,
        800,
    ]
    monkeypatch.setattr(layout, "FIRST_STEP_ROWS", 40)
    reviews = read_rows(tiny_site, "reviews")
    assert layout.partition_count(len(reviews)) == 24
    first_run, second_run = (
        np.stack(
            to_pandas_by_review_id(topics.topic_features(spark, input_dir)).mixture
        )
        for input_dir in (
            tiny_site,
            copy_site(tiny_site, tmp_path, reviews=reviews[::-1]),
        )
    )
    np.testing.assert_allclose(first_run, second_run, atol=1e-9)


def test_log_gamma_approximation_matches_lgamma():
    values = np.array([1 / 30, 0.5, 1, 7.3, 1e6])
    expected = [math.lgamma(value) for value in values]
    assert topic_inference._log_gamma(values) == pytest.approx(expected, abs=1e-5)


def test_partial_sums_assigns_term_weights_to_dominant_topic():
    topic_term_weights = np.array([[50.0, 50.0, 0.1], [0.1, 0.1, 100.0]])
    documents = {
        "is_train": [True, True, True, False],
        "indices": [[0, 1], [2], [], [0, 1]],
        "values": [[3.0, 1.0], [5.0], [], [400.0, 400.0]],
    }
    (batch,) = topic_inference.partial_sums(
        [pa.record_batch(documents)], topic_term_weights, prior=0.5
    )
    *assigned_weights, bound, total_weight = batch["value"].to_pylist()
    assert assigned_weights == pytest.approx([3, 1, 0, 0, 0, 5], abs=1e-4)
    assert math.exp(-bound / total_weight) == pytest.approx(2, rel=0.02)


def test_topic_training_uses_balanced_partitions(spark, tiny_site, monkeypatch):
    sizes = []
    original_iterate = resumable_topics._iterate

    def spy_iterate(corpus, progress):
        sizes.extend(
            corpus.selectExpr("spark_partition_id() AS part").toPandas().value_counts()
        )
        return original_iterate(corpus, progress)

    monkeypatch.setattr(resumable_topics, "_iterate", spy_iterate)
    topics.topics_to_convergence(spark, tiny_site, max_iterations=1)
    assert len(sizes) == layout.partition_count(sum(sizes)) and max(sizes) < 1.25 * min(
        sizes
    )


def test_resumed_topic_training_matches_uninterrupted_run(spark, tiny_site, tmp_path):
    full_run = topics.topics_to_convergence(spark, tiny_site).toPandas()
    assert len(full_run) > 10
    assert list(full_run.converged) == [False] * (len(full_run) - 1) + [True]
    assert full_run.perplexity.iloc[-1] < 0.8 * full_run.perplexity.iloc[0]

    with stopped_at("progress/0000000001"):
        topics.topics_to_convergence(spark, tiny_site, output_dir=tmp_path)
    saved_progress_df = topics.topics_to_convergence(
        spark, tiny_site, max_iterations=1, output_dir=tmp_path
    )
    assert saved_progress_df.count() == 5
    assert not (tmp_path / "topic_training" / "topics").exists()
    resumed_run = topics.topics_to_convergence(
        spark, tiny_site, output_dir=tmp_path
    ).toPandas()
    assert list(resumed_run.perplexity) == pytest.approx(list(full_run.perplexity))
    learned_topics = read_stored_table(
        spark, tmp_path / "topic_training" / "topics"
    ).toPandas()
    assert list(learned_topics.groupby("topic").weight.sum()) == pytest.approx([1] * 30)
