"""Check that jobs handle input tables with no usable training data."""

import pytest

from plaudit.cli import discover_jobs
from plaudit.plans import assessment, profiling, recommendation, topics, training
from tests.support import copy_site, read_rows

FITTING_JOBS = [
    training.custom_regressor,
    training.sentiment_model,
    training.topic_model,
    training.ridge_sentiment_model,
    training.poisson_vote_model,
    training.vote_classifier,
    assessment.baseline_error,
    assessment.prediction_error,
    assessment.prediction_calibration,
    assessment.yearly_backtest,
    profiling.feature_vote_correlation,
    recommendation.filter_useful,
]


def copy_site_with_review_values(site, target, **overrides):
    reviews = [row | overrides for row in read_rows(site, "reviews")[:12]]
    return copy_site(site, target, reviews=reviews)


def test_reviews_without_terms_have_no_topics(spark, awkward, tmp_path):
    data_dir = copy_site_with_review_values(awkward, tmp_path, text="the was")
    mixtures = {
        tuple(row.mixture) for row in topics.topic_features(spark, data_dir).collect()
    }
    assert mixtures == {(0,) * 30}
    assert topics.topic_terms(spark, data_dir).isEmpty()
