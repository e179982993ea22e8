"""Check model guarantees that require at least 5,000 or 10,000 training reviews."""

import os
from pathlib import Path

from plaudit.plans import assessment, training
from tests.support import to_pandas_by_review_id, copy_site, read_rows, rmse


def make_site_with_review_count(num_reviews: int, target: Path) -> str:
    """Copy the largest sample dataset, keeping only its first `num_reviews` reviews."""
    source = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    return copy_site(source, target, reviews=read_rows(source, "reviews")[:num_reviews])


def test_combined_model_beats_baseline_with_10000_training_reviews(spark, tmp_path):
    large_site = make_site_with_review_count(15_500, tmp_path)
    baseline = assessment.baseline_error(spark, large_site).first()
    test = to_pandas_by_review_id(training.boosted_combined_model(spark, large_site))
    assert (
        baseline.n_train >= 10_000 and rmse(test.label, test.prediction) < baseline.rmse
    )
