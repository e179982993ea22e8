import hashlib
from dataclasses import replace

import numpy as np
import pytest
from plaudit.models.trainers import filter_training_rows
from plaudit.models.vocabulary import Vocabulary
from plaudit.plans import common
from plaudit.plans.recommendation import publish_featured_reviews
from plaudit.streaming.reviews import stream_score_reviews
from tests.support import rmse

GRID_SEARCH_CASES = pytest.mark.parametrize(
    ("kind", "parameter", "grid", "folds"),
    [
        ("sentiment", "max_categories", (3, 4, 5), 2),
        ("topic", "vocab_size", (150, 200, 250), 4),
    ],
)


def training_folds(features, num_folds: int):
    """Return the labelled training reviews and their cross-validation fold assignments."""

    def assign_fold(review_id: str) -> int:
        return (
            int(hashlib.md5(f"fold:111:{review_id}".encode()).hexdigest()[:8], 16)
            % num_folds
        )

    train_df = features[features.is_train & features.label.notna()]
    return train_df, train_df.index.map(assign_fold)


def test_terms_are_counted_once_for_all_vocabulary_sizes(spark, tiny_site, monkeypatch):
    trainer = common.topic_trainer(spark, tiny_site, regressor="linear")
    prepared_df = trainer.prepare(common.read_training_input(spark, tiny_site))
    expected_vocab = Vocabulary.fit(filter_training_rows(prepared_df), 20)
    small_vocab_trainer, _ = trainer.variants(prepared_df, "vocab_size", (20, 50))
    monkeypatch.delattr(Vocabulary, "fit")
    assert (
        small_vocab_trainer.fit(prepared_df).model.features[0].vocabulary
        == expected_vocab
    )
