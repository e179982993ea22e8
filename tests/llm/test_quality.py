import zlib

import numpy as np
import pyarrow as pa
import pytest

from plaudit.execution import create_small_dataframe
from plaudit.llm import attention, passages
from plaudit.llm.quality import QualityClassifier
from plaudit.llm.queries import score_quality
from plaudit.storage.folders import Folder
from tests.llm.support import (
    assert_rows,
    make_documents_df,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import read_rows

# Synthetic low-quality passage.
JUNK = " BUY!!! NOW### " * 45


def with_hidden_junk(seed: int) -> str:
    """Generate clean text for odd seeds; for even seeds, one of about twelve passages is junk."""
    split_point = seed * 37 % 800
    return (
        generate_prose(seed, split_point + 1)
        + JUNK * (1 - seed % 2)
        + generate_prose(-seed, 800 - split_point)
    )


def make_labels_df(spark, labels):
    return create_small_dataframe(spark, labels, "doc_id long, quality int")


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = make_documents_df(
        spark,
        [(doc_id, with_hidden_junk(doc_id)) for doc_id in range(120)]
        + make_edge_case_documents(),
    )
    edge_case_labels = [
        (None, 1),
        (900, 0),
        (901, None),
        (904, 1),
        (904, 1),
        (905, 0),
        (905, 1),
        (999, 1),
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(120)] + edge_case_labels
    )
    return QualityClassifier.fit(docs_df, labels_df)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = attention.GatedAttention.untrained(5, rng)
    instances = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        scores, _ = attention.attention_pool(network.judge(instances), sizes)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weights, gradient in zip(network, network.gradient(instances, sizes, labels)):
        delta = 1e-7 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=0
        )
        weights -= delta


def test_features_are_independent_of_batching(monkeypatch):
    texts = pa.array([text for _, text in make_edge_case_documents()])
    unbatched = [
        block for text in texts for block in passages.passage_features(pa.array([text]))
    ]
    monkeypatch.setattr(passages, "_BLOCK_PASSAGES", 7)
    batched = list(passages.passage_features(texts))
    np.testing.assert_array_equal(np.concatenate(unbatched), np.concatenate(batched))


def test_attention_locates_junk_passage_in_unseen_documents(spark, classifier):
    unseen_df = make_documents_df(
        spark, [(doc_id, with_hidden_junk(doc_id)) for doc_id in range(200, 240)]
    )
    for row in classifier.transform(unseen_df).collect():
        assert row["predicted"] == row["doc_id"] % 2
        assert sum(row["attention"]) == pytest.approx(1)
        if not row["predicted"]:
            relative_junk_pos = (row["text"].index(JUNK) + len(JUNK) / 2) / len(
                row["text"]
            )
            assert (
                abs(
                    np.argmax(row["attention"])
                    + 0.5
                    - relative_junk_pos * len(row["attention"])
                )
                < 1.2
            )


def test_scores_all_edge_case_rows(spark, classifier):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    scored_df = classifier.transform(docs_df.withColumn("score", docs_df["text"]))
    assert_rows(scored_df, ["doc_id", "text"], make_edge_case_documents())
    scores = {row["text"]: row["score"] for row in scored_df.collect()}
    assert scores[None] == pytest.approx(scores[""])
    assert all(0 <= score <= 1 for score in scores.values())

    filtered_df = classifier.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df,
        ["doc_id", "text"],
        [doc for doc in make_edge_case_documents() if scores[doc[1]] >= 0.7],
    )
    assert classifier.transform(make_documents_df(spark, [])).count() == 0


def test_keeps_all_documents_when_fitted_without_labels(spark):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    untrained_classifier = QualityClassifier.fit(docs_df, make_labels_df(spark, []))
    assert_rows(
        untrained_classifier.keep_good(docs_df),
        ["doc_id", "text"],
        make_edge_case_documents(),
    )


def test_training_sample_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(
        attention, "train", lambda instances, bags, *_: (len(instances), len(bags))
    )
    docs_df = make_documents_df(
        spark, [(doc_id, "word " * 200) for doc_id in range(50)] + [(50, "x" * 10**6)]
    )
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(51)])
    assert QualityClassifier.fit(
        docs_df.filter("doc_id < 50"), labels_df, 10
    ).network == (20, 10)
    assert QualityClassifier.fit(docs_df, labels_df, max_passages=31).network == (
        30,
        15,
    )


def test_save_and_load_preserves_weights(spark, classifier, tmp_path):
    classifier.save(folder := Folder(spark, str(tmp_path)))
    for loaded_weights, weights in zip(
        QualityClassifier.load(folder).network, classifier.network
    ):
        np.testing.assert_array_equal(loaded_weights, weights)


def test_held_out_documents_are_classified_accurately_without_label_leakage(
    spark, site, tmp_path
):
    scored_by_id = {row["doc_id"]: row for row in score_quality(spark, site).collect()}
    assert len(scored_by_id) == len(read_rows(site, "documents"))
    for doc_id, row in scored_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
    labels = read_rows(site, "labels")
    held_out_labels = [row for row in labels if scored_by_id[row["doc_id"]]["held_out"]]
    for quality in (0, 1):
        rows = [
            scored_by_id[row["doc_id"]]
            for row in held_out_labels
            if row["quality"] == quality
        ]
        assert sum(row["predicted"] == quality for row in rows) >= 0.9 * len(rows)

    (tmp_path / "documents.parquet").symlink_to(f"{site}/documents.parquet")
    flipped_labels = [
        (row["doc_id"], row["quality"] ^ (row in held_out_labels)) for row in labels
    ]
    make_labels_df(spark, flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    for row in score_quality(spark, str(tmp_path)).collect():
        assert row["score"] == pytest.approx(scored_by_id[row["doc_id"]]["score"])
