"""Check that incremental refresh results are unaffected by change feed batching or failed runs."""

import pytest

from plaudit.operators import feature_store, leaderboard
from plaudit.operators.linguistics import measure_texts
from plaudit.plans import refresh, refresh_sql
from tests.support import assert_matches_sql, copy_site, read_rows, stopped_at


@pytest.mark.parametrize(
    ("job", "statement", "last_write"),
    [
        (
            refresh.merge_review_updates,
            refresh_sql.MERGED_REVIEWS,
            "merged_reviews/0000000002",
        ),
        (
            refresh.refresh_sentiment_features,
            refresh_sql.REFRESHED_FEATURES,
            "features/0000000002",
        ),
        (
            refresh.refresh_recommendations,
            refresh_sql.CHANGED_PICKS,
            "scores/0000000002",
        ),
    ],
    ids=["reviews", "features", "recommendations"],
)
def test_late_arriving_changes_are_merged_when_failed_batch_is_retried(
    spark, awkward, tmp_path, job, statement, last_write
):
    feed = read_rows(awkward, "review_updates")
    output = tmp_path / "out"
    job(
        spark,
        copy_site(awkward, tmp_path / "newer", review_updates=feed[120:]),
        output_dir=output,
    )

    late_batch_dir = copy_site(
        awkward, tmp_path / "older", reviews=[], review_updates=feed[:120]
    )
    with stopped_at(last_write):
        job(spark, late_batch_dir, output_dir=output)
    assert_matches_sql(
        job(spark, late_batch_dir, output_dir=output), awkward, statement
    )


def test_features_are_recomputed_only_for_new_and_edited_texts(
    spark, awkward, monkeypatch
):
    review_ids_per_call = []

    def spy_measure_texts(texts_df, *args):
        review_ids_per_call.append({row["review_id"] for row in texts_df.collect()})
        return measure_texts(texts_df, *args)

    monkeypatch.setattr(feature_store, "measure_texts", spy_measure_texts)
    rows = refresh.refresh_sentiment_features(spark, awkward).collect()
    assert review_ids_per_call[-1] == {
        row["review_id"] for row in rows if row["status"] != "kept"
    }


@pytest.mark.parametrize(
    ("change", "reads_rivals"),
    [
        ({"useful": 99}, False),
        ({"text": "word " * 80}, False),
        ({"text": "word"}, True),
    ],
    ids=["voted", "raised", "lowered"],
)
def test_business_is_fully_reranked_only_when_top_review_score_drops(
    spark, awkward, tmp_path, monkeypatch, change, reads_rivals
):
    candidate_counts = []
    original_leaders = leaderboard._leaders

    def spy_leaders(candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_leaders(candidates_df)

    monkeypatch.setattr(leaderboard, "_leaders", spy_leaders)
    reviews = [
        {
            "review_id": f"r{size}",
            "business_id": "hot",
            "text": "word " * size,
            "useful": size,
        }
        for size in range(1, 51)
    ]
    update = (
        read_rows(awkward, "review_updates")[0]
        | reviews[-1]
        | change
        | {"op": "update"}
    )
    data_dir = copy_site(awkward, tmp_path, reviews=reviews, review_updates=[update])
    recommendations_df = refresh.refresh_recommendations(spark, data_dir)
    assert_matches_sql(recommendations_df, data_dir, refresh_sql.CHANGED_PICKS)
    assert candidate_counts[-1] == 50 if reads_rivals else candidate_counts[-1] <= 1
