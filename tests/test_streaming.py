"""Test that streaming results are independent of batching and that interrupted jobs resume."""

import random
import re
import shutil

import pytest

from plaudit.storage.folders import Folder
from plaudit.storage.stored_table import StoredTable
from plaudit.streaming import (
    ingest,
    ingest_sql,
    monitors,
    monitors_sql,
    reviews,
    reviews_sql,
)
from plaudit.streaming.runner import deduplicate_batch
from tests.support import (
    assert_matches_sql,
    copy_site,
    physical_plan,
    read_rows,
    stopped_at,
    read_stored_table,
    write_table,
)

STATEMENTS = {
    ingest.stream_ingest_lines: ingest_sql.LINE_OUTCOMES,
    reviews.stream_review_upserts: reviews_sql.LATEST_STATES,
    reviews.stream_sentiment_features: reviews_sql.FEATURE_LOG,
    reviews.stream_top_reviews: reviews_sql.FEED_TOP_REVIEWS,
    monitors.stream_daily_sentiment: monitors_sql.DAILY_SENTIMENT,
    monitors.stream_error_monitor: monitors_sql.DAILY_ERRORS,
    monitors.stream_vocabulary: monitors_sql.FEED_VOCABULARY,
}


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_shuffled_batches_match_sql_after_restart(
    spark, awkward, tmp_path, scratch_dir, job
):
    source = "json_lines" if job is ingest.stream_ingest_lines else "review_updates"
    rows = read_rows(awkward, source)
    random.Random(4).shuffle(rows)
    input_dir = copy_site(awkward, tmp_path / "in", **{source: rows[0::3]})
    output_dir = tmp_path / "out"
    write_table(input_dir, source, rows[1::3])

    # The batch is committed to the table but not the checkpoint, so the next run replays it.
    with stopped_at("/0000000001.", committed=True):
        job(spark, input_dir, files_per_batch=1, output_dir=output_dir)
    write_table(input_dir, source, rows[2::3])
    assert_matches_sql(
        job(spark, input_dir, output_dir=output_dir), awkward, STATEMENTS[job]
    )
    assert not list(scratch_dir.iterdir())


def test_deduplicate_batch_aggregates_before_shuffle(spark, tmp_path):
    seen_ids_table = StoredTable(Folder(spark, str(tmp_path)))
    for batch_id in (0, 1):
        ids_df = spark.range(batch_id, batch_id + 1).selectExpr(
            "id AS update_id", "id AS batch"
        )
        seen_ids_table.append(ids_df, batch_id)
    duplicates_df = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "id % 3 AS update_id"
    )
    plan = physical_plan(
        deduplicated_df := deduplicate_batch(duplicates_df, 1, seen_ids_table)
    )
    assert sorted(deduplicated_df.collect()) == [(1,), (2,)]
    assert re.search(r"Exchange hashpartitioning\(update_id.*\n.*HashAggregate", plan)
    assert "GreaterThanOrEqual(update_id,0)" in plan and not re.search(
        "Python|Arrow", plan
    )


def test_ingestion_into_typed_tables_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        ingest.stream_ingest_lines(spark, awkward, output_dir=tmp_path)
    tips_df = read_stored_table(spark, tmp_path / "ingested_lines" / "tip").select(
        "text", "likes"
    )
    assert tips_df.collect() == [("again", 2)] * 2
    quarantined_df = read_stored_table(
        spark, tmp_path / "ingested_lines" / "quarantine"
    ).where("dataset = 'tip'")
    (quarantined_tip,) = quarantined_df.collect()
    assert quarantined_tip.outcome == "keyless" and "no business" in quarantined_tip.raw


def test_streaming_scores_for_new_reviews_match_batch_predictions(
    spark, site, by_sentiment, by_topic, models_dir, tmp_path, no_fitting
):
    output_dir = shutil.copytree(models_dir, tmp_path / "out")
    template = read_rows(site, "review_updates")[0]
    updates = [
        {
            **template,
            **review,
            "update_id": index,
            "op": "update" if index % 5 == 0 else "insert",
        }
        for index, review in enumerate(read_rows(site, "reviews")[:500])
    ]
    input_dir = copy_site(site, tmp_path / "in", review_updates=updates[:300])
    with stopped_at("score_log", committed=True):
        reviews.stream_score_reviews(spark, input_dir, output_dir=output_dir)
    write_table(input_dir, "review_updates", updates[250:])
    scores = reviews.stream_score_reviews(
        spark, input_dir, output_dir=output_dir
    ).toPandas()

    assert sorted(scores.update_id) == [
        row["update_id"] for row in updates if row["op"] == "insert"
    ]
    for model_name, batch_scores in (("sentiment", by_sentiment), ("topic", by_topic)):
        assert list(scores[f"{model_name}_prediction"]) == list(
            batch_scores.prediction[scores.review_id]
        )
