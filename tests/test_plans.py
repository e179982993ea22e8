"""Check the query plan and execution properties that jobs need to scale beyond the sample data."""

import pytest

from plaudit import execution
from plaudit.execution import is_broadcastable, settings
from plaudit.operators.key_filter import filter_by_keys
from plaudit.plans import language, recommendation, terms, topics
from tests.support import physical_plan


@pytest.mark.parametrize(
    "job",
    [
        language.tokenize_reviews,
        terms.remove_stop_words,
        terms.approx_distinct_terms,
        terms.approx_frequent_terms,
    ],
    ids=lambda job: job.__name__,
)
def test_text_is_tokenized_once(spark, tiny_site, job):
    assert physical_plan(job(spark, tiny_site)).count("split(") == 1


def test_topic_features_compute_term_counts_once(spark, awkward):
    assert physical_plan(topics.topic_features(spark, awkward)).count("UDF(terms#") == 1


def test_mixtures_are_aggregated_per_business_without_conversion(spark, awkward):
    plan = physical_plan(topics.business_topic_profiles(spark, awkward))
    after_inference, _ = plan.split("ArrowEvalPython")
    assert "UDF(" not in after_inference and "invoke(" not in after_inference


def test_top_k_prunes_text_column_and_limits_groups_before_shuffle(spark, tiny_site):
    plan = physical_plan(recommendation.top_k_per_group(spark, tiny_site))
    assert "text" not in plan
    assert plan.count("WindowGroupLimit") == 2


def test_is_broadcastable_accounts_for_row_size(spark):
    df = spark.range(1000)
    assert is_broadcastable(df.selectExpr("array(struct(repeat('x', 100)))"))
    assert not is_broadcastable(df.selectExpr("array(struct(repeat('x', 100000)))"))


def test_large_key_set_prefilters_rows_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_ROWS", 0)
    df = spark.range(20_000).selectExpr("string(nullif(id, 7)) AS key", "id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = filter_by_keys(df, df.filter("id % 7 = 0").select("key"))
        plan = physical_plan(filtered_df)
        assert sorted(row["id"] for row in filtered_df.collect()) == list(
            range(0, 20_000, 7)
        )
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange")
        < plan.index("BroadcastHashJoin")
    )


def test_setting_is_restored_when_last_overlapping_context_exits(spark):
    first, second = (settings(spark, {"plaudit.test": "lent"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("plaudit.test") == "lent"
    assert spark.conf.get("plaudit.test", None) is None
