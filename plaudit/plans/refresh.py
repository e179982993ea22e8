"""Incremental refresh of stored tables from the review change feed.

The first run in an ``output_dir`` does an initial load from ``reviews``. Every run then applies
``review_updates`` and writes only the changed rows, so the feed can be batched arbitrarily.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import ensure_min_partitions
from plaudit.operators import changes
from plaudit.operators.feature_store import FeatureStore
from plaudit.operators.leaderboard import Leaderboard
from plaudit.plans import common
from plaudit.sources.tables import read_table
from plaudit.storage.stored_table import StoredTable
from plaudit.storage.workspace import output_folder


def merge_review_updates(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, edits, vote updates and deletes into the stored review table."""
    table = StoredTable(output_folder(spark, output_dir) / "merged_reviews")
    if not table.exists():
        table.replace(
            changes.reviews_to_initial_states(
                read_table(spark, data_dir, "reviews").distinct()
            )
        )
    changes.merge_states(
        table, changes.updates_to_states(read_table(spark, data_dir, "review_updates"))
    )
    return changes.drop_tombstones(table.read()).select(
        "review_id", *changes.REVIEW_FIELDS, "changed_at"
    )


def refresh_sentiment_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored feature table, recomputing features only for new and edited texts."""
    feature_store = FeatureStore(
        output_folder(spark, output_dir) / "current_features",
        common.load_sentiment_scorer(spark, data_dir),
        common.load_rule_tagger(spark, data_dir),
    )
    feature_store.initialize(
        ensure_min_partitions(read_table(spark, data_dir, "reviews"))
    )
    feature_store.apply(read_table(spark, data_dir, "review_updates"))
    return feature_store.read()


def refresh_recommendations(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored top reviews per business without retraining, and return a diff.

    The diff compares the latest version with the initial one built from the review table.
    """
    output = output_folder(spark, output_dir)
    model = common.frozen_model(
        output / "length_model", common.build_length_trainer(), data_dir
    )
    leaderboard = Leaderboard(output / "leaderboard", model)
    leaderboard.initialize(
        ensure_min_partitions(read_table(spark, data_dir, "reviews"))
    )
    leaderboard.apply(read_table(spark, data_dir, "review_updates"))

    def read_snapshot(alias: str, version: int | None) -> DataFrame:
        snapshot = leaderboard.picks.read(version)
        return snapshot.select(
            "business_id", "review_id", F.struct("prediction").alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    status = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("kept")
    )
    return (
        read_snapshot("old", version=0)
        .join(read_snapshot("new", version=None), ["business_id", "review_id"], "full")
        .select(
            "business_id",
            "review_id",
            status.alias("status"),
            F.coalesce(new, old)["prediction"].alias("prediction"),
        )
    )
