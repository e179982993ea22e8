"""Sentiment feature table, updated incrementally from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import hash_text
from plaudit.operators import changes
from plaudit.operators.linguistics import (
    FEATURES,
    RuleTagger,
    SentimentScorer,
    measure_texts,
)
from plaudit.storage.folders import Folder
from plaudit.storage.stored_table import StoredTable
from plaudit.storage.workspace import materialize


class FeatureStore:
    """Stores each review's label and features, with hashes of its original and current text.

    Edits are detected by comparing hashes, so a refresh never rereads the review table.
    """

    def __init__(self, folder: Folder, scorer: SentimentScorer, tagger: RuleTagger):
        self.table = StoredTable(folder)
        self._measures = scorer, tagger

    def initialize(self, reviews: DataFrame) -> None:
        """Compute and store features for all reviews, unless the table already exists."""
        if self.table.exists():
            return
        texts = reviews.select(
            "review_id",
            F.col("useful").cast("double").alias("label"),
            hash_text("text").alias("text_digest"),
            "text",
        )
        features_df = measure_texts(texts, self._measures, "text")
        initial_df = features_df.withColumn("first_digest", F.col("text_digest"))
        self.table.replace(changes.reviews_to_initial_states(initial_df))

    def apply(self, updates: DataFrame) -> None:
        """Upsert a change feed batch, computing features only for new and edited texts."""
        is_text_unchanged = ~F.col("stored.deleted") & (
            F.col("stored.text_digest") == hash_text("text")
        )
        is_stale = ~F.col("deleted") & ~F.coalesce(is_text_unchanged, F.lit(False))
        newer_states = materialize(
            changes.get_newer_states(
                changes.updates_to_states(updates), self.table.read()
            ).select(
                "review_id",
                *changes.VERSION_COLUMNS,
                "deleted",
                F.col("useful").cast("double").alias("label"),
                hash_text("text").alias("text_digest"),
                *(
                    F.col("stored")[name].alias(name)
                    for name in ("first_digest", *FEATURES)
                ),
                is_stale.alias("stale"),
                F.when(is_stale, F.col("text")).alias("text"),
            )
        )
        recomputed_df = measure_texts(
            newer_states.filter("stale").drop(*FEATURES), self._measures, "text"
        )
        upserts_df = (
            newer_states.filter(~F.col("stale")).drop("text").unionByName(recomputed_df)
        )
        self.table.upsert(upserts_df.drop("stale"), changes.KEY_COLUMNS)

    def read(self) -> DataFrame:
        """Return non-deleted reviews with their ``status`` relative to the initial load."""
        status = (
            F.when(F.col("first_digest").isNull(), "new")
            .when(F.col("first_digest") != F.col("text_digest"), "edited")
            .otherwise("kept")
        )
        active_df = changes.drop_tombstones(self.table.read())
        return active_df.select("review_id", status.alias("status"), "label", *FEATURES)
