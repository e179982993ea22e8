"""Top-ranked reviews per business, updated incrementally from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.operators import changes
from plaudit.operators.evaluation import FittedModel
from plaudit.operators.ranking import top_ranks
from plaudit.operators.skew import join_lookup
from plaudit.storage.folders import Folder
from plaudit.storage.stored_table import StoredTable
from plaudit.storage.workspace import materialize, scratch_scope

# Columns that determine a review's rank. A vote-only update changes none of them.
_RANKING_COLUMNS = ("deleted", "business_id", "prediction")


class Leaderboard:
    """Maintains the ``recommendations`` and ``scores`` tables using a frozen model.

    All scores are stored, so the runner-up can replace a top pick that is deleted, edited or moved
    to another business without rescoring unchanged reviews.
    """

    def __init__(self, folder: Folder, model: FittedModel):
        self.picks = StoredTable(folder / "recommendations")
        self.scores = StoredTable(folder / "scores")
        self._model = model

    def initialize(self, reviews: DataFrame) -> None:
        """Store the initial scores and top picks, skipping any table that already exists."""
        if not self.scores.exists():
            self.scores.replace(
                self._score(changes.reviews_to_initial_states(reviews)).distinct()
            )
        if not self.picks.exists():
            self.picks.replace(_leaders(_get_active_candidates(self.scores.read())))

    def apply(self, updates: DataFrame) -> None:
        """Apply a change feed batch to both tables.

        Changed reviews are compared with the stored picks. A business's other scores are read only
        if all its picks were deleted, scored lower or moved, and no changed review replaces them.
        """
        with scratch_scope():
            stored_scores = self.scores.read()
            states = self._score(changes.updates_to_states(updates))
            newer_states = materialize(changes.get_newer_states(states, stored_scores))
            previous_values = F.struct(
                *(F.col("stored")[name].alias(name) for name in _RANKING_COLUMNS)
            )
            # Write the picks first so retries are idempotent. After a failure between the two
            # writes, the same changes are still detected as newer and produce the same picks.
            self._update_picks(
                newer_states.filter(F.struct(*_RANKING_COLUMNS) != previous_values),
                stored_scores,
            )
            self.scores.upsert(newer_states.drop("stored"), changes.KEY_COLUMNS)

    def _update_picks(
        self, changed_reviews: DataFrame, stored_scores: DataFrame
    ) -> None:
        def exclude_changed(df: DataFrame) -> DataFrame:
            return df.join(changed_reviews, changes.KEY_COLUMNS, "left_anti")

        business_ids = F.array_compact(F.array("business_id", "stored.business_id"))
        affected_businesses = changed_reviews.select(
            F.explode(business_ids).alias("business_id")
        ).distinct()
        current_picks = materialize(
            _filter_by_businesses(self.picks.read(), affected_businesses)
        )
        candidates = exclude_changed(current_picks).unionByName(
            _get_active_candidates(changed_reviews)
        )

        businesses_to_rerank = materialize(
            _max_prediction_per_business(current_picks, "old")
            .join(
                _max_prediction_per_business(candidates, "new"), "business_id", "left"
            )
            .filter(F.col("new").isNull() | (F.col("new") < F.col("old")))
            .select("business_id")
        )
        if not businesses_to_rerank.isEmpty():
            fallback_candidates = exclude_changed(
                _filter_by_businesses(
                    _get_active_candidates(stored_scores), businesses_to_rerank
                )
            )
            candidates = candidates.unionByName(materialize(fallback_candidates))

        new_picks = materialize(_leaders(candidates))
        removed_picks = current_picks.join(new_picks, changes.KEY_COLUMNS, "left_anti")
        self.picks.upsert(
            new_picks.subtract(current_picks),
            changes.KEY_COLUMNS,
            cleared=removed_picks,
        )

    def _score(self, states: DataFrame) -> DataFrame:
        text = F.col("text").alias("review_text")
        return self._model.transform(
            states.select(
                "review_id", *changes.VERSION_COLUMNS, "deleted", "business_id", text
            )
        )


def _get_active_candidates(scores: DataFrame) -> DataFrame:
    active_df = changes.drop_tombstones(scores).filter(F.col("business_id").isNotNull())
    return active_df.select("review_id", "business_id", "prediction")


def _filter_by_businesses(df: DataFrame, businesses: DataFrame) -> DataFrame:
    matched_df = join_lookup(
        df, businesses, "business_id", changes.KEY_COLUMNS, "left_semi"
    )
    return matched_df.select(df.columns)


def _max_prediction_per_business(df: DataFrame, name: str) -> DataFrame:
    """Return the maximum prediction per business, wrapped in a struct so null compares lowest."""
    return df.groupBy("business_id").agg(F.struct(F.max("prediction")).alias(name))


def _leaders(competing: DataFrame) -> DataFrame:
    return top_ranks(competing, carry=["review_id"]).drop("rank")
