"""Baseline model without text features: mean vote count plus business and user offsets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.execution import create_small_dataframe
from plaudit.operators.skew import SaltedJoin, join_lookup
from plaudit.storage.workspace import materialize

SWEEPS = 10
DAMPING = 10


@dataclass(frozen=True)
class OffsetModel:
    """A global mean plus offsets, stored as DataFrames with one row per business or user."""

    mean: float | None
    businesses: DataFrame
    users: DataFrame

    @classmethod
    def fit(
        cls, reviews: DataFrame, num_iterations: int = SWEEPS, damping: float = DAMPING
    ) -> "OffsetModel":
        """Fit on labelled reviews using alternating least squares.

        Each iteration updates the business offsets, then the user offsets. ``damping`` acts as a
        pseudo-count of zero-residual reviews, shrinking the offsets of IDs with few reviews.
        """
        if num_iterations < 1:
            raise ValueError(f"At least one sweep is needed, not {num_iterations}")
        pairs_df = materialize(
            reviews.groupBy("business_id", "user_id").agg(
                F.count("*").alias("reviews"), F.sum("label").alias("votes")
            )
        )
        mean = pairs_df.agg(F.sum("votes") / F.sum("reviews")).first()[0]

        def compute_offsets(
            joined_df: DataFrame, entity: str, fixed_entity: str
        ) -> DataFrame:
            expected = F.col("reviews") * (
                F.lit(mean) + F.zeroifnull(f"{fixed_entity}_offset")
            )
            offset = F.sum(F.col("votes") - expected) / (F.sum("reviews") + damping)
            non_null_df = joined_df.filter(F.col(f"{entity}_id").isNotNull())
            return non_null_df.groupBy(f"{entity}_id").agg(
                offset.alias(f"{entity}_offset")
            )

        users_df = create_small_dataframe(
            reviews.sparkSession, [], "user_id string, user_offset double"
        )
        with (
            SaltedJoin(
                pairs_df, "user_id", spread_by=["business_id"]
            ).repeatedly() as by_user,
            SaltedJoin(
                pairs_df, "business_id", spread_by=["user_id"]
            ).repeatedly() as by_business,
        ):
            for _ in range(num_iterations):
                businesses_df = materialize(
                    compute_offsets(by_user.join(users_df), "business", "user")
                )
                users_df = compute_offsets(
                    by_business.join(businesses_df), "user", "business"
                )
            return cls(mean, businesses_df, materialize(users_df))

    def transform(self, reviews: DataFrame) -> DataFrame:
        """Add both offset columns and ``prediction``. Null or unseen IDs get an offset of 0."""
        joined_df = reviews
        for key, offsets_df in (
            ("business_id", self.businesses),
            ("user_id", self.users),
        ):
            joined_df = join_lookup(joined_df, offsets_df, key, spread_by=["review_id"])
        prediction = F.lit(self.mean) + F.col("business_offset") + F.col("user_offset")
        filled_df = joined_df.fillna(0.0, ["business_offset", "user_offset"])
        return filled_df.withColumn("prediction", prediction)
