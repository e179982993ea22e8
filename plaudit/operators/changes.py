"""Apply a change data capture (CDC) feed to review tables.

A review's latest change has the greatest ``changed_at``, with ties broken by the greatest
``update_id``. Stored rows keep these version columns, and deleted reviews remain as tombstones.
Merging is therefore idempotent and handles late or out-of-order changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.operators.key_filter import filter_by_keys
from plaudit.storage.stored_table import StoredTable
from plaudit.storage.workspace import materialize, scratch_scope

KEY_COLUMNS = ["review_id"]
VERSION_COLUMNS = ("changed_at", "update_id")
REVIEW_FIELDS = (
    "business_id",
    "user_id",
    "stars",
    "date",
    "text",
    "useful",
    "funny",
    "cool",
)


def updates_to_states(updates_df: DataFrame) -> DataFrame:
    """Convert each change event to the resulting review state. Deletes become tombstones."""
    is_delete = F.col("op") == "delete"
    fields = (F.when(~is_delete, F.col(name)).alias(name) for name in REVIEW_FIELDS)
    return updates_df.select(
        *KEY_COLUMNS, *VERSION_COLUMNS, is_delete.alias("deleted"), *fields
    )


def reviews_to_initial_states(reviews_df: DataFrame) -> DataFrame:
    """Convert reviews to initial states, with null versions that sort before any change."""
    return reviews_df.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("bigint"),
            "deleted": F.lit(False),
        }
    )


def last_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each review, with its number of states in ``changes``."""
    fields = F.struct(*(name for name in states.columns if name not in KEY_COLUMNS))
    return (
        states.groupBy(KEY_COLUMNS)
        .agg(
            F.max_by(fields, F.struct(*VERSION_COLUMNS)).alias("last"),
            F.count("*").alias("changes"),
        )
        .select(*KEY_COLUMNS, "last.*", "changes")
    )


def get_newer_states(states: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the latest states that are newer than the target, with any existing row in ``stored``."""
    latest_df = materialize(last_states(states).drop("changes"))
    matched_df = filter_by_keys(target_df, latest_df.select(KEY_COLUMNS))
    stored_version = F.struct(
        *(F.col("stored")[name].alias(name) for name in VERSION_COLUMNS)
    )
    return latest_df.join(
        matched_df.select(*KEY_COLUMNS, F.struct("*").alias("stored")),
        KEY_COLUMNS,
        "left",
    ).filter(F.struct(*VERSION_COLUMNS) > stored_version)


def merge_states(table: StoredTable, states: DataFrame) -> None:
    """Upsert newer states into the table, recording deletes as tombstones."""
    with scratch_scope():
        table.upsert(get_newer_states(states, table.read()).drop("stored"), KEY_COLUMNS)


def drop_tombstones(states: DataFrame) -> DataFrame:
    """Filter out states that are marked as deleted."""
    return states.filter(~F.col("deleted"))
