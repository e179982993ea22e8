"""Run streaming queries over all available input, with exactly-once writes to stored tables.

Spark replays the last micro-batch after an interruption. Appends are keyed by batch ID and running
aggregates record their last batch, so writes are idempotent. Rows can arrive arbitrarily late,
so state is kept in stored tables instead of the executors' state store.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.execution import ensure_min_partitions
from plaudit.operators.key_filter import filter_by_keys
from plaudit.storage.folders import Folder
from plaudit.storage.stored_table import StoredTable
from plaudit.storage.workspace import materialize, scratch_scope

BatchWriter = Callable[[DataFrame, int], object]
Transform = Callable[[DataFrame], DataFrame]


def run_available_now(
    stream_df: DataFrame, job_folder: Folder, write_batch: BatchWriter
) -> None:
    """Process all input not yet recorded in the checkpoint under ``job_folder``, then stop.

    Each micro-batch's scratch folders are removed when that batch finishes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", (job_folder / "checkpoint").path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_batch(
    batch_df: DataFrame, batch_id: int, seen_updates: StoredTable
) -> DataFrame:
    """Return the batch's distinct rows whose ``update_id`` did not appear in an earlier batch.

    Duplicates are combined map-side, so large numbers of them are not shuffled. IDs increase with
    arrival order, so filtering on this batch's ID range lets Parquet skip most of the earlier IDs.
    """
    distinct_df = batch_df.distinct()
    if not seen_updates.exists():
        return distinct_df
    min_id, max_id = batch_df.agg(F.min("update_id"), F.max("update_id")).first()
    is_candidate = F.col("update_id").between(F.lit(min_id), F.lit(max_id)) & (
        F.col("batch") < batch_id
    )
    return distinct_df.join(
        seen_updates.read().filter(is_candidate), "update_id", "left_anti"
    ).select(batch_df.columns)


def run_deduplicated_feed(
    updates: DataFrame, job_folder: Folder, write_batch: BatchWriter
) -> None:
    """Like ``run_available_now``, but drop redelivered updates, however late they arrive."""
    seen_updates = StoredTable(job_folder / "seen_updates")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_updates = materialize(deduplicate_batch(batch_df, batch_id, seen_updates))
        write_batch(ensure_min_partitions(new_updates), batch_id)
        update_ids = new_updates.select(
            "update_id", F.lit(batch_id).cast("bigint").alias("batch")
        )
        seen_updates.append(update_ids, batch_id)

    run_available_now(updates, job_folder, process_batch)


def append_log(updates: DataFrame, job_folder: Folder, enrich: Transform) -> DataFrame:
    """Append each enriched batch of the feed to the job's ``table`` and return the full table."""
    table = StoredTable(job_folder / "table")
    run_deduplicated_feed(
        updates,
        job_folder,
        lambda batch_df, batch_id: table.append(enrich(batch_df), batch_id),
    )
    return table.read()


def upsert_aggregates(
    updates: DataFrame,
    job_folder: Folder,
    key_columns: Sequence[str],
    aggregate_batch: Transform,
    merge_column: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Upsert each batch's per-key aggregates into the job's ``table`` and return the table.

    ``merge_column`` returns the aggregate expression that merges a column's stored and new values.
    Only changed rows are written, and each records its last batch ID, so replays are idempotent.
    """
    table = StoredTable(job_folder / "table")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_aggregates = aggregate_batch(batch_df).withColumn(
            "last_batch", F.lit(batch_id).cast("bigint")
        )
        if not table.exists():
            table.replace(batch_aggregates)
            return
        batch_aggregates = materialize(batch_aggregates)
        merged_df = (
            batch_aggregates.unionByName(
                filter_by_keys(table.read(), batch_aggregates.select(*key_columns))
            )
            .groupBy(*key_columns)
            .agg(
                *(
                    merge_column(name).alias(name)
                    for name in batch_aggregates.drop(
                        *key_columns, "last_batch"
                    ).columns
                ),
                F.max("last_batch").alias("last_batch"),
                F.count_if(F.col("last_batch") == batch_id).alias("times_added"),
            )
        )
        table.upsert(
            merged_df.filter(F.col("times_added") == 1).drop("times_added"), key_columns
        )

    run_deduplicated_feed(updates, job_folder, upsert_batch)
    return table.read().drop("last_batch")
