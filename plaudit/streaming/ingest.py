"""Streaming ingestion of JSON Lines dumps."""

from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import cached, run_concurrently
from plaudit.functions.json_values import allow_duplicate_keys
from plaudit.sources import datasets
from plaudit.sources.datasets import DATASETS, Dataset
from plaudit.sources.tables import stream_table
from plaudit.storage.stored_table import StoredTable
from plaudit.storage.workspace import output_folder
from plaudit.streaming.runner import run_available_now

# Datasets without a declared schema go to a separate table that retains the raw line.
_OTHER = Dataset("other", "business_id", "business_id string")
_QUARANTINE = "quarantine"


def stream_ingest_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Route incoming JSON Lines to one typed table per dataset and quarantine invalid lines.

    Return the stored row counts by dataset and outcome.
    """
    job_folder = output_folder(spark, output_dir) / "ingested_lines"
    tables = {
        name: StoredTable(job_folder / name)
        for name in (*DATASETS, _OTHER.name, _QUARANTINE)
    }
    lines = stream_table(spark, data_dir, "json_lines", files_per_batch)
    run_available_now(lines, job_folder, partial(_route_batch, tables))

    stored_dfs = (
        table.read().select("dataset", "outcome", "line_id")
        for table in tables.values()
    )
    return (
        reduce(DataFrame.union, stored_dfs)
        .groupBy("dataset", "outcome")
        .agg(
            F.count("*").alias("lines"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )


def _route_batch(
    tables: dict[str, StoredTable], lines: DataFrame, batch_id: int
) -> None:
    is_accepted = F.col("outcome") == datasets.ACCEPTED
    with allow_duplicate_keys(lines.sparkSession), ExitStack() as stack:
        lines = stack.enter_context(cached(lines.withColumnRenamed("line", "raw")))
        parsed_dfs = {
            dataset.name: stack.enter_context(
                cached(_parse_dataset_lines(lines, dataset))
            )
            for dataset in (*DATASETS.values(), _OTHER)
        }
        output_dfs = {
            name: records.filter(is_accepted).drop("raw")
            for name, records in parsed_dfs.items()
        }
        output_dfs[_QUARANTINE] = reduce(
            DataFrame.union,
            (
                records.filter(~is_accepted).select(
                    "line_id", "dataset", "outcome", "raw"
                )
                for records in parsed_dfs.values()
            ),
        )
        write_tasks = [
            partial(table.append, output_dfs[name], batch_id)
            for name, table in tables.items()
        ]
        run_concurrently(lines.sparkSession, write_tasks)


def _parse_dataset_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    if dataset is _OTHER:
        dataset_lines = lines.filter(~F.col("dataset").isin(*DATASETS)).withColumn(
            "line", F.col("raw")
        )
    else:
        dataset_lines = lines.filter(F.col("dataset") == dataset.name)
    return datasets.parse_records(dataset_lines, dataset)
