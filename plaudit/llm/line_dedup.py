"""Incremental line-level deduplication across documents.

Hashes of previously seen lines are stored in sorted runs. Each batch is checked against them with a
sort-merge anti join and written as a new run. Runs are compacted into levels of increasing size, so
their number stays logarithmic. Runs are bucketed Parquet tables, so joins do not shuffle them.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.arrays import bind
from plaudit.llm.steps import (
    DOCUMENT_TYPE,
    ascii_lower,
    document_key,
    self_contained,
    text_or_empty,
    join_document_results,
)
from plaudit.storage.folders import Folder
from plaudit.storage.versions import new_version, iter_committed_versions
from plaudit.storage.workspace import materialize, scratch_folder

MIN_LENGTH = 10
BATCHES = 4
FANOUT = 3

_RUN_SCHEMA = f"line_hash binary, owner {DOCUMENT_TYPE}"
_WHITE_SPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class Run:
    """A sorted run of ``line_hash`` and ``owner`` for lines first seen in a range of batches."""

    folder: Folder
    last_batch: int
    level: int
    batches: int
    buckets: int

    def read(self) -> DataFrame:
        spark = self.folder.spark
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS "
                "LOCATION {path}",
                path=self.folder.path,
            )
            return spark.table(name)


class LineIndex:
    """An index of lines from earlier batches, persisted in a folder across Spark applications.

    Level 0 holds one run per batch. Once it has ``fanout`` runs, they are compacted into level 1.
    A level ``n`` that would reach ``fanout ** (n + 1)`` batches is compacted into the next. A run
    is visible only once committed. The caller is responsible for expiring superseded runs.
    """

    def __init__(
        self, folder: Folder, min_length: int = MIN_LENGTH, fanout: int = FANOUT
    ):
        if fanout < 2:
            raise ValueError(f"fanout must be at least 2, not {fanout}")
        self._folder = folder
        self._min_length = min_length
        self._fanout = fanout

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return it deduplicated, in the format of ``drop_repeated_lines``.

        Each line is kept in the first batch that contained it. Reprocessing a batch is idempotent.
        """
        return _remove_lines(docs, _find_duplicate_lines(docs, self, batches=1))

    def runs(self) -> list[Run]:
        """Return the active runs, newest first."""
        runs: list[Run] = []
        for version in iter_committed_versions(self._folder):
            if not runs or version.number <= runs[-1].last_batch - runs[-1].batches:
                runs.append(
                    Run(
                        version.folder,
                        version.number,
                        *map(int, version.kind.split("-")),
                    )
                )
        return runs

    def hash_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``document``, ``line`` number and ``line_hash`` for lines meeting ``min_length``."""
        lines = docs.select(
            document_key(), F.posexplode(_split_lines()).alias("line", "content")
        )
        trimmed = lines.withColumn("content", F.btrim("content", F.lit(_WHITE_SPACE)))
        line_hash = F.unhex(F.md5(ascii_lower(F.col("content")))).alias("line_hash")
        long_lines = trimmed.filter(F.length("content") >= self._min_length)
        return long_lines.select("document", "line", line_hash)

    def add(self, lines: DataFrame) -> DataFrame:
        """Store previously unseen line hashes and return them with their ``owner``."""
        runs = self.runs()
        shuffle_partitions = int(
            self._folder.spark.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets, batch_id = (
            (runs[0].buckets, runs[0].last_batch + 1)
            if runs
            else (shuffle_partitions, 0)
        )
        first_occurrences = lines.groupBy("line_hash").agg(
            F.min("document").alias("owner")
        )
        new_entries = first_occurrences.repartition(num_buckets, "line_hash")
        for run in runs:
            seen = run.read().toDF("seen_hash", "seen_in").hint("merge")
            is_duplicate = (F.col("line_hash") == F.col("seen_hash")) & (
                F.col("owner") != F.col("seen_in")
            )
            new_entries = new_entries.join(seen, is_duplicate, "left_anti")
        new_run = self._write(new_entries, batch_id, 0, 1, num_buckets)
        self._compact([new_run, *runs])
        return new_run.read()

    def _compact(self, runs: list[Run]) -> None:
        if sum(run.level == 0 for run in runs) < self._fanout:
            return
        for level in count(1):
            runs_to_merge = [run for run in runs if run.level <= level]
            batches = sum(run.batches for run in runs_to_merge)
            if batches < self._fanout ** (level + 1):
                break
        # Read as one unbucketed table: a union of bucketed tables would not merge their files.
        paths = [run.folder.path for run in runs_to_merge]
        num_buckets = runs[0].buckets
        reader = self._folder.spark.read.schema(_RUN_SCHEMA)
        entries = reader.parquet(*paths).repartition(num_buckets, "line_hash")
        self._write(entries.distinct(), runs[0].last_batch, level, batches, num_buckets)

    def _write(
        self,
        entries: DataFrame,
        batch_id: int,
        level: int,
        batches: int,
        num_buckets: int,
    ) -> Run:
        # When two versions share a number, the higher level sorts last and so takes precedence.
        kind = f"{level:02d}-{batches}-{num_buckets}"
        with new_version(self._folder, kind, batch_id) as target, _temporary_table_name(
            target.spark
        ) as name:
            writer = entries.write.bucketBy(num_buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(name, format="parquet", path=target.path)
        return Run(target, batch_id, level, batches, num_buckets)


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    batches: int = BATCHES,
    fanout: int = FANOUT,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``kept_text``, ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z, provided at least
    ``min_length`` code points remain. The document with the smallest ``doc_id`` containing a line
    keeps every occurrence of it; null ids sort first. Null or empty text counts as one empty line
    and is left unchanged. Documents are processed through a new ``LineIndex`` in ``batches``
    ascending id ranges.

    Duplicate rows count as one document, and different texts with the same id are ordered by hash.
    Empty input gives empty output. Other columns are preserved unless an output column has the
    same name.
    """
    return _remove_lines(
        docs, _find_duplicates_with_new_index(docs, min_length, batches, fanout)
    )


@self_contained
def _find_duplicates_with_new_index(
    docs: DataFrame, min_length: int, batches: int, fanout: int
) -> DataFrame:
    index = LineIndex(scratch_folder(docs.sparkSession), min_length, fanout)
    return _find_duplicate_lines(docs, index, batches)


def _find_duplicate_lines(docs: DataFrame, index: LineIndex, batches: int) -> DataFrame:
    """Return the ``dropped`` line numbers for each document that has duplicate lines."""
    lines = materialize(index.hash_lines(docs))
    new_entries = [index.add(batch) for batch in _split_by_id_range(lines, batches)]
    first_occurrences = reduce(DataFrame.union, new_entries).withColumnRenamed(
        "owner", "document"
    )
    # Including the document in the join key avoids skew from very common lines.
    duplicates = lines.join(first_occurrences, ["document", "line_hash"], "left_anti")
    return duplicates.groupBy("document").agg(F.collect_set("line").alias("dropped"))


def _split_by_id_range(lines: DataFrame, batches: int) -> list[DataFrame]:
    """Split the lines into roughly equal batches by ascending ``doc_id`` range."""
    if batches == 1:
        return [lines]
    doc_id = F.col("document.doc_id")
    quantiles = [i / batches for i in range(1, batches)]
    bounds = sorted(
        set(lines.agg(F.percentile_approx(doc_id, quantiles, 1000)).first()[0] or [0])
    )
    inner_predicates = [
        (doc_id > low) & (doc_id <= high) for low, high in pairwise(bounds)
    ]
    predicates = [
        doc_id.isNull() | (doc_id <= bounds[0]),
        *inner_predicates,
        doc_id > bounds[-1],
    ]
    return [lines.filter(predicate) for predicate in predicates]


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    def build_columns(result: Column) -> dict[str, Column]:
        dropped = result["dropped"]

        def rebuild_text(lines: Column) -> Column:
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), dropped
            )
            return F.array_join(
                F.transform(kept_indices, lambda i: F.get(lines, i)), "\n"
            )

        return {
            "kept_text": F.when(dropped.isNull(), F.col("text")).otherwise(
                bind(_split_lines(), rebuild_text)
            ),
            "n_lines": F.size(_split_lines()).cast("long"),
            "n_dropped": F.zeroifnull(F.array_size(dropped)).cast("long"),
        }

    return join_document_results(docs, duplicates, build_columns)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark supports bucketing only through tables.

    The table is dropped on exit. Its files, and DataFrames that read them, remain valid.
    """
    name = f"line_run_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
