"""Approximate nearest neighbour search using multi-probe LSH, reranked by exact distance.

Buckets are hash-partitioned into cells of a few thousand vectors, and each query is shuffled once
to every cell containing a bucket it probes. Candidates are reranked locally, so a cell emits only
the top ``k`` per query.
"""

import logging
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.llm.blocks import concat_ranges
from plaudit.llm.stable_hashing import StableHashes, tune
from plaudit.llm.steps import self_contained
from plaudit.operators.skew import join_lookup, salt
from plaudit.storage.workspace import materialize

log = logging.getLogger(__name__)

K = 10
TARGET_RECALL = 0.96
TABLES = 4
MAX_PROBES = 128
TUNING_QUERIES = 128
TUNING_VECTORS = 2048
CELL_ROWS = 8192

_BLOCK_ROWS = 512
_VECTOR_COLUMNS = ("vec_id", "embedding")


@self_contained
def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = K,
    target_recall: float = TARGET_RECALL,
    tables: int = TABLES,
    max_probes: int = MAX_PROBES,
    tuning_queries: int = TUNING_QUERIES,
    cell_rows: int = CELL_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the double-precision Euclidean
    distance, ties go to the smaller id, and a query never matches its own id. Every row is indexed.
    Bucket width and the numbers of projections and probes are tuned to reach ``target_recall`` on
    a sample of at most ``tuning_queries`` queries. Queries with fewer than ``k`` candidates fall
    back to brute-force search.

    Rows with a null id are excluded, as are vectors that are null, empty or all zeros, have a null
    or non-finite component, or differ from the most common dimension. A duplicate id counts once,
    at its minimum distance. Other columns are ignored, and empty input gives empty output.
    """
    queries, vectors = _prepare_inputs(queries, vectors, k)
    query_sample = materialize(_sample(queries, tuning_queries, seed))
    ground_truth = _brute_force_search(query_sample, vectors, k, cell_rows)
    hashes = _tune_hashes(
        query_sample, vectors, ground_truth, target_recall, tables, max_probes, seed
    )
    if hashes is None:
        return _brute_force_search(queries, vectors, k, cell_rows)

    num_cells = math.ceil(vectors.count() * tables / cell_rows)
    hashed_vectors = materialize(
        vectors.withColumn("buckets", _compute_buckets(hashes.buckets))
    )
    hashed_queries = materialize(
        queries.withColumn("buckets", _compute_buckets(hashes.probe_sequence))
    )
    neighbours = materialize(
        _search_buckets(hashed_queries, hashed_vectors, k, num_cells, cell_rows)
    )

    complete_query_ids = neighbours.filter(F.col("rank") == k).select("query_id")
    incomplete_queries = queries.join(
        complete_query_ids, F.col("vec_id") == F.col("query_id"), "left_anti"
    )
    if incomplete_queries.isEmpty():
        return neighbours
    fallback_neighbours = _brute_force_search(incomplete_queries, vectors, k, cell_rows)
    return neighbours.join(complete_query_ids, "query_id", "left_semi").union(
        fallback_neighbours
    )


@self_contained
def exact_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = K, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Compute the exact equivalent of ``nearest_neighbours`` by blockwise brute-force search."""
    return _brute_force_search(*_prepare_inputs(queries, vectors, k), k, cell_rows)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in the approximate result."""
    num_missed = exact.join(approximate, ["query_id", "vec_id"], "left_anti").count()
    return 1 - num_missed / max(exact.count(), 1)


def _prepare_inputs(
    queries: DataFrame, vectors: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Drop invalid and duplicate rows from the queries and vectors.

    Identical vectors tie for every query, so only their ``k + 1`` smallest ids need to be kept.
    """

    def filter_valid(df: DataFrame) -> DataFrame:
        is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
        is_valid = (
            is_finite
            & F.exists("embedding", lambda x: x != 0)
            & F.col("vec_id").isNotNull()
        )
        return (
            df.filter(is_valid)
            .select(F.col("vec_id").cast("long"), "embedding")
            .distinct()
        )

    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    ranked = filter_valid(vectors).withColumn("copy", duplicate_rank)
    vectors = materialize(ranked.filter(F.col("copy") <= k + 1).drop("copy"))
    dimensions = vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    has_expected_size = F.size("embedding") == F.lit(dimensions)
    return materialize(filter_valid(queries).filter(has_expected_size)), vectors.filter(
        has_expected_size
    )


def _sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    return df.orderBy(F.xxhash64(F.lit(seed), "vec_id", "embedding")).limit(size)


def _tune_hashes(
    query_sample: DataFrame,
    vectors: DataFrame,
    ground_truth: DataFrame,
    target_recall: float,
    tables: int,
    max_probes: int,
    seed: int,
) -> StableHashes | None:
    """Tune LSH on a bounded query sample's exact neighbours, or return None if there are none."""
    ground_truth = ground_truth.join(
        F.broadcast(query_sample.toDF("query_id", "query")), "query_id"
    )
    # An id may have any number of vectors, so collect only the nearest one.
    diffs = F.zip_with("query", "embedding", lambda a, b: a.cast("double") - b)
    squared_distance = F.aggregate(
        diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff
    )
    pairs = (
        vectors.join(F.broadcast(ground_truth), "vec_id")
        .groupBy("query_id", "query", "vec_id")
        .agg(
            F.min(F.struct(squared_distance, "embedding"))["embedding"].alias(
                "embedding"
            )
        )
        .toArrow()
    )
    if not len(pairs):
        return None
    unique_queries, query_indices = np.unique(
        _to_matrix(pairs["query"]), axis=0, return_inverse=True
    )
    vector_sample = _to_matrix(
        _sample(vectors, TUNING_VECTORS, seed).toArrow()["embedding"]
    )
    tuning_data = unique_queries, query_indices, _to_matrix(pairs["embedding"])
    hashes = tune(
        *tuning_data,
        vector_sample,
        vectors.count(),
        target_recall,
        tables,
        max_probes,
        seed,
    )
    log.info(
        "Using %d tables of %d lines, with %d probes",
        *hashes.shifts.shape,
        hashes.probes,
    )
    return hashes


def _brute_force_search(
    queries: DataFrame, vectors: DataFrame, k: int, cell_rows: int
) -> DataFrame:
    single_bucket = F.array(F.lit(0).cast("long"))
    hashed_queries, hashed_vectors = (
        df.withColumn("buckets", single_bucket) for df in (queries, vectors)
    )
    return _search_buckets(hashed_queries, hashed_vectors, k, 1, cell_rows)


def _search_buckets(
    hashed_queries: DataFrame,
    hashed_vectors: DataFrame,
    k: int,
    num_cells: int,
    cell_rows: int,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors among those sharing any of its ``buckets``.

    Cells skewed by dense buckets are salted into tiles, each with a subset of the cell's vectors
    and queries, so that no task gets much more than twice ``cell_rows`` of either.
    """

    def bucket_to_cell(bucket: Column) -> Column:
        return F.pmod(F.xxhash64(bucket), F.lit(num_cells))

    def explode_by_cell(df: DataFrame, is_query: bool) -> DataFrame:
        cell_ids = F.array_distinct(F.transform("buckets", bucket_to_cell))
        exploded = df.withColumn("cell", F.explode(cell_ids))
        cell_buckets = F.filter(
            "buckets", lambda bucket: bucket_to_cell(bucket) == F.col("cell")
        )
        return exploded.withColumns(
            {"buckets": cell_buckets, "is_query": F.lit(is_query)}
        )

    def count_splits(is_member: Column) -> Column:
        return F.ceil(F.count_if(is_member) / (2 * cell_rows)).cast("int")

    def salt_or_replicate(is_salted: Column, num_splits_col: str) -> Column:
        num_salts = F.greatest(num_splits_col, F.lit(1))
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        return F.explode(
            F.when(is_salted, F.array(salt(_VECTOR_COLUMNS, num_salts))).otherwise(
                all_salts
            )
        )

    def rerank(tile: pa.Table) -> pa.Table:
        return _rerank(tile, k)

    cell_members = explode_by_cell(hashed_queries, True).unionByName(
        explode_by_cell(hashed_vectors, False)
    )
    is_query = F.col("is_query")
    skewed_cells = (
        cell_members.groupBy("cell")
        .agg(
            count_splits(is_query).alias("query_parts"),
            count_splits(~is_query).alias("vector_parts"),
        )
        .filter(F.greatest("query_parts", "vector_parts") > 1)
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        join_lookup(
            cell_members, materialize(skewed_cells), "cell", spread_by=_VECTOR_COLUMNS
        )
        .withColumn("query_part", salt_or_replicate(is_query, "query_parts"))
        .withColumn("vector_part", salt_or_replicate(~is_query, "vector_parts"))
        .drop("query_parts", "vector_parts")
        .groupBy("cell", "query_part", "vector_part")
        .applyInArrow(rerank, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _rerank(tile: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest ids in the probed buckets for each query in a tile."""
    is_query = tile["is_query"].to_numpy()
    queries = tile.filter(is_query)
    candidates = tile.filter(~is_query)
    ids = candidates["vec_id"].to_numpy()
    vectors = _to_matrix(candidates["embedding"])
    bucket_lists = candidates["buckets"].combine_chunks()
    buckets = bucket_lists.flatten().to_numpy()
    rows_by_bucket = np.arange(len(ids)).repeat(bucket_lists.value_lengths())[
        np.argsort(buckets)
    ]
    buckets = np.sort(buckets)

    # Allow for duplicate ids so that the shortlist still contains k distinct ids.
    shortlist_size = k + len(ids) - len(np.unique(ids))
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    query_ids = queries["vec_id"].to_numpy()
    probe_lists = queries["buckets"].to_numpy()
    for query_id, query, probes in zip(
        query_ids, _to_matrix(queries["embedding"]), probe_lists
    ):
        starts, ends = (
            np.searchsorted(buckets, probes, side) for side in ("left", "right")
        )
        is_probed = np.zeros(len(ids), bool)
        is_probed[rows_by_bucket[concat_ranges(starts, ends - starts)]] = True
        if len(rows := np.flatnonzero(is_probed & (ids != query_id))):
            scores = _distances(vectors, rows, query)
            kth = min(shortlist_size, len(rows)) - 1
            shortlist = np.flatnonzero(scores <= np.partition(scores, kth)[kth])
            order = shortlist[np.lexsort([ids[rows[shortlist]], scores[shortlist]])]
            top_k = order[
                np.sort(np.unique(ids[rows[order]], return_index=True)[1])[:k]
            ]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _distances(vectors: np.ndarray, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances from the query to the given rows in cache-sized blocks."""
    squared_distances = np.empty(len(rows))
    for start in range(0, len(rows), _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        diffs = vectors.take(rows[block], axis=0)
        diffs -= query
        squared_distances[block] = np.einsum("rd,rd->r", diffs, diffs)
    return np.sqrt(squared_distances)


def _compute_buckets(hash_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply ``hash_fn`` to each row's ``embedding`` and return its buckets as a flat array."""

    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        blocks = np.array_split(
            _to_matrix(embeddings), math.ceil(len(embeddings) / _BLOCK_ROWS)
        )
        buckets = np.concatenate([hash_fn(block) for block in blocks])
        return pa.ListArray.from_arrays(
            np.arange(0, buckets.size + 1, buckets[0].size), buckets.ravel()
        )

    return F.arrow_udf(hash_embeddings, "array<long>")("embedding")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    return values.reshape(len(embeddings), -1 if len(embeddings) else 0)
