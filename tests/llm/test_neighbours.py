import math
from itertools import product

import numpy as np
import pytest

from plaudit.execution import create_small_dataframe
from plaudit.llm import neighbours
from plaudit.llm.neighbours import exact_neighbours, nearest_neighbours, recall
from plaudit.llm.queries import find_neighbours
from plaudit.llm.stable_hashing import StableHashes, tune
from tests.support import assert_same_rows, read_rows


def table(spark, rows):
    vectors_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    return vectors_df.withColumns(
        {name: vectors_df["vec_id"] for name in ("buckets", "cell", "score")}
    )


def brute_force(queries, vectors, k: int = 10) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scored = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return rows


def make_clustered_vectors(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(50, 16))
    return (rng.choice(centres, count) + rng.normal(0, 0.1, (count, 16))).astype(
        np.float32
    )


def test_probes_are_ordered_by_distance_to_slot_boundaries():
    hashes = StableHashes.draw(
        dimensions=6, tables=2, lines=4, width=1.0, probes=20, seed=1
    )
    query = np.random.default_rng(2).normal(size=(1, 6))
    for table_idx, actual in enumerate(hashes.probe_sequence(query)[0]):
        slots, offsets = np.divmod(
            hashes.directions[table_idx] @ query[0] + hashes.shifts[table_idx], 1
        )
        perturbations = np.array(list(product([-1, 0, 1], repeat=4)))
        scores = (
            (perturbations == -1) * offsets**2
            + (perturbations == 1) * (1 - offsets) ** 2
        ).sum(axis=1)
        expected_slots = slots.astype(np.int64) + perturbations[np.argsort(scores)[:20]]
        np.testing.assert_array_equal(
            actual, expected_slots @ hashes.weights[table_idx]
        )


def test_tuned_probes_reach_high_recall_on_unseen_queries_with_few_candidates():
    vectors = make_clustered_vectors(4000, 1)
    train_queries = make_clustered_vectors(128, 2)
    test_queries = make_clustered_vectors(100, 3)

    def find_nearest_indices(queries: np.ndarray) -> np.ndarray:
        return np.linalg.norm(queries[:, None] - vectors, axis=2).argsort(axis=1)[
            :, :10
        ]

    pairs = (
        train_queries,
        np.arange(128).repeat(10),
        vectors[find_nearest_indices(train_queries).ravel()],
    )
    hashes = tune(
        *pairs, vectors, len(vectors), recall=0.96, tables=4, max_probes=64, seed=0
    )
    buckets = hashes.buckets(vectors)
    sequences = hashes.probe_sequence(test_queries)
    candidate_mask = np.array(
        [np.isin(buckets, probes).any(axis=1) for probes in sequences]
    )
    assert hashes.probes > 1 and candidate_mask.mean() < 0.05
    assert (
        np.take_along_axis(candidate_mask, find_nearest_indices(test_queries), 1).mean()
        >= 0.9
    )


def test_tiled_search_handles_dense_cluster_of_exact_and_near_duplicates(spark):
    background = make_clustered_vectors(500, 1)
    duplicates = make_clustered_vectors(1, 2).repeat(300, axis=0)
    duplicates[100:] += (
        np.random.default_rng(3).normal(0, 1e-3, (200, 16)).astype(np.float32)
    )
    rows = list(enumerate(np.concatenate([background, duplicates]).tolist()))
    queries_df = table(spark, rows[::10])
    vectors_df = table(spark, rows)

    exact_df = exact_neighbours(queries_df, vectors_df, cell_rows=16)
    assert_same_rows(exact_df.collect(), brute_force(rows[::10], rows))
    assert (
        recall(nearest_neighbours(queries_df, vectors_df, cell_rows=64), exact_df)
        >= 0.9
    )


def test_skewed_id_does_not_inflate_tiles_or_tuning_sample(spark, monkeypatch):
    rows = list(enumerate(make_clustered_vectors(300, 1).tolist()))
    skewed_rows = [(1000, vector) for vector in make_clustered_vectors(300, 2).tolist()]
    query_rows = rows[::30]
    original_rerank = neighbours._rerank

    def rerank_with_size_check(tile, k):
        if len(tile) > 100:
            raise AssertionError(f"A tile has {len(tile)} rows")
        return original_rerank(tile, k)

    def tune_with_size_check(queries, query_indices, *args):
        assert len(query_indices) == 10 * len(query_rows)
        return tune(queries, query_indices, *args)

    monkeypatch.setattr(neighbours, "_rerank", rerank_with_size_check)
    monkeypatch.setattr(neighbours, "tune", tune_with_size_check)
    queries_df = table(spark, query_rows + query_rows[:1] * 200)
    vectors_df = table(spark, rows + skewed_rows)
    expected = []
    for query in query_rows:
        nearest = min(skewed_rows, key=lambda row: math.dist(row[1], query[1]))
        expected += brute_force([query], [*rows, nearest])

    exact_df = exact_neighbours(queries_df, vectors_df, cell_rows=16)
    assert_same_rows(exact_df.collect(), expected)
    assert (
        recall(nearest_neighbours(queries_df, vectors_df, cell_rows=16), exact_df)
        >= 0.9
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = list(
        enumerate([[1.0, 0.0], [0.0, 1.0], [0.0, -1.0], [2.0**100, 1.0], [1.0, 0.0]])
    )
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = table(
        spark,
        [
            *valid_rows,
            valid_rows[1],
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert_same_rows(
        nearest_neighbours(vectors_df, vectors_df).collect(),
        brute_force(valid_rows, valid_rows),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    assert nearest_neighbours(table(spark, rows), table(spark, rows)).collect() == []


def test_report_has_exact_scores_and_high_recall(spark, site):
    vectors = {row["vec_id"]: row["embedding"] for row in read_rows(site, "embeddings")}
    expected = brute_force(
        [row for row in vectors.items() if row[0] % 100 == 0], vectors.items()
    )
    actual = sorted(find_neighbours(spark, site).collect())
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(actual, key=lambda row: (row["query_id"], row["score"]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
