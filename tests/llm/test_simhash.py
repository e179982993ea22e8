import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from plaudit.execution import create_small_dataframe
from plaudit.llm.components import connected_components
from plaudit.llm.hamming_join import (
    choose_classes_per_grid,
    hamming_distance,
    unary_embedding,
    hamming_links,
)
from plaudit.llm.queries import group_near_duplicates
from plaudit.llm.simhash import drop_near_duplicates, with_near_duplicates
from tests.llm.support import (
    ascii_lower,
    assert_rows,
    make_documents_df,
    make_edge_case_documents,
    generate_prose,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_groups(edges) -> set[frozenset]:
    groups = {}
    for a, b in edges:
        merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
        groups |= dict.fromkeys(merged, merged)
    return set(groups.values())


def reference_components(documents) -> list[tuple]:
    """Return (doc_id, fingerprint, component_id) for each document by comparing all pairs."""
    fingerprints = [reference_fingerprint(text) for _, text in documents]
    groups = find_connected_groups(
        (a, b) for a in fingerprints for b in fingerprints if distance(a, b) <= 2
    )
    component_ids = {}
    for group in groups:
        doc_ids = {
            doc_id
            for (doc_id, _), fingerprint in zip(documents, fingerprints)
            if fingerprint in group
        } - {None}
        component_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return [
        (doc_id, fingerprint, component_ids[fingerprint])
        for (doc_id, _), fingerprint in zip(documents, fingerprints)
    ]


def make_near_duplicates():
    base_text = generate_prose(1, 1500)
    variants = [
        (10 + step, base_text + " " + generate_prose(2, 6 * step + 1))
        for step in range(12)
    ]
    return (
        make_edge_case_documents()
        + variants
        + [(3, base_text.upper()), (4, "two words"), (5, "TWO\n\twords ")]
    )


def test_unary_embedding_gives_manhattan_distance_of_bit_counts(spark):
    rng = random.Random(1)
    pairs = [
        (to_signed_int64(rng.getrandbits(64)), to_signed_int64(rng.getrandbits(64)))
        for _ in range(50)
    ]
    distance_col = hamming_distance(
        unary_embedding(F.col("a")), unary_embedding(F.col("b"))
    )
    for a, b, actual in (
        create_small_dataframe(spark, pairs, "a long, b long")
        .select("*", distance_col)
        .collect()
    ):
        count_diffs = [
            (a >> shift & 3).bit_count() - (b >> shift & 3).bit_count()
            for shift in range(0, 64, 2)
        ]
        assert actual == sum(map(abs, count_diffs)) <= distance(a, b)


@pytest.mark.parametrize(
    "reach, capacity", [(2, 1000), (2, 4), (2, 1), (3, 8), (1, 2), (0, 2)]
)
def test_hamming_links_preserve_connectivity_in_small_and_oversized_cells(
    spark, reach, capacity
):
    rng = random.Random(reach)
    fingerprints = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = [
        to_signed_int64(fingerprint)
        for fingerprint in fingerprints + [rng.getrandbits(9) for _ in range(60)]
    ]

    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    edges = hamming_links(fingerprints_df, reach, cell_capacity=capacity).collect()
    assert all(distance(a, b) <= reach for a, b in edges)
    expected = [
        pair for pair in combinations(set(fingerprints), 2) if distance(*pair) <= reach
    ]
    assert find_connected_groups(edges) == find_connected_groups(expected)


def test_grid_granularity_increases_with_corpus_size():
    assert [
        choose_classes_per_grid(10**power, 2, 32) for power in (3, 8, 9, 10, 11)
    ] == [3, 3, 4, 6, 8]


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    edges = [*chain, *star, (7, 6), (-1, -2), (-1, -2)]
    edges_df = create_small_dataframe(
        spark, [*edges, (5000, 5000), (None, 3), (None, None)], "a long, b long"
    )
    members = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, find_connected_groups(edges))
    )


def test_components_match_all_pairs_reference(spark):
    expected = [
        (doc_id, to_signed_int64(fingerprint), component_id)
        for doc_id, fingerprint, component_id in reference_components(
            make_near_duplicates()
        )
    ]
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 2
    result_df = with_near_duplicates(make_documents_df(spark, make_near_duplicates()))
    assert_rows(result_df, ["doc_id", "fingerprint", "component_id"], expected)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    a, b, c = (generate_prose(seed, 50) for seed in range(3))
    documents = [(2, a), (1, a), (1, a), (None, a), (None, b), (None, b), (1, c)]
    documents += [(8, ""), (7, None)]
    deduped_df = drop_near_duplicates(docs_df := make_documents_df(spark, documents))
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df, ["doc_id", "text"], [(1, a), (None, b), (1, c), (7, None)])
    assert with_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_report_matches_brute_force(spark, tiny_site, sample_documents):
    components = reference_components(sample_documents)
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in components
    ]
    assert sorted(group_near_duplicates(spark, tiny_site).collect()) == sorted(expected)
