"""Hamming-distance similarity join on 64-bit fingerprints, using a segment-popcount embedding.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its 32 two-bit
segments. The Manhattan distance between points is a lower bound on the Hamming distance, so a range
join on the points has no false negatives. Candidate pairs are then verified on the fingerprints.

The range join is grid-based. Points are unary-encoded in 64 bits, two per coordinate, so their
distance is the number of differing bits. Bit positions are assigned round-robin to classes, and
each grid masks out ``max_distance`` classes. Any two points in range therefore share a cell in at
least one grid.
"""

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.steps import self_contained
from plaudit.operators.skew import SaltedJoin
from plaudit.storage.workspace import materialize

CELL_CAPACITY = 32

_LOW_BITS_MASK = 0x5555555555555555
# Probability that the embeddings of two random fingerprints agree on a given bit.
_SAME_SIDE_PROBABILITY = 5 / 8
_CLASSES_PER_GRID_RANGE = range(3, 9)


def unary_embedding(fingerprint: Column) -> Column:
    """Encode the popcount of each two-bit segment in unary: 00, 01 or 11 for 0, 1 or 2."""
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def hamming_distance(a: Column, b: Column) -> Column:
    """Return the Hamming distance, which for unary embeddings equals the Manhattan distance."""
    return F.bit_count(a.bitwiseXOR(b))


def build_grid_masks(max_distance: int, classes_per_grid: int) -> list[int]:
    """Return one bitmask per grid, selecting the embedding bits that the grid uses."""
    num_classes = max_distance + classes_per_grid
    class_masks = [
        sum(1 << bit for bit in range(first_bit, 64, num_classes))
        for first_bit in range(num_classes)
    ]
    return [reduce(or_, masks) for masks in combinations(class_masks, classes_per_grid)]


def choose_classes_per_grid(
    num_points: int, max_distance: int, cell_capacity: int
) -> int:
    """Return the fewest classes per grid that keep cells of random points well below capacity."""
    for classes_per_grid in _CLASSES_PER_GRID_RANGE:
        if (
            num_points
            * _SAME_SIDE_PROBABILITY
            ** (64 * classes_per_grid / (classes_per_grid + max_distance))
            <= cell_capacity / 8
        ):
            break
    return classes_per_grid


@self_contained
def hamming_links(
    prints: DataFrame, max_distance: int, cell_capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Return verified edges ``(a, b)`` connecting all ``fingerprint`` values within the distance.

    Larger corpora use more grids with finer cells. Cells that still exceed ``cell_capacity``
    fingerprints skip pairwise comparison and are joined on shared midpoints instead, which is also
    exact and scales linearly regardless of cell density.
    """
    fingerprints = materialize(prints.select("fingerprint").distinct())
    classes_per_grid = choose_classes_per_grid(
        fingerprints.count(), max_distance, cell_capacity
    )
    embedding = unary_embedding(F.col("fingerprint"))
    cell_keys = [
        F.xxhash64(F.lit(grid_id), embedding.bitwiseAND(_signed_long_literal(mask)))
        for grid_id, mask in enumerate(build_grid_masks(max_distance, classes_per_grid))
    ]
    cell_members = fingerprints.select(
        "fingerprint", F.explode(F.array(*cell_keys)).alias("cell")
    )
    cell_sizes = (
        cell_members.groupBy("cell")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    candidates = materialize(
        SaltedJoin(cell_members, "cell", ["fingerprint"]).join(cell_sizes, "inner")
    )

    is_oversized = F.col("size") > cell_capacity
    pairwise_edges = _find_edges_in_cells(
        candidates.filter(~is_oversized), max_distance
    )
    oversized_cell_members = (
        candidates.filter(is_oversized).select("fingerprint").distinct()
    )
    return pairwise_edges.union(
        _find_edges_via_midpoints(oversized_cell_members, max_distance)
    )


def _find_edges_in_cells(cell_members: DataFrame, max_distance: int) -> DataFrame:
    """Find edges with ``a < b`` by pairwise comparison within each cell. Cells must be small."""
    a = F.col("a")

    def is_edge(b: Column) -> Column:
        in_range = (
            hamming_distance(unary_embedding(a), unary_embedding(b)) <= max_distance
        )
        return (a < b) & in_range & (hamming_distance(a, b) <= max_distance)

    return (
        cell_members.groupBy("cell")
        .agg(F.collect_list("fingerprint").alias("mates"))
        .select(F.explode("mates").alias("a"), "mates")
        .select("a", F.explode(F.filter("mates", is_edge)).alias("b"))
    )


def _find_edges_via_midpoints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges by joining fingerprints on shared midpoints in Hamming space.

    Any two fingerprints in range have a midpoint. Every fingerprint in a midpoint's neighbourhood
    is linked to the smallest fingerprint within ``max_distance // 2`` of that midpoint.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        _signed_long_literal(sum(1 << bit for bit in bits))
        for num_flips in range(outer_radius + 1)
        for bits in combinations(range(64), num_flips)
    ]
    midpoints = prints.select(
        F.col("fingerprint").alias("a"), F.explode(F.array(*flip_masks))
    ).select(
        "a",
        F.col("a").bitwiseXOR(F.col("col")).alias("midpoint"),
        F.bit_count("col").alias("away"),
    )
    representatives = (
        midpoints.groupBy("midpoint")
        .agg(
            F.min(F.when(F.col("away") <= inner_radius, F.col("a"))).alias("b"),
            F.count("*").alias("n"),
        )
        .filter(F.col("b").isNotNull() & (F.col("n") > 1))
    )
    return (
        midpoints.join(representatives, "midpoint")
        .filter(F.col("a") != F.col("b"))
        .select("a", "b")
    )


def _signed_long_literal(bits: int) -> Column:
    """Return a signed 64-bit literal with the given bit pattern."""
    return F.lit(bits - (bits >> 63 << 64)).cast("long")
