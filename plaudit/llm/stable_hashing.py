"""Multi-probe locality-sensitive hashing (LSH) for Euclidean distance.

Uses the 2-stable hash family of Datar, Immorlica, Indyk and Mirrokni (2004). Probing follows Lv,
Josephson, Wang, Charikar and Li, "Multi-Probe LSH" (2007).
"""

from dataclasses import dataclass, replace
from itertools import count

import numpy as np

_MAX_HASHES = 32
# Initial slot width for tuning, as a multiple of the distance to the furthest target neighbour.
_WIDTH_IN_DISTANCES = 2.5


@dataclass(frozen=True)
class StableHashes:
    """LSH functions based on Gaussian random projections.

    Each projection maps a vector to slot ``floor(vector @ direction + shift)``. A hash table has
    several projections (``lines``), and its bucket id is the sum of the slots times their
    ``weights``. The first two axes of each array index the table and the projection.
    """

    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls,
        dimensions: int,
        tables: int,
        lines: int,
        width: float,
        probes: int,
        seed: int,
    ) -> "StableHashes":
        rng = np.random.default_rng(seed)
        directions = _random_projections(tables * lines, dimensions, rng).reshape(
            tables, lines, -1
        )
        weights = rng.integers(-(2**63), 2**63, (tables, lines))
        # Integer offsets keep bucket ids distinct across tables.
        shifts = rng.random((tables, lines)) + rng.integers(1, 1000, (tables, lines))
        return cls(directions / width, shifts, weights, probes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        return self._locate(vectors)[0]

    def probe_sequence(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets most likely to hold each vector's neighbours, best first per table.

        A probe perturbs some slots by one. Its score is the sum of squared distances to the slot
        boundaries it crosses, and lower-scoring probes are more likely to find a neighbour.
        """
        base_buckets, slot_offsets = self._locate(vectors)
        buckets, scores = base_buckets[..., None], np.zeros((*base_buckets.shape, 1))
        for projection in range(slot_offsets.shape[2]):
            offset = slot_offsets[..., projection, None]
            weight = self.weights[:, projection, None]
            buckets = np.concatenate(
                [buckets, buckets - weight, buckets + weight], axis=2
            )
            scores = np.concatenate(
                [scores, scores + offset**2, scores + (1 - offset) ** 2], axis=2
            )
            # Scores are additive, so it is safe to prune to the best probes after each projection.
            top_indices = scores.argsort(axis=2, kind="stable")[..., : self.probes]
            buckets, scores = (
                np.take_along_axis(values, top_indices, 2)
                for values in (buckets, scores)
            )
        return buckets

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projected = np.einsum("vd,tld->vtl", vectors, self.directions) + self.shifts
        slots, slot_offsets = np.divmod(projected.clip(-(2.0**62), 2.0**62), 1)
        return (slots.astype(np.int64) * self.weights).sum(axis=2), slot_offsets


def tune(
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    num_vectors: int,
    recall: float,
    tables: int,
    max_probes: int,
    seed: int,
) -> StableHashes:
    """Select the hash functions that reach the target ``recall`` with the fewest candidates.

    ``neighbours[i]`` is a true neighbour of ``queries[query_indices[i]]``, and ``sample`` represents
    the full set of ``num_vectors`` vectors. More projections give smaller buckets and require more
    probes; wider slots require fewer.
    """
    radius = (
        np.quantile(np.linalg.norm(queries[query_indices] - neighbours, axis=1), 0.9)
        or 1.0
    )
    for doublings in count():
        configs = []
        for num_projections in range(1, _MAX_HASHES + 1):
            width = _WIDTH_IN_DISTANCES * radius * 2**doublings
            hashes = StableHashes.draw(
                queries.shape[1], tables, num_projections, width, max_probes, seed
            )
            sequences = hashes.probe_sequence(queries)
            hits = (
                sequences[query_indices] == hashes.buckets(neighbours)[..., None]
            ).any(axis=1)
            recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
            if recalls[-1] < recall:
                break
            probes = int(np.searchsorted(recalls, recall)) + 1
            sample_buckets = np.sort(hashes.buckets(sample), axis=None)
            probed = sequences[..., :probes]
            collisions = np.searchsorted(
                sample_buckets, probed, "right"
            ) - np.searchsorted(sample_buckets, probed)
            cost = collisions.sum() * num_vectors / len(sample) + probed.size
            configs.append((cost, replace(hashes, probes=probes)))
        if configs:
            return min(configs, key=lambda config: config[0])[1]


def _random_projections(
    lines: int, dimensions: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample Gaussian vectors, orthogonalized in blocks of ``dimensions`` to reduce redundancy."""
    vectors = rng.normal(size=(lines, dimensions))
    blocks = np.split(vectors, range(dimensions, lines, dimensions))
    unit_vectors = np.concatenate([np.linalg.qr(block.T).Q.T for block in blocks])
    return unit_vectors * np.linalg.norm(vectors, axis=1, keepdims=True)
