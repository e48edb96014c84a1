"""Multi-probe p-stable LSH for maximum inner product search, with parameter tuning.

A vector's bucket in a table is floor(dot(a, v) + b) for a few Gaussian projections (Datar et al., "Locality-Sensitive
Hashing Scheme Based on p-Stable Distributions"). A query also probes the buckets one slot away in some projections.
A bucket's score is the sum of squared distances to the slot boundaries crossed; the lower the score, the more likely
the bucket contains a neighbour (Lv et al., "Multi-Probe LSH"). An extra coordinate maps all vectors onto the unit
sphere, where the largest inner product corresponds to the smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Candidate slot widths, as multiples of the RMS distance between a query and its neighbours.
SLOT_WIDTHS = (1.5, 2.5, 4.0)
# Cost of sending a query or a vector to one additional bucket, measured in inner products.
BUCKET_PROBE_COST = 8
RANDOM_SAMPLES_PER_QUERY = 64


def project_to_unit_sphere(
    vectors: np.ndarray, max_norm: float | None = None
) -> np.ndarray:
    """Map to unit vectors with one extra coordinate. Pass `max_norm` for indexed vectors and omit it for queries."""
    vectors = vectors / (max_norm or np.linalg.norm(vectors, axis=1, keepdims=True))
    extra_coord = (
        np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1), 0))
        if max_norm
        else np.zeros(len(vectors))
    )
    return np.column_stack([vectors, extra_coord])


class HashFamily(NamedTuple):
    """The projections and probing threshold of a set of LSH tables.

    `directions` has shape (table, projection, coordinate) and, like `offsets`, is in units of slot width. `longest`
    is the maximum norm of the indexed vectors, and `reach` is the maximum score of a probed bucket.
    """

    directions: np.ndarray
    offsets: np.ndarray
    longest: float
    reach: float

    @classmethod
    def one_bucket(cls, dimension: int) -> HashFamily:
        """Return a family with no projections, which makes the search exact."""
        return cls(np.empty((1, 0, dimension + 1)), np.empty((1, 0)), 1.0, 0.0)

    def expected_probes(self) -> float:
        """Estimate the number of buckets a query probes across all tables.

        Each set of m crossed boundaries contributes the volume of an m-dimensional ball with squared radius `reach`.
        """
        num_tables, num_projections = self.offsets.shape
        ball_volumes = (
            (math.pi * self.reach) ** (m / 2) / math.gamma(m / 2 + 1)
            for m in range(num_projections + 1)
        )
        return num_tables * sum(
            math.comb(num_projections, m) * volume
            for m, volume in enumerate(ball_volumes)
        )

    def buckets(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket count of each indexed vector (one per table) and the flattened bucket ids."""
        slots = np.floor(self._positions(project_to_unit_sphere(vectors, self.longest)))
        return np.full(len(vectors), len(self.offsets)), self._numbers(slots).ravel()

    def probed_buckets(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's probe count across all tables and the flattened bucket ids, by query and then score."""
        positions = self._positions(project_to_unit_sphere(queries))
        buckets = self._numbers(np.floor(positions)).ravel()
        base_indices = np.arange(len(buckets))
        scores = np.zeros(len(buckets))
        for projection, weight in enumerate(self._weights()[1:]):
            lower_gap = (positions[:, :, projection] % 1).ravel()[base_indices]
            perturbed_scores = scores + np.stack(
                [np.zeros_like(lower_gap), lower_gap**2, (1 - lower_gap) ** 2]
            )
            perturbations, rows = np.nonzero(perturbed_scores <= self.reach)
            base_indices = base_indices[rows]
            scores = perturbed_scores[perturbations, rows]
            buckets = buckets[rows] + np.array([0, -weight, weight])[perturbations]
        query_indices = base_indices // len(self.offsets)
        return np.bincount(query_indices), buckets[np.lexsort((scores, query_indices))]

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, (1, 2)) + self.offsets

    def _weights(self) -> np.ndarray:
        return np.random.default_rng(0).integers(
            1 << 62, size=self.offsets.shape[1] + 1
        )

    def _numbers(self, slots: np.ndarray) -> np.ndarray:
        """Hash each table's slots to a bucket id. The hash is linear in the slots, so a perturbation is an addition."""
        return (
            slots.astype(np.int64) @ self._weights()[1:]
            + np.arange(len(self.offsets)) * self._weights()[:1]
        )


class Calibration(NamedTuple):
    """Sample for parameter tuning: a few `queries`, their true `neighbours`, and random vectors (`strangers`).

    `askers` holds each neighbour's row index in `queries`. The last three fields describe the full search.
    """

    queries: np.ndarray
    askers: np.ndarray
    neighbours: np.ndarray
    strangers: np.ndarray
    longest: float
    query_count: int
    vector_count: int


def _compute_probe_scores(
    query_positions: np.ndarray, vector_positions: np.ndarray
) -> np.ndarray:
    """Return one projection's contribution to the score of a vector's bucket; infinite beyond the adjacent slot."""
    slots = np.floor(vector_positions)
    gaps = np.maximum(
        np.maximum(slots - query_positions, query_positions - slots - 1), 0
    )
    return np.where(gaps < 1, gaps**2, np.inf)


def _iter_families_with_cost(
    sample: Calibration,
    slot_width: float,
    recall: float,
    max_tables: int,
    rng: np.random.Generator,
) -> Iterator[tuple[float, HashFamily]]:
    """Yield (cost per query, family) for increasing projection and table counts, each tuned to just meet `recall`."""
    queries = project_to_unit_sphere(sample.queries)
    neighbours, random_vectors = (
        project_to_unit_sphere(rows, sample.longest)
        for rows in (sample.neighbours, sample.strangers)
    )
    rms_distance = math.sqrt(
        ((queries[sample.askers] - neighbours) ** 2).sum(axis=1).mean()
    )
    max_projections = 4 * sample.vector_count.bit_length()
    directions = rng.normal(size=(max_tables, max_projections, queries.shape[1])) / (
        slot_width * max(rms_distance, 1e-3)
    )
    offsets = rng.random((max_tables, max_projections))
    random_indices = rng.integers(
        len(random_vectors), size=(len(queries), RANDOM_SAMPLES_PER_QUERY)
    )
    neighbour_scores = random_scores = 0.0
    best_cost = math.inf
    for projection in range(max_projections):
        query_positions, neighbour_positions, random_positions = (
            points @ directions[:, projection].T + offsets[:, projection]
            for points in (queries, neighbours, random_vectors)
        )
        neighbour_scores = neighbour_scores + _compute_probe_scores(
            query_positions[sample.askers], neighbour_positions
        )
        random_scores = random_scores + _compute_probe_scores(
            query_positions[:, None], random_positions[random_indices]
        )
        thresholds = np.quantile(
            np.minimum.accumulate(neighbour_scores, axis=1),
            recall,
            axis=0,
            method="higher",
        )
        collision_rates = np.array(
            [
                np.searchsorted(np.sort(table, None), thresholds, "right") / table.size
                for table in random_scores.T
            ]
        )
        costs = []
        for num_tables in np.flatnonzero(np.isfinite(thresholds)) + 1:
            subset = np.s_[:num_tables, : projection + 1]
            family = HashFamily(
                directions[subset],
                offsets[subset],
                sample.longest,
                float(thresholds[num_tables - 1]),
            )
            inner_products = (
                num_tables
                * collision_rates[:num_tables, num_tables - 1].mean()
                * sample.vector_count
            )
            bucket_accesses = (
                family.expected_probes()
                + num_tables * sample.vector_count / sample.query_count
            )
            costs.append(inner_products + BUCKET_PROBE_COST * bucket_accesses)
            yield costs[-1], family
        if not costs or min(costs) > 1.5 * best_cost:
            return
        best_cost = min(best_cost, *costs)


def cheapest_family(
    sample: Calibration, recall: float, max_tables: int, seed: int
) -> HashFamily:
    """Tune slot width, projections, tables and score threshold to achieve `recall` on the sample at the lowest cost."""
    rng = np.random.default_rng(seed)
    candidates = (
        entry
        for width in SLOT_WIDTHS
        for entry in _iter_families_with_cost(sample, width, recall, max_tables, rng)
    )
    return min(candidates, key=lambda entry: entry[0])[1]
