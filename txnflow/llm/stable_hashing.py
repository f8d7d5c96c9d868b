"""Multi-probe locality-sensitive hashing (LSH) with 2-stable projections, run within a single task.

In each table, a bucket is the tuple of slots ``floor((a . v + b) / width)`` from several Gaussian projections (Datar
et al., 2004). A near neighbour outside the query's bucket most likely lies across the slot boundaries closest to
the query, so those buckets are probed first (Lv et al., 2007).
"""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_MAX_SLOT = 2.0**52


@dataclass(frozen=True)
class StableHashing:
    """LSH with ``tables`` hash tables, each using ``projections`` slots of size ``width`` and ``probes`` probes."""

    width: float
    tables: int = 16
    projections: int = 12
    probes: int = 64
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids with shape (vectors, tables). Each id also incorporates its table index."""
        return self.located(vectors)[0]

    def located(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket ids and each vector's slots in the first table, a locality-preserving sort key."""
        slots, _, multipliers = self._slots(vectors)
        return slots @ multipliers + np.arange(self.tables), slots[:, 0]

    def probed_buckets(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket ids to probe, with shape (queries, tables, probes).

        Probes are ordered by decreasing success probability, starting with the query's own bucket.
        """
        slots, fractions, multipliers = self._slots(queries)
        nearest_edges = np.argsort(
            np.concatenate([fractions, 1 - fractions], axis=2), axis=2
        )
        deltas = np.concatenate([-multipliers, multipliers])[nearest_edges]
        return (slots @ multipliers + np.arange(self.tables))[
            :, :, None
        ] + deltas @ self.perturbations.T

    @cached_property
    def perturbations(self) -> np.ndarray:
        """A 0/1 matrix of the slot edges each probe crosses, with columns ordered from nearest to farthest edge.

        Perturbation sets are popped from a min-heap by expected squared distance, and their successors are generated
        by the shift and expand operations. Sets that cross both edges of the same slot are skipped.
        """
        count = self.projections
        ranks = np.arange(1, count + 1)
        near_scores = ranks * (ranks + 1) / (4 * (count + 1) * (count + 2))
        expected_scores = np.concatenate(
            [near_scores, (1 - ranks / (count + 1) + near_scores)[::-1]]
        )
        selected = [()]
        heap = [(expected_scores[0], (0,))]
        while heap and len(selected) < self.probes:
            _, edges = heapq.heappop(heap)
            if not any(2 * count - 1 - edge in edges for edge in edges):
                selected.append(edges)
            if (next_edge := edges[-1] + 1) < 2 * count:
                for successor in ((*edges[:-1], next_edge), (*edges, next_edge)):
                    heapq.heappush(
                        heap, (expected_scores[list(successor)].sum(), successor)
                    )
        return np.array(
            [np.isin(np.arange(2 * count), edges) for edges in selected], np.int64
        )

    def _slots(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the slots, fractional offsets within them, and random multipliers that hash slots to a bucket id."""
        rng = np.random.default_rng(self.seed)
        count = self.tables * self.projections
        projected = vectors @ rng.standard_normal(
            (vectors.shape[1], count)
        ) / self.width + rng.random(count)
        projected = (
            np.nan_to_num(projected)
            .clip(-_MAX_SLOT, _MAX_SLOT)
            .reshape(-1, self.tables, self.projections)
        )
        slots = np.floor(projected)
        return (
            slots.astype(np.int64),
            projected - slots,
            rng.integers(1 << 62, size=self.projections) | 1,
        )
