"""Task-local k-NN search of one bounded cell for one bounded tile of probes (query points).

A matrix product prunes nearly all pairs. Exact distances are computed only for the rest, summing
in feature order so that they are bit-identical to the naive Euclidean formula.
"""

from __future__ import annotations

import numpy as np

from counterweight.operators.neighbors.split_tree import (
    ROUNDING_TOLERANCE,
    UNDERFLOW_TOLERANCE,
    ForestTraversal,
    Forest,
    grow_tree,
    positions_by_value,
    tolerates_overflow,
)

LEAF_ROWS = 512
BLOCK_ROWS = 512


def nearest_in_cell(
    probes: np.ndarray,
    points: np.ndarray,
    k: int,
    radii: np.ndarray,
    own: np.ndarray,
    stretch: float = 1.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each probe's ``k`` nearest points, nearest first.

    Ties are broken by lowest index. Each probe excludes points beyond its search radius and the
    point at its ``own`` index. Unfilled slots hold the sentinel index ``len(points)``.
    """
    top_k = _NeighborCandidates(probes, points, min(k, len(points)), radii, own)
    candidate_indices = _first_copy_indices(points, k + 1)
    if len(candidate_indices) <= LEAF_ROWS:
        top_k.offer(np.arange(len(probes)), candidate_indices)
        return top_k.positions, top_k.distances

    candidates = points[candidate_indices]
    forest = Forest.of(
        [grow_tree(candidates, _tiebreak_values(candidates), max(LEAF_ROWS, 8 * k))]
    )
    candidate_leaves, _ = _start_traversal(forest, candidates).home()
    indices_by_leaf = {
        leaf: candidate_indices[idx]
        for leaf, idx in positions_by_value(candidate_leaves)
    }
    traversal = _start_traversal(forest, probes)
    home_leaves, _ = traversal.home()
    for leaf, rows in positions_by_value(home_leaves):
        if leaf in indices_by_leaf:
            top_k.offer(rows, indices_by_leaf[leaf])

    probe_indices, leaves = traversal.reach(top_k.radii / stretch)
    is_other_leaf = leaves != home_leaves[probe_indices]
    probe_indices = probe_indices[is_other_leaf]
    for leaf, pair_indices in positions_by_value(leaves[is_other_leaf]):
        if leaf in indices_by_leaf:
            top_k.offer(probe_indices[pair_indices], indices_by_leaf[leaf])
    return top_k.positions, top_k.distances


class _NeighborCandidates:
    """Running top-k neighbors and current search radius for each probe."""

    def __init__(
        self,
        probes: np.ndarray,
        points: np.ndarray,
        k: int,
        radii: np.ndarray,
        own: np.ndarray,
    ):
        self._probes = probes
        self._points = points
        self._k = k
        self._own = own
        self.radii = radii.copy()
        self.positions = np.full((len(probes), k), len(points))
        self.distances = np.full((len(probes), k), np.inf)

    @tolerates_overflow
    def offer(self, rows: np.ndarray, point_indices: np.ndarray) -> None:
        """Update the top k of the probes at ``rows`` with the candidates at ``point_indices``."""
        center = self._points[point_indices[0]]
        centered_points = self._points[point_indices] - center
        weights = np.column_stack(
            [-2 * centered_points, _squared_norm_lower_bounds(centered_points)]
        ).T
        for start in range(0, len(rows), BLOCK_ROWS):
            block = rows[start : start + BLOCK_ROWS]
            centered_probes = self._probes[block] - center
            # A score plus the probe's squared norm is a lower bound on the squared distance.
            scores = np.column_stack([centered_probes, np.ones(len(block))]) @ weights
            self._bound_open_radii(block, point_indices, scores)
            upper_bounds = np.square(self.radii[block] + UNDERFLOW_TOLERANCE) * (
                1 + ROUNDING_TOLERANCE
            )
            is_pruned = (
                scores
                > (upper_bounds - _squared_norm_lower_bounds(centered_probes))[:, None]
            )
            probe_offsets, point_offsets = np.divmod(
                np.flatnonzero(~is_pruned), len(point_indices)
            )
            self._admit(block[probe_offsets], point_indices[point_offsets])

    def _bound_open_radii(
        self, block: np.ndarray, point_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        """Replace infinite search radii with an upper bound on the k-th distance, if possible.

        Any k + 1 points give such a bound, even if one of them is the probe itself.
        """
        unbounded = np.flatnonzero(np.isinf(self.radii[block]))
        if len(unbounded) and len(point_indices) > self._k:
            best_candidates = np.argpartition(scores[unbounded], self._k, axis=1)[
                :, : self._k + 1
            ]
            rows = block[unbounded]
            distances = self._measure(
                np.repeat(rows, self._k + 1), point_indices[best_candidates.ravel()]
            )
            self.radii[rows] = distances.reshape(best_candidates.shape).max(axis=1)

    def _admit(self, rows: np.ndarray, point_indices: np.ndarray) -> None:
        distances = self._measure(rows, point_indices)
        is_eligible = (distances <= self.radii[rows]) & (
            point_indices != self._own[rows]
        )
        if not is_eligible.any():
            return
        affected_rows = np.unique(rows[is_eligible])
        rows = np.concatenate([rows[is_eligible], np.repeat(affected_rows, self._k)])
        point_indices = np.concatenate(
            [point_indices[is_eligible], self.positions[affected_rows].ravel()]
        )
        distances = np.concatenate(
            [distances[is_eligible], self.distances[affected_rows].ravel()]
        )
        order = np.lexsort((point_indices, distances, rows))
        top_k = order[
            np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(self._k)
        ]
        self.positions[affected_rows], self.distances[affected_rows] = (
            point_indices[top_k],
            distances[top_k],
        )
        self.radii[affected_rows] = np.minimum(
            self.radii[affected_rows], self.distances[affected_rows, -1]
        )

    def _measure(self, rows: np.ndarray, point_indices: np.ndarray) -> np.ndarray:
        squared_diffs = np.square(self._probes[rows] - self._points[point_indices])
        return np.sqrt(np.cumsum(squared_diffs, axis=1)[:, -1])


def _first_copy_indices(points: np.ndarray, copies: int) -> np.ndarray:
    """Return the indices of the first ``copies`` occurrences of each distinct point."""
    as_bytes = np.ascontiguousarray(points).view(f"S{points[0].nbytes}").ravel()
    order = np.argsort(as_bytes, kind="stable")
    excess_duplicates = order[copies:][
        as_bytes[order[copies:]] == as_bytes[order[:-copies]]
    ]
    return np.delete(np.arange(len(points)), excess_duplicates)


def _squared_norm_lower_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return squared norms reduced by more than the maximum rounding error, or NaN on overflow."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    return np.where(
        np.isfinite(4 * squared_norms), squared_norms * (1 - ROUNDING_TOLERANCE), np.nan
    )


def _tiebreak_values(vectors: np.ndarray) -> np.ndarray:
    return np.linspace(0.0, 1.0, len(vectors))


def _start_traversal(forest: Forest, vectors: np.ndarray) -> ForestTraversal:
    return ForestTraversal(
        forest, np.zeros(len(vectors), dtype=int), vectors, _tiebreak_values(vectors)
    )
