"""M-tree subtrees (Ciaccia, Patella and Zezula, 1997), each sized to fit in a single task.

The inner product is not a metric, so maximum inner product search is reduced to nearest neighbour
search. Each vector x is augmented with the coordinate sqrt(M - |x|^2), where M is the maximum
squared norm, and queries are augmented with 0. The distance from a query q is then
sqrt(|q|^2 + M - 2 q.x), which decreases as the score increases. Distances are used only for
pruning; results are ranked by exact integer scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1
NO_ID = np.iinfo(np.int64).max
# Added to every search radius, relative to the scale of the space, to absorb rounding error.
ROUNDING_TOLERANCE = 1e-5
# Above this fraction of a page's pairs, a dense matrix product is cheaper than selective scoring.
DENSE_FRACTION = 0.125


class VectorSpace(NamedTuple):
    """The dimension (``width``) and maximum squared norm (``ceiling``) of the indexed vectors."""

    width: int
    ceiling: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Append the extra coordinate that maps each vector into the metric space."""
        extra_coord = np.sqrt(np.maximum(self.ceiling - squared_lengths(vectors), 0))
        return np.column_stack([vectors, extra_coord])

    def query_distances(self, sq_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert inner product scores to distances, given the squared norms of the queries."""
        return np.sqrt(np.maximum(sq_norms + self.ceiling - 2.0 * scores, 0))

    def search_radii(self, sq_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return search radii that cover every vector scoring at least ``scores``."""
        return self.query_distances(sq_norms, scores) + ROUNDING_TOLERANCE * np.sqrt(
            sq_norms + self.ceiling
        )


class Page(NamedTuple):
    """A tree node: rows and their ids in a leaf, otherwise routing objects and child pages."""

    is_leaf: bool
    refs: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each lifted point's nearest pivot and the distance to it."""
    # All lifted points have the same norm, so the nearest pivot has the largest inner product.
    nearest = (points @ pivots.T).argmax(axis=1)
    return nearest, np.linalg.norm(points - pivots[nearest], axis=1)


def bulk_load(
    ids: np.ndarray, vectors: np.ndarray, space: VectorSpace, capacity: int
) -> list[Page]:
    """Build pages of at most ``capacity`` entries. The first is the root and has no parent."""
    points, pages = space.lifted(vectors), []
    # Indexed by page: the rows in its subtree and their distances from its routing object.
    subtrees = [(np.arange(len(ids)), np.zeros(len(ids)))]
    for rows, parent_dists in subtrees:
        if len(rows) <= capacity:
            pages.append(
                Page(True, ids[rows], vectors[rows], np.zeros(len(rows)), parent_dists)
            )
            continue
        fanout = min(capacity - 1, math.ceil(2 * len(rows) / capacity))
        pivots = np.linspace(0, len(rows) - 1, fanout).astype(int)
        nearest, distances = nearest_pivots(points[rows], points[rows[pivots]])
        routers = []
        radii = []
        first_child = len(subtrees)
        for pivot_idx in np.unique(nearest):
            cluster = np.flatnonzero(nearest == pivot_idx)
            # Pivots cannot separate identical vectors, so halve any cluster with most of the rows.
            for part in np.array_split(
                cluster, 2 if 2 * len(cluster) > len(rows) else 1
            ):
                routers.append(pivots[pivot_idx])
                radii.append(distances[part].max())
                subtrees.append((rows[part], distances[part]))
        children = np.arange(first_child, len(subtrees))
        pages.append(
            Page(
                False,
                children,
                vectors[rows[routers]],
                np.array(radii),
                parent_dists[routers],
            )
        )
    return pages


class BestFirstSearch:
    """Best-first search of one subtree for a batch of queries, each with its own page queue.

    In each iteration every query dequeues its closest pages, twice as many as in the previous one,
    and queries that dequeue the same page are scored together. Only rows that beat a query's
    (score, id) pair in ``thresholds`` qualify. ``n_products`` counts the inner products computed.
    """

    def __init__(
        self,
        pages: Sequence[Page],
        space: VectorSpace,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: tuple[np.ndarray, np.ndarray],
        k: int,
    ):
        self.pages, self.space, self.k = pages, space, k
        self.query_ids = query_ids
        self.squares = squared_lengths(queries)
        # float64 products are much faster than integer ones, and exact while sums stay below 2^53.
        exact_in_float64 = max(space.ceiling, self.squares.max()) < 2.0**52
        self.queries = queries.astype(np.float64) if exact_in_float64 else queries
        self.bar_scores = thresholds[0].copy()
        self.bar_ids = thresholds[1].copy()
        # Lower bound on the distance from each query to each page's subtree; inf if not queued.
        self.queued = np.full((len(queries), len(pages)), np.inf)
        self.queued[:, 0] = 0
        self.to_route = np.zeros_like(self.queued)
        self.found = np.empty((3, 0), np.int64)
        self.n_products = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, scores and row ids of each query's top ``k``, without self-matches."""
        n_pages = 1
        while True:
            radii = self.space.search_radii(self.squares, self.bar_scores)
            self.queued[self.queued > radii[:, None]] = np.inf
            n_pages = min(n_pages, len(self.pages))
            closest = np.argpartition(self.queued, n_pages - 1, axis=1)[:, :n_pages]
            selected = np.zeros(self.queued.shape, bool)
            np.put_along_axis(selected, closest, True, axis=1)
            selected &= np.isfinite(self.queued)
            if not selected.any():
                return self.query_ids[self.found[0]], self.found[1], self.found[2]
            self.queued[selected] = np.inf
            page_ids = np.flatnonzero(selected.any(axis=0))
            self._keep_best(
                [self._read(i, np.flatnonzero(selected[:, i]), radii) for i in page_ids]
            )
            n_pages *= 2

    def _read(self, page_id: int, active: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Enqueue child pages, or return leaf rows beating the threshold as (query, score, id)."""
        page = self.pages[page_id]
        # The triangle inequality gives a lower bound on the distance from two stored distances.
        lower_bound = (
            np.abs(self.to_route[active, page_id, None] - page.parent_distances)
            - page.radii
        )
        mask = lower_bound <= radii[active, None]
        active = active[mask.any(axis=1)]
        mask = mask[mask.any(axis=1)]
        scores = self._scores(self.queries[active], page.vectors, mask)
        if page.is_leaf:
            mask &= scores >= self.bar_scores[active, None]
        row, entry = np.nonzero(mask)
        query = active[row]
        score = scores[row, entry]
        ref = page.refs[entry]
        if page.is_leaf:
            qualifies = (score > self.bar_scores[query]) | (ref <= self.bar_ids[query])
            return np.stack([query, score, ref])[
                :, qualifies & (ref != self.query_ids[query])
            ]
        self.to_route[query, ref] = self.space.query_distances(
            self.squares[query], score
        )
        self.queued[query, ref] = self.to_route[query, ref] - page.radii[entry]
        return self.found[:, :0]

    def _scores(
        self, queries: np.ndarray, vectors: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Compute inner products for at least the pairs selected by ``mask``."""
        if np.count_nonzero(mask) > DENSE_FRACTION * mask.size:
            self.n_products += mask.size
            return (queries @ vectors.T).astype(np.int64)
        scores, (row, entry) = np.zeros(mask.shape, np.int64), np.nonzero(mask)
        scores[row, entry] = np.einsum("ij,ij->i", queries[row], vectors[entry])
        self.n_products += len(row)
        return scores

    def _keep_best(self, candidates: list[np.ndarray]) -> None:
        merged = np.hstack([self.found, *candidates])
        merged = merged[:, np.lexsort((merged[2], -merged[1], merged[0]))]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
        self.found = merged[:, ranks < self.k]
        query, score, ref = merged[:, ranks == self.k - 1]
        self.bar_scores[query], self.bar_ids[query] = score, ref
