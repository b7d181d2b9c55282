"""Spatial partitioning trees built from median splits along principal directions.

A tree supports two queries for a vector: finding the leaf that contains it, and finding the
leaves within a given radius. Every bound is padded by more than its rounding error, so a radius
query never misses a leaf that contains a point within the radius.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

MAX_DIRECTIONS = 24
ROWS_PER_BASIS = 1_024
ROWS_PER_MEDIAN = 256

# Bounds are padded relative to vector magnitude, plus an absolute term for underflow when squaring.
ROUNDING_TOLERANCE = 1e-10
UNDERFLOW_TOLERANCE = 1e-150

# Rows that no direction separates are split on a random tiebreaker (`lots`), stored after their
# coordinates. Such a split gives no distance bound, so radius queries always visit both children.
TIEBREAK_AXIS = -1

# A node's children are stored at offsets `child` and `child + 1` from the tree's root; a leaf has
# child 0. `low` and `high` are the node's own bounds along its split axis.
NODE_DTYPE = np.dtype(
    [("axis", "i4"), ("child", "i4"), ("cut", "f8"), ("low", "f8"), ("high", "f8")]
)


def tolerates_overflow(function: Callable) -> Callable:
    """Suppress NumPy warnings in code where an infinite or NaN bound only disables pruning."""

    @functools.wraps(function)
    def wrapper(*args, **kwargs):
        with np.errstate(all="ignore"):
            return function(*args, **kwargs)

    return wrapper


class SplitTree(NamedTuple):
    """A tree of splits in the coordinates ``(vector - center) @ basis`` (orthonormal basis)."""

    center: np.ndarray
    basis: np.ndarray
    nodes: np.ndarray

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each field for storage in a binary column."""
        return {name: values.tobytes() for name, values in self._asdict().items()}

    @classmethod
    def from_bytes(cls, center: bytes, basis: bytes, nodes: bytes) -> SplitTree:
        """Deserialize a tree from the output of :meth:`to_bytes`."""
        origin = np.frombuffer(center)
        directions = np.frombuffer(basis).reshape(len(origin), -1)
        return cls(origin, directions, np.frombuffer(nodes, NODE_DTYPE))


@tolerates_overflow
def grow_tree(vectors: np.ndarray, lots: np.ndarray, leaf_rows: float) -> SplitTree:
    """Build a tree by splitting ``vectors`` until each leaf has at most ``leaf_rows`` rows."""
    center, basis = _principal_directions(_strided_sample(vectors, ROWS_PER_BASIS))
    coordinates = np.column_stack([np.nan_to_num((vectors - center) @ basis), lots])
    unbounded = np.full(coordinates.shape[1], np.inf)
    leaf = (0, 0, 0.0, 0.0, 0.0)
    nodes = [leaf]
    stack = [(0, np.arange(len(vectors)), -unbounded, unbounded)]
    while stack:
        node, indices, low, high = stack.pop()
        fits_in_leaf = len(indices) <= leaf_rows
        split = (
            None
            if fits_in_leaf
            else _median_split(coordinates[_strided_sample(indices, ROWS_PER_MEDIAN)])
        )
        if split is None:
            continue
        axis, threshold = split
        child = len(nodes)
        nodes[node] = (axis, child, threshold, low[axis], high[axis])
        nodes += [leaf, leaf]
        is_right = coordinates[indices, axis] > threshold
        left_high, right_low = high.copy(), low.copy()
        left_high[axis] = right_low[axis] = threshold
        stack.append((child, indices[~is_right], low, left_high))
        stack.append((child + 1, indices[is_right], right_low, high))
    return SplitTree(center, basis, np.array(nodes, dtype=NODE_DTYPE))


class Forest(NamedTuple):
    """Multiple trees packed into shared arrays, so a batch of rows can traverse them at once."""

    centers: np.ndarray
    bases: np.ndarray
    roots: np.ndarray
    nodes: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[SplitTree]) -> Forest:
        """Build a forest from one or more ``trees``."""
        centers, bases, nodes = zip(*trees)
        roots = np.cumsum([0, *map(len, nodes[:-1])])
        return cls(np.stack(centers), np.stack(bases), roots, np.concatenate(nodes))


class ForestTraversal:
    """Batched traversal of ``forest``, where ``tree_indices`` selects the tree for each vector."""

    @tolerates_overflow
    def __init__(
        self,
        forest: Forest,
        tree_indices: np.ndarray,
        vectors: np.ndarray,
        lots: np.ndarray,
    ):
        self._nodes = forest.nodes
        self._roots = forest.roots[tree_indices]
        self._coordinates = np.empty((len(vectors), forest.bases[0].shape[1] + 1))
        self._coordinates[:, TIEBREAK_AXIS] = lots
        self._slack = np.empty(len(vectors))
        for tree, rows in positions_by_value(tree_indices):
            centered = vectors[rows] - forest.centers[tree]
            self._coordinates[rows, :TIEBREAK_AXIS] = np.nan_to_num(
                centered @ forest.bases[tree]
            )
            self._slack[rows] = (
                ROUNDING_TOLERANCE * np.linalg.norm(centered, axis=1)
                + UNDERFLOW_TOLERANCE
            )

    @tolerates_overflow
    def home(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's leaf and a strict lower bound on its distance to any other leaf."""
        leaves = np.zeros(len(self._roots), dtype=np.int32)
        margins = np.full(len(leaves), np.inf)
        rows = np.arange(len(leaves))
        while len(rows):
            nodes = self._nodes.take(self._roots[rows] + leaves[rows])
            internal = np.flatnonzero(nodes["child"])
            rows, nodes = rows[internal], nodes.take(internal)
            offsets = self._coordinates[rows, nodes["axis"]] - nodes["cut"]
            split_dists = np.where(nodes["axis"] == TIEBREAK_AXIS, 0.0, np.abs(offsets))
            margins[rows] = np.minimum(margins[rows], split_dists)
            leaves[rows] = nodes["child"] + (offsets > 0)
        return leaves, np.fmax(margins * (1 - ROUNDING_TOLERANCE) - self._slack, -1.0)

    @tolerates_overflow
    def reach(self, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, leaf) pairs where the leaf is within the row's search radius."""
        sq_radii = np.square(radii * (1 + ROUNDING_TOLERANCE) + self._slack)
        rows = np.arange(len(radii))
        node_indices = np.zeros(len(rows), dtype=np.int32)
        sq_dists = np.zeros(len(rows))
        found_rows = [rows[:0]]
        found_leaves = [node_indices[:0]]
        while len(rows):
            nodes = self._nodes.take(self._roots[rows] + node_indices)
            is_leaf = nodes["child"] == 0
            found_rows.append(rows[is_leaf])
            found_leaves.append(node_indices[is_leaf])
            internal = np.flatnonzero(~is_leaf)
            rows = rows[internal]
            nodes = nodes.take(internal)
            sq_dists = sq_dists[internal]

            # `sq_dists` is the squared distance to the node's bounding box. For the far child,
            # replace this axis's contribution with the squared distance to the split plane.
            values = self._coordinates[rows, nodes["axis"]]
            box_offsets = values - np.clip(values, nodes["low"], nodes["high"])
            deltas = np.square(values - nodes["cut"]) - np.square(box_offsets)
            far_sq_dists = sq_dists + np.where(
                nodes["axis"] == TIEBREAK_AXIS, 0.0, deltas
            )
            visit_far = np.flatnonzero(~(far_sq_dists > sq_radii[rows]))
            is_right = values > nodes["cut"]
            node_indices = np.concatenate(
                [nodes["child"] + is_right, (nodes["child"] + ~is_right)[visit_far]]
            )
            rows = np.concatenate([rows, rows[visit_far]])
            sq_dists = np.concatenate([sq_dists, far_sq_dists[visit_far]])
        return np.concatenate(found_rows), np.concatenate(found_leaves)


def positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value and the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    for positions in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
        if len(positions):
            yield int(values[positions[0]]), positions


def _strided_sample(rows: np.ndarray, target_size: int) -> np.ndarray:
    return rows[:: max(1, len(rows) // target_size)]


def _principal_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the median and the top principal directions, scaling down outliers first."""
    center = np.sort(vectors, axis=0)[len(vectors) // 2]
    centered = np.nan_to_num(vectors - center)
    norms = np.abs(centered).max(axis=1)
    clip_norm = max(np.quantile(norms, 0.9, method="lower"), UNDERFLOW_TOLERANCE)
    scaled = centered / np.maximum(norms, clip_norm)[:, None]
    directions = np.linalg.eigh(scaled.T @ scaled).eigenvectors
    return center, np.ascontiguousarray(directions[:, -MAX_DIRECTIONS:])


def _median_split(coordinates: np.ndarray) -> tuple[int, float] | None:
    """Return an (axis, threshold) with at least an eighth of the rows on each side, or None."""
    sorted_coords = np.sort(coordinates, axis=0)
    n_trim = len(sorted_coords) // 8
    spread = sorted_coords[-1 - n_trim] - sorted_coords[n_trim]
    if not spread.any():
        return None
    axis = (
        int(np.argmax(spread[:TIEBREAK_AXIS]))
        if spread[:TIEBREAK_AXIS].any()
        else TIEBREAK_AXIS
    )
    values = sorted_coords[:, axis]
    candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
    split_index = candidates[np.argmin(np.abs(candidates - len(values) / 2))]
    lower = values[split_index - 1]
    upper = values[split_index]
    midpoint = lower / 2 + upper / 2
    return axis, midpoint if lower <= midpoint < upper else lower
