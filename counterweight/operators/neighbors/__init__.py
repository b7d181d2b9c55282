"""Nearest-neighbor search."""

from counterweight.operators.neighbors.search import (
    NeighborIndex,
    kth_distance,
    nearest_neighbors,
    neighbor_pairs,
)

__all__ = ["NeighborIndex", "kth_distance", "nearest_neighbors", "neighbor_pairs"]
