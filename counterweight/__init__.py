"""Rebalance class-imbalanced training data on Apache Spark."""

import sys

from pyspark import cloudpickle

from counterweight.operators.neighbors import (
    NeighborIndex,
    nearest_neighbors,
    neighbor_pairs,
)
from counterweight.operators.prepare import TrainingTable, prepare
from counterweight.operators.rebalance import Rebalanced, oversample, rebalance
from counterweight.recipe import BALANCED, CONVERGING, EVEN, Recipe
from counterweight.session import build_session

# Pickle the few executor-side functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "BALANCED",
    "CONVERGING",
    "EVEN",
    "NeighborIndex",
    "Rebalanced",
    "Recipe",
    "TrainingTable",
    "build_session",
    "nearest_neighbors",
    "neighbor_pairs",
    "oversample",
    "prepare",
    "rebalance",
]
