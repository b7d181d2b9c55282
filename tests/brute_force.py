"""Brute-force, single-machine reference implementations for verifying the library's results."""

import math
from collections import defaultdict

import numpy as np


def distances(vector, candidates):
    with np.errstate(over="ignore"):
        squared_diffs = np.square(
            np.asarray(candidates, dtype=float) - np.asarray(vector, dtype=float)
        )
        return np.sqrt(np.cumsum(squared_diffs, axis=1)[:, -1])


def find_nearest_neighbors(points, k, queries=None):
    """Map each query ID to its k nearest points as (distance, id) pairs.

    If ``queries`` is omitted, each point is queried against all other points.
    """
    ids = sorted(points)
    vectors = np.array([points[point_id] for point_id in ids], dtype=float)
    neighbors = {}
    for query_id, vector in (points if queries is None else queries).items():
        query_distances = distances(vector, vectors) if ids else np.empty(0)
        ranked = [
            (float(query_distances[i]), ids[i])
            for i in np.argsort(query_distances, kind="stable")[: k + 1]
        ]
        neighbors[query_id] = [
            pair for pair in ranked if queries is not None or pair[1] != query_id
        ][:k]
    return neighbors


def is_finite(features):
    return features is not None and all(
        value is not None and math.isfinite(value) for value in features
    )


def get_minority_points(rows):
    return {
        row["id"]: row["features"]
        for row in rows
        if row["label"] == 1 and is_finite(row["features"])
    }


def class_sizes(rows):
    n_minority = sum(row["label"] == 1 for row in rows)
    return n_minority, len(rows) - n_minority


def rows_per_point(rows, sizing="ceil"):
    """Return the number of synthetic rows to generate for each minority point.

    The result is empty if the imbalance threshold is not met or there are fewer than two points.
    """
    n_minority, n_other = class_sizes(rows)
    ids = sorted(get_minority_points(rows))
    if 10 * n_minority >= 3 * n_other or len(ids) < 2:
        return {}
    if sizing == "exact":
        base_rows, remainder = divmod(n_other - n_minority, len(ids))
        return {point_id: base_rows + (i < remainder) for i, point_id in enumerate(ids)}
    return dict.fromkeys(
        ids, math.ceil((n_other - n_minority) / n_minority) + (sizing == "inclusive")
    )


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def auc(scores, is_positive):
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive, dtype=bool)
    positives = scores[is_positive, None]
    negatives = scores[~is_positive]
    if not positives.size or not negatives.size:
        return None
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))
