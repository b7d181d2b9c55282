"""Invariants that synthetic rows must satisfy regardless of the random draws."""

import numpy as np

from counterweight.recipe import EVEN
from tests import brute_force


def collect_synthetic_rows(df, id_col, neighbor_col="neighbor_id"):
    renamed = df.withColumnsRenamed({id_col: "id", neighbor_col: "neighbor_id"})
    return [row.asDict() for row in renamed.filter("round_no > 0").collect()]


def assert_on_segments(synthetic, points, seeds=None):
    for row in synthetic:
        start = np.array((seeds or points)[row["id"]])
        end = np.array(points[row["neighbor_id"]])
        assert 0 <= row["along"] <= 1
        assert row["features"] == (start + row["along"] * (end - start)).tolist()


def assert_follow_recipe(synthetic, rows, recipe=EVEN):
    """Check the row count per seed and that each row lies on a segment to a true neighbor."""
    expected_counts = brute_force.rows_per_point(rows, recipe.sizing)
    by_seed = brute_force.group_by(synthetic, "id")
    assert by_seed.keys() <= expected_counts.keys()
    assert by_seed.keys() == expected_counts.keys() or recipe.fraction < 1

    points = brute_force.get_minority_points(rows)
    neighbor_lists = brute_force.find_nearest_neighbors(points, recipe.k)
    assert_on_segments(synthetic, points)
    for seed, seed_rows in by_seed.items():
        seed_rows.sort(key=lambda row: row["round_no"])
        assert [row["round_no"] for row in seed_rows] == list(
            range(1, expected_counts[seed] + 1)
        )
        neighbors = {row["neighbor_id"] for row in seed_rows}
        assert neighbors <= {key for _, key in neighbor_lists[seed]}
        assert len(neighbors) == 1 or recipe.neighbor_draw == "per_row"
        fractions = [row["along"] for row in seed_rows]
        if recipe.interpolation == "cumulative":
            assert fractions == sorted(fractions)
        else:
            assert len(set(fractions)) == len(fractions) and max(fractions) < 1


def assert_groups_follow_recipe(synthetic, rows, key, get_recipe=lambda group: EVEN):
    synthetic = brute_force.group_by(synthetic, key)
    rows = brute_force.group_by(rows, key)
    rows.pop(None, None)
    assert synthetic.keys() <= rows.keys()
    for group, members in rows.items():
        assert_follow_recipe(synthetic[group], members, get_recipe(group))


def assert_uniform(values):
    """Check uniformity with a Kolmogorov-Smirnov test at a significance level of about 1e-6."""
    deviations = np.sort(values) - (np.arange(len(values)) + 0.5) / len(values)
    assert np.abs(deviations).max() < 2.7 / np.sqrt(len(values))


def assert_binomial(count, trials, probability):
    assert abs(count - trials * probability) <= 5 * np.sqrt(
        trials * probability * (1 - probability)
    )
