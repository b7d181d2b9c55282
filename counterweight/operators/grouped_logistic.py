"""Fit one logistic regression per group, for any number of groups of any size.

MLlib fits one model at a time, and a grouped UDF would load an entire group into one task. Instead,
all groups run Newton's method together: each pass partially aggregates the per-group gradient and
Hessian before the shuffle, and only those small aggregates are sent to the solver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, expr, lit, pandas_udf

from counterweight.functions.vectors import signed_log_sql
from counterweight.operators.skew import SideTable
from counterweight.workspace import checkpoint

# L2 regularization keeps steps finite when a group's classes are separable or a feature is constant.
RIDGE = 1.0
INTERCEPT_RIDGE = 1e-6
TOLERANCE = 1e-3
# Ignore loss increases small enough to be caused by floating-point summation order.
LOSS_TOLERANCE = 1e-9


def fit_per_group(
    df: DataFrame, group_cols: Sequence[str], n_features: int, max_passes: int = 200
) -> SideTable:
    """Fit each group's ``weights`` (intercept first) on ``features`` and ``is_positive``.

    Backtracking halves a step until it no longer increases the group's loss, which ensures
    convergence. Converged groups are excluded from subsequent passes.

    Raises:
        RuntimeError: if any group has not converged after ``max_passes`` passes over the data.
    """
    inputs = _input_names(n_features)
    df = checkpoint(
        _with_inputs(df, n_features).selectExpr(
            *group_cols, *inputs, "double(is_positive) AS y"
        )
    )
    gradient_sql = ", ".join(f"sum((y - score) * {x})" for x in inputs)
    hessian_sql = ", ".join(
        f"sum(score * (1 - score) * {a} * {b})"
        for a, b in combinations_with_replacement(inputs, 2)
    )
    aggs = (
        expr("sum(greatest(logit, 0) + log1p(exp(-abs(logit))) - y * logit) AS misfit"),
        expr(f"array({gradient_sql}) AS gradient"),
        expr(f"array({hessian_sql}) AS curvature"),
    )
    step_udf = pandas_udf(
        _newton_step, "weights array<double>, step array<double>, loss double"
    )
    update = step_udf("weights", "step", "loss", "misfit", "gradient", "curvature")

    zeros = array_repeat(lit(0.0), n_features + 1)
    initial_state = {"weights": zeros, "step": zeros, "loss": lit(np.inf)}
    models = SideTable(df.select(*group_cols).distinct().withColumns(initial_state))
    for _ in range(max_passes):
        active_df = models.for_join().where("step IS NOT NULL")
        stats_df = (
            _with_score(df.join(active_df, list(group_cols)), n_features)
            .groupBy(*group_cols)
            .agg(*aggs)
        )
        updated_df = stats_df.join(active_df, list(group_cols)).select(
            *group_cols, update.alias("moved")
        )
        converged_df = models.frame.where("step IS NULL")
        models = SideTable(
            updated_df.select(*group_cols, "moved.*").unionByName(converged_df)
        )
        if models.frame.where("step IS NOT NULL").isEmpty():
            return models
    raise RuntimeError(
        f"some groups' models have not converged after {max_passes} passes"
    )


def score_per_group(
    models: SideTable, df: DataFrame, group_cols: Sequence[str], n_features: int
) -> DataFrame:
    """Add each row's ``score`` from its group's model, or null if the group has no model."""
    joined_df = _with_inputs(df, n_features).join(
        models.for_join(), list(group_cols), "left"
    )
    return _with_score(joined_df, n_features).select(*df.columns, "score")


def _input_names(n_features: int) -> list[str]:
    return [f"_x{i}" for i in range(n_features + 1)]


def _with_inputs(df: DataFrame, n_features: int) -> DataFrame:
    """Add an intercept column and the same signed-log features as the default classifier uses."""
    return df.selectExpr(
        "*",
        "1D AS _x0",
        *(f"{signed_log_sql('features', i)} AS _x{i + 1}" for i in range(n_features)),
    )


def _with_score(df: DataFrame, n_features: int) -> DataFrame:
    logit_sql = " + ".join(
        f"weights[{i}] * {x}" for i, x in enumerate(_input_names(n_features))
    )
    return df.selectExpr("*", f"{logit_sql} AS logit", "1 / (1 + exp(-logit)) AS score")


def _newton_step(
    weights: pd.Series,
    steps: pd.Series,
    losses: pd.Series,
    misfits: pd.Series,
    gradients: pd.Series,
    curvatures: pd.Series,
) -> pd.DataFrame:
    """Take a Newton step for each group, or halve the previous step if it increased the loss.

    ``steps`` are the updates that produced ``weights``, and ``losses`` are the losses before those
    updates. Converged groups get a null step.
    """
    coefs = np.stack(weights)
    prev_steps = np.stack(steps)
    n_groups, n_coefs = coefs.shape
    ridge = np.array([INTERCEPT_RIDGE] + [RIDGE] * (n_coefs - 1))
    new_losses = misfits.to_numpy() + np.square(coefs) @ ridge / 2
    accepted = new_losses <= losses.to_numpy() * (1 + LOSS_TOLERANCE)

    rows, columns = np.triu_indices(n_coefs)
    hessians = np.zeros((n_groups, n_coefs, n_coefs))
    hessians[:, rows, columns] = hessians[:, columns, rows] = np.stack(curvatures)
    penalized_grads = np.stack(gradients) - ridge * coefs
    newton_steps = np.linalg.solve(
        hessians + np.diag(ridge), penalized_grads[..., None]
    )[..., 0]
    converged = accepted & (np.abs(newton_steps).max(axis=1) <= TOLERANCE)
    next_steps = np.where(accepted[:, None], newton_steps, prev_steps / 2)
    return pd.DataFrame(
        {
            "weights": list(
                np.where(accepted[:, None], coefs, coefs - prev_steps) + next_steps
            ),
            "step": [
                None if done else step for step, done in zip(next_steps, converged)
            ],
            "loss": np.where(accepted, new_losses, losses),
        }
    )
