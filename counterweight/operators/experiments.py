"""Evaluate the effect of oversampling on a classifier, always on held-out real rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod

from counterweight.operators.balance import filter_finite_rows, is_minority
from counterweight.operators.classifiers import Learner, with_score
from counterweight.operators.frames import create_small_dataframe, union_all
from counterweight.operators.synthesis import (
    synthesize_per_recipe,
    generate_synthetic_rows,
)
from counterweight.recipe import Recipe
from counterweight.workspace import checkpoint, stage

FOLDS = 5
ARMS = ("plain", "oversampled")


@dataclass(frozen=True)
class Trial:
    """An oversampling recipe with its seed count, synthetic row count and trained model."""

    recipe: Recipe
    n_seeds: int
    n_added: int
    model: Transformer | None


def assign_fold(n_folds: int = FOLDS) -> Column:
    """Return a zero-based fold index derived from the integer ``id`` column."""
    return pmod("id", lit(n_folds)).cast("int")


def filter_trainable_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null label and finite features, and add ``is_positive``."""
    return filter_finite_rows(df.filter("label IS NOT NULL")).withColumn(
        "is_positive", is_minority()
    )


def synthetic_rows_per_fold(
    df: DataFrame, n_features: int, recipe: Recipe, n_folds: int = FOLDS
) -> DataFrame:
    """Oversample per ``held_out_fold``, excluding that fold from counts, seeds and neighbours."""
    train_df = df.withColumn("held_out_fold", explode(lit(list(range(n_folds)))))
    train_df = train_df.filter(col("held_out_fold") != assign_fold(n_folds))
    return generate_synthetic_rows(train_df, n_features, recipe, ["held_out_fold"])


def union_synthetic_rows(train_df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Union the real and synthetic rows, keeping only the columns of ``train_df``."""
    return train_df.unionByName(synthetic_df.select(*train_df.columns))


def cross_validate(
    df: DataFrame,
    n_features: int,
    recipe: Recipe,
    learner: Learner,
    n_folds: int = FOLDS,
) -> tuple[DataFrame, DataFrame]:
    """Run k-fold cross-validation for the 'plain' and 'oversampled' experiment arms.

    Returns each trainable row's ``score`` per arm, and the oversampled arm's ``n_added`` per fold.
    """
    df = filter_trainable_rows(df).withColumn("fold", assign_fold(n_folds))
    # The minority neighbour search leaves most cores idle, so stage the real rows concurrently.
    stage_in_thread = inheritable_thread_target(df.sparkSession)(stage)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stage_in_thread, learner.encode(df), "encoded-rows", parted_by="fold"
        )
        synthetic_df = learner.encode(
            synthetic_rows_per_fold(df, n_features, recipe, n_folds)
        )
        synthetic_df = checkpoint(
            synthetic_df.select("held_out_fold", "is_positive", "inputs")
        )
    df = future.result()
    origins_df = df.selectExpr("fold", "'real' AS origin").union(
        synthetic_df.selectExpr("held_out_fold", "'added'")
    )
    count_rows = origins_df.groupBy("fold", "origin").count().collect()
    counts = Counter({(fold, origin): count for fold, origin, count in count_rows})

    training_sets, train_sizes = [], []
    for fold in range(n_folds):
        real_df = df.filter(col("fold") != fold).select("is_positive", "inputs")
        n_real = sum(counts[other, "real"] for other in range(n_folds) if other != fold)
        training_sets += [
            real_df,
            union_synthetic_rows(
                real_df, synthetic_df.filter(col("held_out_fold") == fold)
            ),
        ]
        train_sizes += [n_real, n_real + counts[fold, "added"]]
    models = learner.fit_all(training_sets, train_sizes)

    def score_fold(fold: int) -> DataFrame:
        held_out_df = df.filter(col("fold") == fold)
        for arm, model in zip(ARMS, models[len(ARMS) * fold :]):
            held_out_df = with_score(model, held_out_df, arm)
        return held_out_df

    scores_df = union_all(map(score_fold, range(n_folds)))
    added_counts = [
        (fold, "oversampled", counts[fold, "added"]) for fold in range(n_folds)
    ]
    return (
        scores_df.unpivot(["id", "fold", "is_positive"], list(ARMS), "arm", "score"),
        create_small_dataframe(
            df.sparkSession, added_counts, "fold int, arm string, n_added long"
        ),
    )


def run_trials(
    train_df: DataFrame, n_features: int, recipes: Sequence[Recipe], learner: Learner
) -> list[Trial]:
    """Train one model per recipe on ``train_df`` plus that recipe's synthetic rows."""
    syntheses = synthesize_per_recipe(train_df, n_features, recipes)
    real_df = checkpoint(learner.encode(train_df))
    n_real = real_df.count()
    models = learner.fit_all(
        [
            union_synthetic_rows(real_df, learner.encode(synthesis.rows))
            for synthesis in syntheses
        ],
        [n_real + synthesis.n_added for synthesis in syntheses],
    )
    return [
        Trial(recipe, synthesis.n_seeds, synthesis.n_added, model)
        for recipe, synthesis, model in zip(recipes, syntheses, models)
    ]
