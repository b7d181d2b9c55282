"""Generate synthetic rows by interpolating between minority points and their nearest neighbours."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    element_at,
    expr,
    lit,
    size,
)

from counterweight.functions.draws import uniform, uniform_int
from counterweight.functions.vectors import interpolate
from counterweight.operators.balance import (
    class_counts,
    minority_points,
    with_oversampling_targets,
)
from counterweight.operators.neighbors import NeighborIndex
from counterweight.operators.ordered import Order, running_sums
from counterweight.operators.skew import repeat_rows
from counterweight.recipe import Recipe
from counterweight.workspace import checkpoint

# Each cumulative step shrinks the remaining distance by a factor of e on average. It falls below
# double precision well before this many steps, so every later row equals the neighbour.
STEPS_TO_ARRIVE = 200


@dataclass(frozen=True)
class SynthesisResult:
    """Lazily evaluated synthetic rows, with counts of points, seeds and added rows.

    Each row has its seed's columns with new ``features``, plus ``round_no``, ``neighbor_id`` and
    ``along``, the interpolation weight from the seed (0) to that neighbour (1).
    """

    rows: DataFrame
    n_points: int
    n_seeds: int
    n_added: int


def generate_synthetic_rows(
    df: DataFrame, n_features: int, recipe: Recipe, by: Sequence[str] = ()
) -> DataFrame:
    """Generate synthetic rows for the labelled ``df``. Groups with a null key are skipped."""
    points = with_oversampling_targets(
        minority_points(df), class_counts(df, by), by, recipe.threshold
    )
    return synthesize(points, n_features, recipe, by).rows


def synthesize(
    points: DataFrame, n_features: int, recipe: Recipe, by: Sequence[str] = ()
) -> SynthesisResult:
    """Generate rows from ``points`` annotated with their group's deficit and creation factor."""
    index = NeighborIndex(
        with_quotas(points, recipe, by), recipe.k, by, ["features"], recipe.stretch
    )
    n_seeds, n_added = (
        index.points.groupBy(*by)
        .agg(
            count("*").alias("n"),
            expr("count_if(quota > 0) seeds"),
            expr("sum(quota) added"),
        )
        .filter("n > 1")
        .selectExpr("coalesce(sum(seeds), 0)", "coalesce(sum(added), 0)")
        .first()
    )
    seeds = index.among_points(col("quota") > 0)
    return SynthesisResult(
        expand_seeds(seeds, n_features, recipe, n_added, by),
        index.size,
        n_seeds,
        n_added,
    )


def synthesize_per_recipe(
    df: DataFrame, n_features: int, recipes: Sequence[Recipe]
) -> list[SynthesisResult]:
    """Apply each recipe to the labelled ``df``, reusing one exact k-NN search at the largest k."""
    counts = checkpoint(class_counts(df))
    max_k = max(recipe.k for recipe in recipes)
    index = NeighborIndex(minority_points(df), max_k, carry=["features"])
    neighbor_lists = checkpoint(index.among_points().filter(size("neighbors") > 0))

    def apply_recipe(recipe: Recipe) -> SynthesisResult:
        points = neighbor_lists.withColumn(
            "neighbors", F.slice("neighbors", 1, recipe.k)
        )
        seeds = with_quotas(
            with_oversampling_targets(points, counts, (), recipe.threshold), recipe
        )
        n_seeds, n_added = seeds.selectExpr(
            "count_if(quota > 0)", "nvl(sum(quota), 0)"
        ).first()
        return SynthesisResult(
            expand_seeds(seeds, n_features, recipe, n_added),
            index.size,
            n_seeds,
            n_added,
        )

    return [apply_recipe(recipe) for recipe in recipes]


def is_seed(fraction: Column | float, seed: int, by: Sequence[str] = ()) -> Column:
    """Return a Bernoulli sampling predicate that depends only on each point's keys and ``seed``."""
    return uniform(seed, "seed", *by, "id") < fraction


def with_quotas(
    points: DataFrame, recipe: Recipe, by: Sequence[str] = (), order: Order = ("id",)
) -> DataFrame:
    """Replace ``deficit`` and ``creation_factor`` with ``quota``, the rows to generate per point.

    Non-seeds get 0. With exact sizing, the first seeds in ``order`` each get one remainder row.
    """
    passthrough_cols = [
        name for name in points.columns if name not in ("deficit", "creation_factor")
    ]
    points = points.withColumn(
        "seeds", is_seed(recipe.fraction, recipe.seed, by).cast("int")
    )
    if recipe.sizing == "exact":
        points = running_sums(points, by, order, "seeds")
        quota_expr = (
            "deficit div seeds_total + int(seeds_so_far <= deficit % seeds_total)"
        )
    else:
        quota_expr = (
            "creation_factor + 1" if recipe.sizing == "inclusive" else "creation_factor"
        )
    return points.selectExpr(
        *passthrough_cols, f"if(seeds = 1, {quota_expr}, 0) AS quota"
    )


def sample_neighbor_rank(seed: int, *keys: Column | str) -> Column:
    """Sample a 1-based rank uniformly from the row's ``neighbors``."""
    return (uniform_int(size("neighbors"), seed, "neighbor", *keys) + 1).cast("int")


def expand_seeds(
    seeds: DataFrame,
    n_features: int,
    recipe: Recipe,
    expected_rows: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Expand each seed into ``quota`` synthetic rows. Its ``neighbors`` must include features."""
    keys = [*by, "id"]
    passthrough_cols = [
        name for name in seeds.columns if name not in ("features", "quota", "neighbors")
    ]
    seeds = seeds.filter(size("neighbors") > 0)
    if recipe.neighbor_draw == "per_seed":
        seeds = seeds.withColumn(
            "neighbors",
            F.slice("neighbors", sample_neighbor_rank(recipe.seed, *keys), 1),
        )

    if recipe.interpolation == "cumulative":
        seeds = seeds.withColumn("_way_left", _way_left(recipe.seed, keys))
        weight = expr(
            f"if(round_no > {STEPS_TO_ARRIVE}, 1D, 1 - _way_left[int(round_no)])"
        )
    else:
        weight = uniform(recipe.seed, "along", *keys, "round_no")

    neighbor = element_at(
        "neighbors", sample_neighbor_rank(recipe.seed, *keys, "round_no")
    )
    return (
        repeat_rows(seeds, "quota", "round_no", expected_rows)
        .withColumns({"_neighbor": neighbor, "along": weight})
        .select(
            *passthrough_cols,
            col("round_no").cast("int"),
            col("_neighbor.id").alias("neighbor_id"),
            "along",
            interpolate("features", "_neighbor.features", "along", n_features).alias(
                "features"
            ),
        )
    )


def union_real_rows(synthetic_df: DataFrame, real_df: DataFrame) -> DataFrame:
    """Union ``real_df`` (with ``round_no`` 0 and a null neighbour) and ``synthetic_df``."""
    return real_df.withColumn("round_no", lit(0)).unionByName(
        synthetic_df, allowMissingColumns=True
    )


def _way_left(seed: int, keys: Sequence[str]) -> Column:
    """Build an array of the remaining fraction of the distance to the neighbour, indexed by step."""

    def append_step(acc: Column, round_no: Column) -> Column:
        step_fraction = uniform(seed, "along", *keys, round_no)
        return array_append(acc, element_at(acc, -1) * (1 - step_fraction))

    steps = expr(f"sequence(1L, least(quota, {STEPS_TO_ARRIVE}))")
    return aggregate(steps, array(lit(1.0)), append_step)
