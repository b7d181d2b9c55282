"""Distance statistics over all pairs of points, not just nearest neighbours."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from counterweight.functions.draws import uniform_int
from counterweight.functions.vectors import distance
from counterweight.operators.neighbors.split_tree import (
    UNDERFLOW_TOLERANCE,
    tolerates_overflow,
)
from counterweight.operators.ordered import with_row_number, value_at_rank, value_ranks
from counterweight.operators.skew import MAX_TASKS, lookup
from counterweight.operators.tiles import Tiles, to_matrix
from counterweight.workspace import checkpoint

SMALLEST_BLOCK = 500
LARGEST_BLOCK = 32_768
PAIRS_IN_CACHE = 65_536
# Matrix multiplication loses precision when the distance between two vectors is less than this
# fraction of their distance from the origin.
CLOSE_PAIR_RATIO = 1 / 256
# Approximate cost of recomputing one pair individually, relative to one pair in a full matrix.
RECOMPUTED_PAIR_COST = 8
EPSILON = float(np.finfo(float).eps)
DISTANCE_STATS_SCHEMA = "vector_no long, least double, total double, most double"
# Probability that any estimated quantile exceeds the requested rank error.
FAILURE_PROBABILITY = 1e-6


def distance_profile(points: DataFrame) -> DataFrame:
    """Return ``n_others``, ``min_distance``, ``mean_distance`` and ``max_distance`` for each point.

    An exact mean requires all pairwise distances, so the cost is quadratic in the number of
    distinct vectors. Pairs are never materialized as rows: vectors are grouped into blocks, each
    block pair is processed once, and each task returns only three partial aggregates per vector.

    Most distances use matrix multiplication. Close pairs and candidates for a point's minimum or
    maximum are computed feature by feature, so they are bit-identical to the direct formula.
    """
    points = checkpoint(points.select("id", "features"))
    distinct_df = checkpoint(
        points.groupBy("features")
        .agg(F.count("*").alias("copies"))
        .withColumn("vector_no", monotonically_increasing_id())
    )
    n_vectors, n_points = distinct_df.selectExpr(
        "count(*)", "coalesce(sum(copies), 0)"
    ).first()
    stats_df = (
        _block_pairs(distinct_df, n_vectors)
        .apply(_compute_tile_stats, StructType.fromDDL(DISTANCE_STATS_SCHEMA))
        .groupBy("vector_no")
        .agg(
            expr("min(least) AS least"),
            expr("sum(total) AS total"),
            expr("max(most) AS most"),
        )
    )
    profiles = distinct_df.join(stats_df, "vector_no").withColumn(
        "n_others", lit(n_points - 1)
    )
    return lookup(points, profiles, ["features"], ["id"]).selectExpr(
        "id",
        "bigint(n_others) AS n_others",
        "CASE WHEN copies > 1 THEN 0 WHEN n_others > 0 THEN least END AS min_distance",
        "try_divide(total, n_others) AS mean_distance",
        "if(n_others > 0, most, NULL) AS max_distance",
    )


def distance_quantiles(
    points: DataFrame, percentiles: Sequence[int], rank_error: float, seed: int = 1
) -> DataFrame:
    """Return ``n_pairs`` and the estimated pairwise distance quantile for each ``quantile_pct``.

    Pairs are sampled independently and uniformly. By the Dvoretzky-Kiefer-Wolfowitz inequality, the
    sample size needed to stay within ``rank_error`` is independent of the number of points.
    ``n_pairs`` is a decimal because it overflows 64 bits at about 4.3 billion points.
    """
    indexed_df = checkpoint(
        with_row_number(points.select("id", "features"), ["id"], "place").drop("id")
    )
    count = indexed_df.count()
    n_samples = (
        math.ceil(math.log(2 / FAILURE_PROBABILITY) / (2 * rank_error**2))
        if count > 1
        else 0
    )
    idx_a = uniform_int(count, seed, "one point", "id") + 1
    idx_b = uniform_int(count - 1, seed, "other point", "id") + 1
    sampled_df = (
        points.sparkSession.range(n_samples)
        .select(
            idx_a.alias("one"), (idx_b + (idx_b >= idx_a).cast("int")).alias("other")
        )
        .join(indexed_df.toDF("start", "one"), "one")
        .join(indexed_df.toDF("end", "other"), "other")
        .select(distance("start", "end").alias("distance"))
    )
    rank = expr("(quantile_pct * n_total + 99) div 100")
    return (
        value_ranks(sampled_df, (), "distance")
        .withColumn("quantile_pct", explode(lit(list(percentiles))))
        .groupBy("quantile_pct")
        .agg(
            expr(f"cast({math.comb(count, 2)} AS DECIMAL(38)) AS n_pairs"),
            value_at_rank("distance", rank).alias("distance"),
        )
    )


def _block_pairs(vectors: DataFrame, count: int) -> Tiles:
    """Build one tile per pair of distinct blocks, plus one containing only the last block.

    Within-block distances are computed in the tile where ``high`` is the next block's id,
    so only the last block has to be shuffled an extra time.
    """
    spark = vectors.sparkSession
    target_blocks = math.isqrt(4 * spark.sparkContext.defaultParallelism)
    n_blocks = max(
        1, math.ceil(count / LARGEST_BLOCK), min(count // SMALLEST_BLOCK, target_blocks)
    )
    block_id = expr(f"int(pmod(xxhash64(features), {n_blocks}))")
    lower = vectors.withColumn("low", block_id)
    upper = vectors.withColumn("high", block_id)
    later_blocks = f"sequence(low + 1, greatest(low + 1, {n_blocks - 1}))"
    return Tiles(
        lower.selectExpr("*", f"explode({later_blocks}) AS high"),
        upper.filter("high > 0").selectExpr(
            "*", "explode(sequence(0, high - 1)) AS low"
        ),
        ["low", "high"],
        min(math.comb(n_blocks + 1, 2), MAX_TASKS),
    )


class _Block(NamedTuple):
    """Distinct vectors with their occurrence counts and running min, sum and max distances."""

    vectors: np.ndarray
    copies: np.ndarray
    least: np.ndarray
    total: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Block:
        vectors = to_matrix(rows["features"])
        copies = rows["copies"].to_numpy().astype(float)
        return cls(
            vectors,
            copies,
            *(np.full(len(copies), init) for init in (np.inf, 0.0, 0.0)),
        )

    def pieces(self, size: int) -> Iterator[_Block]:
        """Yield chunks of up to ``size`` vectors as views, so updates also apply to this block."""
        for offset in range(0, len(self.vectors), size):
            yield _Block(*(column[offset : offset + size] for column in self))

    def add(self, distances: np.ndarray, copies: np.ndarray) -> None:
        """Update each vector's stats from its row of distances, weighting the sum by ``copies``."""
        np.minimum(self.least, distances.min(axis=1), out=self.least)
        np.add(self.total, distances @ copies, out=self.total)
        np.maximum(self.most, distances.max(axis=1), out=self.most)

    def doubtful(
        self, sq_dists: np.ndarray, sq_norms: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the indices to recompute in the matrix product ``sq_dists`` (one row per vector).

        These entries may be a vector's new minimum or maximum, have lost precision, or have
        overflowed. ``sq_norms`` holds the squared norms of the centred vectors used in the product.
        """
        # Twice the rounding error bound between two squared distances, if neither is a close pair.
        margin = 1 + 16 * (self.vectors.shape[1] + 4) * EPSILON / CLOSE_PAIR_RATIO**2
        row_min = sq_dists.min(axis=1)
        row_max = sq_dists.max(axis=1)
        close_threshold = sq_norms * CLOSE_PAIR_RATIO**2 + UNDERFLOW_TOLERANCE**2
        low = np.maximum(np.minimum(row_min, self.least**2), close_threshold) * margin
        high = np.maximum(row_max, self.most**2) / margin
        rows = np.flatnonzero(~((row_min > low) & (row_max < high)))
        candidates = sq_dists[rows]
        in_bounds = (candidates > low[rows, None]) & (candidates < high[rows, None])
        candidate_idx, columns = np.divmod(
            np.flatnonzero(~in_bounds), sq_dists.shape[1]
        )
        return rows[candidate_idx], columns

    def correct(
        self, sq_dists: np.ndarray, other: _Block, rows: np.ndarray, columns: np.ndarray
    ) -> None:
        """Recompute the given ``sq_dists`` entries in place and update the running min and max."""
        sq_diffs = np.square(self.vectors[rows] - other.vectors[columns])
        sq_dists[rows, columns] = recomputed = np.cumsum(sq_diffs, axis=1)[:, -1]
        np.minimum.at(self.least, rows, np.sqrt(recomputed))
        np.maximum.at(self.most, rows, np.sqrt(recomputed))


def _compute_tile_stats(lower: pa.Table, upper: pa.Table) -> pa.Table:
    """Return the min, sum and max of each vector's distances within one tile."""
    starts = _Block.of(lower)
    if lower["high"][0].as_py() == lower["low"][0].as_py() + 1:
        _accumulate_within_block(starts)
    if not upper.num_rows:
        return _build_stats_table(lower, starts)
    ends = _Block.of(upper)
    _accumulate_between_blocks(starts, ends)
    return pa.concat_tables(
        [_build_stats_table(lower, starts), _build_stats_table(upper, ends)]
    )


def _accumulate_within_block(block: _Block) -> None:
    """Accumulate stats, halving the block until it fits in cache so few pairs are computed twice."""
    count = len(block.vectors)
    if count**2 > PAIRS_IN_CACHE:
        first, second = block.pieces(math.ceil(count / 2))
        _accumulate_within_block(first)
        _accumulate_within_block(second)
        _accumulate_between_blocks(first, second)
    else:
        distances = _distance_matrix(block.vectors, block.vectors.T)
        np.add(block.total, distances @ block.copies, out=block.total)
        np.maximum(block.most, distances.max(axis=1), out=block.most)
        np.fill_diagonal(distances, np.inf)
        np.minimum(block.least, distances.min(axis=1), out=block.least)


@tolerates_overflow
def _accumulate_between_blocks(starts: _Block, ends: _Block) -> None:
    """Accumulate stats by chunked matmul, falling back to the direct formula when it is cheaper."""
    # Matrix multiplication allocates one matrix, whereas the direct formula needs two.
    size = math.isqrt(2 * PAIRS_IN_CACHE)
    origin = np.median(ends.vectors, axis=0)
    end_chunks = [
        (chunk, _augment_end_vectors(chunk.vectors - origin))
        for chunk in ends.pieces(size)
    ]
    for start_chunk in starts.pieces(size):
        start_terms = _augment_start_vectors(start_chunk.vectors - origin)
        for i, (end_chunk, end_terms) in enumerate(end_chunks):
            if not _try_accumulate_by_matmul(
                start_chunk, end_chunk, start_terms, end_terms
            ):
                _accumulate_directly(
                    start_chunk, _Block(*(column[i * size :] for column in ends))
                )
                break


def _augment_start_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return a row (a, 1, |a|^2) for each vector a."""
    return np.column_stack(
        [vectors, np.ones(len(vectors)), np.square(vectors).sum(axis=1)]
    )


def _augment_end_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return a column (-2 b, |b|^2, 1) per vector b. Its product with a start row is |a - b|^2."""
    return np.vstack(
        [-2 * vectors.T, np.square(vectors).sum(axis=1), np.ones(len(vectors))]
    )


def _try_accumulate_by_matmul(
    starts: _Block, ends: _Block, start_terms: np.ndarray, end_terms: np.ndarray
) -> bool:
    """Accumulate stats between two chunks, or return False if too many pairs need recomputing."""
    sq_dists = start_terms @ end_terms
    start_indices = starts.doubtful(sq_dists, start_terms[:, -1])
    end_indices = ends.doubtful(sq_dists.T, end_terms[-2])
    if (
        len(start_indices[0]) + len(end_indices[0])
    ) * RECOMPUTED_PAIR_COST > PAIRS_IN_CACHE:
        return False
    starts.correct(sq_dists, ends, *start_indices)
    ends.correct(sq_dists.T, starts, *end_indices)
    distances = np.sqrt(sq_dists, out=sq_dists)
    np.add(starts.total, distances @ ends.copies, out=starts.total)
    np.add(ends.total, starts.copies @ distances, out=ends.total)
    return True


def _accumulate_directly(starts: _Block, ends: _Block) -> None:
    ends_by_feature = np.ascontiguousarray(ends.vectors.T)
    for chunk in starts.pieces(max(1, PAIRS_IN_CACHE // len(ends.vectors))):
        distances = _distance_matrix(chunk.vectors, ends_by_feature)
        chunk.add(distances, ends.copies)
        ends.add(distances.T, chunk.copies)


def _distance_matrix(starts: np.ndarray, ends_by_feature: np.ndarray) -> np.ndarray:
    sq_dists = np.zeros((len(starts), ends_by_feature.shape[1]))
    diff = np.empty_like(sq_dists)
    with np.errstate(over="ignore"):
        for start_values, end_values in zip(starts.T, ends_by_feature):
            np.subtract(start_values[:, None], end_values, out=diff)
            sq_dists += np.square(diff, out=diff)
    return np.sqrt(sq_dists, out=sq_dists)


def _build_stats_table(rows: pa.Table, block: _Block) -> pa.Table:
    stats = {"least": block.least, "total": block.total, "most": block.most}
    return pa.table({"vector_no": rows["vector_no"], **stats})
