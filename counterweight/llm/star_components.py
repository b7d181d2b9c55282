"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Adjacency lists are never collected. Each step computes the minimum neighbour per node with
map-side aggregation, then joins it back to the edges, salting hot nodes to handle skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from counterweight.llm.frames import LookupTable
from counterweight.workspace import stage


def star_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    Edges (``a``, ``b``) are undirected and may be duplicated. Self-loops and edges with a null
    endpoint are ignored.
    """
    oriented = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = stage(oriented.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges), "edges")), "edges")
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.selectExpr("high AS node", "low AS component").unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _smallest_neighbors(edges, "low").onto(edges, ["high"], "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _smallest_neighbors(edges, "high").onto(edges, ["low"])
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _smallest_neighbors(edges: DataFrame, join_key: str) -> LookupTable:
    min_neighbors = edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    return LookupTable(min_neighbors.withColumnRenamed("node", join_key), [join_key])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), F.max("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND n > 1").count() == 0
