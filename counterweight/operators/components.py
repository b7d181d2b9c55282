"""Find connected components by iterative graph contraction.

In each step, every node merges into the node with the lowest hash among itself and its neighbours.
This shrinks the graph by a constant factor regardless of topology, so long chains take few steps.
Once the remaining edges fit in a single task, that task resolves them locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from counterweight.operators.skew import lookup
from counterweight.workspace import checkpoint

LINKS_PER_TASK = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given integer edge endpoints ``a`` and ``b``.

    A component is identified by one of its nodes. Self-loops are ignored.
    """
    edges = checkpoint(_normalize_edges(edges))
    merges: list[DataFrame] = []
    while edges.count() > LINKS_PER_TASK:
        merges.append(checkpoint(_merge_targets(edges, len(merges))))
        edges = checkpoint(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", merges[-1]), "b", merges[-1])
            )
        )

    components = checkpoint(
        edges.coalesce(1).mapInArrow(
            _resolve_local_components, "node long, component long"
        )
    )
    for merge_mapping in reversed(merges):
        components = checkpoint(_relabel_nodes(merge_mapping, "component", components))
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("bigint(least(a, b)) a", "bigint(greatest(a, b)) b")
        .distinct()
    )


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    lower_hash_node = f"if(xxhash64({step}, a) < xxhash64({step}, b), a, b)"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{lower_hash_node} AS target"
    )
    return endpoints.groupBy("node").agg(
        expr(f"min_by(target, xxhash64({step}, target)) AS component")
    )


def _relabel_nodes(df: DataFrame, name: str, components: DataFrame) -> DataFrame:
    """Replace each node in column ``name`` with its component, leaving unmatched nodes as is."""
    joined_df = lookup(df, components.toDF(name, "_new"), [name], df.columns, "left")
    return joined_df.withColumn(name, coalesce("_new", name)).select(*df.columns)


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find components with in-memory union-find, linking to the lowest neighbouring root."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
