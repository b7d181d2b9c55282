"""Find connected components of similar group members without materializing all pairs.

Each group is compared in *tiles* of bounded size. A tile emits only a spanning forest and skips
pairs it has already connected. Most groups fit in one tile. Larger groups are split into blocks,
with two *anchors* replicated to every block, which connects near duplicates in linear time. A
second pass compares members outside the group's largest component against every block. The result
matches an all-pairs comparison, but only groups of dissimilar members take quadratic time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    struct,
)

from counterweight.llm.arrays import iter_rows
from counterweight.llm.frames import LookupTable
from counterweight.llm.minhash import Comparer
from counterweight.llm.star_components import star_components
from counterweight.operators.skew import lookup
from counterweight.workspace import stage

# Small blocks keep the first pass cheap. The second pass replicates each block to many tiles, so
# it uses the largest blocks that still give a group one tile per task.
BLOCK_ROWS = 64
MIN_WIDE_ROWS = 256
MOST_WIDE_ROWS = 4_096
BLOCK_BYTES = 8 << 20
TILE_KEYS = ("group", "probe_block", "block")


def find_similarity_components(
    members: DataFrame, payloads: DataFrame, comparer: Comparer
) -> LookupTable:
    """Return ``node`` and ``component`` for each node similar to another in any of its groups.

    ``members`` has columns ``group``, ``node`` and ``n_bytes``, the size of the node's ``payload``
    in ``payloads``. Each component is labelled with its smallest node id.
    """
    anchors = array(F.min("node"), F.max("node"))
    candidate_groups = (
        members.groupBy("group")
        .agg(
            count("*").alias("n"),
            F.sum("n_bytes").alias("n_bytes"),
            anchors.alias("anchors"),
        )
        .filter("n > 1")
        .withColumn("blocks", _block_count(col("n"), col("n_bytes"), BLOCK_ROWS))
        .selectExpr("group", "blocks", "if(blocks > 1, anchors, array()) AS anchors")
    )
    block_assignments = stage(
        lookup(
            members, stage(candidate_groups, "shared-groups"), ["group"], ["node"]
        ).selectExpr(
            *members.columns,
            "blocks",
            "pmod(xxhash64(node), blocks) AS home",
            "array_contains(anchors, node) AS is_anchor",
        ),
        "group-members",
    )
    tiles = block_assignments.join(payloads, "node").selectExpr(
        "group",
        "0L AS probe_block",
        "explode(if(is_anchor, sequence(0L, blocks - 1), array(home))) AS block",
        "true AS is_probe",
        "node AS component",
        "payload",
    )
    components = LookupTable(
        star_components(_find_tile_edges(tiles, comparer)), ["node"]
    )

    remaining_tiles = _build_remaining_tiles(
        block_assignments.filter("blocks > 1"), payloads, components
    )
    if remaining_tiles is None:
        return components
    label_mapping = star_components(_find_tile_edges(remaining_tiles, comparer)).toDF(
        "component", "merged"
    )
    merges = LookupTable(label_mapping, ["component"])
    if not merges.size:
        return components
    relabelled = merges.onto(components.frame, ["node"], "left").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )
    return LookupTable(relabelled.union(merges.frame).distinct(), ["node"])


def find_spanning_edges(
    components: Sequence[int],
    payloads: Sequence[bytes],
    n_probes: int,
    comparer: Comparer,
) -> set[tuple[int, int]]:
    """Return edges merging a tile's ``components``, probing with its first ``n_probes`` members."""
    is_similar = comparer(payloads)
    component_ids = np.sort(components)
    labels = component_ids.searchsorted(components)
    for probe in range(n_probes):
        unconnected = np.flatnonzero(labels != labels[probe])
        if not len(unconnected):
            break
        candidates = unconnected[unconnected > probe]
        if len(candidates) and len(
            matches := candidates[is_similar(probe, candidates)]
        ):
            merge_mask = np.zeros(len(component_ids), bool)
            merge_mask[labels[matches]] = merge_mask[labels[probe]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
    return {
        (old, new)
        for old, new in zip(components, component_ids[labels].tolist())
        if old != new
    }


def _build_remaining_tiles(
    members: DataFrame, payloads: DataFrame, components: LookupTable
) -> DataFrame | None:
    """Build tiles comparing members outside their group's largest component to the whole group.

    Return ``None`` if there are no such members.
    """
    labelled = components.onto(members, ["group"], "left").selectExpr(
        "group", "node", "n_bytes", "coalesce(component, node) AS component"
    )
    size_order = struct("n", "component")
    size_cols = ("n", "n_bytes")
    group_totals = [F.sum(size_col) for size_col in size_cols]
    probe_totals = [
        F.sum(size_col) - max_by(size_col, size_order) for size_col in size_cols
    ]
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_rows = greatest(
        sqrt(group_totals[0] / n_partitions * probe_totals[0]), lit(MIN_WIDE_ROWS)
    )
    block_rows = least(block_rows, lit(MOST_WIDE_ROWS))
    disconnected_groups = LookupTable(
        labelled.groupBy("group", "component")
        .agg(count("*").alias("n"), F.sum("n_bytes").alias("n_bytes"))
        .groupBy("group")
        .agg(
            max_by("component", size_order).alias("core"),
            _block_count(*group_totals, block_rows).alias("blocks"),
            _block_count(*probe_totals, block_rows).alias("probe_blocks"),
        )
        .filter("probe_blocks > 0"),
        ["group"],
    )
    if not disconnected_groups.size:
        return None
    member_payloads = stage(
        disconnected_groups.onto(labelled, ["node"]).join(payloads, "node"),
        "divided-groups",
    )
    probes = member_payloads.filter("component != core").selectExpr(
        "*",
        "pmod(xxhash64(node), probe_blocks) AS probe_block",
        "explode(sequence(0L, blocks - 1)) AS block",
        "true AS is_probe",
    )
    targets = member_payloads.selectExpr(
        "*",
        "explode(sequence(0L, probe_blocks - 1)) AS probe_block",
        "pmod(xxhash64(node), blocks) AS block",
        "false AS is_probe",
    )
    return probes.unionByName(targets)


def _block_count(n_rows: Column, n_bytes: Column, block_rows: Column | int) -> Column:
    return least(
        n_rows, greatest(ceil(n_rows / block_rows), ceil(n_bytes / BLOCK_BYTES))
    )


def _find_tile_edges(tiles: DataFrame, comparer: Comparer) -> DataFrame:
    """Return the spanning edges of all tiles. Each task holds one tile in memory at a time."""

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_rows(batches), lambda row: row[: len(TILE_KEYS)]):
            *_, is_probe, components, payloads = zip(*tile, strict=True)
            yield from find_spanning_edges(
                components, payloads, sum(is_probe), comparer
            )

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in batched(iter_edges(batches), 100_000):
            yield pa.record_batch(list(zip(*set(edges), strict=True)), ["a", "b"])

    return (
        tiles.select(*TILE_KEYS, "is_probe", "component", "payload")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, desc("is_probe"), "component")
        .mapInArrow(iter_edge_batches, "a long, b long")
    )
