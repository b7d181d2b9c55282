"""Incremental maintenance of the nearest-neighbor table for the contact stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from counterweight.operators.balance import is_minority, minority_points
from counterweight.operators.neighbors import (
    NeighborIndex,
    kth_distance,
    neighbor_pairs,
)
from counterweight.operators.neighbors.refresh import insert_new_neighbors
from counterweight.operators.neighbors.search import merge_neighbor_lists
from counterweight.plans.inputs import DEFAULT_K, to_contact_rows
from counterweight.sources.cell_store import CellStore
from counterweight.sources.neighbor_table import SCHEMA
from counterweight.sources.tables import CONTACT_WIDTH, LABEL, read_feed
from counterweight.streaming.job import StreamJob
from counterweight.workspace import make_unique_path


class LiveNeighbors(StreamJob):
    """Maintains neighbor lists that match a full k-NN recomputation after every micro-batch.

    Each batch reads only the cells that may contain neighbors of its points, or whose points may
    gain a neighbor from the batch. It writes the new points' lists and any existing lists that
    changed.
    """

    def __init__(self, contacts: DataFrame, folder: str, k: int = DEFAULT_K):
        super().__init__(contacts, folder)
        self._k = k
        self._lists = CellStore(
            self.spark,
            f"{folder}/neighbors",
            SCHEMA,
            CONTACT_WIDTH,
            kth_distance("neighbors", k),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        points = minority_points(
            to_contact_rows(self.feed.filter(is_minority(LABEL)))
        ).drop("label")
        return {"neighbors": points.writeStream.foreachBatch(self._admit)}

    def result(self) -> DataFrame:
        pairs = neighbor_pairs(self._lists.log.read())
        return pairs.selectExpr(
            "id AS contact_id", "neighbor_rank", "neighbor_id", "distance"
        )

    def _admit(self, batch_df: DataFrame, batch_no: int) -> None:
        k, store = self._k, self._lists
        batch_index = NeighborIndex(batch_df, k)
        if not batch_index.size:
            return
        new_lists = batch_index.among_points()
        updated_lists = None
        if store.log.parts(before=batch_no):
            new_lists = (
                store.search(
                    new_lists.withColumnRenamed("neighbors", "new"), k, before=batch_no
                )
                .withColumn("neighbors", merge_neighbor_lists("neighbors", "new", k))
                .drop("new")
            )
            updated_lists = insert_new_neighbors(
                store.near(batch_index, before=batch_no), batch_index, k
            )
        store.write(new_lists, batch_no, updated_lists)


def stream_minority_knn(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each minority contact's nearest minority neighbors among all available contacts."""
    contacts = read_feed(spark, data_dir, "campaign_contacts")
    return LiveNeighbors(
        contacts, output or make_unique_path(spark, "live-neighbors")
    ).catch_up()
