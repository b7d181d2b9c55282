"""Incremental oversampling of the contact stream into a balanced, append-only training table."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from counterweight.functions.draws import uniform
from counterweight.operators.balance import ClassBalance, class_counts, minority_points
from counterweight.operators.frames import create_small_dataframe
from counterweight.operators.ordered import with_row_number
from counterweight.operators.synthesis import expand_seeds, union_real_rows
from counterweight.plans.inputs import to_contact_rows
from counterweight.recipe import BALANCED
from counterweight.sources.cell_store import CellStore
from counterweight.sources.parted_log import PARTITION_COL, PartitionedLog
from counterweight.sources.stored import BatchTable
from counterweight.sources.tables import CONTACT_WIDTH, LABEL, read_feed
from counterweight.streaming.job import StreamJob
from counterweight.workspace import checkpoint, make_unique_path

CONTACTS_SCHEMA = "id long, label int, features array<double>"
SYNTHETIC_SCHEMA = f"{CONTACTS_SCHEMA}, round_no int, neighbor_id long, along double"
TOTALS_SCHEMA = "n_minority long, n_other long, loads array<array<long>>"
POSITIONS_PER_PARTITION = 1_000_000


class Load(NamedTuple):
    """A run of ``points`` consecutive queue entries, each with ``rows`` synthetic rows so far."""

    points: int
    rows: int


class RunningTopUp(StreamJob):
    """Appends each micro-batch of contacts, plus enough synthetic rows to balance the classes.

    The imbalance check counts only real contacts. Rows are never retracted: after a batch with
    many minority contacts, no synthetic rows are added until the majority class catches up.

    Minority points are queued in arrival order, and each new synthetic row is assigned to the
    first point with the fewest rows. Loads are therefore non-increasing along the queue and can be
    run-length encoded compactly, and a batch reads only its seeds and their nearby cells.
    Neighbors are drawn from all points seen so far.
    """

    def __init__(self, contacts: DataFrame, folder: str):
        super().__init__(contacts, folder)
        self._contacts = BatchTable(self.spark, f"{folder}/contacts", CONTACTS_SCHEMA)
        self._queue = PartitionedLog(
            self.spark, f"{folder}/queue", f"{CONTACTS_SCHEMA}, place long"
        )
        self._index = CellStore(
            self.spark, f"{folder}/index", CONTACTS_SCHEMA, CONTACT_WIDTH
        )
        self._added = BatchTable(self.spark, f"{folder}/added", SYNTHETIC_SCHEMA)
        self._totals = BatchTable(self.spark, f"{folder}/totals", TOTALS_SCHEMA)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "table": to_contact_rows(self.feed).writeStream.foreachBatch(self._append)
        }

    def result(self) -> DataFrame:
        return union_real_rows(self._added.rows(), self._contacts.rows()).selectExpr(
            "batch_no",
            "id AS contact_id",
            "round_no",
            "neighbor_id",
            "along",
            f"label AS {LABEL}",
            "features",
        )

    def _append(self, batch_df: DataFrame, batch_no: int) -> None:
        contacts = self._contacts.write(batch_df, batch_no)
        n_minority, n_other, stored_loads = self._totals.latest(
            before=batch_no
        ).first() or (0, 0, [])
        balance = ClassBalance.of(
            class_counts(contacts).selectExpr(
                f"n_minority + {n_minority} AS n_minority",
                f"n_other + {n_other} AS n_other",
            )
        )
        loads = self._enqueue(
            minority_points(contacts), [Load(*load) for load in stored_loads], batch_no
        )
        n_missing = balance.deficit - sum(load.points * load.rows for load in loads)
        if n_missing > 0 and sum(load.points for load in loads) > 1:
            old_loads, loads = loads, balance_loads(loads, n_missing)
            self._add_rows(compute_quotas(old_loads, loads), n_missing, batch_no)
        totals = [(balance.n_minority, balance.n_other, loads)]
        self._totals.write(
            create_small_dataframe(self.spark, totals, TOTALS_SCHEMA), batch_no
        )

    def _enqueue(
        self, points: DataFrame, loads: list[Load], batch_no: int
    ) -> list[Load]:
        """Index the points, enqueue them in random order at zero load and return the new loads."""
        points = checkpoint(points)
        n_points = points.count()
        if not n_points:
            return loads
        queued_points = (
            with_row_number(
                points, [uniform(BALANCED.seed, "turn", "id"), "id"], "place"
            )
            .withColumn("place", col("place") - 1 + sum(load.points for load in loads))
            .withColumn(PARTITION_COL, expr(f"place div {POSITIONS_PER_PARTITION}"))
        )
        self._queue.write(queued_points, batch_no)
        self._index.write(points, batch_no)
        n_unused = n_points + sum(load.points for load in loads if not load.rows)
        return [*(load for load in loads if load.rows), Load(n_unused, 0)]

    def _add_rows(
        self, quotas: dict[range, int], n_missing: int, batch_no: int
    ) -> None:
        min_position = min(span[0] for span in quotas)
        max_position = max(span[-1] for span in quotas)
        partition_ids = range(
            min_position // POSITIONS_PER_PARTITION,
            max_position // POSITIONS_PER_PARTITION + 1,
        )
        when_clauses = (
            f"WHEN place BETWEEN {span[0]} AND {span[-1]} THEN {quotas[span]}L"
            for span in quotas
        )
        seeds = (
            self._queue.read(partition_ids, before=batch_no + 1)
            .withColumn("quota", expr(f"CASE {' '.join(when_clauses)} END"))
            .filter("quota > 0")
            .select("id", "label", "features", "quota", lit(batch_no).alias("batch_no"))
        )
        seeds = self._index.search(seeds, BALANCED.k, batch_no + 1, carry=["features"])
        synthetic_rows = expand_seeds(
            seeds, CONTACT_WIDTH, BALANCED, n_missing, ["batch_no"]
        )
        self._added.write(synthetic_rows, batch_no)


def balance_loads(loads: Sequence[Load], n_rows: int) -> list[Load]:
    """Return the loads after assigning each of ``n_rows`` rows to the first least-loaded point.

    ``loads`` must be in descending order of rows per point.
    """
    higher_loads, n_points = list(loads), 0
    # Also pop a run that is one row above the base level. Its load stays the same, but it merges
    # with the points that receive the remainder.
    while higher_loads and (higher_loads[-1].rows - 1) * n_points <= n_rows:
        load = higher_loads.pop()
        n_points = n_points + load.points
        n_rows = n_rows + load.points * load.rows
    base_rows, remainder = divmod(n_rows, n_points)
    balanced_loads = Load(remainder, base_rows + 1), Load(
        n_points - remainder, base_rows
    )
    return [*higher_loads, *(load for load in balanced_loads if load.points)]


def compute_quotas(
    old_loads: Sequence[Load], new_loads: Sequence[Load]
) -> dict[range, int]:
    """Map each range of queue positions whose load increased to its additional rows per point."""
    old_ends, new_ends = (
        list(accumulate(load.points for load in loads))
        for loads in (old_loads, new_loads)
    )

    def get_load_delta(position: int) -> int:
        old = old_loads[bisect_right(old_ends, position)]
        new = new_loads[bisect_right(new_ends, position)]
        return new.rows - old.rows

    spans = (range(*bounds) for bounds in pairwise(sorted({0, *old_ends, *new_ends})))
    return {
        span: get_load_delta(span.start) for span in spans if get_load_delta(span.start)
    }


def stream_running_top_up(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the balanced, append-only contact table; synthetic rows have ``round_no > 0``."""
    contacts = read_feed(spark, data_dir, "campaign_contacts")
    return RunningTopUp(
        contacts, output or make_unique_path(spark, "running-top-up")
    ).catch_up()
