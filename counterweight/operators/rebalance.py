"""End-to-end oversampling of a single table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from counterweight.functions.columns import quoted
from counterweight.functions.vectors import as_columns
from counterweight.operators.balance import ClassBalance, class_counts
from counterweight.operators.prepare import TrainingTable
from counterweight.operators.synthesis import SynthesisResult, synthesize
from counterweight.recipe import BALANCED, Recipe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rebalanced:
    """Result of :func:`rebalance`. The last two fields are None if oversampling was skipped."""

    source: TrainingTable
    balance: ClassBalance
    minority: TrainingTable | None = None
    synthesis: SynthesisResult | None = None

    def table(self) -> DataFrame:
        """Return the label and features of the real and synthetic rows, without lineage columns."""
        return self._append(self.source.prepared(), [])

    def traced(self) -> DataFrame:
        """Return :meth:`table` with lineage columns prepended.

        These are the id, ``round_no``, ``neighbor_id`` and ``along``; a table without ids gets only
        ``round_no`` and ``along``. Synthetic rows use their seed's id. Real rows have ``round_no`` 0.
        """
        source = self.source
        real_lineage = [
            lit(0).alias("round_no"),
            lit(None).cast("double").alias("along"),
        ]
        synthetic_lineage = ["round_no", "along"]
        if source.id:
            null_neighbor_id = (
                lit(None)
                .cast(source.table.schema[source.id].dataType)
                .alias("neighbor_id")
            )
            real_lineage = [
                quoted(source.id),
                real_lineage[0],
                null_neighbor_id,
                real_lineage[1],
            ]
            synthetic_lineage = ["id", "round_no", "neighbor_id", "along"]
        value_cols = map(quoted, (source.label, *source.features))
        return self._append(
            source.numbers.select(*real_lineage, *value_cols), synthetic_lineage
        )

    def unusable(self) -> DataFrame:
        """Return the raw minority rows that have a null, NaN or infinite feature after casting."""
        return (self.minority or self.source).unusable()

    def figures(self, n_unusable: int | None = None) -> dict[str, object]:
        """Return run metrics. Pass ``n_unusable`` if :meth:`unusable` has already been counted."""
        synthesis = self.synthesis
        if synthesis:
            n_unusable = self.balance.n_minority - synthesis.n_points
        return {
            **asdict(self.balance),
            "n_unusable": self.unusable().count() if n_unusable is None else n_unusable,
            "n_seeds": synthesis.n_seeds if synthesis else 0,
            "n_added": synthesis.n_added if synthesis else 0,
        }

    def _append(self, real_df: DataFrame, lineage: Sequence[Column | str]) -> DataFrame:
        if not self.synthesis:
            return real_df
        label = lit(float(self.source.minority_value))
        features = as_columns("features", self.source.features)
        return real_df.union(self.synthesis.rows.select(*lineage, label, *features))


def rebalance(
    source: TrainingTable,
    recipe: Recipe = BALANCED,
    strict: bool = False,
    partitions: int | None = None,
) -> Rebalanced:
    """Check the class balance of ``source`` against the threshold and oversample lazily if needed.

    A minority row with a null, NaN or infinite feature stays in the table and counts towards its
    class, but is not used as a seed or neighbour. Such rows log a warning, or raise ``ValueError``
    if ``strict``. If given, ``partitions`` repartitions the points without affecting the result.
    """
    balance = ClassBalance.of(class_counts(source.rows()), recipe.threshold)
    if not balance.gate_open:
        return Rebalanced(source, balance)

    minority = source.minority()
    points = balance.attach(minority.points(partitions))
    synthesis = synthesize(points, len(source.features), recipe)
    if n_unusable := balance.n_minority - synthesis.n_points:
        message = f"{n_unusable} minority rows have a null, NaN or infinite feature"
        if strict:
            raise ValueError(message)
        log.warning("%s and are left out of the neighbour search", message)
    if synthesis.n_points < 2:
        log.warning(
            "no rows are added, because there are fewer than two usable minority rows"
        )
    return Rebalanced(source, balance, minority, synthesis)


def oversample(
    table: DataFrame,
    label_col: str = "is_target",
    *,
    id_col: str | None = None,
    feature_cols: Sequence[str] | None = None,
    minority_value: float = 1,
    recipe: Recipe = BALANCED,
    lineage: bool = False,
    strict: bool = False,
    partitions: int | None = None,
    **settings: object,
) -> DataFrame:
    """Return ``table`` in training format, appending synthetic minority rows if it is imbalanced.

    ``settings`` such as ``k`` and ``fraction`` override those of ``recipe``. With ``lineage``, each
    synthetic row references the two real rows it was interpolated from. See :class:`TrainingTable`
    for the column arguments.
    """
    source = TrainingTable(table, label_col, id_col, feature_cols, minority_value)
    result = rebalance(source, recipe.but(**settings), strict, partitions)
    return result.traced() if lineage else result.table()
