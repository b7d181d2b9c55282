"""Convert a table to training format: the label followed by the features, all cast to double."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode
from pyspark.sql.types import (
    BooleanType,
    NullType,
    NumericType,
    StringType,
    TimestampType,
)

from counterweight.functions.columns import with_pushdown_barrier, quoted
from counterweight.functions.numbers import parse_number, non_finite_reason
from counterweight.functions.vectors import all_finite, as_vector
from counterweight.operators.balance import (
    filter_finite_rows,
    is_minority,
    minority_points,
)
from counterweight.operators.keys import with_ids
from counterweight.workspace import checkpoint


class TrainingTable:
    """A table with its label, id and feature columns resolved.

    If ``feature_cols`` is not given, every column is a feature except ``id_col`` and those whose
    name contains the label column's name, since variants of the label would cause target leakage.
    ``id_col`` must be unique and non-null. Column names are resolved case-insensitively.

    Raises:
        ValueError: if a column is missing, or its type cannot be cast to double.
    """

    def __init__(
        self,
        table: DataFrame,
        label_col: str = "is_target",
        id_col: str | None = None,
        feature_cols: Sequence[str] | None = None,
        minority_value: float = 1,
    ):
        self.table = table
        self.minority_value = minority_value
        self.label = _find_column(table, label_col, "label")
        self.id = None if id_col is None else _find_column(table, id_col, "id")
        if feature_cols is None:
            feature_cols = [
                name
                for name in table.columns
                if self.label not in name and name != self.id
            ]
        self.features = [_find_column(table, name, "feature") for name in feature_cols]
        if not self.features or {self.label, self.id} & set(self.features):
            raise ValueError(
                "there must be features, and neither label nor id can be one of them"
            )

        id_cols = [quoted(self.id)] if self.id else []
        self.numbers = table.select(
            *id_cols, *map(self._number, (self.label, *self.features))
        )

    def prepared(self) -> DataFrame:
        """Return the label and feature columns for all rows."""
        return self.numbers.select(*map(quoted, (self.label, *self.features)))

    def rows(self) -> DataFrame:
        """Return all rows as ``id`` (if set), ``label`` (1 for the minority) and ``features``."""
        id_cols = [col(quoted(self.id)).alias("id")] if self.id else []
        label = col(quoted(self.label))
        if self.minority_value != 1:
            label = (label == self.minority_value).cast("double")
        return self.numbers.select(
            *id_cols, label.alias("label"), as_vector(self.features).alias("features")
        )

    def points(self, partitions: int | None = None) -> DataFrame:
        """Return minority rows with finite features, adding content-based ids if they have none."""
        return with_ids(minority_points(self.rows()), partitions)

    def minority(self) -> TrainingTable:
        """Return only the minority rows, checkpointed so later steps avoid a full table scan."""
        minority_df = checkpoint(self._given_minority())
        return TrainingTable(
            minority_df, self.label, self.id, self.features, self.minority_value
        )

    def unusable(self) -> DataFrame:
        """Return the raw minority rows that have a null, NaN or infinite feature after casting."""
        vector = with_pushdown_barrier(array(*map(self._number, self.features)))
        minority_df = self._given_minority().withColumn("_vector", vector)
        return minority_df.filter(~all_finite("_vector")).drop("_vector")

    def unusable_values(self) -> DataFrame:
        """Return the ``feature`` and ``problem`` for each invalid value in a minority row."""
        unusable_df = filter_finite_rows(
            self.rows().filter(is_minority()), finite=False
        )
        exploded = unusable_df.select("*", posexplode("features").alias("at", "value"))
        return exploded.select(
            *(["id"] if self.id else []),
            lit(self.features)[col("at")].alias("feature"),
            non_finite_reason(col("value")).alias("problem"),
        ).filter("problem IS NOT NULL")

    def _given_minority(self) -> DataFrame:
        return self.table.filter(self._number(self.label) == self.minority_value)

    def _number(self, name: str) -> Column:
        """Cast to double: invalid strings to null, booleans to 1/0, timestamps to epoch seconds."""
        data_type = self.table.schema[name].dataType
        if isinstance(data_type, StringType):
            return parse_number(name).alias(name)
        if isinstance(data_type, (NumericType, BooleanType, TimestampType, NullType)):
            return expr(f"double({quoted(name)}) AS {quoted(name)}")
        raise ValueError(
            f"column {name!r} of type {data_type.simpleString()} cannot become a number"
        )


def prepare(
    table: DataFrame,
    label_col: str = "is_target",
    drop_cols: Sequence[str] = (),
    feature_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``table`` in training format. Any ``drop_cols`` that do not exist are ignored."""
    return TrainingTable(
        table.drop(*drop_cols), label_col, feature_cols=feature_cols
    ).prepared()


def _find_column(table: DataFrame, name: str, role: str) -> str:
    if name in table.columns:
        return name
    for column in table.columns:
        if column.lower() == name.lower():
            return column
    raise ValueError(f"the {role} column {name!r} is not among {table.columns}")
