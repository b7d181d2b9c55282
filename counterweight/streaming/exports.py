"""Streaming jobs that process customer export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.streaming import DataStreamWriter

from counterweight.functions.vectors import all_finite, as_vector
from counterweight.operators.balance import (
    ClassBalance,
    class_counts,
    is_minority,
    minority_points,
)
from counterweight.operators.neighbors import NeighborIndex
from counterweight.operators.prepare import TrainingTable
from counterweight.operators.synthesis import expand_seeds, with_quotas
from counterweight.plans.inputs import SYNTHETIC_CUSTOMER_COLUMNS, read_customer_rows
from counterweight.recipe import EVEN, Recipe
from counterweight.sources.csv_files import split_records
from counterweight.sources.stored import BatchTable
from counterweight.sources.tables import (
    CUSTOMER_FEATURES,
    CUSTOMER_WIDTH,
    EXPORT_COLUMNS,
    LABEL,
    read_feed,
)
from counterweight.streaming.job import StreamJob
from counterweight.workspace import make_unique_path


class ExportIngestion(StreamJob):
    """Appends each record to the prepared table and quarantines invalid minority-class lines."""

    def __init__(self, lines: DataFrame, output_dir: str):
        super().__init__(lines, output_dir)
        self._records = _build_training_table(lines)
        row_kind = (
            when(~is_minority(LABEL), "other")
            .when(all_finite("features"), "point")
            .otherwise("unusable")
        )
        features_df = self._records.numbers.withColumn(
            "features", as_vector(CUSTOMER_FEATURES)
        )
        self._prepared = features_df.withColumn("row_kind", row_kind).drop("features")

    def writers(self) -> dict[str, DataStreamWriter]:
        invalid_lines = self._records.unusable().select(*self.feed.columns)
        return {
            "prepared": self.appending(self._prepared, "prepared"),
            "quarantine": self.appending(invalid_lines, "quarantine"),
        }

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._prepared.schema).parquet(
            f"{self.folder}/prepared"
        )


class ArrivalOversampling(StreamJob):
    """Generates synthetic rows for each exported minority-class customer as it arrives.

    The labelled rows in ``training_df`` supply the neighbours and determine the number of rows per
    seed. They are indexed once, when the job is created.
    """

    SCHEMA = (
        "id long, round_no int, neighbor_id long, along double, features array<double>"
    )

    def __init__(
        self,
        lines: DataFrame,
        training_df: DataFrame,
        output_dir: str,
        recipe: Recipe = EVEN,
    ):
        if recipe.sizing == "exact":
            raise ValueError(
                "exact sizing would need to know in advance how many seeds will arrive"
            )
        super().__init__(lines, output_dir)
        self._recipe = recipe
        self._balance = ClassBalance.of(class_counts(training_df), recipe.threshold)
        self._index = NeighborIndex(
            minority_points(training_df), recipe.k, (), ["features"], recipe.stretch
        )
        self._added = BatchTable(self.spark, f"{output_dir}/added", self.SCHEMA)
        self._seeds = with_quotas(
            self._balance.attach(_build_training_table(lines).points()), recipe
        )
        self._arrived = BatchTable(
            self.spark, f"{output_dir}/seeds", self._seeds.schema
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "added": self._seeds.filter("quota > 0").writeStream.foreachBatch(
                self._add_rows
            )
        }

    def result(self) -> DataFrame:
        return self._added.rows().selectExpr(
            "id AS line_id", "round_no", *SYNTHETIC_CUSTOMER_COLUMNS
        )

    def _add_rows(self, batch_df: DataFrame, batch_no: int) -> None:
        seeds = self._arrived.write(batch_df, batch_no)
        n_synthetic = seeds.agg(F.sum("quota")).first()[0] or 0
        self._added.write(
            expand_seeds(
                self._index.search(seeds), CUSTOMER_WIDTH, self._recipe, n_synthetic
            ),
            batch_no,
        )


def stream_prepare_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all available export lines into the prepared, all-numeric training table."""
    lines = read_feed(spark, data_dir, "cust_csv_lines")
    return ExportIngestion(
        lines, output or make_unique_path(spark, "export-ingestion")
    ).catch_up()


def stream_oversample_new_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Interpolate synthetic rows between new minority customers and those in the training table."""
    lines = read_feed(spark, data_dir, "cust_csv_lines")
    output = output or make_unique_path(spark, "arrival-rows")
    return ArrivalOversampling(
        lines, read_customer_rows(spark, data_dir), output
    ).catch_up()


def _build_training_table(lines: DataFrame) -> TrainingTable:
    return TrainingTable(
        split_records(lines, EXPORT_COLUMNS), LABEL, "line_id", CUSTOMER_FEATURES
    )
