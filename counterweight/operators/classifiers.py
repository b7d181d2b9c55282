"""Train and apply MLlib classifiers on DataFrames with ``features`` and ``is_positive``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from counterweight.functions.vectors import signed_log_sql

ROWS_PER_TASK = 100_000


class Learner:
    """Train probabilistic classifiers on ``width`` features, using logistic regression by default.

    Models use signed-log features, which :meth:`encode` computes once for reuse across fits.
    MLlib caches each training set during fitting, so ``concurrent_fits`` limits their combined
    memory usage.
    """

    def __init__(
        self, width: int, classifier: Estimator | None = None, concurrent_fits: int = 10
    ):
        self._concurrent_fits = concurrent_fits
        classifier = classifier or LogisticRegression(
            family="binomial", regParam=1e-4, tol=1e-5
        )
        self._classifier = (
            classifier.copy().setFeaturesCol("inputs").setLabelCol("label")
        )
        input_cols = [f"_x{i}" for i in range(width)]
        log_features_sql = ", ".join(
            f"{signed_log_sql('features', i)} AS {name}"
            for i, name in enumerate(input_cols)
        )
        self._encoders = [
            SQLTransformer(statement=f"SELECT *, {log_features_sql} FROM __THIS__"),
            VectorAssembler(inputCols=input_cols, outputCol="inputs"),
        ]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace the ``features`` column with the encoded ``inputs`` vector."""
        encoded_df = PipelineModel(self._encoders).transform(rows)
        return encoded_df.select(*rows.columns, "inputs").drop("features")

    def fit(
        self, encoded_df: DataFrame, n_rows: int | None = None
    ) -> Transformer | None:
        """Fit a model, or return None for empty input. Pass ``n_rows`` to skip counting rows."""
        # Each iteration is a Spark job, so task overhead would dominate with small partitions.
        n_partitions = math.ceil(
            (encoded_df.count() if n_rows is None else n_rows) / ROWS_PER_TASK
        )
        if not n_partitions:
            return None
        train_df = encoded_df.selectExpr("inputs", "double(is_positive) AS label")
        return self._classifier.copy().fit(train_df.coalesce(n_partitions))

    def fit_all(
        self, training_sets: Sequence[DataFrame], row_counts: Sequence[int]
    ) -> list[Transformer | None]:
        """Fit one model per encoded training set, running the fits concurrently."""
        fit = inheritable_thread_target(training_sets[0].sparkSession)(self.fit)
        with ThreadPoolExecutor(self._concurrent_fits) as pool:
            return list(pool.map(fit, training_sets, row_counts))

    def with_encoding(self, model: Transformer) -> PipelineModel:
        """Wrap ``model`` in a standalone pipeline that accepts raw ``features``."""
        return PipelineModel([*self._encoders, model])


def score_rows(model: Transformer | None, rows: DataFrame) -> DataFrame:
    """Add a ``score`` column and drop the ``features`` and ``inputs`` columns."""
    return with_score(model, rows, "score").drop("features", "inputs")


def with_score(
    model: Transformer | None, rows: DataFrame, output_col: str
) -> DataFrame:
    """Add the positive-class probability as ``output_col``.

    If ``model`` is None, every score is 0.
    """
    if model is None:
        return rows.withColumn(output_col, lit(0.0))
    score = vector_to_array("probability")[1]
    return model.transform(rows).select(*rows.columns, score.alias(output_col))
