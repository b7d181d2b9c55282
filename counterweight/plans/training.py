"""Jobs that train classifiers on rebalanced data and evaluate them on real data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, least, lit

from counterweight.operators.balance import (
    ClassBalance,
    class_counts,
    filter_finite_rows,
)
from counterweight.operators.classifiers import Learner, score_rows
from counterweight.operators.experiments import (
    cross_validate,
    assign_fold,
    run_trials,
    filter_trainable_rows,
    union_synthetic_rows,
)
from counterweight.operators.frames import create_small_dataframe, union_all
from counterweight.operators.grouped_logistic import fit_per_group, score_per_group
from counterweight.operators.metrics import (
    is_predicted_positive,
    classification_metrics,
)
from counterweight.operators.skew import SideTable
from counterweight.operators.synthesis import generate_synthetic_rows
from counterweight.plans.inputs import read_contact_rows, read_customer_rows
from counterweight.recipe import EVEN, Recipe
from counterweight.sources.files import next_version_path, write_json
from counterweight.sources.stored import write_table
from counterweight.sources.tables import CONTACT_WIDTH, CUSTOMER_WIDTH, LABEL
from counterweight.workspace import checkpoint, make_unique_path

MIN_ROWS_PER_CLASS = 20


def compare_with_without(
    spark: SparkSession, data_dir: str, output: str | None = None, recipe: Recipe = EVEN
) -> DataFrame:
    """Cross-validate the classifier with and without oversampling; write scores to ``output``."""
    customers = read_customer_rows(spark, data_dir)
    scores, synthetic_counts = cross_validate(
        customers, CUSTOMER_WIDTH, recipe, Learner(CUSTOMER_WIDTH)
    )
    scores = write_table(
        scores.withColumnRenamed("id", "cust_no"),
        output or make_unique_path(spark, "held-out-scores"),
    )
    results = (
        classification_metrics(scores, ["fold", "arm"])
        .join(synthetic_counts, ["fold", "arm"], "left")
        .fillna(0, "n_added")
    )
    return results.select(
        "fold",
        "arm",
        "positives",
        "negatives",
        "n_added",
        "tp",
        "fn",
        "fp",
        "tn",
        "recall",
        "fpr",
        "auc",
    )


def train_save_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None, recipe: Recipe = EVEN
) -> DataFrame:
    """Train on the rebalanced customers, save the model, and reload it to score all customers.

    Each run saves a new model version to ``output``. The model reads only the feature vector.
    """
    customers = read_customer_rows(spark, data_dir)
    train_df = filter_trainable_rows(customers)
    balance = ClassBalance.of(class_counts(train_df))
    scored_df = customers.withColumn("score", lit(None).cast("double"))
    if balance.n_minority and balance.n_other:
        learner = Learner(CUSTOMER_WIDTH)
        rebalanced_df = union_synthetic_rows(
            train_df, generate_synthetic_rows(train_df, CUSTOMER_WIDTH, recipe)
        )
        model_path = next_version_path(
            spark, output or make_unique_path(spark, "classifier"), "model"
        )
        learner.with_encoding(
            learner.fit(checkpoint(learner.encode(rebalanced_df)))
        ).save(model_path)
        unscored_df = filter_finite_rows(scored_df, finite=False).drop("features")
        scored_df = score_rows(
            PipelineModel.load(model_path), filter_finite_rows(customers)
        ).unionByName(unscored_df)
    return scored_df.select(
        col("id").alias("cust_no"),
        col("label").alias(LABEL),
        col("score").isNotNull().alias("scored"),
        "score",
        is_predicted_positive().alias("predicted"),
    )


def tune_neighbors_and_fraction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ks: Sequence[int] = (1, 3, 5),
    fractions: Sequence[float] = (0.5, 1.0),
) -> DataFrame:
    """Grid-search the neighbour count and seed fraction, evaluating on a 20% customer holdout.

    Writes the holdout scores of every trial, and the best model with its recipe, to ``output``.
    """
    output = output or make_unique_path(spark, "tuning")
    customers = filter_trainable_rows(read_customer_rows(spark, data_dir))
    train_df, holdout_df = customers.filter(assign_fold() != 0), customers.filter(
        assign_fold() == 0
    )
    recipes = [
        EVEN.but(k=k, fraction=float(fraction)) for k in ks for fraction in fractions
    ]
    learner = Learner(CUSTOMER_WIDTH)
    trials = run_trials(train_df, CUSTOMER_WIDTH, recipes, learner)
    trials_by_params = {
        (trial.recipe.k, trial.recipe.fraction): trial for trial in trials
    }

    holdout_df = checkpoint(
        learner.encode(
            holdout_df.selectExpr("id AS cust_no", "is_positive", "features")
        )
    )
    scores = union_all(
        score_rows(trial.model, holdout_df).withColumns(
            {"k": lit(k), "fraction": lit(fraction)}
        )
        for (k, fraction), trial in trials_by_params.items()
    )
    trials_df = create_small_dataframe(
        spark,
        [
            (*params, trial.n_seeds, trial.n_added)
            for params, trial in trials_by_params.items()
        ],
        "k int, fraction double, n_seeds long, n_added long",
    )
    metrics_df = classification_metrics(
        write_table(scores, f"{output}/scores"), ["k", "fraction"]
    )
    results = checkpoint(
        trials_df.join(metrics_df, ["k", "fraction"], "left")
        .select(*trials_df.columns, "positives", "negatives", "auc", "recall", "fpr")
        .fillna(0, ["positives", "negatives"])
    )
    best_result = results.orderBy(desc_nulls_last("auc"), "k", "fraction").first()
    best_trial = trials_by_params[best_result.k, best_result.fraction]
    if best_trial.model:
        model_path = next_version_path(spark, output, "best_model")
        learner.with_encoding(best_trial.model).save(model_path)
        write_json(spark, f"{model_path}/recipe.json", asdict(best_trial.recipe))
    return results.withColumn(
        "is_best",
        (col("k") == best_result.k) & (col("fraction") == best_result.fraction),
    )


def per_campaign_models(
    spark: SparkSession, data_dir: str, recipe: Recipe = EVEN
) -> DataFrame:
    """Train one model per campaign on its rebalanced contacts, and score a 20% holdout.

    No model is trained for a campaign with too few training rows in either class.
    """
    group_cols = ["campaign_id"]
    contacts = checkpoint(
        filter_trainable_rows(read_contact_rows(spark, data_dir, *group_cols)).filter(
            "campaign_id IS NOT NULL"
        )
    )
    train_df = contacts.filter(assign_fold() != 0)
    holdout_df = contacts.filter(assign_fold() == 0)
    eligible_campaigns = class_counts(train_df, group_cols).filter(
        least("n_minority", "n_other") >= MIN_ROWS_PER_CLASS
    )
    train_df = train_df.join(
        SideTable(eligible_campaigns.select(*group_cols)).for_join(), group_cols
    )
    rebalanced_df = union_synthetic_rows(
        train_df, generate_synthetic_rows(train_df, CONTACT_WIDTH, recipe, group_cols)
    )
    models = fit_per_group(rebalanced_df, group_cols, CONTACT_WIDTH)
    return score_per_group(models, holdout_df, group_cols, CONTACT_WIDTH).selectExpr(
        "id AS contact_id",
        "campaign_id",
        "is_positive",
        "score IS NOT NULL AS modelled",
        "score",
    )
