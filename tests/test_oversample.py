"""Edge cases for the DataFrame oversampling API."""

import datetime
import math

import pytest

from counterweight import (
    BALANCED,
    CONVERGING,
    EVEN,
    Recipe,
    TrainingTable,
    oversample,
    prepare,
    rebalance,
)
from counterweight.functions.vectors import as_vector
from counterweight.operators import skew
from tests.sql import multiset
from tests.synthetic_rules import collect_synthetic_rows, assert_follow_recipe

SCHEMA = "id long, x double, y double, IS_TARGET int"


def make_rows(n_minority, n_other):
    return [
        (key, math.sqrt(key), key % 3 * 1.0, int(key < n_minority))
        for key in range(n_minority + n_other)
    ]


def table(spark, n_minority, n_other, *extra_rows):
    return spark.createDataFrame([*make_rows(n_minority, n_other), *extra_rows], SCHEMA)


@pytest.mark.parametrize(
    ("minority", "other", "added"),
    [
        (4, 50, {"exact": 46, "ceil": 48, "inclusive": 52}),
        (3, 11, {"exact": 8, "ceil": 9, "inclusive": 12}),
        (4, 20, {"exact": 16, "ceil": 16, "inclusive": 20}),
        (3, 10, {"exact": 0, "inclusive": 0}),
        (1, 9, {"exact": 0, "inclusive": 0}),
        (0, 9, {"exact": 0, "inclusive": 0}),
        (5, 0, {"exact": 0}),
        (0, 0, {"exact": 0}),
    ],
)
def test_number_of_added_rows(spark, minority, other, added):
    for sizing, count in added.items():
        result = oversample(table(spark, minority, other), id_col="id", sizing=sizing)
        assert result.dtypes == [
            ("IS_TARGET", "double"),
            ("x", "double"),
            ("y", "double"),
        ]
        assert result.count() == minority + other + count


@pytest.mark.parametrize("recipe", [BALANCED, EVEN.but(k=5), CONVERGING])
def test_skewed_seeds_follow_recipe_when_sliced(spark, monkeypatch, recipe):
    monkeypatch.setattr(skew, "COPIES_PER_SLICE", 64)
    lineage_df = oversample(
        table(spark, 2, 700), id_col="id", recipe=recipe, lineage=True
    )
    synthetic = collect_synthetic_rows(
        lineage_df.withColumn("features", as_vector(["x", "y"])), "id"
    )
    rows = [
        {"id": key, "label": label, "features": [x, y]}
        for key, x, y, label in make_rows(2, 700)
    ]
    assert_follow_recipe(synthetic, rows, recipe)


@pytest.mark.parametrize("id_col", ["id", None])
def test_result_is_independent_of_partitioning_and_row_order(spark, id_col):
    rows = [*make_rows(9, 60), (100, 0.0, 0.0, 1), (101, 0.0, 0.0, 1)]
    input_dfs = [
        spark.createDataFrame(rows, SCHEMA).coalesce(1),
        spark.createDataFrame(rows[::-1], SCHEMA).repartition(16),
    ]
    baseline, repartitioned = (
        oversample(df, id_col=id_col, feature_cols=["x", "y"]).collect()
        for df in input_dfs
    )
    assert multiset(baseline) == multiset(repartitioned)
    assert multiset(baseline) != multiset(
        oversample(
            input_dfs[0], id_col=id_col, feature_cols=["x", "y"], seed=2
        ).collect()
    )


def test_exact_sizing_distributes_deficit_across_sampled_seeds(spark):
    result = oversample(table(spark, 20, 100), id_col="id", fraction=0.5)
    assert result.filter("IS_TARGET = 1").count() == 100
    assert oversample(table(spark, 20, 100), id_col="id", fraction=0).count() == 120


def test_null_and_other_labels_are_preserved_as_non_minority(spark):
    result = oversample(
        table(spark, 3, 9, (20, 1.0, 1.0, None), (21, 1.0, 1.0, 2)), id_col="id"
    )
    assert dict(result.groupBy("IS_TARGET").count().collect()) == {
        1: 11,
        0: 9,
        2: 1,
        None: 1,
    }


def test_custom_minority_value(spark):
    relabeled_df = table(spark, 3, 12).selectExpr(
        "x", "y", "if(IS_TARGET = 1, 7, 1) AS kind"
    )
    result = relabeled_df.transform(oversample, "kind", minority_value=7)
    assert dict(result.groupBy("kind").count().collect()) == {7: 12, 1: 12}


@pytest.mark.parametrize("value", [None, math.nan, -math.inf])
def test_invalid_minority_rows_are_logged_or_raise_in_strict_mode(spark, caplog, value):
    dirty_df = table(spark, 3, 20, (50, value, 0.0, 1))
    lineage_df = oversample(dirty_df, id_col="id", lineage=True)
    assert "1 minority rows" in caplog.text
    assert lineage_df.filter("id = 50 OR neighbor_id = 50").count() == 1
    with pytest.raises(ValueError, match="1 minority rows"):
        oversample(dirty_df, id_col="id", strict=True)


def test_column_names_that_need_quoting_or_collide_with_internal_names(spark):
    df = table(spark, 3, 12).selectExpr(
        "string(id)", "x", "y", "x + y", "x * y", "IS_TARGET"
    )
    df = df.toDF("row no.", "a.b", "tick`s", "features", "id", "is rare?")
    result = oversample(df, "is rare?", id_col="row no.")
    assert result.columns == ["is rare?", "a.b", "tick`s", "features", "id"]
    assert result.count() == 24
    assert oversample(df, "is rare?", id_col="row no.", lineage=True).count() == 24


@pytest.mark.parametrize("kind", ["int", "string"])
def test_wide_table_with_derived_columns(spark, kind):
    columns = (f"cast(id * {i} % 17 AS {kind}) AS x{i}" for i in range(150))
    source = TrainingTable(
        spark.range(40).selectExpr("id", "id < 5 AS is_target", *columns), id_col="id"
    )
    assert len(rebalance(source).table().collect()) == 70
    assert source.unusable().isEmpty() and source.unusable_values().isEmpty()


def test_prepare_reorders_casts_and_drops(spark):
    timestamp = datetime.datetime.fromtimestamp(90, datetime.UTC)
    df = spark.createDataFrame(
        [(1, "1.5", True, 0, 1, timestamp), (2, "abc", None, None, 0, None)],
        "CUST_NO long, text string, flag boolean, IS_TARGET int, IS_TARGET_OLD int, at timestamp",
    )
    prepared = prepare(df, drop_cols=["cust_no", "absent"])
    assert prepared.columns == ["IS_TARGET", "text", "flag", "at"]
    assert prepared.collect() == [(0.0, 1.5, 1.0, 90.0), (None, None, None, None)]
    assert prepare(df, feature_cols=["IS_TARGET_OLD"]).columns == [
        "IS_TARGET",
        "IS_TARGET_OLD",
    ]


def test_points_can_be_repartitioned(spark):
    points = TrainingTable(table(spark, 30, 5).drop("id")).points(partitions=3)
    rows = points.selectExpr("id", "spark_partition_id() AS part").collect()
    assert len({row.id for row in rows}) == 30 and {row.part for row in rows} == {
        0,
        1,
        2,
    }


@pytest.mark.parametrize(
    "value",
    ["current_date()", "array(1)", "TIMESTAMP_NTZ '2025-01-01'", "INTERVAL 1 DAY"],
)
def test_unsupported_type_error_includes_column_name(spark, value):
    with pytest.raises(ValueError, match="'odd_one'"):
        prepare(table(spark, 1, 1).selectExpr("*", f"{value} AS odd_one"))


@pytest.mark.parametrize(
    "arguments",
    [
        {"label_col": "absent"},
        {"id_col": "absent"},
        {"feature_cols": []},
        {"feature_cols": ["is_target"]},
    ],
)
def test_rejects_invalid_column_arguments(spark, arguments):
    with pytest.raises(ValueError):
        oversample(table(spark, 2, 9), **arguments)


@pytest.mark.parametrize(
    "settings",
    [
        {"k": 0},
        {"k": 2.5},
        {"fraction": -0.1},
        {"fraction": 50},
        {"fraction": math.nan},
        {"threshold": 0},
        {"sizing": "lots"},
        {"interpolation": "cumulative", "neighbor_draw": "per_row"},
    ],
)
def test_rejects_invalid_recipe_settings(settings):
    with pytest.raises(ValueError):
        Recipe(**settings)


def test_minority_filter_is_pushed_down(spark, data_dir, capsys):
    customers = spark.read.parquet(f"{data_dir}/cust_features.parquet")
    TrainingTable(customers, id_col="cust_no").points().explain("formatted")
    assert "EqualNullSafe(is_target,1)" in capsys.readouterr().out
