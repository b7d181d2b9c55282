import json
from collections import Counter

import numpy as np
import pytest

from counterweight.functions.vectors import as_vector
from counterweight.operators.synthesis import generate_synthetic_rows
from counterweight.plans import (
    balance,
    diagnostics,
    grouped_oversampling,
    neighbors,
    oversampling,
    text_files,
)
from counterweight.plans.inputs import read_customer_rows
from counterweight.plans.inputs_sql import (
    CONTACT_POINTS,
    CONTACT_ROWS,
    CUSTOMER_ROWS,
    EXPORT_NUMBERS,
    WIDE_ROWS,
    vector,
)
from counterweight.recipe import BALANCED, CONVERGING, EVEN
from counterweight.sources.tables import (
    CONTACT_FEATURES,
    CUSTOMER_FEATURES,
    FLOWER_MEASURES,
)
from tests import brute_force
from tests.sql import multiset, records, sort_key
from tests.synthetic_rules import (
    collect_synthetic_rows,
    assert_binomial,
    assert_follow_recipe,
    assert_groups_follow_recipe,
    assert_uniform,
)


def assert_original_rows_preserved(df, rows, id_col, label_col):
    actual = (
        df.filter("round_no = 0 AND along IS NULL")
        .select(id_col, label_col, "features")
        .collect()
    )
    assert multiset(actual) == multiset(
        (row["id"], row["label"], row["features"]) for row in rows
    )


def assert_unmarked_rows_follow_recipe(actual, rows):
    """Assert, without lineage, that input rows are preserved and the rest interpolate k-NN pairs."""
    original_counts = Counter(
        multiset((row["label"], *row["features"]) for row in rows)
    )
    assert Counter(multiset(actual)) >= original_counts
    assert len(actual) == len(rows) + sum(
        brute_force.rows_per_point(rows, "inclusive").values()
    )
    points = brute_force.get_minority_points(rows)
    segments = [
        (points[seed_id], end)
        for seed_id, nearest in brute_force.find_nearest_neighbors(points, 3).items()
        for end in points.values()
        if nearest
        and brute_force.distances(points[seed_id], [end])[0] <= nearest[-1][0]
    ]
    starts, ends = np.array(segments).transpose(1, 0, 2) if segments else ((), ())
    for label, *features in (
        row for row in actual if sort_key(row) not in original_counts
    ):
        path_lengths = brute_force.distances(features, starts) + brute_force.distances(
            features, ends
        )
        assert np.isclose(
            path_lengths, np.linalg.norm(ends - starts, axis=1), rtol=1e-9, atol=0
        ).any()
        assert label == 1


@pytest.mark.parametrize(
    ("job", "label"),
    [
        (oversampling.oversample_table, "is_target"),
        (oversampling.oversample_passthrough, "is_target_broad"),
    ],
)
def test_table_with_lineage(spark, any_dir, result_of, output_of, job, label):
    output_dir = output_of(job)
    rows = records(
        f"""SELECT cust_no AS id, {label} AS label, {vector(CUSTOMER_FEATURES)} AS features
            FROM cust_features""",
        any_dir,
    )
    result = result_of(job).withColumn("features", as_vector(CUSTOMER_FEATURES))
    synthetic = collect_synthetic_rows(result, "cust_no", "neighbor_no")
    assert_follow_recipe(synthetic, rows, CONVERGING)
    assert all(row[label] == 1 for row in synthetic)
    assert_original_rows_preserved(result, rows, "cust_no", label)

    report = json.loads((output_dir / "_REPORT.json").read_text())
    assert (report["n_minority"], report["n_other"]) == brute_force.class_sizes(rows)
    assert report["n_added"] == len(synthetic)
    assert spark.read.parquet(str(output_dir)).count() == report["n_minority"] - len(
        brute_force.get_minority_points(rows)
    )


def test_sampled_seeds(spark, any_dir, result_of, output_of):
    output_dir = output_of(oversampling.oversample_sampled_seeds)
    rows = records(f"FROM {CUSTOMER_ROWS}", any_dir)
    synthetic = collect_synthetic_rows(
        result_of(oversampling.oversample_sampled_seeds),
        "cust_no",
        "neighbor_no",
    )
    assert_follow_recipe(synthetic, rows, CONVERGING.but(fraction=0.25))
    assert_binomial(
        len({row["id"] for row in synthetic}),
        len(brute_force.get_minority_points(rows)),
        0.25,
    )
    assert spark.read.parquet(str(output_dir)).count() == len(rows) + len(synthetic)


def test_even_recipe(any_dir, result_of):
    synthetic = collect_synthetic_rows(
        result_of(oversampling.oversample_documented_rounds), "cust_no", "neighbor_no"
    )
    assert_follow_recipe(synthetic, records(f"FROM {CUSTOMER_ROWS}", any_dir))


def test_exact_balance(any_dir, result_of):
    synthetic = collect_synthetic_rows(
        result_of(oversampling.oversample_exact_balance), "contact_id"
    )
    assert_follow_recipe(synthetic, records(f"FROM {CONTACT_ROWS}", any_dir), BALANCED)


def test_neighbor_choice_and_interpolation_weights_are_uniform(spark, data_dir):
    synthetic = collect_synthetic_rows(
        oversampling.oversample_exact_balance(spark, data_dir), "contact_id"
    )
    assert_uniform([row["along"] for row in synthetic])
    neighbors_by_id = brute_force.find_nearest_neighbors(
        brute_force.get_minority_points(records(f"FROM {CONTACT_ROWS}", data_dir)), 3
    )
    for rank in range(3):
        rank_rows = [
            row
            for row in synthetic
            if row["neighbor_id"] == neighbors_by_id[row["id"]][rank][1]
        ]
        assert_binomial(len(rank_rows), len(synthetic), 1 / 3)
        assert_uniform([row["along"] for row in rank_rows])


def test_cumulative_steps_are_uniform_fractions_of_remaining_distance(spark, data_dir):
    synthetic = collect_synthetic_rows(
        oversampling.oversample_table(spark, data_dir), "cust_no", "neighbor_no"
    )
    remaining = {
        (row["id"], row["round_no"]): 1 - row["along"]
        for row in synthetic
        if row["round_no"] <= 8
    }
    assert_uniform(
        [
            distance / remaining.get((seed_id, step - 1), 1)
            for (seed_id, step), distance in remaining.items()
        ]
    )


def test_joined_contacts(any_dir, result_of):
    rows = records(
        f"""SELECT a.id, a.label, a.features || b.features AS features
            FROM {CONTACT_ROWS} a JOIN {CUSTOMER_ROWS} b ON a.cust_no = b.id""",
        any_dir,
    )
    assert_follow_recipe(
        collect_synthetic_rows(
            result_of(oversampling.oversample_joined_contacts), "contact_id"
        ),
        rows,
    )


def test_overdrawn_customers(any_dir, result_of):
    rows = records(
        """SELECT c_custkey AS id, if(c_acctbal < 0, 1, 0) AS label,
                  [c_acctbal, count(o_orderkey),
                   coalesce(max(o_totalprice) FILTER (isfinite(o_totalprice)), 0)] AS features
           FROM customer LEFT JOIN orders ON o_custkey = c_custkey GROUP BY c_custkey, c_acctbal""",
        any_dir,
    )
    result = result_of(oversampling.oversample_overdrawn_customers)
    assert_follow_recipe(
        collect_synthetic_rows(result, "c_custkey", "neighbor_key"), rows
    )
    assert_original_rows_preserved(result, rows, "c_custkey", "is_target")


def test_run_summary_matches_output_table(spark, any_dir, result_of, output_of):
    output_dir = output_of(oversampling.run_summary)
    rows = records(f"FROM {CONTACT_ROWS}", any_dir)
    (summary,) = result_of(oversampling.run_summary).collect()
    output_df = spark.read.parquet(str(output_dir)).withColumn(
        "features", as_vector(CONTACT_FEATURES)
    )
    assert output_df.columns[0] == "is_target"
    assert_follow_recipe(
        collect_synthetic_rows(output_df, "contact_id"), rows, CONVERGING
    )
    assert_original_rows_preserved(output_df, rows, "contact_id", "is_target")

    n_minority, n_other = brute_force.class_sizes(rows)
    rows_per_seed = brute_force.rows_per_point(rows, "inclusive")
    n_added = sum(rows_per_seed.values())
    ratio = (n_minority + n_added) / n_other if n_other else None
    n_invalid = n_minority - len(brute_force.get_minority_points(rows))
    assert summary == (
        n_minority,
        n_other,
        n_invalid,
        len(rows_per_seed),
        n_added,
        len(rows) + n_added,
        ratio,
    )


def test_per_campaign(any_dir, result_of):
    k_by_campaign = {
        row["campaign_id"]: row["knn"]
        for row in records("FROM campaigns WHERE knn >= 1", any_dir)
    }
    synthetic = collect_synthetic_rows(
        result_of(grouped_oversampling.oversample_per_campaign), "contact_id"
    )
    rows = records(f"FROM {CONTACT_ROWS}", any_dir)
    assert_groups_follow_recipe(
        synthetic,
        rows,
        "campaign_id",
        lambda campaign: EVEN.but(k=k_by_campaign.get(campaign, 3)),
    )


def test_each_class(any_dir, result_of):
    synthetic = collect_synthetic_rows(
        result_of(grouped_oversampling.oversample_each_class), "cust_no", "neighbor_no"
    )
    rows = records(
        """SELECT classes.class_code, cust_no AS id,
                  (v.class_code = classes.class_code)::INT AS label,
                  if(len(embedding) = 32, embedding::DOUBLE[], NULL) AS features
           FROM cust_vectors v, (SELECT DISTINCT class_code FROM cust_vectors) classes""",
        any_dir,
    )
    assert_groups_follow_recipe(synthetic, rows, "class_code")


def test_within_folds(any_dir, result_of):
    synthetic = collect_synthetic_rows(
        result_of(grouped_oversampling.oversample_within_folds),
        "cust_no",
        "neighbor_no",
    )
    rows = records(
        f"FROM {CUSTOMER_ROWS}, range(5) AS f(held_out_fold) WHERE (id - held_out_fold) % 5 <> 0",
        any_dir,
    )
    assert_groups_follow_recipe(synthetic, rows, "held_out_fold")


def test_keyless_rows(any_dir, result_of):
    rows = records(
        f"""SELECT row_number() OVER () AS id, is_target AS label,
                   {vector(FLOWER_MEASURES)} AS features
            FROM flower_measures""",
        any_dir,
    )
    actual = result_of(oversampling.oversample_keyless_rows).collect()
    assert_unmarked_rows_follow_recipe([row[:-1] for row in actual], rows)
    original_rows = [row[:-1] for row in actual if not row.is_synthetic]
    assert multiset(original_rows) == multiset(
        (row["label"], *row["features"]) for row in rows
    )


def test_csv_exports(any_dir, result_of):
    rows = records(
        f"""SELECT line_id AS id, is_target AS label, {vector(CUSTOMER_FEATURES)} AS features
            FROM {EXPORT_NUMBERS}""",
        any_dir,
    )
    result = result_of(text_files.oversample_csv_job)
    assert result.dtypes == [
        (name, "double") for name in ("is_target", *CUSTOMER_FEATURES)
    ]
    assert_unmarked_rows_follow_recipe(result.collect(), rows)


def test_delimited_text(any_dir, result_of, output_of):
    output_dir = output_of(text_files.oversample_delimited_text)
    rows = records(f"FROM {WIDE_ROWS}", any_dir)
    result = result_of(text_files.oversample_delimited_text)
    assert_follow_recipe(collect_synthetic_rows(result, "line_id"), rows, CONVERGING)
    assert_original_rows_preserved(result, rows, "line_id", "label")
    lines = [
        line
        for path in output_dir.glob("part-*")
        for line in path.read_text().splitlines()
    ]
    written_rows = [[float(token) for token in line.split(" ")] for line in lines]
    assert multiset(written_rows) == multiset(
        [row.label, *row.features] for row in result.collect()
    )


def test_seed_neighbor_pairs(any_dir, result_of):
    points = brute_force.get_minority_points(records(f"FROM {CUSTOMER_ROWS}", any_dir))
    neighbors_by_id = brute_force.find_nearest_neighbors(points, 3)
    pairs = result_of(neighbors.seed_neighbor_pairs).collect()
    assert sorted(pair.cust_no for pair in pairs) == sorted(points)
    for pair in pairs:
        assert (pair.distance, pair.neighbor_no) == neighbors_by_id[pair.cust_no][
            pair.neighbor_rank - 1
        ]
        assert (pair.features, pair.neighbor_features) == (
            points[pair.cust_no],
            points[pair.neighbor_no],
        )
    for rank in (1, 2, 3):
        assert_binomial(
            sum(pair.neighbor_rank == rank for pair in pairs), len(pairs), 1 / 3
        )


def test_seed_sample(spark, any_dir, result_of):
    points = records(
        f"""SELECT id, campaign_id,
                   if(sample_fraction BETWEEN 0 AND 1, sample_fraction, 1) AS fraction
            FROM {CONTACT_POINTS} LEFT JOIN campaigns USING (campaign_id)""",
        any_dir,
    )
    sampled = result_of(balance.seed_sample).collect()
    assert Counter(map(tuple, sampled)) <= Counter(
        tuple(point.values()) for point in points
    )
    for fraction, group in brute_force.group_by(points, "fraction").items():
        assert_binomial(
            sum(row.fraction == fraction for row in sampled), len(group), fraction
        )
    assert not points or set(sampled) != set(
        balance.seed_sample(spark, any_dir, seed=2).collect()
    )


def test_feature_profile(any_dir, result_of):
    original_vectors = list(
        brute_force.get_minority_points(
            records(f"FROM {CUSTOMER_ROWS}", any_dir)
        ).values()
    )
    synthetic_vectors = [
        row.features
        for row in result_of(oversampling.oversample_documented_rounds).collect()
    ]
    profile = {
        row.feature: row[1:]
        for row in result_of(diagnostics.synthetic_feature_profile).collect()
    }
    assert len(profile) == 12
    for i, name in enumerate(CUSTOMER_FEATURES):
        for stats, vectors in (
            (profile[name][:5], original_vectors),
            (profile[name][5:], synthetic_vectors),
        ):
            values = np.array([vec[i] for vec in vectors])
            if vectors:
                assert stats == pytest.approx(
                    (
                        len(values),
                        values.mean(),
                        values.std(),
                        values.min(),
                        values.max(),
                    )
                )
            else:
                assert stats == (0, None, None, None, None)


def test_novelty_report(spark, any_dir, result_of):
    def quantize(vectors):
        return [tuple(np.rint(np.array(vec) * 100)) for vec in vectors]

    original_vectors = set(
        quantize(
            brute_force.get_minority_points(
                records(f"FROM {CUSTOMER_ROWS}", any_dir)
            ).values()
        )
    )
    expected = []
    for name, recipe in {
        "balanced": BALANCED,
        "converging": CONVERGING,
        "even": EVEN,
    }.items():
        synthetic = generate_synthetic_rows(
            read_customer_rows(spark, any_dir), 12, recipe
        ).collect()
        novel = [
            vec
            for vec in quantize(row.features for row in synthetic)
            if vec not in original_vectors
        ]
        n_distinct = len(set(novel))
        expected.append(
            (
                name,
                len(synthetic),
                len(synthetic) - len(novel),
                len(novel) - n_distinct,
                n_distinct,
            )
        )
    assert sorted(result_of(diagnostics.synthetic_novelty_report).collect()) == expected


def test_result_is_independent_of_session_config(spark, runs_of, awkward_dir):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.ansi.enabled", False)
    other_session.conf.set("spark.sql.adaptive.enabled", False)
    other_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    job = grouped_oversampling.oversample_per_campaign
    baseline_df, _ = runs_of(job)[awkward_dir].result()
    assert multiset(job(other_session, awkward_dir).collect()) == multiset(
        baseline_df.collect()
    )
