"""Test that checkpoints are correct, reused after a crash, and invalidated when input changes."""

import json
from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from counterweight.operators.labels import (
    apply_updates,
    label_transitions,
    with_label_history,
)
from counterweight.operators.repair import repair_synthetic_rows
from counterweight.operators.synthesis import generate_synthetic_rows
from counterweight.plans import relabeling, restartable
from counterweight.plans.inputs_sql import CONTACT_ROWS, CUSTOMER_ROWS
from counterweight.plans.relabeling_sql import CHANGED_NEIGHBORS, LABEL_TRANSITIONS
from counterweight.recipe import BALANCED, EVEN
from counterweight.sources.neighbor_table import NeighborTable
from counterweight.sources.stored import PeriodTable, FingerprintedTable
from tests import awkward_tables, brute_force
from tests.sql import assert_equals_sql, multiset, records
from tests.stopping import SimulatedCrash, snapshot_files, stop_at
from tests.synthetic_rules import (
    collect_synthetic_rows,
    assert_follow_recipe,
    assert_groups_follow_recipe,
    assert_on_segments,
)

MONTHLY_ROWS = f"""
    SELECT *, date_trunc('month', contacted_at)::DATE AS month_start FROM {CONTACT_ROWS}
"""
RELABELLED_ROWS = f"""
    SELECT id, new_label AS label, features
    FROM {CUSTOMER_ROWS} JOIN ({LABEL_TRANSITIONS}) ON id = cust_no
"""


@pytest.fixture
def own_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("tables"))


def filter_table_in_place(data_dir, table_name, condition):
    path = f"{data_dir}/{table_name}.parquet"
    pq.write_table(pq.read_table(path).filter(condition), path)


def test_monthly_backfill_follows_recipe_per_month(any_dir, result_of):
    synthetic_rows = collect_synthetic_rows(
        result_of(restartable.oversample_monthly_backfill), "contact_id"
    )
    assert_groups_follow_recipe(
        synthetic_rows, records(MONTHLY_ROWS, any_dir), "month_start"
    )


def test_backfill_builds_only_unfinished_and_changed_months(spark, own_dir, tmp_path):
    def run(redo=()):
        synthetic_df = restartable.oversample_monthly_backfill(
            spark, own_dir, str(tmp_path), months_per_commit=1, redo=redo
        )
        input_rows = records(f"{MONTHLY_ROWS} WHERE contacted_at IS NOT NULL", own_dir)
        assert_groups_follow_recipe(
            collect_synthetic_rows(synthetic_df, "contact_id"),
            input_rows,
            "month_start",
        )
        assert spark.read.parquet(str(tmp_path)).filter("round_no = 0").count() == len(
            input_rows
        )

    january_dir = tmp_path / "month_start=2025-01-01"
    february_dir = tmp_path / "month_start=2025-02-01"
    with stop_at(PeriodTable, "replace", call=2), pytest.raises(SimulatedCrash):
        run()
    assert not february_dir.exists()
    committed_files = snapshot_files(january_dir)
    run()
    files_before_change = snapshot_files(february_dir)
    filter_table_in_place(
        own_dir, "campaign_contacts", pc.day(pc.field("contacted_at")) != 5
    )
    run()
    assert (
        snapshot_files(january_dir) == committed_files
        and snapshot_files(february_dir) != files_before_change
    )
    files_after_change = snapshot_files(february_dir)
    run(redo=[date(2025, 1, 1)])
    assert (
        snapshot_files(january_dir) != committed_files
        and snapshot_files(february_dir) == files_after_change
    )


def test_replicates_follow_recipe_with_distinct_draws(any_dir, result_of):
    synthetic_rows = collect_synthetic_rows(
        result_of(restartable.oversample_replicates), "cust_no", "neighbor_no"
    )
    input_rows = records(
        f"FROM {CUSTOMER_ROWS}, range(1, 6) AS r(replicate_no)", any_dir
    )
    assert_groups_follow_recipe(synthetic_rows, input_rows, "replicate_no")
    assert len({row["along"] for row in synthetic_rows}) == len(synthetic_rows)


def test_replicates_reuse_only_matching_checkpoints(spark, own_dir, tmp_path):
    def run(output=str(tmp_path), recipe=EVEN):
        return restartable.oversample_replicates(
            spark, own_dir, output, recipe, replicates=2
        )

    with stop_at(FingerprintedTable, "write", call=3), pytest.raises(SimulatedCrash):
        run()
    committed_files = snapshot_files(tmp_path)
    assert multiset(run().collect()) == multiset(run(output=None).collect())
    assert committed_files < snapshot_files(tmp_path)

    neighbor_files = snapshot_files(tmp_path / "neighbors")
    assert multiset(run().collect()) != multiset(run(recipe=EVEN.but(seed=2)).collect())
    assert snapshot_files(tmp_path / "neighbors") == neighbor_files
    filter_table_in_place(own_dir, "cust_features", pc.field("cust_no") > 50)
    synthetic_rows = collect_synthetic_rows(
        run().filter("replicate_no = 1"), "cust_no", "neighbor_no"
    )
    assert_follow_recipe(synthetic_rows, records(f"FROM {CUSTOMER_ROWS}", own_dir))


def test_oversampling_repeats_until_target_ratio_is_reached(
    spark, any_dir, result_of, output_of
):
    output = output_of(restartable.oversample_until_gate_closes)
    input_rows = records(f"FROM {CUSTOMER_ROWS}", any_dir)
    (n_minority, n_other), n_points = brute_force.class_sizes(input_rows), len(
        brute_force.get_minority_points(input_rows)
    )
    pass_summaries = sorted(
        result_of(restartable.oversample_until_gate_closes).collect()
    )
    output_rows = [
        row.asDict() for row in spark.read.parquet(str(output / "table")).collect()
    ]
    assert (
        len({row["id"] for row in output_rows})
        == len(output_rows)
        == len(input_rows) + sum(summary.n_added for summary in pass_summaries)
    )
    for pass_no, summary in enumerate(pass_summaries, 1):
        n_added = summary.n_seeds * (-(-(n_other - n_minority) // n_minority) + 1)
        assert summary == (
            pass_no,
            n_minority,
            n_other,
            n_points,
            summary.n_seeds,
            n_added,
            (n_minority + n_added) / n_other,
        )
        assert (summary.ratio_after >= 0.3) == (pass_no == len(pass_summaries))
        synthetic_rows = collect_synthetic_rows(
            spark.read.parquet(str(output / f"pass_{pass_no}")), "id"
        )
        synthetic_rows = [
            {**row, "id": row["id"].rsplit("/", 2)[0]} for row in synthetic_rows
        ]
        assert_follow_recipe(
            synthetic_rows,
            [row for row in output_rows if row["pass_no"] < pass_no],
            restartable.SMALL_FRACTION_RECIPE,
        )
        n_minority = n_minority + n_added
        n_points = n_points + n_added
    assert bool(pass_summaries) == bool(input_rows)


def test_oversampling_passes_resume_after_crash(spark, awkward_dir, tmp_path):
    def run(output):
        recipe = restartable.SMALL_FRACTION_RECIPE.but(fraction=0.06)
        return restartable.oversample_until_gate_closes(
            spark, awkward_dir, output, recipe
        ).collect()

    with stop_at(FingerprintedTable, "write", call=2), pytest.raises(SimulatedCrash):
        run(str(tmp_path))
    committed_files = snapshot_files(tmp_path)
    assert sorted(run(str(tmp_path))) == sorted(run(None))
    assert committed_files < snapshot_files(tmp_path)


def stage_customer_changes(data_dir):
    """Hold out some customers; return a callback that inserts them and deletes or updates others."""
    path = f"{data_dir}/cust_features.parquet"
    all_customers = pq.read_table(path)
    pq.write_table(all_customers.slice(0, len(all_customers) * 4 // 5), path)
    next_snapshot = all_customers.slice(len(all_customers) // 10)
    updated_ages = pc.add(
        next_snapshot["age"], pc.bit_wise_and(next_snapshot["cust_no"], 1).cast("int32")
    )
    return lambda: pq.write_table(
        next_snapshot.set_column(1, "age", updated_ages), path
    )


def assert_merged(spark, data_dir, output, result_df):
    assert_equals_sql(result_df, LABEL_TRANSITIONS, data_dir)
    report = json.loads((output / "_REPORT.json").read_text())
    for metric, sql in (
        ("ratio_before", f"FROM {CUSTOMER_ROWS}"),
        ("ratio_after", RELABELLED_ROWS),
    ):
        n_minority, n_other = brute_force.class_sizes(records(sql, data_dir))
        assert report[metric] == n_minority / n_other
    assert report["ratio_after"] != report["ratio_before"]


def assert_unmatched_quarantined_once(spark, data_dir, output):
    unmatched_updates = records(
        "FROM label_updates ANTI JOIN cust_features USING (cust_no)", data_dir
    )
    quarantined_ids = [
        row.update_id for row in spark.read.parquet(str(output / "unlisted")).collect()
    ]
    assert len(quarantined_ids) == len(set(quarantined_ids)) and {
        row["update_id"] for row in unmatched_updates
    } <= set(quarantined_ids)


def test_label_merge_is_idempotent_after_partial_write(spark, awkward_dir, tmp_path):
    def merge_and_verify():
        result_df = relabeling.merge_label_updates(spark, awkward_dir, str(tmp_path))
        assert_merged(spark, awkward_dir, tmp_path, result_df)
        assert_unmatched_quarantined_once(spark, awkward_dir, tmp_path)
        return spark.read.parquet(str(tmp_path / "unlisted")).collect()

    unmatched_updates = merge_and_verify()
    assert {row.cust_no for row in unmatched_updates} == {9_999}

    # Simulate the partial file left by an interrupted write.
    (tmp_path / "customers" / "batch_no=1").mkdir()
    (tmp_path / "customers" / "batch_no=1" / "part-00000.parquet").write_text("cut off")
    assert multiset(merge_and_verify()) == multiset(unmatched_updates)
    original_df = spark.read.parquet(f"{awkward_dir}/cust_features.parquet").drop(
        "is_target"
    )
    merged_df = spark.read.parquet(str(tmp_path / "customers" / "batch_no=1")).select(
        original_df.columns
    )
    assert multiset(merged_df.collect()) == multiset(original_df.collect())


def test_label_merge_reflects_customer_changes_and_retains_past_updates(
    spark, own_dir, tmp_path
):
    apply_customer_changes = stage_customer_changes(own_dir)
    relabeling.merge_label_updates(spark, own_dir, str(tmp_path))
    apply_customer_changes()
    all_updates = pq.read_table(f"{own_dir}/label_updates.parquet")
    filter_table_in_place(own_dir, "label_updates", pc.field("update_id") < 20)
    result_df = relabeling.merge_label_updates(spark, own_dir, str(tmp_path))
    assert_unmatched_quarantined_once(spark, own_dir, tmp_path)
    pq.write_table(all_updates, f"{own_dir}/label_updates.parquet")
    assert_merged(spark, own_dir, tmp_path, result_df)


def test_neighbor_changes_reflect_current_customers(spark, own_dir, tmp_path):
    apply_customer_changes = stage_customer_changes(own_dir)
    relabeling.knn_refresh_after_relabel(spark, own_dir, str(tmp_path))
    apply_customer_changes()
    changes_df = relabeling.knn_refresh_after_relabel(spark, own_dir, str(tmp_path))
    assert_equals_sql(changes_df, CHANGED_NEIGHBORS, own_dir)


def test_repaired_rows_interpolate_between_current_customers(spark, own_dir, tmp_path):
    apply_customer_changes = stage_customer_changes(own_dir)
    relabeling.synthetic_refresh_after_relabel(spark, own_dir, str(tmp_path))
    apply_customer_changes()
    repaired_df = relabeling.synthetic_refresh_after_relabel(
        spark, own_dir, str(tmp_path)
    )
    relabeled_rows = records(RELABELLED_ROWS, own_dir)
    synthetic_rows = collect_synthetic_rows(repaired_df, "cust_no", "neighbor_no")
    assert repaired_df.filter("origin = 'real'").count() == len(relabeled_rows)
    assert len(synthetic_rows) == sum(
        brute_force.rows_per_point(relabeled_rows, "exact").values()
    )
    assert_on_segments(synthetic_rows, brute_force.get_minority_points(relabeled_rows))
    assert (
        spark.read.parquet(str(tmp_path / "deleted"))
        .filter("reason = 'end_moved'")
        .count()
    )


def test_apply_updates_handles_out_of_order_and_replayed_batches(spark, awkward_dir):
    customers_df = with_label_history(
        spark.read.parquet(f"{awkward_dir}/cust_features.parquet")
    )
    updates_df = spark.read.parquet(f"{awkward_dir}/label_updates.parquet")
    for batch_no in (2, 0, 1, 2):
        customers_df = apply_updates(
            customers_df, updates_df.filter(f"pmod(update_id, 3) = {batch_no}")
        )
    assert_equals_sql(label_transitions(customers_df), LABEL_TRANSITIONS, awkward_dir)


def test_neighbor_refresh_matches_full_search_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    expected = brute_force.find_nearest_neighbors(
        brute_force.get_minority_points(records(RELABELLED_ROWS, awkward_dir)), 3
    )
    table = NeighborTable(spark, str(tmp_path), 3)
    for _ in range(2):
        changes_df = relabeling.knn_refresh_after_relabel(
            spark, awkward_dir, str(tmp_path)
        )
        assert_equals_sql(changes_df, CHANGED_NEIGHBORS, awkward_dir)
        assert {row.id: row.neighbors for row in table.lists().collect()} == expected
    assert table.log.latest().isEmpty()


def test_neighbor_table_handles_updated_deleted_and_reinserted_points(spark, tmp_path):
    table = NeighborTable(spark, str(tmp_path), 2)
    initial_points = {point_id: [float(point_id)] for point_id in range(8)}
    for points in (
        initial_points,
        {**initial_points, 0: [7.5]},
        {3: [3.0]},
        initial_points,
    ):
        table.refresh(
            spark.createDataFrame(points.items(), "id long, features array<double>")
        )
        stored_neighbors = {row.id: row.neighbors for row in table.lists().collect()}
        assert stored_neighbors == brute_force.find_nearest_neighbors(points, 2)


def test_repaired_table_keeps_valid_rows_and_is_balanced(
    spark, any_dir, result_of, output_of
):
    output = output_of(relabeling.synthetic_refresh_after_relabel)
    relabeled_rows = records(RELABELLED_ROWS, any_dir)
    points = brute_force.get_minority_points(relabeled_rows)
    repaired_df = result_of(relabeling.synthetic_refresh_after_relabel)
    real_df = repaired_df.filter("origin = 'real'").select(
        "cust_no", "is_target", "features"
    )
    assert multiset(real_df.collect()) == multiset(
        list(row.values()) for row in relabeled_rows
    )

    synthetic_rows = collect_synthetic_rows(repaired_df, "cust_no", "neighbor_no")
    assert len({(row["id"], row["round_no"]) for row in synthetic_rows}) == len(
        synthetic_rows
    )
    assert len({row["along"] for row in synthetic_rows}) == sum(
        brute_force.rows_per_point(relabeled_rows, "exact").values()
    )
    assert_on_segments(synthetic_rows, points)
    rows_by_origin = brute_force.group_by(synthetic_rows, "origin")
    neighbors_by_id = brute_force.find_nearest_neighbors(points, 3)
    assert all(
        row["neighbor_id"]
        in [neighbor_id for _, neighbor_id in neighbors_by_id[row["id"]]]
        for row in rows_by_origin["added"]
    )

    initial_rows = collect_synthetic_rows(
        spark.read.parquet(str(output / "table" / "batch_no=0")), "id"
    )
    valid_rows = [
        row
        for row in initial_rows
        if row["id"] in points and row["neighbor_id"] in points
    ]
    assert sorted(row["along"] for row in rows_by_origin["kept"]) == sorted(
        row["along"] for row in valid_rows
    )
    assert spark.read.parquet(str(output / "deleted")).count() == len(
        initial_rows
    ) - len(valid_rows)

    rerun_df = relabeling.synthetic_refresh_after_relabel(spark, any_dir, str(output))
    assert multiset(rerun_df.drop("origin").collect()) == multiset(
        repaired_df.drop("origin").collect()
    )


@pytest.mark.parametrize(("minority", "kept"), [(10, 40), (20, 0)])
def test_repair_deletes_surplus_rows(spark, minority, kept):
    def make_labeled_df(n_minority):
        return spark.range(60).selectExpr(
            "id", f"int(id < {n_minority}) AS label", "array(sqrt(id)) AS features"
        )

    repair_result = repair_synthetic_rows(
        generate_synthetic_rows(make_labeled_df(4), 1, BALANCED),
        make_labeled_df(minority),
        1,
        BALANCED,
    )
    assert (repair_result.kept.count(), repair_result.added.count()) == (kept, 0)
    assert repair_result.deleted.groupBy("reason").count().collect() == [
        ("surplus", 52 - kept)
    ]
