"""Test that streaming results are independent of batching, arrival order and restarts."""

import re
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from counterweight import streaming
from counterweight.plans.inputs import read_customer_rows
from counterweight.plans.inputs_sql import CONTACT_ROWS, CUSTOMER_ROWS
from counterweight.plans.text_files_sql import EXPORTED_POINTS
from counterweight.sources import cell_store, parted_log
from counterweight.sources.parted_log import PARTITION_COL, PartitionedLog
from counterweight.sources.stored import BatchTable
from counterweight.sources.tables import read_feed
from counterweight.streaming import final_results_sql, outcomes
from counterweight.streaming.job import (
    HDFS_STATE_STORE_PROVIDER,
    STATE_STORE_CONF_PREFIX,
)
from counterweight.streaming.top_up import Load, balance_loads, compute_quotas
from counterweight.workspace import checkpoint
from tests import awkward_tables, brute_force
from tests.sql import assert_equals_sql, multiset, records
from tests.stopping import stop_at
from tests.synthetic_rules import (
    collect_synthetic_rows,
    assert_groups_follow_recipe,
    assert_on_segments,
)

IS_LATE = "logged_at > contacted_at + INTERVAL 72 HOUR"
WEEKLY_ROWS = f"""
    SELECT *, date_trunc('week', contacted_at)::DATE AS week_start
    FROM {CONTACT_ROWS} WHERE NOT {IS_LATE}
"""


class Feeds:
    """File sources that deliver the edge-case tables in thirds, one file per micro-batch."""

    def __init__(self, spark, root):
        self.spark = spark
        self.tables = awkward_tables.build_tables()
        self.data_dir = str(root / "data")
        self.output = str(root / "output")

    def deliver(self, name, *chunk_indices):
        chunk_size = -(-self.tables[name].num_rows // 3)
        for index in chunk_indices:
            self.deliver_rows(
                name, self.tables[name].slice(index * chunk_size, chunk_size)
            )

    def deliver_rows(self, name, rows):
        table_dir = Path(self.data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_name = f"{len(list(table_dir.iterdir()))}.parquet"
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        pq.write_table(rows, table_dir / f".{file_name}")
        (table_dir / f".{file_name}").rename(table_dir / file_name)

    def stream(self, name):
        return read_feed(self.spark, self.data_dir, name, files_per_batch=1)

    def contact_job(self, job_class):
        return job_class(self.stream("campaign_contacts"), self.output)

    def assert_late_contacts_set_aside(self):
        late_rows = records(f"FROM {CONTACT_ROWS} WHERE {IS_LATE}", self.data_dir)
        stored_rows = self.spark.read.parquet(f"{self.output}/late").collect()
        assert late_rows and sorted(row.contact_id for row in stored_rows) == sorted(
            row["id"] for row in late_rows
        )


@pytest.fixture
def feeds(spark, tmp_path):
    """Yield Feeds with few shuffle partitions, as each commits a state store in every batch."""
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, 3)
    yield Feeds(spark, tmp_path)
    spark.conf.set(conf_key, original_value)


@pytest.fixture
def parts_read(monkeypatch):
    """Record the partitions scanned by calls to PartitionedLog.read."""
    partitions = set()
    original_read = PartitionedLog.read

    def spy_read(log, *args, **kwargs):
        df = original_read(log, *args, **kwargs)
        partitions.update(
            int(Path(file).parent.name.partition("=")[2]) for file in df.inputFiles()
        )
        return df

    monkeypatch.setattr(PartitionedLog, "read", spy_read)
    return partitions


def run_without_reading_the_result(job):
    queries = job.start(availableNow=True)
    for query in queries:
        query.awaitTermination()
    return queries


def crash_after_write(job, call_no, table_class=BatchTable):
    """Fail the job after it writes part or all of a batch, before Spark commits that batch."""
    with stop_at(table_class, "write", call_no, after=True), pytest.raises(
        StreamingQueryException
    ):
        job.catch_up()


@pytest.mark.parametrize(
    ("job_class", "sql", "table"),
    [
        (streaming.CampaignBalance, final_results_sql.CAMPAIGN_BALANCE, BatchTable),
        (
            streaming.SlidingImbalance,
            final_results_sql.SEVEN_DAY_BALANCE,
            PartitionedLog,
        ),
        (streaming.LiveNeighbors, final_results_sql.CONTACT_NEIGHBORS, PartitionedLog),
    ],
    ids=["balance", "sliding", "neighbors"],
)
def test_contact_jobs_match_sql_after_every_run(feeds, job_class, sql, table):
    feeds.deliver("campaign_contacts", 2)
    assert_equals_sql(feeds.contact_job(job_class).catch_up(), sql, feeds.data_dir)
    feeds.deliver("campaign_contacts", 0, 2, 1)
    crash_after_write(feeds.contact_job(job_class), 1, table)
    assert_equals_sql(feeds.contact_job(job_class).catch_up(), sql, feeds.data_dir)
    if job_class is streaming.SlidingImbalance:
        feeds.assert_late_contacts_set_aside()


def test_running_job_picks_up_new_files(feeds):
    feeds.deliver("campaign_contacts", 0)
    job = feeds.contact_job(streaming.CampaignBalance)
    (query,) = job.start()
    try:
        query.processAllAvailable()
        feeds.deliver("campaign_contacts", 1)
        # The first call may return based on a file listing taken just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_equals_sql(job.result(), final_results_sql.CAMPAIGN_BALANCE, feeds.data_dir)


def test_export_ingestion(spark, feeds):
    for chunk_indices in ([1], [2, 0], []):
        feeds.deliver("cust_csv_lines", *chunk_indices)
        prepared_df = streaming.ExportIngestion(
            feeds.stream("cust_csv_lines"), feeds.output
        ).catch_up()
        assert_equals_sql(
            prepared_df, final_results_sql.PREPARED_EXPORTS, feeds.data_dir
        )
    invalid_ids = {
        row.line_id for row in prepared_df.filter("row_kind = 'unusable'").collect()
    }
    invalid_lines = [
        list(row.values())
        for row in feeds.tables["cust_csv_lines"].to_pylist()
        if row["line_id"] in invalid_ids
    ]
    quarantined = spark.read.parquet(f"{feeds.output}/quarantine").collect()
    assert invalid_lines and multiset(quarantined) == multiset(invalid_lines)


def test_outcomes_may_arrive_before_or_long_after_their_scores(feeds):
    def make_job():
        return streaming.OutcomeConfusion(
            feeds.stream("model_scores"), feeds.stream("label_updates"), feeds.output
        )

    feeds.deliver("model_scores", 0)
    feeds.deliver("label_updates", 2, 0)
    assert_equals_sql(
        make_job().catch_up(), final_results_sql.OUTCOME_COUNTS, feeds.data_dir
    )
    feeds.deliver("model_scores", 2, 1)
    feeds.deliver("label_updates", 1)
    crash_after_write(make_job(), 2)
    assert_equals_sql(
        make_job().catch_up(), final_results_sql.OUTCOME_COUNTS, feeds.data_dir
    )


def test_outcome_counts_match_sql_when_batches_span_short_time_ranges(feeds):
    feeds.tables["model_scores"] = feeds.tables["model_scores"].sort_by("scored_at")
    feeds.tables["label_updates"] = feeds.tables["label_updates"].sort_by("observed_at")
    feeds.deliver("model_scores", 0, 2, 1)
    feeds.deliver("label_updates", 1, 2, 0)
    streams = feeds.stream("model_scores"), feeds.stream("label_updates")
    counts_df = streaming.OutcomeConfusion(*streams, feeds.output).catch_up()
    assert_equals_sql(counts_df, final_results_sql.OUTCOME_COUNTS, feeds.data_dir)


def test_arrival_oversampling_generates_rows_for_every_seed(any_dir, result_of):
    training_rows = records(f"FROM {CUSTOMER_ROWS}", any_dir)
    points = brute_force.get_minority_points(training_rows)
    quotas = set(brute_force.rows_per_point(training_rows).values())
    seeds = {
        row["line_id"]: row["features"] for row in records(EXPORTED_POINTS, any_dir)
    }
    synthetic = collect_synthetic_rows(
        result_of(streaming.stream_oversample_new_rows), "line_id", "neighbor_no"
    )
    assert_on_segments(synthetic, points, seeds)
    by_seed = brute_force.group_by(synthetic, "id")
    neighbors = brute_force.find_nearest_neighbors(points, 3, seeds)
    assert by_seed.keys() == seeds.keys()
    for seed_id, seed_rows in by_seed.items():
        (neighbor_id,) = {row["neighbor_id"] for row in seed_rows}
        assert neighbor_id in [key for _, key in neighbors[seed_id]]
        assert sorted(row["round_no"] for row in seed_rows) == list(
            range(1, max(quotas) + 1)
        )


def test_arrival_oversampling_is_independent_of_batching(spark, feeds, awkward_dir):
    def make_job():
        train_df = read_customer_rows(spark, awkward_dir)
        return streaming.ArrivalOversampling(
            feeds.stream("cust_csv_lines"), train_df, feeds.output
        )

    feeds.deliver("cust_csv_lines", 2, 0, 1)
    crash_after_write(make_job(), 4)
    single_batch_df = streaming.stream_oversample_new_rows(spark, awkward_dir)
    assert multiset(make_job().catch_up().collect()) == multiset(
        single_batch_df.collect()
    )


def test_weekly_oversampling_follows_recipe(any_dir, result_of):
    synthetic = collect_synthetic_rows(
        result_of(streaming.stream_weekly_oversample), "contact_id"
    )
    assert_groups_follow_recipe(synthetic, records(WEEKLY_ROWS, any_dir), "week_start")


def test_weekly_oversampling_is_independent_of_batching(spark, feeds, awkward_dir):
    feeds.deliver("campaign_contacts", 1)
    feeds.contact_job(streaming.WeeklyOversampling).catch_up()
    feeds.deliver("campaign_contacts", 2, 0)
    crash_after_write(feeds.contact_job(streaming.WeeklyOversampling), 2)
    multi_batch_df = feeds.contact_job(streaming.WeeklyOversampling).catch_up()
    single_batch_df = streaming.stream_weekly_oversample(spark, awkward_dir)
    assert multiset(multi_batch_df.collect()) == multiset(single_batch_df.collect())
    feeds.assert_late_contacts_set_aside()


def contacts(feeds, first_id, labels, day=0):
    event_time = awkward_tables.MONDAY + timedelta(days=day)
    defaults = {
        "campaign_id": 1,
        "discount_pct": 0,
        "talk_seconds": 0,
        "prior_contacts": 0,
        "days_since_last": 0,
        "engagement": 0,
    }
    rows = [
        {
            "contact_id": contact_id,
            "offer_value": contact_id,
            "is_target": label,
            "contacted_at": event_time,
            "logged_at": event_time,
            **defaults,
        }
        for contact_id, label in enumerate(labels, first_id)
    ]
    feeds.deliver_rows(
        "campaign_contacts",
        pa.Table.from_pylist(rows, feeds.tables["campaign_contacts"].schema),
    )


def test_weekly_output_waits_for_late_data_and_is_cleared_if_no_longer_imbalanced(
    feeds,
):
    def run_and_count_rows():
        job = feeds.contact_job(streaming.WeeklyOversampling)
        run_without_reading_the_result(job)
        return job.result().count()

    contacts(feeds, 0, [1] * 2 + [0] * 10)
    contacts(feeds, 20, [0], day=9)
    assert run_and_count_rows() == 0
    contacts(feeds, 30, [0], day=10)
    assert run_and_count_rows() == 8
    contacts(feeds, 40, [1])
    assert run_and_count_rows() == 0


@pytest.mark.parametrize(
    "job_class", [streaming.CampaignBalance, streaming.SlidingImbalance]
)
def test_input_watermark_bounds_deduplication_state(feeds, job_class):
    contacts(feeds, 0, [0] * 10)
    contacts(feeds, 10, [0] * 3, day=100)
    contacts(feeds, 10, [0] * 3, day=100)
    stream_df = feeds.stream("campaign_contacts").withWatermark("logged_at", "45 days")
    job = job_class(stream_df, feeds.output)
    queries = run_without_reading_the_result(job)
    state_row_counts = {
        op.operatorName: op.numRowsTotal
        for op in queries[0].lastProgress.stateOperators
    }
    assert state_row_counts["dedupe"] == 3
    num_windows = 7 if job_class is streaming.SlidingImbalance else 1
    assert sum(row.n_other for row in job.result().collect()) == 13 * num_windows


def test_top_up_balances_classes_after_every_batch(feeds):
    feeds.deliver("campaign_contacts", 0)
    first_batch_rows = feeds.contact_job(streaming.RunningTopUp).catch_up().collect()
    feeds.deliver("campaign_contacts", 1, 2)
    crash_after_write(feeds.contact_job(streaming.RunningTopUp), 3)
    result_df = feeds.contact_job(streaming.RunningTopUp).catch_up()
    assert multiset(result_df.filter("batch_no = 0").collect()) == multiset(
        first_batch_rows
    )

    rows = records(f"SELECT id, label, features FROM {CONTACT_ROWS}", feeds.data_dir)
    original_rows = (
        result_df.filter("round_no = 0")
        .selectExpr("contact_id AS id", "is_target AS label", "features", "batch_no")
        .collect()
    )
    assert multiset(row[:3] for row in original_rows) == multiset(
        list(row.values()) for row in rows
    )
    synthetic = brute_force.group_by(
        collect_synthetic_rows(result_df, "contact_id"), "batch_no"
    )
    for batch_no in range(3):
        cumulative_rows = [row for row in original_rows if row.batch_no <= batch_no]
        n_minority, n_majority = brute_force.class_sizes(cumulative_rows)
        assert (
            n_minority + sum(len(synthetic[i]) for i in range(batch_no + 1))
            == n_majority
        )
        points = brute_force.get_minority_points(cumulative_rows)
        neighbors = brute_force.find_nearest_neighbors(points, 3)
        assert_on_segments(synthetic[batch_no], points)
        assert all(
            row["neighbor_id"] in [key for _, key in neighbors[row["id"]]]
            for row in synthetic[batch_no]
        )


def test_top_up_requires_enough_minority_points_and_a_class_deficit(feeds):
    batches = [[1] + [0] * 20, [1], [1] * 3, [0] * 10]
    for batch_no, labels in enumerate(batches):
        contacts(feeds, 100 * batch_no, labels)
        df = feeds.contact_job(streaming.RunningTopUp).catch_up()
    assert dict(df.filter("round_no > 0").groupBy("batch_no").count().collect()) == {
        1: 18,
        3: 7,
    }


@pytest.mark.parametrize("others", [23, 24])
def test_top_up_distributes_rows_evenly_at_any_batch_size(feeds, others):
    contacts(feeds, 0, [1] * 10 + [0] * 100)
    feeds.contact_job(streaming.RunningTopUp).catch_up()
    contacts(feeds, 200, [1] + [0] * others)
    synthetic_df = (
        feeds.contact_job(streaming.RunningTopUp).catch_up().filter("round_no > 0")
    )
    loads = sorted(
        count for _, count in synthetic_df.groupBy("contact_id").count().collect()
    )
    assert loads == [10] * (32 - others) + [11] * (others - 21)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(1, 40)), max_size=8))
def test_balance_loads_matches_greedy_row_assignment(batches):
    loads, row_counts = [Load(2, 0)], [0, 0]
    for n_points, n_rows in batches:
        prev_loads, row_counts = (
            loads + [Load(n_points, 0)] * bool(n_points),
            row_counts + [0] * n_points,
        )
        loads, assigned = balance_loads(prev_loads, n_rows), [0] * len(row_counts)
        for _ in range(n_rows):
            i = row_counts.index(min(row_counts))
            row_counts[i], assigned[i] = row_counts[i] + 1, assigned[i] + 1
        assert [load.rows for load in loads for _ in range(load.points)] == row_counts
        assert len(loads) == len(set(row_counts))
        actual = {
            i: quota
            for indices, quota in compute_quotas(prev_loads, loads).items()
            for i in indices
        }
        assert actual == {i: quota for i, quota in enumerate(assigned) if quota}


def test_cell_store_stays_exact_and_prunes_distant_cells_for_small_batches(
    feeds, tiny_cells, parts_read, monkeypatch
):
    """With these limits, the batches trigger cell splits, compaction and a full rebuild."""
    monkeypatch.setattr(cell_store, "MOST_LEVELS", 2)
    monkeypatch.setattr(parted_log, "MOST_PIECES", 2)
    for first_id, count in ((0, 3), (100, 42), (150, 30), (180, 60)):
        contacts(feeds, first_id, [1] * count)
    crash_after_write(feeds.contact_job(streaming.LiveNeighbors), 4)
    run_without_reading_the_result(feeds.contact_job(streaming.LiveNeighbors))
    parts_read.clear()
    contacts(feeds, 50, [1] * 2)
    run_without_reading_the_result(feeds.contact_job(streaming.LiveNeighbors))
    batch_partition_count = len(parts_read)
    result_df = feeds.contact_job(streaming.LiveNeighbors).result()
    assert 0 < 3 * batch_partition_count <= len(parts_read)
    assert_equals_sql(result_df, final_results_sql.CONTACT_NEIGHBORS, feeds.data_dir)


def test_cell_store_breaks_ties_by_lowest_id_across_cells(spark, tiny_cells, tmp_path):
    points = {
        key: [float(key % 7 * (key % 3 == 0)), 1e9 * (key == 5)] for key in range(90)
    }
    schema = "id long, features array<double>"
    df = spark.createDataFrame(points.items(), schema)
    store = cell_store.CellStore(spark, str(tmp_path), schema, width=2)
    store.write(df.filter("id >= 10"), batch_no=0)
    store.write(df.filter("id < 10"), batch_no=1)
    actual = store.search(df, 3, before=2).collect()
    assert {
        row.id: row.neighbors for row in actual
    } == brute_force.find_nearest_neighbors(points, 3)


def test_splitting_one_cell_leaves_other_cells_intact_and_searchable(
    spark, tiny_cells, tmp_path
):
    schema = "id long, features array<double>"
    points = {}
    partitions = []
    store = cell_store.CellStore(spark, str(tmp_path), schema, width=1)
    for batch_no, keys in enumerate([range(0, 500, 10), range(500, 535), [5, 255]]):
        batch = {key: [float(key)] for key in keys}
        store.write(spark.createDataFrame(batch.items(), schema), batch_no)
        points |= batch
        partitions.append(store.log.parts().keys())
    assert (
        len(partitions[0] - partitions[1]) == 1 < len(partitions[0])
        and partitions[1] == partitions[2]
    )
    reopened = cell_store.CellStore(spark, str(tmp_path), schema, width=1)
    actual = reopened.search(
        spark.createDataFrame(points.items(), schema), 3, before=3
    ).collect()
    assert {
        row.id: row.neighbors for row in actual
    } == brute_force.find_nearest_neighbors(points, 3)


def test_partitioned_log_supports_compaction_and_batch_replay(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parted_log, "MOST_PIECES", 3)
    log = PartitionedLog(spark, str(tmp_path), "key long, value long", keys=["key"])
    for batch_no in (0, 1, 2, 3, 3, 4, 6):
        rows = [(0, batch_no, -1), (batch_no + 1, 0, -1), (0, 0, batch_no)]
        log.write(
            spark.createDataFrame(rows, f"key long, value long, {PARTITION_COL} long"),
            batch_no,
        )
    assert log.parts()[-1] == [3, 4, 6] and len(log.read([-1]).inputFiles()) == 3
    assert dict(log.read([-1]).drop(PARTITION_COL).collect()) == {
        0: 6,
        1: 0,
        2: 0,
        3: 0,
        4: 0,
        5: 0,
        7: 0,
    }
    assert log.read(before=2).count() == 5 and log.read([5]).isEmpty()


def test_job_uses_rocksdb_state_store_in_default_session(spark, feeds):
    feeds.spark = spark.newSession()
    assert (
        feeds.spark.conf.get(f"{STATE_STORE_CONF_PREFIX}.providerClass")
        == HDFS_STATE_STORE_PROVIDER
    )
    contacts(feeds, 0, [0, 1])
    (query,) = run_without_reading_the_result(
        feeds.contact_job(streaming.CampaignBalance)
    )
    operators = query.lastProgress.stateOperators
    assert operators and all(
        "rocksdbSstFileSize" in op.customMetrics for op in operators
    )


def test_weekly_oversampling_reads_only_the_emitted_week_partition(feeds, parts_read):
    for week in range(2):
        parts_read.clear()
        contacts(feeds, 100 * week, [1] * 2 + [0] * 10, day=7 * week)
        assert feeds.contact_job(
            streaming.WeeklyOversampling
        ).catch_up().count() == 8 * (week + 1)
    assert parts_read == {(awkward_tables.MONDAY.date() - date(1970, 1, 1)).days + 7}


def test_outcome_lookup_prunes_partitions_by_customer_bucket_and_time(
    feeds, parts_read
):
    def deliver(name, rows):
        schema = feeds.tables[name].schema
        feeds.deliver_rows(name, pa.table(list(zip(*rows)), schema=schema))

    def run_and_collect():
        streams = feeds.stream("model_scores"), feeds.stream("label_updates")
        return streaming.OutcomeConfusion(*streams, feeds.output).catch_up().collect()

    days = [awkward_tables.MONDAY + timedelta(days=100 * step) for step in range(3)]
    deliver(
        "model_scores", [(i, 1, "plain", i // 3, 0.9, days[i % 3]) for i in range(60)]
    )
    deliver("label_updates", [(0, 0, 0, days[1], days[1])])
    assert run_and_collect() == [(1, "plain", 0, 0, 1, 0, 59)]
    deliver("label_updates", [(1, 7, 1, days[0], days[2]), (2, 7, 1, days[2], days[2])])
    assert run_and_collect() == [(1, "plain", 2, 0, 1, 0, 57)]
    assert len(parts_read) == 2


def run_confusion_job(feeds, scores, updates):
    for name, rows in (("model_scores", scores), ("label_updates", updates)):
        feeds.deliver_rows(
            name, pa.table(list(zip(*rows)), schema=feeds.tables[name].schema)
        )
    streams = feeds.stream("model_scores"), feeds.stream("label_updates")
    return streaming.OutcomeConfusion(*streams, feeds.output).catch_up().collect()


def test_event_log_write_shuffles_once_and_splits_skewed_partition(
    feeds, monkeypatch, capsys
):
    write_parquet = DataFrameWriter.parquet

    def explain_and_checkpoint(df):
        df.explain()
        return checkpoint(df)

    def explain_and_write(writer, path, **options):
        if "/events/" in path:
            writer._df.explain()
        write_parquet(writer, path, **options)

    monkeypatch.setattr(outcomes, "checkpoint", explain_and_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    feeds.spark = feeds.spark.newSession()
    feeds.spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    day = awkward_tables.MONDAY
    scores = [(i, 1, "plain", 7, 0.9, day) for i in range(600)]
    assert run_confusion_job(feeds, scores, [(0, 7, 1, day, day)]) == [
        (1, "plain", 600, 0, 0, 0, 0)
    ]
    assert capsys.readouterr().out.count("Exchange") == 1
    files = Path(feeds.output, "events").rglob("*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == 601 and max(row_counts) < 300


def test_event_deduplication_compares_all_columns_and_is_null_safe(feeds):
    day = awkward_tables.MONDAY
    scores = [
        (1, 1, None, 7, 0.9, day),
        (2, 1, None, None, 0.1, day),
        (None, 1, None, 8, 0.9, day),
    ]
    same_id_scores = [(1, 1, None, 7, 0.1, day), (1, 1, "plain", 7, 0.9, day)]
    updates = [(1, 7, 1, day, day), (2, None, 0, day, day), (3, 8, None, day, day)]
    counts = run_confusion_job(feeds, scores * 2 + same_id_scores, updates * 2)
    assert multiset(counts) == multiset(
        [(1, None, 1, 1, 0, 1, 1), (1, "plain", 1, 0, 0, 0, 0)]
    )
    assert feeds.spark.read.parquet(f"{feeds.output}/events").count() == 7


def test_simultaneous_events_are_split_without_shuffling_their_ids(
    spark, many_ranges, capsys
):
    events_df = spark.range(0, 900, numPartitions=9).selectExpr(
        "7L AS cust_no",
        "timestamp_seconds(0) AS at",
        "id AS event_id",
        "1 AS sample_no",
        "'plain' AS arm",
        "if(id % 10 = 0, NULL, true) AS flagged",
        "if(id % 10 = 0, id = 890, NULL) AS positive",
        "true AS is_new",
    )
    deltas_df = outcomes.compute_count_deltas(events_df)
    deltas_df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    shuffles = [node for node in plan_nodes if re.match(r"\(\d+\) Exchange", node)]
    assert shuffles and not any("event_id" in node for node in shuffles)
    stats = (
        deltas_df.groupBy(spark_partition_id()).agg(F.count("*"), F.sum("tp")).collect()
    )
    assert (
        sum(tp for _, _, tp in stats) == 810
        and max(n_rows for _, n_rows, _ in stats) < 300
    )


def test_clustered_batches_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parted_log, "MOST_PIECES", 2)
    log = PartitionedLog(spark, str(tmp_path), "value long")
    for batch_no in range(3):
        df = spark.createDataFrame([(batch_no, 0)], f"value long, {PARTITION_COL} long")
        log.write(df, batch_no, clustered=True)
    assert log.parts() == {0: [2]} and len(log.read().inputFiles()) == 1
    assert sorted(row.value for row in log.read().collect()) == [0, 1, 2]
