"""Streaming jobs that monitor the class balance of campaign contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, floor, lit, unix_date
from pyspark.sql.streaming import DataStreamWriter

from counterweight.functions.periods import utc_day
from counterweight.operators.balance import class_counts, with_imbalance_check
from counterweight.plans.inputs import to_contact_rows
from counterweight.sources.parted_log import (
    PARTITION_COL,
    PartitionedLog,
    collect_partition_ids,
)
from counterweight.sources.stored import BatchTable
from counterweight.sources.tables import read_feed
from counterweight.streaming.job import StreamJob, is_on_time, select_late_contacts
from counterweight.workspace import checkpoint, make_unique_path

WINDOW_DAYS = 7
DAYS_PER_PARTITION = 14
WINDOW = ["campaign_id", "window_start"]
WINDOW_SCHEMA = """
    campaign_id long, window_start date, n_minority long, n_other long, ratio double,
    gate_open boolean
"""


class CampaignBalance(StreamJob):
    """Maintains a table of class counts, imbalance flag and oversampling factor per campaign."""

    def __init__(self, contacts: DataFrame, output_dir: str):
        super().__init__(contacts, output_dir)
        rows = to_contact_rows(
            contacts.filter("campaign_id IS NOT NULL"), "campaign_id"
        )
        self._balance = with_imbalance_check(class_counts(rows, ["campaign_id"])).drop(
            "deficit"
        )
        self._versions = BatchTable(
            self.spark, f"{output_dir}/balance", self._balance.schema
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "balance": self._balance.writeStream.outputMode("complete").foreachBatch(
                self._versions.write
            )
        }

    def result(self) -> DataFrame:
        return self._versions.latest()


class SlidingImbalance(StreamJob):
    """Maintains each campaign's class counts and imbalance flag over sliding seven-day windows.

    A window starts at every UTC midnight. Counts are stored in a table instead of streaming state,
    so old windows cost nothing until a batch updates them. Late contacts go to a separate sink.
    """

    def __init__(self, contacts: DataFrame, output_dir: str):
        super().__init__(contacts, output_dir)
        self._windows = PartitionedLog(
            self.spark, f"{output_dir}/windows", WINDOW_SCHEMA, keys=WINDOW
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        on_time_contacts = self.feed.filter(
            is_on_time() & col("campaign_id").isNotNull()
        )
        rows = to_contact_rows(on_time_contacts, "campaign_id", "contacted_at")
        return {
            "windows": rows.writeStream.foreachBatch(self._count),
            "late": self.appending(select_late_contacts(self.feed), "late"),
        }

    def result(self) -> DataFrame:
        return self._windows.read().drop(PARTITION_COL)

    def _count(self, batch_df: DataFrame, batch_no: int) -> None:
        batch_counts = checkpoint(
            class_counts(
                batch_df.withColumn("day", utc_day("contacted_at")),
                ["campaign_id", "day"],
            )
            .withColumn("age", explode(lit(list(range(WINDOW_DAYS)))))
            .withColumn("window_start", date_sub("day", "age"))
            .withColumn(
                PARTITION_COL, floor(unix_date("window_start") / DAYS_PER_PARTITION)
            )
        )
        stored_counts = self._windows.read(
            collect_partition_ids(batch_counts), batch_no
        ).join(batch_counts, WINDOW, "left_semi")
        merged_counts = (
            batch_counts.unionByName(stored_counts, allowMissingColumns=True)
            .groupBy(PARTITION_COL, *WINDOW)
            .agg(*(F.sum(name).alias(name) for name in ("n_minority", "n_other")))
        )
        self._windows.write(with_imbalance_check(merged_counts), batch_no)


def stream_class_balance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each campaign's running class counts, imbalance flag and oversampling factor."""
    contacts = read_feed(spark, data_dir, "campaign_contacts")
    return CampaignBalance(
        contacts, output or make_unique_path(spark, "campaign-balance")
    ).catch_up()


def stream_sliding_imbalance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute sliding seven-day class ratios to detect when a campaign crosses the threshold."""
    contacts = read_feed(spark, data_dir, "campaign_contacts")
    return SlidingImbalance(
        contacts, output or make_unique_path(spark, "sliding-imbalance")
    ).catch_up()
