"""Weekly oversampling of the contact stream."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date
from pyspark.sql.streaming import DataStreamWriter

from counterweight.functions.periods import utc_day, utc_week
from counterweight.operators.balance import (
    class_counts,
    count_points,
    minority_points,
    with_oversampling_targets,
    with_imbalance_check,
)
from counterweight.operators.synthesis import synthesize
from counterweight.plans.inputs import SYNTHETIC_CONTACT_COLUMNS, to_contact_rows
from counterweight.recipe import EVEN
from counterweight.sources.parted_log import PARTITION_COL, PartitionedLog
from counterweight.sources.stored import BatchTable, PeriodTable
from counterweight.sources.tables import CONTACT_WIDTH, read_feed
from counterweight.streaming.job import (
    ALLOWED_LATENESS_HOURS,
    StreamJob,
    is_on_time,
    select_late_contacts,
)
from counterweight.workspace import checkpoint, make_unique_path

WEEK_COL = "week_start"
EPOCH = date(1970, 1, 1)
POINTS_SCHEMA = "id long, label int, features array<double>, week_start date"
WEEKLY_COUNTS_SCHEMA = (
    "week_start date, n_minority long, n_other long, n_points long, last_logged date"
)
SYNTHETIC_SCHEMA = f"{POINTS_SCHEMA}, round_no int, neighbor_id long, along double"


class WeeklyOversampling(StreamJob):
    """Writes each UTC week's synthetic rows to a separate partition.

    A week is written once the latest ``logged_at`` passes the week's end plus the allowed
    lateness, and is rewritten if another on-time contact for it arrives. :meth:`catch_up` also
    writes weeks that are still open. Minority points are stored by week; for the majority class,
    only counts are stored.
    """

    def __init__(self, contacts: DataFrame, folder: str, k: int = EVEN.k):
        super().__init__(contacts, folder)
        self._recipe = EVEN.but(k=k)
        self._points = PartitionedLog(self.spark, f"{folder}/points", POINTS_SCHEMA)
        self._tallies = BatchTable(
            self.spark, f"{folder}/tallies", WEEKLY_COUNTS_SCHEMA
        )
        self._weeks = PeriodTable(self.spark, f"{folder}/weeks", WEEK_COL)

    def writers(self) -> dict[str, DataStreamWriter]:
        on_time_contacts = self.feed.filter(is_on_time()).withColumn(
            WEEK_COL, utc_week("contacted_at")
        )
        contact_rows = to_contact_rows(on_time_contacts, WEEK_COL, "logged_at")
        return {
            "weeks": contact_rows.writeStream.foreachBatch(self._take_in),
            "late": self.appending(select_late_contacts(self.feed), "late"),
        }

    def catch_up(self) -> DataFrame:
        super().catch_up()
        self._deliver(open_weeks_too=True)
        return self.result()

    def result(self) -> DataFrame:
        synthetic_rows = self._weeks.read(SYNTHETIC_SCHEMA, self._weeks.finished())
        return synthetic_rows.selectExpr(
            "id AS contact_id", "round_no", WEEK_COL, *SYNTHETIC_CONTACT_COLUMNS
        )

    def _take_in(self, batch_df: DataFrame, batch_no: int) -> None:
        batch_df = checkpoint(batch_df)
        self._points.write(
            minority_points(batch_df).withColumn(PARTITION_COL, unix_date(WEEK_COL)),
            batch_no,
        )
        extra_aggs = count_points(), F.max(utc_day("logged_at")).alias("last_logged")
        sum_aggs = (
            F.sum(name).alias(name) for name in ("n_minority", "n_other", "n_points")
        )
        weekly_counts = (
            class_counts(batch_df, [WEEK_COL], *extra_aggs)
            .unionByName(self._tallies.latest(before=batch_no))
            .groupBy(WEEK_COL)
            .agg(*sum_aggs, F.max("last_logged").alias("last_logged"))
        )
        self._tallies.write(weekly_counts, batch_no)
        self._deliver(open_weeks_too=False, before=batch_no + 1)

    def _deliver(self, open_weeks_too: bool, before: int | None = None) -> None:
        weekly_counts = self._tallies.latest(before)
        stats_by_week = {
            row[WEEK_COL]: row for row in with_imbalance_check(weekly_counts).collect()
        }
        fingerprints = {
            week: {
                "contacts": row.n_minority + row.n_other,
                "recipe": asdict(self._recipe),
            }
            for week, row in (
                stats_by_week if open_weeks_too else _get_closed_weeks(stats_by_week)
            ).items()
        }
        stale_weeks = self._weeks.outdated(fingerprints)
        if stale_weeks:
            stored_points = self._points.read(
                [(week - EPOCH).days for week in stale_weeks], before
            )
            points = with_oversampling_targets(
                stored_points.drop(PARTITION_COL), weekly_counts, [WEEK_COL]
            )
            self._weeks.replace(
                synthesize(points, CONTACT_WIDTH, self._recipe, [WEEK_COL]).rows,
                {week: fingerprints[week] for week in stale_weeks},
                empty=[
                    week
                    for week in stale_weeks
                    if not stats_by_week[week].gate_open
                    or stats_by_week[week].n_points < 2
                ],
            )


def stream_weekly_oversample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return synthetic minority rows for each week of contacts, allowing three days of lateness."""
    contacts = read_feed(spark, data_dir, "campaign_contacts")
    return WeeklyOversampling(
        contacts, output or make_unique_path(spark, "weekly-rows")
    ).catch_up()


def _get_closed_weeks(stats_by_week: dict[date, Row]) -> dict[date, Row]:
    """Return the weeks for which any newly logged contact would exceed the allowed lateness."""
    last_logged = max(
        (row.last_logged for row in stats_by_week.values()), default=date.min
    )
    close_delay = timedelta(days=7, hours=ALLOWED_LATENESS_HOURS)
    return {
        week: row
        for week, row in stats_by_week.items()
        if last_logged - week >= close_delay
    }
