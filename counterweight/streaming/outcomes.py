"""Evaluation of streamed predictions against subsequent outcomes.

A stream-stream interval join would match each of a customer's scores with every update in its
window, and could not retract a result when an earlier outcome arrives late. Instead, both streams
are logged as one timeline per customer. Each micro-batch evaluates the affected timelines twice,
with and without its own events, and adds the delta to the running counts. The log is partitioned
by period, customer bucket and event type, so a batch reads only the partitions it can affect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from counterweight.functions.numbers import is_finite
from counterweight.functions.periods import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    within_hours,
)
from counterweight.operators.balance import is_minority
from counterweight.operators.metrics import is_predicted_positive
from counterweight.operators.ordered import running_minima
from counterweight.operators.skew import lookup
from counterweight.sources.parted_log import (
    PARTITION_COL,
    PartitionedLog,
    collect_partition_ids,
)
from counterweight.sources.stored import BatchTable
from counterweight.sources.tables import LABEL, read_feed
from counterweight.streaming.job import StreamJob
from counterweight.workspace import checkpoint, make_unique_path

OUTCOME_WINDOW_HOURS = 30 * 24
MODEL_KEYS = ("sample_no", "arm")
CONFUSION_COLUMNS = ("tp", "fn", "fp", "tn", "n_unjudged")
COUNTS_SCHEMA = (
    "sample_no int, arm string, tp long, fn long, fp long, tn long, n_unjudged long"
)
EVENTS_SCHEMA = """
    cust_no long, at timestamp_ltz, event_id long, sample_no int, arm string, flagged boolean,
    positive boolean
"""
# These two define the partition layout, so they must not change for an existing output folder.
DAYS_PER_PERIOD = 10
CUSTOMER_BUCKETS = 4


class OutcomeConfusion(StreamJob):
    """Maintains a confusion matrix per model and sample from each score's next known outcome."""

    def __init__(self, scores: DataFrame, updates: DataFrame, folder: str):
        super().__init__(build_timeline(scores, updates), folder)
        self._events = PartitionedLog(self.spark, f"{folder}/events", EVENTS_SCHEMA)
        self._counts = BatchTable(self.spark, f"{folder}/counts", COUNTS_SCHEMA)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"counts": self.feed.writeStream.foreachBatch(self._recount)}

    def result(self) -> DataFrame:
        return self._counts.latest()

    def _recount(self, batch_df: DataFrame, batch_no: int) -> None:
        partition_id = _part(_period(hours_later=0), col("positive").isNotNull())
        new_events = checkpoint(
            _deduplicate_and_partition(batch_df.withColumn(PARTITION_COL, partition_id))
        )
        self._events.write(new_events, batch_no, clustered=True)
        events = new_events.withColumn("is_new", lit(True))
        if batch_no > 0:
            events = events.unionByName(
                self._history(new_events, batch_no).withColumn("is_new", lit(False))
            )
        counts_and_deltas = compute_count_deltas(events).unionByName(
            self._counts.latest(before=batch_no)
        )
        counts = counts_and_deltas.groupBy(*MODEL_KEYS).agg(
            *(F.sum(name).alias(name) for name in CONFUSION_COLUMNS)
        )
        self._counts.write(counts, batch_no)

    def _history(self, new_events: DataFrame, batch_no: int) -> DataFrame:
        """Read the events from previous batches that are needed to evaluate ``new_events``.

        A new score needs the outcomes in its window. A new outcome needs the scores it may match,
        plus the outcomes those scores were previously matched with.
        """

        def get_partition_ids(
            from_hours: int, to_hours: int, is_outcome: bool
        ) -> Column:
            periods = sequence(_period(from_hours), _period(to_hours))
            return transform(periods, lambda period: _part(period, is_outcome))

        window_hours = OUTCOME_WINDOW_HOURS
        partition_ids = when(
            col("positive").isNull(), get_partition_ids(0, window_hours, True)
        ).otherwise(
            concat(
                get_partition_ids(-window_hours, 0, False),
                get_partition_ids(-window_hours, window_hours, True),
            )
        )
        lookup_keys = checkpoint(
            new_events.select(
                "cust_no", explode(partition_ids).alias(PARTITION_COL)
            ).distinct()
        )
        candidate_events = self._events.read(
            collect_partition_ids(lookup_keys), before=batch_no
        )
        return lookup(
            candidate_events,
            lookup_keys,
            ["cust_no", PARTITION_COL],
            ["event_id"],
            "left_semi",
        )


def build_timeline(scores: DataFrame, updates: DataFrame) -> DataFrame:
    """Union predictions (``flagged`` set) and outcomes (``positive`` set) into one event table."""
    predictions = scores.filter(is_finite(col("score"))).select(
        "cust_no",
        col("scored_at").alias("at"),
        col("score_id").alias("event_id"),
        *MODEL_KEYS,
        is_predicted_positive().alias("flagged"),
    )
    outcomes = updates.filter(col(LABEL).isNotNull()).select(
        "cust_no",
        col("observed_at").alias("at"),
        col("update_id").alias("event_id"),
        is_minority(LABEL).alias("positive"),
    )
    return predictions.unionByName(outcomes, allowMissingColumns=True)


def compute_count_deltas(events: DataFrame) -> DataFrame:
    """Return, per prediction, the change in each confusion count caused by ``is_new`` events."""
    # In reverse time order, this struct's running minimum is the next outcome (highest ID on ties).
    outcome = when(
        col("positive").isNotNull(),
        struct("at", bitwise_not("event_id").alias("tie"), "positive"),
    )
    events = events.withColumns(
        {"now": outcome, "earlier": when(~col("is_new"), outcome)}
    )
    # The order of tied events does not affect the result, but a large tie must be split across
    # tasks to avoid skew. The source partition ID does that as well as the event ID would, in far
    # fewer bytes.
    events = events.withColumn("source_task", spark_partition_id())
    reverse_time_order = [-unix_micros("at"), col("positive").isNull(), "source_task"]
    with_next_outcome = running_minima(
        events, ["cust_no"], reverse_time_order, "now", "earlier"
    )
    predictions = with_next_outcome.filter("flagged IS NOT NULL")
    classified_predictions = predictions.select(
        *MODEL_KEYS,
        _classify_prediction("now").alias("now"),
        when(~col("is_new"), _classify_prediction("earlier")).alias("earlier"),
    )
    delta_exprs = (
        f"int(now = '{name}') - int(earlier <=> '{name}') AS {name}"
        for name in CONFUSION_COLUMNS
    )
    return classified_predictions.selectExpr(*MODEL_KEYS, *delta_exprs)


def stream_outcome_confusion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return both models' confusion counts, using outcomes up to 30 days after each score."""
    scores = read_feed(spark, data_dir, "model_scores")
    updates = read_feed(spark, data_dir, "label_updates")
    output = output or make_unique_path(spark, "outcome-confusion")
    return OutcomeConfusion(scores, updates, output).catch_up()


def _deduplicate_and_partition(events: DataFrame) -> DataFrame:
    """Deduplicate events and cluster them by log partition in a single shuffle.

    Unlike hash partitioning, range partitioning still splits a large log partition across tasks.
    Deduplication is sort-based because ``distinct`` would hold a task's rows in two hash tables
    at once.
    """
    dedup_window = Window.partitionBy(
        "event_id", *events.drop("event_id").columns
    ).orderBy("event_id")
    return (
        events.repartitionByRange(PARTITION_COL, "event_id")
        .withColumn("_copy", row_number().over(dedup_window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def _period(hours_later: int) -> Column:
    micros = unix_micros("at") + hours_later * MICROS_PER_HOUR
    return floor(micros / (DAYS_PER_PERIOD * MICROS_PER_DAY))


def _part(period: Column, is_outcome: Column | bool) -> Column:
    bucket = pmod(xxhash64("cust_no"), lit(CUSTOMER_BUCKETS))
    return (period * CUSTOMER_BUCKETS + bucket) * 2 + lit(is_outcome).cast("int")


def _classify_prediction(outcome_col: str) -> Column:
    predicted = col("flagged")
    actual = col(f"{outcome_col}.positive")
    category = (
        when(actual & predicted, "tp")
        .when(actual, "fn")
        .when(predicted, "fp")
        .otherwise("tn")
    )
    in_window = within_hours("at", f"{outcome_col}.at", OUTCOME_WINDOW_HOURS)
    return when(in_window, category).otherwise("n_unjudged")
