"""Streaming quality monitor over arriving events, per 15-minute event-time window.

For each tumbling window ``[start, start + 15 min)`` of ``event_timestamp``: events
that arrived by ``window end + 1 hour`` are on time, later ones are late. On-time
events are also counted when the silver row rules reject them, and when they are
purchases. A redelivered ``event_id`` counts once (streaming deduplication keeps the
seen ids in the checkpointed state store).

Each micro-batch adds its per-window counts as its own partition of a delta table,
so the window table is the sum of the deltas and never depends on batch boundaries.
Once the arrival clock (greatest ``received_at`` so far) passes a window's end plus
one hour, the window is emitted once to the ``emitted`` table; its on-time counts
are final from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.model import RAW_SCHEMAS
from lakecheck.plans.silver import EVENTS, row_rule_tags
from lakecheck.streaming.common import arrivals, read_batches, run_until_caught_up, write_batch_partition

WINDOW = "15 minutes"
GRACE = "INTERVAL 1 HOUR"
DELTA_SCHEMA = ("window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, events BIGINT, late_events BIGINT, "
                "invalid_events BIGINT, purchase_events BIGINT, max_received TIMESTAMP_NTZ")
RESULT_COLUMNS = ("window_start", "window_end", "events", "late_events", "invalid_events", "purchase_events")


def window_counts(events: DataFrame) -> DataFrame:
    """Per-window counts of a set of (already deduplicated) events."""
    rows = events.filter(F.col("event_timestamp").isNotNull())
    tagged = row_rule_tags(rows, EVENTS).withColumn("_w", F.window("event_timestamp", WINDOW))
    on_time = F.coalesce(F.col("received_at") <= F.col("_w.end") + F.expr(GRACE), F.lit(False))
    return tagged.groupBy(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")).agg(
        F.count_if(on_time).alias("events"),
        F.count_if(~on_time).alias("late_events"),
        F.count_if(on_time & (F.size("_tags") > 0)).alias("invalid_events"),
        F.count_if(on_time & F.coalesce(F.col("event_type") == "purchase", F.lit(False))).alias("purchase_events"),
        F.max("received_at").alias("max_received"),
    )


def totals(deltas: DataFrame) -> DataFrame:
    """The window table: the sum of all batches' deltas."""
    return deltas.groupBy("window_start", "window_end").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("events", "late_events", "invalid_events", "purchase_events")])


def _paths(state_dir: str) -> tuple[str, str]:
    return f"{state_dir}/deltas", f"{state_dir}/emitted"


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    deltas_path, emitted_path = _paths(state_dir)
    write_batch_partition(window_counts(batch), deltas_path, batch_id)
    deltas = read_batches(spark, deltas_path, DELTA_SCHEMA).filter(F.col("batch_id") <= batch_id)
    # The arrival clock is one aggregate value.
    clock = deltas.agg(F.max("max_received")).first()[0]
    if clock is None:
        return
    already = read_batches(spark, emitted_path, DELTA_SCHEMA.rsplit(",", 1)[0], before=batch_id).select(
        "window_start")
    due = totals(deltas).filter(F.col("window_end") + F.expr(GRACE) < F.lit(clock).cast("timestamp_ntz"))
    fresh = due.join(already, "window_start", "left_anti")
    write_batch_partition(fresh.select(*RESULT_COLUMNS), emitted_path, batch_id)


def start(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, files_per_batch: int = 1):
    """Start the monitor; it stops once every file present at start is processed."""
    stream = arrivals(spark, source_dir, RAW_SCHEMAS["events"], files_per_batch).dropDuplicates(["event_id"])
    return (
        stream.writeStream.queryName("event_window_quality")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, state_dir))
        .trigger(availableNow=True)
        .start()
    )


def window_quality(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current window table: one row per window with at least one event."""
    deltas_path, _ = _paths(state_dir)
    return totals(read_batches(spark, deltas_path, DELTA_SCHEMA)).select(*RESULT_COLUMNS)


def emitted_windows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Windows emitted so far, each once, with their counts when emitted."""
    _, emitted_path = _paths(state_dir)
    return read_batches(spark, emitted_path, DELTA_SCHEMA.rsplit(",", 1)[0])


def event_stream_window_quality(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str,
                                files_per_batch: int = 1) -> DataFrame:
    """Run the monitor over the arrived files and return the window table."""
    run_until_caught_up(start(spark, source_dir, state_dir, checkpoint, files_per_batch))
    return window_quality(spark, state_dir)
