"""Incremental order load: arriving order records merged into a current-state table.

The newest arrival of an order wins: greatest ``received_at``, ties to the record
whose other columns sort highest (nulls lowest). That rule is a grouped ``max`` of a
struct, which is associative and commutative, so the result never depends on batch
boundaries and replaying a batch changes nothing.

Storage is merge-on-read: each micro-batch stores its own best record per order as
the batch's partition of a change log, and the current table is the ``max`` over the
log. ``compact`` folds the log into a snapshot so reads stay cheap as batches pile up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.model import RAW_SCHEMAS
from lakecheck.operators.repair import keep_last
from lakecheck.streaming.common import arrivals, read_batches, run_until_caught_up, write_batch_partition

SCHEMA = RAW_SCHEMAS["orders"]
COLUMNS = [c.strip().split(" ")[0] for c in SCHEMA.split(",")]


def newest_per_order(df: DataFrame) -> DataFrame:
    return keep_last(df.filter(F.col("order_id").isNotNull()).select(*COLUMNS), ["order_id"], ["received_at"])


def process_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    write_batch_partition(newest_per_order(batch), f"{state_dir}/log", batch_id)


def start(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, files_per_batch: int = 1):
    stream = arrivals(spark, source_dir, SCHEMA, files_per_batch)
    return (
        stream.writeStream.queryName("orders_upsert")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, state_dir))
        .trigger(availableNow=True)
        .start()
    )


def _latest_snapshot(spark: SparkSession, state_dir: str) -> tuple[DataFrame | None, int | None]:
    """The newest compacted snapshot and the last batch id it covers (None when none yet)."""
    path = f"{state_dir}/snapshot"
    try:
        snapshots = spark.read.schema(SCHEMA + ", through BIGINT").parquet(path)
        through = snapshots.agg(F.max("through")).first()[0]
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return None, None
    if through is None:
        return None, None
    return snapshots.filter(F.col("through") == through).drop("through"), int(through)


def current_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current-state table: the newest snapshot merged with the change log after it."""
    snapshot, through = _latest_snapshot(spark, state_dir)
    log = read_batches(spark, f"{state_dir}/log", SCHEMA)
    if through is not None:
        log = log.filter(F.col("batch_id") > through)
    merged = log.drop("batch_id")
    if snapshot is not None:
        merged = merged.unionByName(snapshot)
    return newest_per_order(merged)


def compact(spark: SparkSession, state_dir: str) -> int | None:
    """Fold the change log into a new snapshot; returns the last batch id it covers.

    Snapshots are written as new partitions (``through=<batch id>``) and never
    rewritten, so readers see either the previous or the new snapshot.
    """
    log = read_batches(spark, f"{state_dir}/log", SCHEMA)
    last = log.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    current = current_orders(spark, state_dir).withColumn("through", F.lit(int(last)).cast("bigint"))
    (current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("through")
     .parquet(f"{state_dir}/snapshot"))
    return int(last)


def orders_stream_upsert(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Merge every arrived order file and return the current-state table."""
    run_until_caught_up(start(spark, source_dir, state_dir, checkpoint, files_per_batch))
    return current_orders(spark, state_dir)
