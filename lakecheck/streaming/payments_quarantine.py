"""Streaming payment validation: each arriving payment goes to silver or quarantine.

Rows are checked against the silver payment rules. A payment whose id arrived in an
earlier batch, or earlier in the same batch (or at the same ``received_at`` in an
earlier-sorting row), is a duplicate. Ids already seen are kept per batch in a
``seen`` table; a batch consults only the batches before it, so a replay decides
exactly as the first attempt did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.model import RAW_SCHEMAS
from lakecheck.plans.silver import PAYMENTS, record_text, tag_rows
from lakecheck.streaming.common import arrivals, read_batches, run_until_caught_up, write_batch_partition

SCHEMA = RAW_SCHEMAS["payments"]
SEEN_SCHEMA = "payment_id BIGINT"
ACCEPTED_SCHEMA = ("payment_id BIGINT, order_id BIGINT, payment_date DATE, payment_method STRING, "
                   "payment_status STRING, amount_paid DECIMAL(18,2), installments INT, received_at TIMESTAMP_NTZ")
REJECTED_SCHEMA = "dataset STRING, record_key BIGINT, reasons ARRAY<STRING>, record STRING, received_at TIMESTAMP_NTZ"


def route_batch(batch: DataFrame, seen_before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of one batch, given the ids seen in earlier batches."""
    tagged = tag_rows(batch, PAYMENTS)
    seen = seen_before.select(F.col("payment_id").alias("_sid")).distinct().withColumn("_seen", F.lit(True))
    joined = tagged.join(seen, tagged["payment_id"] == seen["_sid"], "left")
    dup = F.array(F.lit("payment_id:duplicate"))
    tags = F.array_sort(F.array_distinct(F.concat(
        "_tags", F.when(F.coalesce(F.col("_seen"), F.lit(False)), dup).otherwise(F.array().cast("array<string>")))))
    routed = joined.withColumn("_tags", tags)
    ok = F.size("_tags") == 0
    accepted = routed.filter(ok).select(*[expr().alias(name) for name, expr in PAYMENTS.output.items()])
    rejected = routed.filter(~ok).select(
        F.lit("payments").alias("dataset"), F.col("payment_id").cast("bigint").alias("record_key"),
        F.col("_tags").alias("reasons"), record_text(F.col("_record")).alias("record"), "received_at")
    return accepted, rejected


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    seen_before = read_batches(spark, f"{state_dir}/seen", SEEN_SCHEMA, before=batch_id)
    accepted, rejected = route_batch(batch, seen_before)
    write_batch_partition(accepted, f"{state_dir}/silver", batch_id)
    write_batch_partition(rejected, f"{state_dir}/quarantine", batch_id)
    write_batch_partition(batch.select("payment_id").distinct(), f"{state_dir}/seen", batch_id)


def start(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, files_per_batch: int = 1):
    stream = arrivals(spark, source_dir, SCHEMA, files_per_batch)
    return (
        stream.writeStream.queryName("payments_quarantine")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, state_dir))
        .trigger(availableNow=True)
        .start()
    )


def hourly_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Arrivals per hour of received_at: arrived, accepted, rejected."""
    accepted = read_batches(spark, f"{state_dir}/silver", ACCEPTED_SCHEMA).select(
        "received_at", F.lit(True).alias("_ok"))
    rejected = read_batches(spark, f"{state_dir}/quarantine", REJECTED_SCHEMA).select(
        "received_at", F.lit(False).alias("_ok"))
    both = accepted.unionByName(rejected)
    return both.groupBy(F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("arrived"), F.count_if("_ok").alias("accepted"), F.count_if(~F.col("_ok")).alias(
            "rejected"))


def payments_stream_quarantine(spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str,
                               files_per_batch: int = 1) -> DataFrame:
    """Route every arrived payment file and return the hourly arrival counts."""
    run_until_caught_up(start(spark, source_dir, state_dir, checkpoint, files_per_batch))
    return hourly_counts(spark, state_dir)
