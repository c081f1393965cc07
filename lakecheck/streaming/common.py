"""Shared pieces of the streaming jobs.

Every job reads arriving Parquet files with Structured Streaming and handles each
micro-batch in ``foreachBatch``. A batch writes only into partitions named after its
own ``batch_id`` (with dynamic partition overwrite), so a batch replayed after a
failure replaces exactly what its first attempt wrote: together with the checkpointed
source offsets, a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def arrivals(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files landing in ``source_dir``, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Store ``df`` as the ``batch_id`` partition of ``path``, replacing an earlier attempt."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | None = None, before: int | None = None) -> DataFrame:
    """Rows of all stored batches (optionally only batches before ``before``)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + ", batch_id BIGINT")
    try:
        df = reader.parquet(path)
    except Exception as exc:  # nothing stored yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            if schema is None:
                raise
            return spark.createDataFrame([], schema + ", batch_id BIGINT")
        raise
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until the stream has processed every file available at start, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")
