"""Writing tables: layer Parquet, CSV copies, partition-replacing appends, JSON records.

Every write is a full Spark job over the DataFrame's own partitions; nothing is
collected to the driver. Re-runs replace what they wrote before: whole tables with
``overwrite``, single partitions with dynamic partition overwrite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakecheck.functions.columns import EXACT_TIMES


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path``.

    A partitioned write is first rebalanced on the partition columns, so each task writes
    few folders, and many tasks share a folder that is large.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` into a partitioned table, replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """A CSV copy with a header line and times to the microsecond, replacing the previous copy.

    Copies of whole tables are several times larger than the tables; ``compression="gzip"`` avoids that.
    """
    df.write.mode("overwrite").options(header=True, compression=compression, **EXACT_TIMES).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines; a one-row DataFrame gives one JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)


def run_concurrently(actions, workers: int = 4) -> list:
    """Run independent Spark actions (e.g. writes of different tables) at the same time.

    Each action is a zero-argument callable that starts one or more Spark jobs. Spark
    schedules jobs submitted from several threads side by side, so small tables whose
    scans are a single task do not leave the other cores idle. Results come back in
    the given order; the first failure is raised after all actions finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    actions = list(actions)
    if len(actions) <= 1 or workers <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        futures = [pool.submit(action) for action in actions]
        errors = [f.exception() for f in futures]
        for error in errors:
            if error is not None:
                raise error
        return [f.result() for f in futures]
