"""Loads deliveries whose times arrive as text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.operators.profile import union_all
from lakecheck.operators.repair import normalize_temporal, read_time, time_columns
from lakecheck.sources.sinks import run_concurrently, write_parquet

UNREADABLE = "dataset string, record_key bigint, column_name string, value string"


def unreadable_times(df: DataFrame, dataset: str) -> DataFrame:
    """``dataset, record_key, column_name, value`` for each text in a time column that is no date or time."""
    cells = [
        F.when(F.col(c).isNotNull() & read_time(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        for c in time_columns(df)
    ]
    return df.select(F.lit(dataset).alias("dataset"), F.col(df.columns[0]).cast("bigint").alias("record_key"), F.explode(F.array_compact(F.array(*cells))).alias("cell")).select(
        "dataset", "record_key", "cell.*")


def load_text_times(delivered: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Stores all tables with real times under ``root``, and reports on each time column.

    The first column of a table is its key. Unreadable values become null in ``loaded/<dataset>`` and are kept in
    ``quarantine/times``. The report is taken from what was stored.
    """
    spark = next(iter(delivered.values())).sparkSession
    timed = {n: df for n, df in delivered.items() if time_columns(df)}
    quarantine = f"{root}/quarantine/times"
    run_concurrently([
        lambda: write_parquet(union_all([unreadable_times(df, n) for n, df in timed.items()]), quarantine, partition_by=["dataset"]),
        *[lambda n=n, df=df: write_parquet(normalize_temporal(df), f"{root}/loaded/{n}") for n, df in delivered.items()],
    ])
    lost = spark.read.schema(UNREADABLE).parquet(quarantine).groupBy("dataset", "column_name").agg(F.count("*").alias("unreadable_rows"))
    parts = []
    for name, df in timed.items():
        stored = spark.read.parquet(f"{root}/loaded/{name}")
        columns = ", ".join(
            f"named_struct('column_name', '{c}', 'rows', count(*), 'converted_rows', count({c}), 'earliest', min({c}), 'latest', max({c}))" for c in time_columns(df))
        parts.append(stored.agg(F.expr(f"array({columns})").alias("c")).select(F.lit(name).alias("dataset"), F.inline("c")))
    return union_all(parts).join(lost, ["dataset", "column_name"], "left").select(
        "dataset", "column_name", "rows", "converted_rows", F.expr("coalesce(unreadable_rows, 0L)").alias("unreadable_rows"),
        F.expr("rows - converted_rows - coalesce(unreadable_rows, 0L)").alias("missing_rows"), "earliest", "latest")
