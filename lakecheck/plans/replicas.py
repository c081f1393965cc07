"""Compares a replica of the shop's tables with the original."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.model import PRIMARY_KEYS
from lakecheck.operators.profile import union_all
from lakecheck.operators.replicas import differences, differing_ranges, range_fingerprints, range_width
from lakecheck.sources.sinks import run_concurrently, write_parquet

SIDES = ("original", "replica")


def compare_layers(original: Mapping[str, DataFrame], replica: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Every record that differs, as ``dataset, record_key, original_rows, replica_rows, changed_columns``.

    Fingerprints of both sides are kept under ``root``, in ``fingerprints/<side>/<dataset>``, with the width of their
    key ranges, so either side can be compared with a later copy without reading it again.
    """
    spark = next(iter(original.values())).sparkSession

    def compare(name: str) -> DataFrame:
        key = PRIMARY_KEYS[name]
        width = range_width(original[name], key)
        stored = []
        for side, df in zip(SIDES, (original[name], replica[name])):
            path = f"{root}/fingerprints/{side}/{name}"
            write_parquet(range_fingerprints(df, key, width).withColumn("width", F.lit(width).cast("bigint")), path)
            stored.append(spark.read.parquet(path).drop("width"))
        found = differences(original[name], replica[name], key, differing_ranges(*stored), width)
        return found.select(F.lit(name).alias("dataset"), "*")

    return union_all(run_concurrently([lambda n=name: compare(n) for name in original]))
