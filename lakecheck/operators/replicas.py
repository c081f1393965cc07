"""Finds where two copies of a table differ, reading most of it only once.

Each copy gets a fingerprint per range of keys, which can be stored and compared again later. Only ranges whose
fingerprints differ are compared by key, and only keys that differ there are compared by value.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.functions.columns import EXACT_TIMES, row_digest_parts
from lakecheck.operators.checks import quote

#: Rows that a range holds on average.
RANGE_ROWS = 4096


def range_width(df: DataFrame, key: str, rows: int = RANGE_ROWS) -> int:
    """A width of key ranges, a power of two, that gives each about ``rows`` rows; a few far keys don't matter."""
    seen = df.agg(F.count(key).alias("n"), F.percentile_approx(key, [0.01, 0.99]).alias("ends")).first()
    if not seen.n:
        return 1
    return 2 ** math.ceil(math.log2(max(1, (seen.ends[1] - seen.ends[0]) * rows / seen.n)))


def range_fingerprints(df: DataFrame, key: str, width: int) -> DataFrame:
    """``key_range, rows, digest_a, digest_b`` for each range of ``width`` keys; null keys are a range of their own.

    Digests are sums over rows, so the order and partitioning of rows don't matter, and those of several ranges add
    up to that of all of them.
    """
    a, b = row_digest_parts(df, sorted(df.columns))
    rows = df.select(F.expr(f"floor({quote(key)} / {width}D)").cast("bigint").alias("key_range"), a.alias("a"), b.alias("b"))
    return rows.groupBy("key_range").agg(
        F.count("*").alias("rows"), F.sum("a").cast("decimal(38,0)").alias("digest_a"), F.sum("b").cast("decimal(38,0)").alias("digest_b"))


def differing_ranges(left: DataFrame, right: DataFrame) -> DataFrame:
    """``key_range`` of the ranges whose fingerprints aren't the same on both sides."""
    both = left.unionByName(right).groupBy("key_range", "rows", "digest_a", "digest_b").count()
    return both.filter("count = 1").select("key_range").distinct()


def differences(original: DataFrame, replica: DataFrame, key: str, ranges: DataFrame, width: int) -> DataFrame:
    """``record_key, original_rows, replica_rows, changed_columns`` for each key whose rows differ, within ``ranges``.

    Rows count with their numbers of copies. ``changed_columns`` have other distinct values on the two sides; there
    are none if only the numbers of rows differ. All values compare exactly; null equals null and NaN equals NaN.
    """
    sides = original.withColumn("_side", F.lit(0)).unionByName(replica.withColumn("_side", F.lit(1)))
    near = sides.withColumn("_range", F.expr(f"floor({quote(key)} / {width}D)").cast("bigint"))
    near = near.join(ranges.withColumnRenamed("key_range", "_found"), F.expr("_range <=> _found"), "left_semi")
    a, b = row_digest_parts(original)

    def per_side(value: str) -> list:
        return [F.expr(f"coalesce(sum({value}) FILTER (WHERE _side = {s}), 0)").alias(f"_{value.strip('_')}{s}") for s in (0, 1)]

    counts = near.select(F.col(key).alias("record_key"), "_side", a.alias("_a"), b.alias("_b"), F.lit(1).cast("bigint").alias("_n")).groupBy(
        "record_key").agg(*per_side("_a"), *per_side("_b"), *per_side("_n"))
    counts = counts.filter("_n0 <> _n1 OR _a0 <> _a1 OR _b0 <> _b1").select(
        "record_key", F.col("_n0").alias("original_rows"), F.col("_n1").alias("replica_rows"))
    # A row for each value, not a set for each key: a key may have any number of rows.
    values = [F.struct(F.lit(c).alias("c"), F.to_json(F.struct(F.col(c).alias("v")), {"ignoreNullFields": "false", **EXACT_TIMES}).alias("v"))
              for c in original.columns]
    cells = near.join(counts.select(F.col("record_key").alias("_k")), F.col(key).eqNullSafe(F.col("_k")), "left_semi").select(
        F.col(key).alias("_k"), "_side", F.explode(F.array(*values)).alias("cell"))
    one_sided = cells.groupBy("_k", "cell").agg(F.min("_side").alias("first"), F.max("_side").alias("last")).filter("first = last")
    changed = one_sided.groupBy("_k").agg(F.array_sort(F.collect_set("cell.c")).alias("changed_columns"))
    return counts.join(changed, F.col("record_key").eqNullSafe(F.col("_k")), "left").select(
        "record_key", "original_rows", "replica_rows", F.coalesce("changed_columns", F.array().cast("array<string>")).alias("changed_columns"))
