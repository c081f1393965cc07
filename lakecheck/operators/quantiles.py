"""Exact percentiles without sorting all values.

A sketch of each group gives, for each percentile, two values that it must lie between. A second scan counts the
values below them, and only the few in between are shuffled and ranked. Small groups are ranked whole.

A percentile ``p`` is the value at position ``p x (n - 1)`` of the ``n`` ascending
non-missing values, interpolated linearly between neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The sketch is off by one part in so many of a group's values at most; six such parts are ranked for a percentile.
ACCURACY = 10_000


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = (), accuracy: int = ACCURACY) -> DataFrame:
    """Exact interpolated percentiles of ``value`` per group.

    Returns one row per (group..., prob) that has at least one non-missing value, with
    columns ``groups..., prob, n, percentile``. Null and NaN values are ignored. ``df`` is read twice. Every task
    gets a few numbers for each group, so groups may be large but should be no more than some hundred thousand.
    """
    g = list(groups)
    base = df.select(*g, F.col(value).cast("double").alias("_v")).filter("_v IS NOT NULL AND NOT isnan(_v)")
    edges = [min(1.0, max(0.0, p + side * 3 / accuracy)) for p in probs for side in (-1, 1)]
    sketch = base.groupBy(*g).agg(F.count("*").alias("_n"), F.percentile_approx("_v", edges, accuracy).alias("_e"))
    brackets = [
        f"named_struct('i', {i}, 'lo', if(_n > {accuracy}, _e[{2 * i}], double('-infinity')), 'hi', if(_n > {accuracy}, _e[{2 * i + 1}], double('infinity')))"
        for i in range(len(probs))
    ]
    sketch = sketch.select(*[F.col(c).alias(f"_g_{c}") for c in g], "_n", F.expr(f"array({', '.join(brackets)})").alias("_b"))
    same = F.lit(True)
    for c in g:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    # Sketches go to the values: dealt by group, all values of a group would meet in one task.
    rows = base.join(F.broadcast(sketch), same)
    # Values below the bracket become one null, so each task sends a single count for them.
    placed = rows.select(*g, "_n", "_v", F.explode(F.expr("filter(_b, b -> _v <= b.hi)")).alias("_b")).select(
        *g, "_n", "_b.i", F.expr("if(_v >= _b.lo, _v, null)").alias("_v"))
    counts = placed.groupBy(*g, "_n", "i", "_v").agg(F.count("*").alias("_c"))
    ranked = counts.withColumn("_end", F.sum("_c").over(Window.partitionBy(*g, "i").orderBy(F.col("_v").asc_nulls_first())))
    position = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1)
    ranked = ranked.withColumn("prob", position).withColumn("_pos", F.col("prob") * (F.col("_n") - 1))
    found = ranked.groupBy(*g, "prob", "_n", "_pos").agg(
        F.min(F.expr("if(_end > floor(_pos), _v, null)")).alias("_lo"), F.min(F.expr("if(_end > ceil(_pos), _v, null)")).alias("_hi"))
    # Halfway between two values (an even-count median) is their mean.
    part = F.col("_pos") - F.floor("_pos")
    between = F.when(part == 0, F.col("_lo")).when(part == 0.5, (F.col("_lo") + F.col("_hi")) / 2).otherwise(
        F.col("_lo") + (F.col("_hi") - F.col("_lo")) * part)
    return found.select(*g, "prob", F.col("_n").alias("n"), between.alias("percentile"))


def exact_percentile_row(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row with one column per percentile (null when there is no value)."""
    pct = exact_percentiles(df, value, probs)
    aggs = [F.max(F.when(F.col("prob") == float(p), F.col("percentile"))).alias(name)
            for p, name in zip(probs, names)]
    return pct.agg(*aggs)


def exact_median(df: DataFrame, value: str) -> float | None:
    """The exact median as a Python number (one aggregate value reaches the driver)."""
    row = exact_percentile_row(df, value, [0.5], ["median"]).first()
    return None if row is None else row["median"]
