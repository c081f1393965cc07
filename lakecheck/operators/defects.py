"""Defect injection: corrupt any table on key-selected rows, and log what was done.

Rows are chosen by a predicate on their original values (for example
``order_id % 1000 = 17``), never by position, so the corrupted table and its log do
not depend on file order or partitioning. A :class:`Defect` describes one family;
``inject`` applies several families to one table and returns the corrupted table and
the defect log (one row per selected input row and family).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = ("dataset", "rule", "record_key", "detail")


@dataclass(frozen=True)
class Defect:
    """One defect family on one table.

    ``selector`` is a SQL predicate over the original row. ``changes`` maps a column
    to a function of its current value; ``duplicate`` appends one extra copy of each
    selected (already changed) row instead.
    """

    rule: str
    selector: str
    detail: str
    changes: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    duplicate: bool = False


def set_null() -> Callable[[Column], Column]:
    return lambda c: F.lit(None).cast("string")


def set_value(value, data_type: str | None = None) -> Callable[[Column], Column]:
    return lambda c: F.lit(value).cast(data_type) if data_type else F.lit(value)


def add_offset(offset: int) -> Callable[[Column], Column]:
    return lambda c: c + F.lit(offset)


def scale(factor: float) -> Callable[[Column], Column]:
    return lambda c: c * F.lit(factor)


def inject(df: DataFrame, dataset: str, defects: Sequence[Defect], key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(corrupted table, defect log). Selectors see original values; duplicates go last."""
    key = key or df.columns[0]
    hits = {d.rule: F.coalesce(F.expr(d.selector), F.lit(False)) for d in defects}
    flagged = df.select("*", *[hits[d.rule].alias(f"_hit{i}") for i, d in enumerate(defects)])
    changed = flagged
    for i, d in enumerate(defects):
        for column, change in d.changes.items():
            data_type = df.schema[column].dataType
            changed = changed.withColumn(
                column, F.when(F.col(f"_hit{i}"), change(F.col(column)).cast(data_type)).otherwise(F.col(column)))
    flags = [f"_hit{i}" for i in range(len(defects))]
    out = changed.drop(*flags)
    for i, d in enumerate(defects):
        if d.duplicate:
            out = out.unionByName(changed.filter(F.col(f"_hit{i}")).drop(*flags))
    log_rows = F.array(*[F.when(F.col(f"_hit{i}"), F.struct(F.lit(d.rule).alias("rule"), F.lit(d.detail).alias(
        "detail"))) for i, d in enumerate(defects)])
    log = flagged.select(F.col(key).cast("bigint").alias("record_key"),
                         F.explode(F.array_compact(log_rows)).alias("_d")).select(
        F.lit(dataset).alias("dataset"), F.col("_d.rule").alias("rule"), "record_key", F.col("_d.detail").alias(
            "detail"))
    return out, log
