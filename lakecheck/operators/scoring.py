"""Severity-weighted scores over check results.

score = 100 x weight of PASS rows / weight of all rows, rounded half-even to 2
places. Weights default to critical 5, error 3, warning 1; any other severity weighs
1. All functions are grouped aggregates: partial sums are combined map-side, so a
history with billions of result rows still shuffles one row per group per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.model import DEFAULT_WEIGHTS


def weight_of(severity: Column, weights: Mapping[str, float] | None = None) -> Column:
    """Weight of each row's severity; unlisted severities weigh 1."""
    w = dict(weights or DEFAULT_WEIGHTS)
    if not w:
        return F.lit(1.0)
    lookup = F.create_map(*[x for k, v in w.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(lookup, severity), F.lit(1.0))


def _is_pass(status: str = "status") -> Column:
    return F.coalesce(F.col(status) == "PASS", F.lit(False))


def _is_fail(status: str = "status") -> Column:
    return F.coalesce(F.col(status) == "FAIL", F.lit(False))


def _is_critical_fail() -> Column:
    return _is_fail() & F.coalesce(F.col("severity") == "critical", F.lit(False))


def score_columns(weights: Mapping[str, float] | None = None) -> list[Column]:
    """Aggregate columns: score, checks, passed, failed, critical_failures."""
    w = weight_of(F.col("severity"), weights)
    total = F.sum(w)
    earned = F.sum(F.when(_is_pass(), w).otherwise(F.lit(0.0)))
    return [
        F.coalesce(F.bround(F.try_divide(100.0 * earned, total), 2), F.lit(0.0)).alias("score"),
        F.count(F.lit(1)).alias("checks"),
        F.count_if(_is_pass()).alias("passed"),
        F.count_if(_is_fail()).alias("failed"),
        F.count_if(_is_critical_fail()).alias("critical_failures"),
    ]


def score_by(results: DataFrame, keys: Sequence[str], weights: Mapping[str, float] | None = None) -> DataFrame:
    """One score row per group of ``keys``; empty in, empty out."""
    return results.groupBy(*keys).agg(*score_columns(weights))


def score_by_dataset(results: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Score, checks, passed, failed and critical failures per dataset, sorted by dataset."""
    return score_by(results, ["dataset"], weights).select(
        "dataset", "score", "checks", "passed", "failed", "critical_failures"
    ).coalesce(1).sortWithinPartitions("dataset")


def global_score(results: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """The same formula over all rows together; 0.0 when empty or of zero weight."""
    cols = score_columns(weights)
    return results.agg(cols[0].alias("global_score"))


def critical_failures(results: DataFrame) -> Column:
    return F.count_if(_is_critical_fail())


def gate(results: DataFrame) -> DataFrame:
    """One row: critical failures and whether they block delivery."""
    return results.agg(critical_failures(results).alias("critical_failures")).withColumn(
        "blocked", F.col("critical_failures") > 0)
