"""Distributed exact percentiles against numpy, and the approximate sketch's rank bound."""

import numpy as np
import pytest

from lakecheck.operators.quantiles import exact_percentiles


@pytest.mark.parametrize("accuracy", [50, 100, 300, 10_000])
def test_exact_percentiles_match_numpy(spark, accuracy):
    rng = np.random.default_rng(7)
    # Made-up values: repeats, a hot value, and missing values.
    a = np.concatenate([rng.normal(100, 30, 500).round(2), np.full(300, 42.0), rng.integers(0, 5, 200)])
    b = rng.exponential(10, 77)
    rows = [("a", float(x)) for x in a] + [("b", float(x)) for x in b] + [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.95, 0.99, 1.0]
    got = {(r.g, r.prob): r.percentile for r in exact_percentiles(df, "v", probs, ["g"], accuracy=accuracy).collect()}
    for g, values in (("a", a), ("b", b)):
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.percentile(values, p * 100)), rel=1e-12, abs=1e-9)


def test_single_value_and_empty(spark):
    df = spark.createDataFrame([(5.0,)], "v double")
    assert exact_percentiles(df, "v", [0.5]).collect()[0].percentile == 5.0
    empty = spark.createDataFrame([], "v double")
    assert exact_percentiles(empty, "v", [0.5]).count() == 0


def test_values_of_a_group_stay_spread_over_tasks(spark):
    # One group holds nearly all values; dealing them by group would give them to one task.
    df = spark.range(0, 40_000, 1, 8).selectExpr("if(id < 10, 'b', 'a') AS g", "double(id) AS v")
    plan = exact_percentiles(df, "v", [0.5], ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_monthly_sketch_quantiles_are_within_rank_error(spark, sf001):
    from pyspark.sql import functions as F

    from lakecheck.plans.profiles import order_amount_quantiles_approx
    from lakecheck.sources.tables import read_raw

    approx = {(r.year, r.month): r for r in order_amount_quantiles_approx(spark, sf001).collect()}
    orders = read_raw(spark, sf001, "orders").filter(
        F.col("order_date").isNotNull() & F.col("order_amount").isNotNull() & ~F.isnan("order_amount"))
    pdf = orders.select(F.year("order_date").alias("y"), F.month("order_date").alias("m"), "order_amount").toPandas()
    for (y, m), grp in pdf.groupby(["y", "m"]):
        values = np.sort(grp.order_amount.to_numpy())
        n = len(values)
        row = approx[(y, m)]
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert v in set(values)
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * n
            distance = 0.0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n


def test_amounts_of_orders_stay_spread_over_tasks(spark):
    from lakecheck.plans.profiles import amount_profile

    orders = spark.range(0, 101, 1, 8).selectExpr("double(id) AS order_amount", "id % 3 AS quantity")
    profile = amount_profile(orders)
    assert "SortMergeJoin" not in profile._jdf.queryExecution().executedPlan().toString()
    row = profile.first()
    assert (row.amount_median, row.amount_p95, row.amount_p99) == (50.0, 95.0, 99.0)
