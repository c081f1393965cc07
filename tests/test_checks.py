"""Check semantics on small hand-made tables, including empty and odd inputs."""

import math

import pytest
from pyspark.sql import functions as F

from lakecheck.operators import checks as C


def result(df, check, dataset="t"):
    rows = C.run_checks(df, dataset, [check]).collect()
    assert len(rows) <= 1
    return rows[0] if rows else None


def ids(spark, values, dtype="bigint"):
    return spark.createDataFrame([(v,) for v in values], f"id {dtype}")


def test_not_null_pass_and_fail(spark):
    ok = result(ids(spark, [1, 2, 3]), C.not_null("id"))
    assert (ok.status, ok.failed_rows) == ("PASS", 0)
    bad = result(ids(spark, [1, None, 3]), C.not_null("id"))
    assert (bad.status, bad.failed_rows) == ("FAIL", 1)
    assert bad.observed_num == pytest.approx(0.666667)


def test_unique_counts_every_row_of_a_repeat(spark):
    r = result(ids(spark, [1, 1, 2]), C.unique("id"))
    assert (r.status, r.failed_rows, r.observed_num) == ("FAIL", 2, 2.0)


def test_unique_nulls_equal_each_other(spark):
    r = result(ids(spark, [1, None, None]), C.unique("id"))
    assert (r.status, r.failed_rows, r.observed_num) == ("FAIL", 2, 2.0)


def test_surplus_duplicates(spark):
    r = result(ids(spark, [1, 1, 2]), C.unique("id", observe="surplus"))
    assert (r.status, r.observed_num) == ("FAIL", 1.0)


def test_domain_fails_null_and_outsiders(spark):
    df = spark.createDataFrame([("active",), ("invalid",), (None,)], "status string")
    r = result(df, C.accepted_values("status", ["active", "inactive"]))
    assert (r.status, r.failed_rows) == ("FAIL", 2)


def test_positive_fails_zero_negative_null_and_nan(spark):
    r = result(ids(spark, [2, 0, -1]), C.positive("id"))
    assert (r.status, r.failed_rows) == ("FAIL", 2)
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    r = result(df, C.positive("x"))
    assert (r.status, r.failed_rows) == ("FAIL", 2)


def test_not_in_future_equal_passes(spark):
    df = spark.createDataFrame([("2025-12-31 23:59:59",), ("2026-01-01 00:00:00",), (None,)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    r = result(df, C.not_in_future("t", "2025-12-31 23:59:59"))
    assert (r.status, r.failed_rows) == ("FAIL", 2)


def test_not_in_future_parses_text_with_format(spark):
    df = spark.createDataFrame([("31/12/2025",), ("01/01/2026",), ("garbage",)], "t string")
    r = result(df, C.not_in_future("t", "2025-12-31 23:59:59", fmt="dd/MM/yyyy"))
    assert r.failed_rows == 2


def test_completeness_rounds_before_comparing(spark):
    df = ids(spark, [None] + list(range(99)))
    r = result(df, C.completeness("id", minimum=0.99))
    assert (r.status, r.failed_rows) == ("PASS", 1)


def test_empty_input(spark):
    empty = ids(spark, [])
    for check in (C.not_null("id"), C.accepted_values("id", [1]), C.positive("id")):
        r = result(empty, check)
        assert (r.status, r.observed_num, r.failed_rows) == ("PASS", 0.0, 0), check.rule
    no_times = spark.createDataFrame([], "t timestamp_ntz")
    r = result(no_times, C.not_in_future("t", "2025-01-01"))
    assert (r.status, r.observed_num, r.failed_rows) == ("PASS", 0.0, 0)
    r = result(empty, C.unique("id"))
    assert (r.status, r.observed_num) == ("PASS", 0.0)
    r = result(empty, C.completeness("id"))
    assert (r.status, r.observed_num) == ("FAIL", 0.0)
    parent = ids(spark, [1])
    r = result(empty, C.foreign_key("id", parent, "id"))
    assert (r.status, r.observed_num) == ("PASS", 0.0)


def test_foreign_key_null_child_is_orphan_unless_parent_has_null(spark):
    child = ids(spark, [1, None])
    r = result(child, C.foreign_key("id", ids(spark, [1, 1]), "id"))
    assert (r.status, r.failed_rows) == ("FAIL", 1)
    r = result(child, C.foreign_key("id", ids(spark, [1, None]), "id"))
    assert (r.status, r.failed_rows) == ("PASS", 0)


def test_repeated_parents_do_not_multiply_rows(spark):
    child = ids(spark, [1, 1, 2])
    r = result(child, C.foreign_key("id", ids(spark, [1, 1, 1]), "id"))
    assert (r.failed_rows, r.observed_num) == (1, pytest.approx(0.666667))


def test_optional_foreign_key_without_keys_gives_no_row(spark):
    child = ids(spark, [None, None])
    assert result(child, C.foreign_key("id", ids(spark, [1]), "id", skip_null_keys=True,
                                       drop_when_empty=True)) is None


def test_unknown_column_becomes_exception_row_and_others_run(spark):
    df = ids(spark, [1, 2])
    rows = C.run_checks(df, "t", [C.not_null("nope"), C.not_null("id")]).collect()
    assert [r.rule for r in rows] == ["nope_not_null", "id_not_null"]
    assert (rows[0].status, rows[0].observed_value, rows[0].failed_rows) == ("FAIL", "exception", 0)
    assert rows[1].status == "PASS"


def test_row_count_bounds(spark):
    df = ids(spark, [1, 2, 3])
    assert result(df, C.row_count(1, 3)).status == "PASS"
    r = result(df, C.row_count(4))
    assert (r.status, r.failed_rows, r.observed_num) == ("FAIL", 1, 3.0)


def test_scoped_check_uses_scope_as_denominator(spark):
    df = spark.createDataFrame([("approved", 0.0), ("approved", 5.0), ("failed", 0.0)], "s string, amt double")
    r = result(df, C.positive("amt", scope=lambda d: F.col("s") == "approved"))
    assert (r.failed_rows, r.observed_num) == (1, 0.5)


def test_schema_ignores_order_and_reports_sorted_lists(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "b bigint, a string, extra double")
    r = result(df, C.schema_matches({"a": "string", "b": "int", "c": "string"}))
    assert r.failed_rows == 3
    assert r.detail == "missing=['c']; unexpected=['extra']; wrong_types=['b']"


def test_constraint_skips_missing_values(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (None,), (float("nan"),)], "rate double")
    r = result(df, C.constraint("rate", "value >= 0 AND value <= 1", rule="rate_range"))
    assert r.failed_rows == 1


def test_fused_equals_unfused(spark, sf001):
    from lakecheck.sources.tables import read_raw
    from lakecheck.plans.validation import order_checks

    orders = read_raw(spark, sf001, "orders")
    customers = read_raw(spark, sf001, "customers")
    products = read_raw(spark, sf001, "products")
    specs = order_checks(customers, products)
    together = {r.rule: r for r in C.run_checks(orders, "orders", specs).collect()}
    for spec in specs:
        alone = C.run_checks(orders, "orders", [spec]).collect()[0]
        assert alone == together[spec.rule]


def _scan_count(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Scan parquet")


def test_row_checks_share_one_scan(spark, sf001):
    from lakecheck.sources.tables import read_raw

    orders = read_raw(spark, sf001, "orders")
    few = C.run_checks(orders, "orders", [C.not_null("order_id")])
    many = C.run_checks(orders, "orders", [C.not_null(c) for c in orders.columns]
                        + [C.positive("quantity"), C.accepted_values("channel", ["app"]), C.row_count(1)])
    assert _scan_count(few) == _scan_count(many) == 1


def test_suites_run_without_python_udfs(spark, sf001):
    from lakecheck.plans.validation import validate_layer_tables
    from lakecheck.sources.tables import read_raw_layer

    plan = validate_layer_tables(read_raw_layer(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_observed_share_is_rounded_half_even(spark):
    df = ids(spark, [None] + list(range(2)))
    r = result(df, C.not_null("id"))
    assert r.observed_num == 0.666667
    assert not math.isnan(r.observed_num)
