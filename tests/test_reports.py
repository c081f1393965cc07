"""Reports, custom checks and restored copies on small tables, with results worked out by hand."""

from datetime import datetime as dt

from pyspark.sql import functions as F

from lakecheck.operators import checks as C
from lakecheck.operators.profile import rare_values, stack_columns, tukey_outliers
from lakecheck.plans.activity import daily_volumes, funnel, periods
from lakecheck.plans.csv_restore import read_lossless_csv, row_differences, write_lossless_csv
from lakecheck.plans.history_reports import durations_of, incidents_of
from lakecheck.plans.order_values import recompute_orders, recompute_payments

HISTORY = "run_id string, executed_at timestamp_ntz, layer string, dataset string, rule string, status string, severity string, duration_ms double"


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_errors_in_the_data_fail_one_check_only(spark):
    df = spark.createDataFrame([("1", 0), ("abc", 2)], "number string, n int")
    checks = [
        C.not_null("number"),
        C.predicate("number_positive", lambda df: "NOT CAST(number AS INT) > 0"),
        C.predicate("share_positive", lambda df: "NOT 1 / n > 0"),
        C.row_count(1),
    ]
    got = C.run_isolated(df, "t", checks).collect()
    assert [(r.rule, r.status, r.observed_value == "exception") for r in got] == [
        ("number_not_null", "PASS", False), ("number_positive", "FAIL", True),
        ("share_positive", "FAIL", True), ("row_count_expected", "PASS", False)]
    assert "abc" in got[1].detail and "DIVIDE_BY_ZERO" in got[2].detail


def test_columns_without_values_have_a_row(spark):
    df = spark.createDataFrame([(None, None)], "amount double, kind string")
    for table in (df, df.limit(0)):
        outliers = tukey_outliers(stack_columns(table, "t", ["amount"]), columns=[("t", "amount")])
        assert rows(outliers) == [("t", "amount", None, None, 0, 0, 0.0, "PASS")]
        rare = rare_values(stack_columns(table, "t", ["kind"], "string"), columns=[("t", "kind")])
        assert rows(rare) == [("t", "kind", 0, 0, 0.0, "PASS")]


def test_durations_name_the_slowest_check(spark):
    t = dt(2025, 1, 1)
    history = spark.createDataFrame([
        ("a", t, None, "orders", "z", "PASS", "error", 5.0), ("a", t.replace(microsecond=1500), None, "orders", "b", "PASS", "error", 5.0),
        ("a", None, None, "orders", "c", "PASS", "error", float("nan")), ("b", None, None, "orders", "c", "PASS", "error", None),
    ], HISTORY)
    assert rows(durations_of(history), "run_id") == [
        ("a", t, t.replace(microsecond=1500), 1.5, 2, 10.0, "orders", "b", 5.0), ("b", None, None, None, 0, None, None, None, None)]


def test_incidents_last_until_the_rule_passes(spark):
    days = [dt(2025, 1, d) for d in range(1, 7)]
    outcomes = ["PASS", "FAIL", "FAIL", "PASS", "FAIL"]
    history = spark.createDataFrame(
        [(f"r{i}", days[i], None, "orders", "x", s, "error", None) for i, s in enumerate(outcomes)]
        + [("r2", days[2], None, "orders", "x", "FAIL", "critical", None), ("r9", None, None, "orders", "x", "PASS", "error", None)], HISTORY)
    assert rows(incidents_of(history), "opened_at") == [
        (None, "orders", "x", "r1", days[1], days[2], days[3], 2, "critical"), (None, "orders", "x", "r4", days[4], days[4], None, 1, "error")]


def test_recomputed_amounts_are_exact_and_stable(spark):
    orders = spark.createDataFrame([
        (1, "store", 1, 1.0, 0.5, 9.0, 7.0, "completed", 3), (2, "web", 3, 0.35, 0.1, 0.0, 7.0, "pending", 3), (3, None, 1, float("nan"), 0.0, 1.0, 7.0, None, 3),
    ], "order_id long, channel string, quantity long, unit_price_at_order double, discount_rate double, shipping_amount double, "
       "order_amount double, order_status string, delivery_days int")
    once = recompute_orders(orders)
    shown = ["order_id", "shipping_amount", "order_amount", "delivery_days"]
    expected = [(1, 0.0, 0.5, 3), (2, 0.0, 0.94, None), (3, 1.0, None, None)]  # 0.945 is halfway, and goes to the even cent
    assert rows(once.select(*shown), "order_id") == expected
    assert rows(recompute_orders(once).select(*shown), "order_id") == expected
    payments = spark.createDataFrame([(1, 1, "approved", 9.0), (2, 2, "failed", 9.0)], "payment_id long, order_id long, payment_status string, amount_paid double")
    assert rows(recompute_payments(payments, once).select("payment_id", "amount_paid"), "payment_id") == [(1, 0.5), (2, 0.0)]


def test_csv_copies_keep_every_value(spark, tmp_path):
    # Made-up texts that CSV files often lose.
    texts = [None, "", " a ", '"', '\\"', "\\", "\\N", "\\\\N", "a,b", "x\ny", "x\r\ny", "\r", "é", "é", "#", "long " * 20_000]
    df = spark.createDataFrame(
        [(t, i / 3, dt(2025, 1, 1, microsecond=i)) for i, t in enumerate(texts)] + [(None, float("nan"), None)] * 2, "t string, x double, at timestamp_ntz")
    write_lossless_csv(df, str(tmp_path / "csv"))
    back = read_lossless_csv(spark, str(tmp_path / "csv"), df.schema)
    assert rows(row_differences(df, back, "t")) == [("t", 18, 18, 0, 0)]
    assert rows(row_differences(df, back.filter("x IS NULL OR NOT isnan(x)").union(df.limit(1)), "t")) == [("t", 18, 17, 2, 1)]


def test_lossless_copies_are_compressed(spark, tmp_path):
    df = spark.range(20_000).selectExpr("id", "'a text that repeats' AS t").coalesce(1)
    write_lossless_csv(df, str(tmp_path / "csv"))
    assert sum(f.stat().st_size for f in (tmp_path / "csv").glob("part-*")) < 5 * 20_000
    assert rows(row_differences(df, read_lossless_csv(spark, str(tmp_path / "csv"), df.schema), "t")) == [("t", 20_000, 20_000, 0, 0)]


def test_volumes_are_compared_with_the_median_before(spark):
    sizes = [2, 4, 6, 2, 1, 0]
    orders = spark.createDataFrame([(dt(2025, 1, d + 1, 9),) for d, n in enumerate(sizes) for _ in range(n)], "order_date timestamp_ntz")
    got = rows(daily_volumes({"orders": orders}, "2025-01-01", "2025-01-06", days=2).select("rows", "expected_rows", "status"), "business_date")
    assert got == [(2, None, "PASS"), (4, None, "PASS"), (6, 3.0, "PASS"), (2, 5.0, "FAIL"), (1, 4.0, "FAIL"), (0, 1.5, "FAIL")]


def test_funnel_steps_follow_each_other(spark):
    def at(minute):
        return dt(2025, 3, 1, 0, minute)

    events = spark.createDataFrame([
        (1, "page_view", at(5)), (1, " Add_To_Cart", at(5)), (1, "purchase", at(6)), (1, "checkout_started", at(7)), (1, "purchase", at(8)),
        (2, "add_to_cart", at(1)), (2, "page_view", at(2)), (None, "page_view", at(2)),
    ], "customer_id long, event_type string, event_timestamp timestamp_ntz")
    assert [r.customers for r in funnel(events).orderBy("step").collect()] == [2, 1, 1, 1]


def test_periods_join_equal_neighbours(spark):
    t = [dt(2025, 1, d) for d in range(1, 5)]
    changes = spark.createDataFrame([
        (4, 1, t[3], None), (1, 1, t[0], "SP"), (2, 1, t[1], "SP"), (3, 1, t[2], "XX"), (5, 1, t[2], "RJ"), (5, 1, t[2], "RJ"),
    ], "change_id long, customer_id long, changed_at timestamp_ntz, state string")
    changes = changes.withColumns({c: F.lit(None).cast("string") for c in ("customer_segment", "city", "customer_status")})
    assert rows(periods(changes).select("valid_from", "valid_to", "is_current", "state"), "valid_from") == [
        (t[0], t[2], False, "SP"), (t[2], t[3], False, "RJ"), (t[3], None, True, None)]
