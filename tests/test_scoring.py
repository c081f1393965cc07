"""Severity-weighted scores against known values."""

import pytest

from lakecheck.operators.checks import RESULT_SCHEMA
from lakecheck.operators.scoring import gate, global_score, score_by_dataset


def results(spark, rows):
    full = [(d, r, s, sev, None, 0, "", "", "") for d, r, s, sev in rows]
    return spark.createDataFrame(full, RESULT_SCHEMA)


def test_half_even_rounding_of_score(spark):
    # 25 of 32 points: 78.125 rounds half-even to 78.12.
    rows = [("d", "c1", "PASS", "critical"), ("d", "c2", "PASS", "critical"), ("d", "c3", "PASS", "critical"),
            ("d", "c4", "PASS", "critical"), ("d", "c5", "PASS", "critical"), ("d", "c6", "FAIL", "error"),
            ("d", "c7", "FAIL", "critical"), ("d", "c8", "FAIL", "warning"), ("d", "c9", "FAIL", "error")]
    # earned 25 (5 x 5), total 25 + 3 + 5 + 1 + 3 = 37 -> adjust to make 32
    rows = rows[:5] + [("d", "c6", "FAIL", "critical"), ("d", "c7", "FAIL", "error"), ("d", "c8", "FAIL", "warning")]
    assert 25 / 34 != 0.78125
    rows = rows[:5] + [("d", "c6", "FAIL", "critical"), ("d", "c7", "FAIL", "warning"), ("d", "c8", "FAIL", "warning")]
    row = score_by_dataset(results(spark, rows)).collect()[0]
    assert row.score == 78.12
    assert (row.checks, row.passed, row.failed, row.critical_failures) == (8, 5, 3, 1)


# Bronze statuses of the 41-check suite: dataset -> list of (severity, status).
BRONZE = {
    "customers": ["critical:FAIL", "critical:PASS", "critical:PASS", "error:PASS", "error:PASS", "warning:PASS",
                  "error:PASS"],
    "products": ["critical:FAIL", "critical:PASS", "critical:PASS", "critical:PASS", "error:FAIL", "error:PASS",
                 "error:PASS", "error:PASS"],
    "orders": ["critical:PASS", "critical:FAIL", "critical:PASS", "critical:FAIL", "critical:PASS", "error:FAIL",
               "error:FAIL", "error:FAIL", "warning:FAIL", "error:PASS"],
    "payments": ["critical:PASS", "critical:PASS", "critical:FAIL", "error:FAIL", "error:PASS", "error:PASS",
                 "error:PASS"],
    "events": ["critical:PASS", "critical:PASS", "critical:PASS", "error:PASS", "error:PASS", "critical:FAIL",
               "error:PASS", "error:PASS", "critical:PASS"],
}


def test_bronze_scores(spark):
    rows = [(d, f"r{i}", s.split(":")[1], s.split(":")[0]) for d, items in BRONZE.items() for i, s in enumerate(items)]
    df = results(spark, rows)
    scores = {r.dataset: r.score for r in score_by_dataset(df).collect()}
    assert scores == {"customers": 80.0, "products": 75.0, "orders": 47.37, "payments": 70.37, "events": 86.49}
    assert global_score(df).collect()[0].global_score == pytest.approx(71.07)
    g = gate(df).collect()[0]
    assert g.critical_failures == 6 and g.blocked


def test_empty_results_give_no_rows_and_zero_global(spark):
    df = results(spark, [])
    assert score_by_dataset(df).count() == 0
    assert global_score(df).collect()[0].global_score == 0.0


def test_unlisted_severity_weighs_one_and_weights_override(spark):
    from lakecheck.operators.scoring import score_by

    df = spark.createDataFrame(
        [("d", "a", "PASS", "info", None, 0, "", "", ""), ("d", "b", "FAIL", "critical", None, 0, "", "", "")],
        RESULT_SCHEMA)
    assert score_by(df, ["dataset"]).collect()[0].score == pytest.approx(16.67)
    assert score_by(df, ["dataset"], {"critical": 1.0}).collect()[0].score == 50.0


def test_minimum_slice_on_other_tables(spark, sf0001):
    """The engine works on any table: a small suite over two other tables of the folder."""
    from lakecheck.operators import checks as C
    from lakecheck.operators.checks import union_results
    from lakecheck.sources.tables import read_table

    customer = read_table(spark, sf0001, "customer")
    orders = read_table(spark, sf0001, "orders")
    res = union_results([
        C.run_checks(customer, "customer", [C.not_null("c_custkey"), C.unique("c_custkey"),
                                            C.positive("c_acctbal"), C.row_count(100)]),
        C.run_checks(orders, "orders", [
            C.not_null("o_orderkey"), C.unique("o_orderkey"),
            C.foreign_key("o_custkey", customer, "c_custkey"),
            C.accepted_values("o_orderstatus", ["F", "O"]),
            C.not_in_future("o_orderdate", "2000-12-31 23:59:59"),
            C.completeness("o_orderpriority", minimum=0.998)]),
    ])
    failed = {(r.dataset, r.rule): r.failed_rows for r in res.collect() if r.status == "FAIL"}
    assert failed == {("customer", "c_acctbal_positive"): 11, ("orders", "o_orderstatus_domain"): 493,
                      ("orders", "o_orderdate_freshness"): 122}
    scores = {r.dataset: r.score for r in score_by_dataset(res).collect()}
    assert scores == {"customer": 81.25, "orders": 66.67}
    assert global_score(res).collect()[0].global_score == 72.5
