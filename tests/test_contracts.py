"""Contract documents: compilation, composite keys, and rejection of unusable documents."""

import pytest

from lakecheck.operators.checks import run_checks
from lakecheck.plans.contracts import ContractError, bundled_contracts, compile_contract, load_contract


def test_bundled_contracts_load():
    docs = bundled_contracts()
    assert set(docs) == {"customers", "products", "orders", "payments", "events"}


def test_order_contract_rules(spark, sf001):
    from lakecheck.plans.contracts import contract_suite_orders

    rules = {r.rule: r for r in contract_suite_orders(spark, sf001).collect()}
    assert len(rules) == 19
    assert rules["schema_matches_contract"].failed_rows == 1
    assert rules["quantity_positive"].severity == "critical"
    assert rules["discount_rate_range"].severity == "error"
    assert rules["order_date_not_null"].severity == "error"


def test_composite_key_and_constraint(spark):
    doc = load_contract({
        "dataset": "lines",
        "schema": {"order_id": "bigint", "line": "int", "qty": "double"},
        "primary_key": {"columns": ["order_id", "line"], "severity": "critical"},
        "constraints": [{"rule": "qty_positive", "column": "qty", "condition": "value > 0", "severity": "error"}],
    })
    df = spark.createDataFrame([(1, 1, 2.0), (1, 2, -1.0), (1, 2, None), (2, 1, 1.0)], "order_id bigint, line int, qty double")
    rows = {r.rule: r for r in run_checks(df, "lines", compile_contract(doc)).collect()}
    assert rows["order_id_line_unique"].failed_rows == 2
    assert rows["qty_positive"].failed_rows == 1
    assert rows["schema_matches_contract"].status == "PASS"


@pytest.mark.parametrize("doc", [
    {"schema": {"a": "int"}},
    {"dataset": "x"},
    {"dataset": "x", "schema": {"a": "int"}, "primary_key": {"columns": ["b"]}},
    {"dataset": "x", "schema": {"a": "int"}, "required": {"columns": ["a"], "severity": "fatal"}},
    {"dataset": "x", "schema": {"a": "int"}, "surprise": 1},
])
def test_unusable_contracts_are_rejected(doc):
    with pytest.raises(ContractError):
        load_contract(doc)


def test_foreign_key_needs_parent_table():
    doc = load_contract("orders")
    with pytest.raises(ContractError):
        compile_contract(doc, {})


def test_product_contract_rules(spark, sf001):
    from lakecheck.plans.contracts import contract_suite_products

    rules = {r.rule: r for r in contract_suite_products(spark, sf001).collect()}
    assert set(rules) == {
        "schema_matches_contract", "product_id_not_null", "product_id_unique", "sku_unique", "sku_not_null",
        "department_not_null", "category_not_null", "unit_price_not_null", "product_status_not_null",
        "product_status_domain", "unit_price_positive", "cost_price_positive"}
    assert rules["sku_unique"].status == "FAIL" and rules["schema_matches_contract"].status == "PASS"
