"""Reference SQL of the jobs whose result plain SQL can state, keyed by job name.

Each statement reads the raw tables as views named after them (``shop_orders``,
``check_runs``, ...) and returns exactly the job's columns; the test suite runs it in
DuckDB and compares with the Spark job.
"""

from __future__ import annotations

from lakecheck.plans import (
    bronze, defects, draft_contracts, gold, history, order_loads, profiles, repair_log, runs, sales, silver, star, validation,
)


def oracle_queries() -> dict[str, str]:
    return {
        "history_status_counts": history.STATUS_COUNTS_SQL,
        "history_failures": history.FAILURES_SQL,
        "history_pass_rate": history.PASS_RATE_SQL,
        "history_unified": history.UNIFIED_SQL,
        "run_scores": history.RUN_SCORES_SQL,
        "latest_scores": history.LATEST_SCORES_SQL,
        "run_headline": history.HEADLINE_SQL,
        "quality_score_drift": runs.SCORE_DRIFT_SQL,
        "critical_gate": history.GATE_SQL,
        "quality_trend": history.TREND_SQL,
        "null_profile": profiles.NULL_PROFILE_SQL,
        "duplicate_key_report": profiles.DUPLICATE_KEYS_SQL,
        "key_coverage": profiles.KEY_COVERAGE_SQL,
        "orphan_rows": profiles.ORPHAN_ROWS_SQL,
        "orders_by_quarter": profiles.ORDERS_BY_QUARTER_SQL,
        "order_amount_profile": profiles.ORDER_AMOUNT_PROFILE_SQL,
        "business_kpis": profiles.BUSINESS_KPIS_SQL,
        "business_rule_checks": profiles.BUSINESS_RULES_SQL,
        "payment_reconciliation": profiles.PAYMENT_RECONCILIATION_SQL,
        "retention_purge": profiles.RETENTION_SQL,
        "freshness_sla_check": profiles.FRESHNESS_SQL,
        "late_arrival_report": profiles.LATE_ARRIVAL_SQL,
        "outlier_rate_check": profiles.OUTLIER_RATE_SQL,
        "rare_value_check": profiles.RARE_VALUES_SQL,
        "validate_customers": validation.VALIDATE_CUSTOMERS_SQL,
        "validate_products": validation.VALIDATE_PRODUCTS_SQL,
        "validate_orders": validation.VALIDATE_ORDERS_SQL,
        "validate_payments": validation.VALIDATE_PAYMENTS_SQL,
        "validate_events": validation.VALIDATE_EVENTS_SQL,
        "invalid_value_samples": validation.INVALID_VALUE_SAMPLES_SQL,
        "describe_schema": validation.DESCRIBE_SCHEMA_SQL,
        "tolerance_suite": validation.TOLERANCE_SUITE_SQL,
        "schema_conformance": validation.SCHEMA_CONFORMANCE_SQL,
        "validate_layer": runs.VALIDATE_LAYER_SQL,
        "bronze_ingest": bronze.BRONZE_INGEST_SQL,
        "inject_defects": defects.INJECT_DEFECTS_SQL,
        "silver_orders": silver.SILVER_ORDERS_SQL,
        "silver_payments": silver.SILVER_PAYMENTS_SQL,
        "silver_events": silver.SILVER_EVENTS_SQL,
        "silver_customers": silver.SILVER_CUSTOMERS_SQL,
        "silver_products": silver.SILVER_PRODUCTS_SQL,
        "gold_customers": gold.GOLD_CUSTOMERS_SQL,
        "gold_products": gold.GOLD_PRODUCTS_SQL,
        "gold_orders": gold.GOLD_ORDERS_SQL,
        "gold_payments": gold.GOLD_PAYMENTS_SQL,
        "gold_events": gold.GOLD_EVENTS_SQL,
        "build_gold_layer": gold.BUILD_GOLD_LAYER_SQL,
        "gold_removals": gold.GOLD_REMOVALS_SQL,
        "gold_event_order_orphans": gold.GOLD_EVENT_ORDER_ORPHANS_SQL,
        "gold_fact_orders": gold.GOLD_FACT_ORDERS_SQL,
        "refresh_gold_orders": order_loads.REFRESH_GOLD_ORDERS_SQL,
        "build_star_schema": star.BUILD_STAR_SCHEMA_SQL,
        "sales_report": sales.SALES_REPORT_SQL,
        "gold_repair_log": repair_log.GOLD_REPAIR_LOG_SQL,
        "infer_contracts": draft_contracts.INFER_CONTRACTS_SQL,
    }
