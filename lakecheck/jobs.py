"""Every bundled job by name, for the command line: each takes (spark, raw data folder)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakecheck.plans import (
    activity, bronze, contracts, csv_restore, custom_checks, defects, draft_contracts, gold, history, history_reports,
    order_loads, order_values, profiles, repair_log, runs, sales, silver, star, validation,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "validate_customers": validation.validate_customers,
    "validate_products": validation.validate_products,
    "validate_orders": validation.validate_orders,
    "validate_payments": validation.validate_payments,
    "validate_events": validation.validate_events,
    "validate_layer": runs.validate_layer,
    "validate_gold_layer": runs.validate_gold_layer,
    "repair_effect": runs.repair_effect,
    "quality_score_drift": runs.quality_score_drift,
    "tolerance_suite": validation.tolerance_suite,
    "schema_conformance": validation.schema_conformance,
    "describe_schema": validation.describe_schema,
    "invalid_value_samples": validation.invalid_value_samples,
    "contract_suite_orders": contracts.contract_suite_orders,
    "contract_suite_payments": contracts.contract_suite_payments,
    "contract_suite_events": contracts.contract_suite_events,
    "contract_suite_customers": contracts.contract_suite_customers,
    "contract_suite_products": contracts.contract_suite_products,
    "contract_suite_any": contracts.contract_suite_all,
    "inject_defects": defects.inject_defects,
    "defect_detection_test": defects.defect_detection_test,
    "history_status_counts": history.history_status_counts,
    "history_failures": history.history_failures,
    "history_pass_rate": history.history_pass_rate,
    "history_unified": history.history_unified,
    "run_scores": history.run_scores,
    "latest_scores": history.latest_scores,
    "run_headline": history.run_headline,
    "critical_gate": history.critical_gate,
    "quality_trend": history.quality_trend,
    "bronze_ingest": bronze.bronze_ingest,
    "silver_orders": silver.silver_orders,
    "silver_payments": silver.silver_payments,
    "silver_events": silver.silver_events,
    "silver_customers": silver.silver_customers,
    "silver_products": silver.silver_products,
    "silver_rejects": silver.silver_rejects,
    "gold_customers": gold.gold_customers,
    "gold_products": gold.gold_products,
    "gold_orders": gold.gold_orders,
    "gold_payments": gold.gold_payments,
    "gold_events": gold.gold_events,
    "build_gold_layer": gold.build_gold_layer,
    "gold_removals": gold.gold_removals,
    "gold_event_order_orphans": gold.gold_event_order_orphans,
    "gold_fact_orders": gold.gold_fact_orders,
    "refresh_gold_orders": order_loads.refresh_gold_orders,
    "build_star_schema": star.build_star_schema,
    "sales_report": sales.sales_report,
    "gold_repair_log": repair_log.gold_repair_log,
    "infer_contracts": draft_contracts.infer_contracts,
    "retention_purge": profiles.retention_purge,
    "freshness_sla_check": profiles.freshness_sla_check,
    "late_arrival_report": profiles.late_arrival_report,
    "key_coverage": profiles.key_coverage,
    "orphan_rows": profiles.orphan_rows,
    "null_profile": profiles.null_profile_report,
    "duplicate_key_report": profiles.duplicate_key_report,
    "order_amount_profile": profiles.order_amount_profile,
    "orders_by_quarter": profiles.orders_by_quarter,
    "table_fingerprint": profiles.table_fingerprint,
    "business_rule_checks": profiles.business_rule_checks,
    "payment_reconciliation": profiles.payment_reconciliation,
    "outlier_rate_check": profiles.outlier_rate_check,
    "rare_value_check": profiles.rare_value_check,
    "business_kpis": profiles.business_kpis,
    "run_summary": profiles.run_summary,
    "order_amount_quantiles_approx": profiles.order_amount_quantiles_approx,
    "approx_key_cardinality": profiles.approx_key_cardinality,
    "history_sql": history_reports.history_sql,
    "run_durations": history_reports.run_durations,
    "quality_incidents": history_reports.quality_incidents,
    "custom_check_suite": custom_checks.custom_check_suite,
    "recompute_order_values": order_values.recompute_order_values,
    "restore_from_csv": csv_restore.restore_from_csv,
    "daily_volume_check": activity.daily_volume_check,
    "purchase_funnel": activity.purchase_funnel,
    "customer_history": activity.customer_history,
}
