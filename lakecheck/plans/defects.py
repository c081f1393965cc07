"""The shop's defect recipe, and a test that the suites catch every injected family."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.model import DATASETS
from lakecheck.operators.defects import Defect, add_offset, inject, scale, set_null, set_value
from lakecheck.operators.profile import union_all
from lakecheck.plans.validation import validate_layer_tables
from lakecheck.session import output_dir
from lakecheck.sources.sinks import run_concurrently, write_parquet
from lakecheck.sources.tables import layer_path, read_raw_layer

ORPHAN_OFFSET = 10**15

# Defect families per dataset: rule, selector on original values, change.
SHOP_DEFECTS: dict[str, list[Defect]] = {
    "customers": [
        Defect("completeness_state", "customer_id % 100 = 7", "state blanked", {"state": set_null()}),
    ],
    "products": [
        Defect("completeness_unit_price", "product_id % 25 = 3", "unit price blanked", {"unit_price": set_null()}),
    ],
    "orders": [
        Defect("domain_order_status", "order_id % 857 = 11", "status outside the domain",
               {"order_status": set_value("in_review")}),
        Defect("positive_quantity", "order_id % 1200 = 19", "quantity set to zero", {"quantity": set_value(0)}),
        Defect("referential_customer_id", "order_id % 500 = 13", "customer moved past known ids",
               {"customer_id": add_offset(ORPHAN_OFFSET)}),
        Defect("outlier_order_amount", "order_id % 1000 = 17", "quantity and amount inflated",
               {"quantity": scale(10), "order_amount": scale(4)}),
        Defect("uniqueness_order_id", "order_id % 1000 = 234", "order delivered twice", duplicate=True),
    ],
    "payments": [
        Defect("domain_payment_method", "payment_id % 1000 = 7", "method outside the domain",
               {"payment_method": set_value("crypto")}),
        Defect("referential_order_id", "payment_id % 2000 = 23", "order moved past known ids",
               {"order_id": add_offset(ORPHAN_OFFSET)}),
    ],
    "events": [
        Defect("freshness_event_timestamp", "event_id % 1000 = 0", "event dated in the future",
               {"event_timestamp": set_value("2026-04-01 00:00:00", "timestamp_ntz")}),
    ],
}

# The check of the validation suites that should catch each family (None: no check).
DETECTING_CHECK = {
    "completeness_state": ("customers", "state_completeness"),
    "completeness_unit_price": ("products", "unit_price_positive"),
    "domain_order_status": ("orders", "order_status_domain"),
    "positive_quantity": ("orders", "quantity_positive"),
    "referential_customer_id": ("orders", "customer_id_referential_integrity"),
    "uniqueness_order_id": ("orders", "order_id_unique"),
    "domain_payment_method": ("payments", "payment_method_domain"),
    "referential_order_id": ("payments", "order_id_referential_integrity"),
    "freshness_event_timestamp": ("events", "event_timestamp_freshness"),
    "outlier_order_amount": ("orders", None),
}


def corrupt_layer(tables: Mapping[str, DataFrame],
                  recipe: Mapping[str, list[Defect]] = SHOP_DEFECTS) -> tuple[dict[str, DataFrame], DataFrame]:
    """(corrupted copies of the tables, defect log of all of them)."""
    corrupted, logs = {}, []
    for name in DATASETS:
        defects = recipe.get(name, [])
        if not defects:
            corrupted[name] = tables[name]
            continue
        corrupted[name], log = inject(tables[name], name, defects)
        logs.append(log)
    return corrupted, union_all(logs)


def inject_defects(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write corrupted copies of the raw tables and return the defect log."""
    root = out_dir or output_dir(spark)
    raw = read_raw_layer(spark, raw_dir)
    corrupted, log = corrupt_layer(raw)
    run_concurrently([lambda n=name: write_parquet(corrupted[n], layer_path(root, "corrupted", n))
                      for name in DATASETS])
    return log


MAPPING_SCHEMA = T.StructType([
    T.StructField("defect_rule", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("check_rule", T.StringType()),
])


def detection(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per defect family: injected rows and the catching check's failures before and after."""
    corrupted, log = corrupt_layer(tables)
    before = validate_layer_tables(tables).select(
        "dataset", F.col("rule").alias("check_rule"), F.col("failed_rows").alias("failed_before"))
    after = validate_layer_tables(corrupted).select(
        "dataset", F.col("rule").alias("check_rule"), F.col("failed_rows").alias("failed_after"))
    mapping = spark.createDataFrame([(rule, ds, chk) for rule, (ds, chk) in DETECTING_CHECK.items()], MAPPING_SCHEMA)
    injected = log.groupBy(F.col("rule").alias("defect_rule")).agg(F.count(F.lit(1)).alias("injected"))
    # All four inputs are a few dozen rows (one per check or family).
    out = (
        mapping.join(injected, "defect_rule", "left")
        .join(before, ["dataset", "check_rule"], "left")
        .join(after, ["dataset", "check_rule"], "left")
    )
    has_check = F.col("check_rule").isNotNull()
    return out.select(
        "defect_rule", "dataset", "check_rule",
        F.coalesce(F.col("injected"), F.lit(0)).cast("bigint").alias("injected"),
        F.when(has_check, F.col("failed_before")).cast("bigint").alias("failed_before"),
        F.when(has_check, F.col("failed_after")).cast("bigint").alias("failed_after"),
        F.when(has_check, F.col("failed_after") > F.col("failed_before")).alias("detected"),
    )


def defect_detection_test(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Do the suites catch each injected defect family?"""
    return detection(spark, read_raw_layer(spark, raw_dir))


# Reference SQL (DuckDB, over the raw tables as views) of the defect log.
INJECT_DEFECTS_SQL = """
SELECT 'customers' AS dataset, 'completeness_state' AS rule, customer_id AS record_key, 'state blanked' AS detail
FROM shop_customers WHERE customer_id % 100 = 7
UNION ALL SELECT 'products', 'completeness_unit_price', product_id, 'unit price blanked'
FROM shop_products WHERE product_id % 25 = 3
UNION ALL SELECT 'orders', 'domain_order_status', order_id, 'status outside the domain'
FROM shop_orders WHERE order_id % 857 = 11
UNION ALL SELECT 'orders', 'positive_quantity', order_id, 'quantity set to zero'
FROM shop_orders WHERE order_id % 1200 = 19
UNION ALL SELECT 'orders', 'referential_customer_id', order_id, 'customer moved past known ids'
FROM shop_orders WHERE order_id % 500 = 13
UNION ALL SELECT 'orders', 'outlier_order_amount', order_id, 'quantity and amount inflated'
FROM shop_orders WHERE order_id % 1000 = 17
UNION ALL SELECT 'orders', 'uniqueness_order_id', order_id, 'order delivered twice'
FROM shop_orders WHERE order_id % 1000 = 234
UNION ALL SELECT 'payments', 'domain_payment_method', payment_id, 'method outside the domain'
FROM shop_payments WHERE payment_id % 1000 = 7
UNION ALL SELECT 'payments', 'referential_order_id', payment_id, 'order moved past known ids'
FROM shop_payments WHERE payment_id % 2000 = 23
UNION ALL SELECT 'events', 'freshness_event_timestamp', event_id, 'event dated in the future'
FROM shop_events WHERE event_id % 1000 = 0
"""
