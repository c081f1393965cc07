"""The gold repair's audit trail: each value that it changed, before and after.

The delivered values travel through the repair in extra columns of the same row. So a change is logged for the very
row that survives, also where keys repeat, and nothing has to be matched afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.columns import is_float, nan_to_null
from lakecheck.model import PRIMARY_KEYS, REFERENCE_TIME
from lakecheck.operators.profile import union_all
from lakecheck.plans.gold import repair_customers, repair_events, repair_orders, repair_payments, repair_products
from lakecheck.session import output_dir, reliable_checkpoint
from lakecheck.sources.sinks import write_parquet
from lakecheck.sources.tables import layer_path, read_raw_layer

#: The columns that the repair may change.
REPAIRED = {
    "customers": ["state"], "products": ["unit_price"], "orders": ["channel", "order_status", "quantity"],
    "payments": ["payment_method"], "events": ["event_timestamp"],
}
BEFORE = "_before_"
LOG = "dataset string, record_key bigint, column_name string, old_value string, new_value string"


def remember(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with a copy of each column, to be compared by ``changes`` after a repair."""
    return df.withColumns({BEFORE + c: F.col(c) for c in columns})


def as_text(df: DataFrame, column: str) -> Column:
    """Times to the microsecond, fractions with three decimals, others as they are; missing is null."""
    if is_float(df, column):
        value = nan_to_null(df, column)
        return F.when(value.isNotNull(), F.format_string("%.3f", value))
    if isinstance(df.schema[column].dataType, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(column).cast("string")


def changes(repaired: DataFrame, dataset: str, key: str, columns: list[str]) -> DataFrame:
    """``dataset, record_key, column_name, old_value, new_value`` for each value that differs from the remembered one."""
    cells = []
    for c in columns:
        changed = ~nan_to_null(repaired, BEFORE + c).eqNullSafe(nan_to_null(repaired, c))
        cell = F.struct(F.lit(c).alias("column_name"), as_text(repaired, BEFORE + c).alias("old_value"), as_text(repaired, c).alias("new_value"))
        cells.append(F.when(changed, cell))
    rows = repaired.select(F.lit(dataset).alias("dataset"), F.col(key).alias("record_key"), F.explode(F.array_compact(F.array(*cells))).alias("cell"))
    return rows.select("dataset", "record_key", "cell.*")


def repair_changes(raw: Mapping[str, DataFrame], cutoff: str = REFERENCE_TIME) -> DataFrame:
    """All changes that the gold repair makes to surviving rows of the raw tables."""
    kept = {name: remember(raw[name], columns) for name, columns in REPAIRED.items()}
    orders = reliable_checkpoint(repair_orders(kept["orders"], raw["customers"]))  # read for payments, too
    repaired = {
        "customers": repair_customers(kept["customers"]), "products": repair_products(kept["products"]), "orders": orders,
        "payments": repair_payments(kept["payments"], orders), "events": repair_events(kept["events"], cutoff),
    }
    return union_all([changes(df, name, PRIMARY_KEYS[name], REPAIRED[name]) for name, df in repaired.items()])


def gold_repair_log(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the log next to the gold tables, partitioned by dataset."""
    path = layer_path(out_dir or output_dir(spark), "gold", "repair_log")
    write_parquet(repair_changes(read_raw_layer(spark, raw_dir)), path, partition_by=["dataset"])
    return spark.read.schema(LOG).parquet(path).select(*[c.split()[0] for c in LOG.split(", ")])


GOLD_REPAIR_LOG_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at NULLS FIRST, order_date, customer_id NULLS FIRST,
      product_id NULLS FIRST, channel NULLS FIRST, quantity NULLS FIRST, unit_price_at_order NULLS FIRST, discount_rate NULLS FIRST,
      shipping_amount NULLS FIRST, order_amount NULLS FIRST, order_status NULLS FIRST) AS rn
    FROM shop_orders),
  orders AS (SELECT * FROM ranked
    WHERE rn = 1 AND customer_id IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)),
  price AS (SELECT median(unit_price) FILTER (WHERE NOT isnan(unit_price)) AS middle FROM shop_products)
SELECT 'customers' AS dataset, customer_id AS record_key, 'state' AS column_name, NULL::VARCHAR AS old_value, 'NA' AS new_value
FROM shop_customers WHERE state IS NULL
UNION ALL SELECT 'products', product_id, 'unit_price', NULL, printf('%.3f', middle)
FROM shop_products, price WHERE (unit_price IS NULL OR isnan(unit_price)) AND middle IS NOT NULL
UNION ALL SELECT 'orders', order_id, 'channel', NULL, 'unknown' FROM orders WHERE channel IS NULL
UNION ALL SELECT 'orders', order_id, 'order_status', order_status, 'pending' FROM orders
WHERE order_status IS NULL OR order_status NOT IN ('completed', 'cancelled', 'returned', 'pending')
UNION ALL SELECT 'orders', order_id, 'quantity', quantity::VARCHAR, '1' FROM orders WHERE quantity < 1
UNION ALL SELECT 'payments', payment_id, 'payment_method', payment_method, 'wallet' FROM shop_payments
WHERE order_id IN (SELECT order_id FROM orders)
  AND (payment_method IS NULL OR payment_method NOT IN ('pix', 'credit_card', 'boleto', 'wallet'))
UNION ALL SELECT 'events', event_id, 'event_timestamp', strftime(event_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '2025-12-31 23:59:59.000000'
FROM shop_events WHERE event_timestamp IS NULL OR event_timestamp > TIMESTAMP '2025-12-31 23:59:59'
"""
