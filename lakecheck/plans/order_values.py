"""Recomputes the derived values of gold orders and payments, which the repair leaves as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.columns import in_set
from lakecheck.operators.repair import derive_conditional, net_amount
from lakecheck.plans.gold import repair_orders, repair_payments
from lakecheck.session import output_dir
from lakecheck.sources.sinks import write_parquet
from lakecheck.sources.tables import layer_path, read_raw

RECOMPUTED = "recomputed"


def recompute_orders(orders: DataFrame) -> DataFrame:
    """Store orders ship for free, only completed ones have delivery days, and the amount follows from its parts.

    ``delivered_amount`` keeps the amount as it was.
    """
    out = orders.withColumn("delivered_amount", F.col("order_amount"))
    out = derive_conditional(out, "shipping_amount", [("channel = 'store'", 0.0)], F.col("shipping_amount"), "double")
    out = derive_conditional(out, "delivery_days", [("order_status = 'completed'", F.col("delivery_days"))], None, "int")
    return out.withColumn("order_amount", net_amount("quantity", "unit_price_at_order", "discount_rate", "shipping_amount"))


def recompute_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Settled payments pay their order's amount, others nothing. ``orders`` has one row for each id."""
    amounts = orders.select("order_id", F.col("order_amount").alias("_amount"))
    paid = F.when(in_set(F.col("payment_status"), ["approved", "refunded"]), F.col("_amount")).otherwise(0.0)
    return payments.join(amounts, "order_id").withColumn("amount_paid", paid).select(*payments.columns)


def recompute_order_values(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes gold orders and payments with recomputed values, and returns those of the orders."""
    root = out_dir or output_dir(spark)
    path = layer_path(root, RECOMPUTED, "orders")
    write_parquet(recompute_orders(repair_orders(read_raw(spark, raw_dir, "orders"), read_raw(spark, raw_dir, "customers"))), path)
    orders = spark.read.parquet(path)
    payments = repair_payments(read_raw(spark, raw_dir, "payments"), orders)
    write_parquet(recompute_payments(payments, orders), layer_path(root, RECOMPUTED, "payments"))
    return orders.select("order_id", "shipping_amount", "order_amount", "delivered_amount", "delivery_days")
