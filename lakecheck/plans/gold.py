"""Raw ("bronze") to gold: the shop's deterministic repair job.

In order: customers get a placeholder state; products get the exact median price
where it is missing; orders keep their earliest received record per id, get a
channel placeholder, a coerced status and a quantity floor, and lose orders of
unknown customers; payments get a coerced method and lose payments of orders that
are not in gold; events get their times capped at the end of the period. Outliers
stay, amounts are not recomputed, and events keep order links to removed orders.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.model import DATASETS, ORDER_STATUSES, PAYMENT_METHODS, REFERENCE_TIME
from lakecheck.operators.keys import consistent_attributes, drop_orphans, lookup_dimension, parent_keys
from lakecheck.operators.repair import (
    cap_timestamp,
    clip_lower,
    coerce_domain,
    fill_constant,
    fill_median,
    keep_first,
)
from lakecheck.session import output_dir, reliable_checkpoint
from lakecheck.sources.sinks import run_concurrently, write_csv, write_parquet
from lakecheck.sources.tables import layer_path, read_raw, read_raw_layer

GOLD = "gold"
BRONZE = "bronze"


# ---------------------------------------------------------------------------
# Table repairs (DataFrame -> DataFrame)
# ---------------------------------------------------------------------------


def repair_customers(customers: DataFrame) -> DataFrame:
    """Missing state becomes 'NA'; every row is kept."""
    return fill_constant(customers, "state", "NA")


def repair_products(products: DataFrame) -> DataFrame:
    """Missing sale price becomes the exact median of the present prices."""
    return fill_median(products, "unit_price")


def dedup_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id: the earliest received record (ties: lowest other columns)."""
    return keep_first(orders, ["order_id"], ["received_at"])


def repair_order_values(orders: DataFrame) -> DataFrame:
    """Fill channel, coerce status, floor quantity; every row is kept."""
    out = orders.withColumn("channel", F.coalesce(F.col("channel"), F.lit("unknown")))
    out = coerce_domain(out, "order_status", ORDER_STATUSES, "pending")
    return clip_lower(out, "quantity", 1)


def repair_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Dedup, repair values, drop orders of unknown customers."""
    return drop_orphans(repair_order_values(dedup_orders(orders)), customers, "customer_id")


def repair_payments(payments: DataFrame, gold_orders: DataFrame) -> DataFrame:
    """Drop payments whose order is not in gold orders; unknown methods become 'wallet'."""
    out = drop_orphans(payments, gold_orders, "order_id")
    return coerce_domain(out, "payment_method", PAYMENT_METHODS, "wallet")


def repair_events(events: DataFrame, cutoff: str = REFERENCE_TIME) -> DataFrame:
    """Event times after the cutoff, or null, become the cutoff."""
    return cap_timestamp(events, "event_timestamp", cutoff)


def repair_layer(raw: Mapping[str, DataFrame], cutoff: str = REFERENCE_TIME) -> dict[str, DataFrame]:
    """The gold tables from the raw tables, removals cascading customers -> orders -> payments.

    Products may be absent. Orders are repaired once and kept in the shared checkpoint folder, since most
    uses of the layer read them several times.
    """
    orders = reliable_checkpoint(repair_orders(raw["orders"], raw["customers"]))
    return {
        "customers": repair_customers(raw["customers"]),
        **({"products": repair_products(raw["products"])} if "products" in raw else {}),
        "orders": orders,
        "payments": repair_payments(raw["payments"], orders),
        "events": repair_events(raw["events"], cutoff),
    }


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def _root(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or output_dir(spark)


def _store(spark: SparkSession, df: DataFrame, root: str, dataset: str) -> DataFrame:
    """Replace a gold table and return it as stored (later steps read files, not lineage)."""
    path = layer_path(root, GOLD, dataset)
    write_parquet(df, path)
    return spark.read.parquet(path)


def gold_customers(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold customers: missing states filled with 'NA'; written to the gold layer."""
    return _store(spark, repair_customers(read_raw(spark, raw_dir, "customers")), _root(spark, out_dir), "customers")


def gold_products(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold products: missing sale prices filled with the exact median price."""
    return _store(spark, repair_products(read_raw(spark, raw_dir, "products")), _root(spark, out_dir), "products")


def gold_orders(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold orders: deduplicated, filled, coerced, floored, orphans removed."""
    orders = repair_orders(read_raw(spark, raw_dir, "orders"), read_raw(spark, raw_dir, "customers"))
    return _store(spark, orders, _root(spark, out_dir), "orders")


def gold_payments(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold payments: unknown methods coerced, payments of non-gold orders dropped."""
    orders = repair_orders(read_raw(spark, raw_dir, "orders"), read_raw(spark, raw_dir, "customers"))
    payments = repair_payments(read_raw(spark, raw_dir, "payments"), orders)
    return _store(spark, payments, _root(spark, out_dir), "payments")


def gold_events(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                cutoff: str = REFERENCE_TIME) -> DataFrame:
    """Gold events: times capped at the end of the reference period."""
    return _store(spark, repair_events(read_raw(spark, raw_dir, "events"), cutoff), _root(spark, out_dir), "events")


def write_gold_layer(spark: SparkSession, raw: Mapping[str, DataFrame], root: str,
                     cutoff: str = REFERENCE_TIME) -> dict[str, DataFrame]:
    """Build and store all five gold tables; returns them as built.

    The returned tables don't read the stored files, so they stay the same when another run replaces
    those. Orders and payments are cached for later steps; call :func:`release` after these.
    """
    orders = repair_orders(raw["orders"], raw["customers"]).persist()
    gold = {
        "customers": repair_customers(raw["customers"]),
        "products": repair_products(raw["products"]),
        "orders": orders,
        "payments": repair_payments(raw["payments"], orders).persist(),
        "events": repair_events(raw["events"], cutoff),
    }

    def store(*names: str) -> None:
        for name in names:
            write_parquet(gold[name], layer_path(root, GOLD, name))

    # Payments need the orders, which are in the cache by then.
    run_concurrently([lambda: store("customers"), lambda: store("products"), lambda: store("events"),
                      lambda: store("orders", "payments")])
    return gold


def release(gold: Mapping[str, DataFrame]) -> None:
    """Free what :func:`write_gold_layer` cached."""
    for name in ("payments", "orders"):
        gold[name].unpersist()


def layer_row_counts(bronze: Mapping[str, DataFrame], gold: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per dataset in bronze and gold, one row per dataset."""
    parts = []
    for name in DATASETS:
        b = bronze[name].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("dataset"), F.col("n").alias("bronze_rows"), F.lit(None).cast("bigint").alias("gold_rows"))
        g = gold[name].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("dataset"), F.lit(None).cast("bigint").alias("bronze_rows"), F.col("n").alias("gold_rows"))
        parts += [b, g]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = F.array_position(F.array(*[F.lit(n) for n in DATASETS]), F.col("dataset"))
    return out.groupBy("dataset").agg(F.max("bronze_rows").alias("bronze_rows"),
                                      F.max("gold_rows").alias("gold_rows")).orderBy(order)


def build_gold_layer(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                     cutoff: str = REFERENCE_TIME, csv_copies: bool = True) -> DataFrame:
    """Whole repair job: gold tables, CSV copies of both layers, row counts per dataset.

    The raw layer is only read; a rerun replaces the gold tables and the CSV copies, which are gzipped.
    """
    root = _root(spark, out_dir)
    raw = read_raw_layer(spark, raw_dir)
    gold = write_gold_layer(spark, raw, root, cutoff)
    if csv_copies:
        run_concurrently(
            [lambda n=name: write_csv(raw[n], f"{root}/csv/{BRONZE}/{n}", "gzip") for name in DATASETS]
            + [lambda n=name: write_csv(gold[n], f"{root}/csv/{GOLD}/{n}", "gzip") for name in DATASETS])
    counts = layer_row_counts(raw, gold)
    report = spark.createDataFrame(counts.collect(), counts.schema)  # five rows
    release(gold)
    return report


def removals(raw: Mapping[str, DataFrame], gold_orders_df: DataFrame) -> DataFrame:
    """Every raw order and payment row the repair drops, with the reason.

    Orders: all but one row of a repeated id are 'duplicate_key'; a surviving row whose
    customer is null or unknown is 'orphan_customer'. Payments: 'orphan_order' when the
    order is null or not in raw orders, 'cascade' when it is raw but not gold.
    """
    orders, customers, payments = raw["orders"], raw["customers"], raw["payments"]
    # Only the key is reported, so repeated rows need a count per id, not a row order.
    repeats = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    duplicate = repeats.select(
        F.lit("orders").alias("dataset"),
        F.col("order_id").alias("record_key"),
        F.lit("duplicate_key").alias("reason"),
        F.explode(F.array_repeat(F.lit(1), (F.col("_n") - 1).cast("int"))).alias("_x"),
    ).drop("_x")
    survivors = dedup_orders(orders)
    ckeys = parent_keys(customers, "customer_id")
    orphan_orders = survivors.join(ckeys, survivors["customer_id"] == ckeys["_pk"], "left_anti").select(
        F.lit("orders").alias("dataset"), F.col("order_id").alias("record_key"),
        F.lit("orphan_customer").alias("reason"))
    raw_ids = parent_keys(orders, "order_id", "_raw").withColumn("_in_raw", F.lit(True))
    gold_ids = parent_keys(gold_orders_df, "order_id", "_gold").withColumn("_in_gold", F.lit(True))
    status = raw_ids.join(gold_ids, raw_ids["_raw"] == gold_ids["_gold"], "left").select(
        F.col("_raw").alias("_oid"), F.col("_in_gold").isNotNull().alias("_in_gold"))
    pay = payments.select("payment_id", "order_id").join(status, F.col("order_id") == F.col("_oid"), "left")
    dropped_pay = pay.filter(F.col("_oid").isNull() | ~F.col("_in_gold")).select(
        F.lit("payments").alias("dataset"), F.col("payment_id").alias("record_key"),
        F.when(F.col("_oid").isNull(), F.lit("orphan_order")).otherwise(F.lit("cascade")).alias("reason"))
    return duplicate.unionByName(orphan_orders).unionByName(dropped_pay)


#: What decides whether an order is kept, and what its repair changes. Of an order's records the earliest stays; ties
#: go by column order, so columns after the customer's can't change whose order it is.
REMOVAL_COLUMNS = ("order_id", "order_date", "customer_id", "channel", "quantity", "order_status", "received_at")


def gold_removals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw order and payment rows that the gold repair drops, with the reason."""
    raw = {n: read_raw(spark, raw_dir, n) for n in ("orders", "customers", "payments")}
    raw["orders"] = raw["orders"].select(*REMOVAL_COLUMNS)
    return removals(raw, repair_orders(raw["orders"], raw["customers"]))


def event_order_orphans(gold_events_df: DataFrame, gold_orders_df: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Gold events whose order id is set but not a gold order, flagged if it was a raw order."""
    raw_ids = parent_keys(raw_orders, "order_id", "_oid").withColumn("_raw", F.lit(True))
    gold_ids = parent_keys(gold_orders_df, "order_id", "_gid").withColumn("_gold", F.lit(True))
    known = raw_ids.join(gold_ids, raw_ids["_oid"] == gold_ids["_gid"], "full").select(
        F.coalesce("_oid", "_gid").alias("_key"), F.col("_raw").isNotNull().alias("_in_raw"),
        F.col("_gold").isNotNull().alias("_in_gold"))
    events = gold_events_df.filter(F.col("order_id").isNotNull()).select("event_id", "order_id", "customer_id")
    linked = events.join(known, events["order_id"] == known["_key"], "left")
    return linked.filter(~F.coalesce(F.col("_in_gold"), F.lit(False))).select(
        "event_id", "order_id", "customer_id", F.coalesce(F.col("_in_raw"), F.lit(False)).alias("in_raw_orders"))


def gold_event_order_orphans(spark: SparkSession, raw_dir: str, cutoff: str = REFERENCE_TIME) -> DataFrame:
    """Gold events pointing at an order the repair removed or that never existed."""
    orders = read_raw(spark, raw_dir, "orders")
    gold_o = repair_orders(orders, read_raw(spark, raw_dir, "customers"))
    gold_e = repair_events(read_raw(spark, raw_dir, "events"), cutoff)
    return event_order_orphans(gold_e, gold_o, orders)


FACT_COLUMNS = ("order_id", "order_date", "customer_id", "product_id", "channel", "quantity", "order_amount",
                "order_status", "customer_segment", "customer_state", "department", "category")


def customer_dimension(customers: DataFrame) -> DataFrame:
    """One row per customer id with every column; null where the id's rows disagree."""
    return consistent_attributes(customers, "customer_id", [c for c in customers.columns if c != "customer_id"]).select(
        *customers.columns)


def fact_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(fact, dim_customer, dim_product): gold orders with looked-up attributes.

    The dimensions have all attributes, one row per id. Each is the value that all rows of the id share
    (null when they disagree), so the lookup can never add rows.
    """
    dim_customer = customer_dimension(customers)
    dim_product = consistent_attributes(products, "product_id", [c for c in products.columns if c != "product_id"])
    fact = orders.select("order_id", F.to_date("order_date").alias("order_date"), "customer_id", "product_id",
                         "channel", "quantity", "order_amount", "order_status")
    fact = lookup_dimension(fact, dim_customer.withColumnRenamed("state", "customer_state"), "customer_id",
                            ["customer_segment", "customer_state"])
    fact = lookup_dimension(fact, dim_product, "product_id", ["department", "category"])
    return fact.select(*FACT_COLUMNS), dim_customer, dim_product


def gold_fact_orders(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold order fact with customer and product attributes, partitioned by order date."""
    root = _root(spark, out_dir)
    raw = {n: read_raw(spark, raw_dir, n) for n in ("orders", "customers", "products")}
    orders = repair_orders(raw["orders"], raw["customers"])
    fact, dim_c, dim_p = fact_orders(orders, repair_customers(raw["customers"]), repair_products(raw["products"]))
    write_parquet(dim_c, layer_path(root, GOLD, "dim_customer"))
    write_parquet(dim_p, layer_path(root, GOLD, "dim_product"))
    path = layer_path(root, GOLD, "fact_order")
    write_parquet(fact, path, partition_by=["order_date"])
    return spark.read.parquet(path).select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) used by the test suite
# ---------------------------------------------------------------------------

_GOLD_ORDERS = """
  ranked AS (
    SELECT *, row_number() OVER (
      PARTITION BY order_id ORDER BY received_at NULLS FIRST, order_date NULLS FIRST, customer_id NULLS FIRST,
      product_id NULLS FIRST, channel NULLS FIRST, quantity NULLS FIRST, unit_price_at_order NULLS FIRST,
      discount_rate NULLS FIRST, shipping_amount NULLS FIRST, order_amount NULLS FIRST, order_status NULLS FIRST,
      delivery_days NULLS FIRST) AS rn
    FROM shop_orders
  ),
  gold_orders AS (
    SELECT order_id, order_date, customer_id, product_id, coalesce(channel, 'unknown') AS channel,
           CASE WHEN quantity < 1 THEN 1 ELSE quantity END AS quantity, unit_price_at_order, discount_rate,
           shipping_amount, order_amount,
           CASE WHEN order_status IN ('completed', 'cancelled', 'returned', 'pending') THEN order_status
                ELSE 'pending' END AS order_status,
           delivery_days, received_at
    FROM ranked
    WHERE rn = 1 AND customer_id IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
  )"""

GOLD_CUSTOMERS_SQL = """
SELECT customer_id, customer_segment, coalesce(state, 'NA') AS state, city, registration_date, marketing_opt_in,
       customer_status
FROM shop_customers
"""

GOLD_PRODUCTS_SQL = """
SELECT product_id, sku, department, category,
       CASE WHEN unit_price IS NULL OR isnan(unit_price)
            THEN (SELECT median(unit_price) FILTER (WHERE NOT isnan(unit_price)) FROM shop_products)
            ELSE unit_price END AS unit_price,
       cost_price, supplier_id, product_status
FROM shop_products
"""

GOLD_ORDERS_SQL = f"WITH {_GOLD_ORDERS} SELECT * FROM gold_orders"

GOLD_PAYMENTS_SQL = f"""
WITH {_GOLD_ORDERS}
SELECT payment_id, order_id, payment_date,
       CASE WHEN payment_method IN ('pix', 'credit_card', 'boleto', 'wallet') THEN payment_method
            ELSE 'wallet' END AS payment_method,
       payment_status, amount_paid, installments, received_at
FROM shop_payments WHERE order_id IN (SELECT order_id FROM gold_orders)
"""

GOLD_EVENTS_SQL = """
SELECT event_id,
       CASE WHEN event_timestamp <= TIMESTAMP '2025-12-31 23:59:59' THEN event_timestamp
            ELSE TIMESTAMP '2025-12-31 23:59:59' END AS event_timestamp,
       customer_id, order_id, event_type, device_type, session_duration_seconds, page_path, received_at
FROM shop_events
"""

BUILD_GOLD_LAYER_SQL = f"""
WITH {_GOLD_ORDERS},
  gold_payments AS (SELECT * FROM shop_payments WHERE order_id IN (SELECT order_id FROM gold_orders))
SELECT * FROM (VALUES
  ('customers', (SELECT count(*) FROM shop_customers), (SELECT count(*) FROM shop_customers)),
  ('products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM shop_products)),
  ('orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM gold_orders)),
  ('payments', (SELECT count(*) FROM shop_payments), (SELECT count(*) FROM gold_payments)),
  ('events', (SELECT count(*) FROM shop_events), (SELECT count(*) FROM shop_events))
) AS t(dataset, bronze_rows, gold_rows)
"""

GOLD_REMOVALS_SQL = f"""
WITH {_GOLD_ORDERS}
SELECT 'orders' AS dataset, order_id AS record_key, 'duplicate_key' AS reason FROM ranked WHERE rn > 1
UNION ALL
SELECT 'orders', order_id, 'orphan_customer' FROM ranked
WHERE rn = 1 AND NOT coalesce(customer_id IN (SELECT customer_id FROM shop_customers), false)
UNION ALL
SELECT 'payments', payment_id,
       CASE WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
            THEN 'orphan_order' ELSE 'cascade' END
FROM shop_payments
WHERE NOT coalesce(order_id IN (SELECT order_id FROM gold_orders), false)
"""

GOLD_EVENT_ORDER_ORPHANS_SQL = f"""
WITH {_GOLD_ORDERS}
SELECT event_id, order_id, customer_id,
       order_id IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) AS in_raw_orders
FROM shop_events
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM gold_orders)
"""

GOLD_FACT_ORDERS_SQL = f"""
WITH {_GOLD_ORDERS},
  dim_customer AS (
    SELECT customer_id,
           CASE WHEN count(customer_segment) = count(*) AND min(customer_segment) = max(customer_segment)
                THEN min(customer_segment) END AS customer_segment,
           CASE WHEN count(coalesce(state, 'NA')) = count(*) AND min(coalesce(state, 'NA')) = max(coalesce(state, 'NA'))
                THEN min(coalesce(state, 'NA')) END AS customer_state
    FROM shop_customers GROUP BY customer_id
  ),
  dim_product AS (
    SELECT product_id,
           CASE WHEN count(department) = count(*) AND min(department) = max(department)
                THEN min(department) END AS department,
           CASE WHEN count(category) = count(*) AND min(category) = max(category) THEN min(category) END AS category
    FROM shop_products GROUP BY product_id
  )
SELECT o.order_id, o.order_date::DATE AS order_date, o.customer_id, o.product_id, o.channel, o.quantity,
       o.order_amount, o.order_status, c.customer_segment, c.customer_state, p.department, p.category
FROM gold_orders o
LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
LEFT JOIN dim_product p ON o.product_id = p.product_id
"""
