"""Monthly sales by channel and by the customer segment at the time of the order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.functions.columns import nan_to_null, norm_domain_text
from lakecheck.plans.gold import repair_orders
from lakecheck.sources.tables import read_raw, read_table

UNKNOWN = "unknown"
#: The report's levels and the columns that they split a month by.
LEVELS = {"total": [], "channel": ["channel"], "segment": ["customer_segment"], "channel_segment": ["channel", "customer_segment"]}


def segment_at_day_end(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """``orders``, which have ``customer_id`` and ``day``, with the ``customer_segment`` in force when the day ended.

    Both sides are laid on one time line for each customer, where a row takes the segment of the last change at or
    before its day. Of each customer's changes only the last one of a day counts, so even the busiest customer's line
    has a few rows for each day, and no order meets every change.
    """
    daily = changes.groupBy("customer_id", F.to_date("changed_at").alias("day")).agg(
        F.max(F.struct("changed_at", "change_id", "customer_segment")).alias("_change"))
    line = daily.unionByName(orders.withColumn("_order", F.struct(*[c for c in orders.columns if c not in ("customer_id", "day")])), True)
    so_far = Window.partitionBy("customer_id").orderBy("day", F.col("_order").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    latest = line.select("customer_id", "day", "_order", F.last("_change", ignorenulls=True).over(so_far).alias("_change"))
    return latest.filter("_order IS NOT NULL").select("customer_id", "day", "_order.*", "_change.customer_segment")


def monthly_sales(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per month and group on each of ``LEVELS``; every level has the same orders.

    ``orders`` have one row per order id. Missing amounts add nothing.
    """
    channel = F.coalesce(norm_domain_text("channel"), F.lit(UNKNOWN))
    daily = orders.groupBy("customer_id", F.to_date("order_date").alias("day"), channel.alias("channel")).agg(
        F.count("*").alias("orders"), F.coalesce(F.sum(nan_to_null(orders, "order_amount")), F.lit(0.0)).alias("order_amount"))
    known = segment_at_day_end(daily, changes).withColumn("customer_segment", F.coalesce(norm_domain_text("customer_segment"), F.lit(UNKNOWN)))
    monthly = known.withColumns({"year": F.year("day"), "month": F.month("day")})
    columns = ["year", "month", "channel", "customer_segment"]
    sets = [["year", "month", *own] for own in LEVELS.values()]
    # A bit for each column that a level doesn't split by
    level = F.element_at(F.array(*[F.lit(n) for n in ("channel_segment", "channel", "segment", "total")]), F.grouping_id(*columns).cast("int") + 1)
    return monthly.groupingSets([[F.col(c) for c in s] for s in sets], *columns).agg(
        level.alias("level"), F.sum("orders").alias("orders"), F.countDistinct("customer_id").alias("customers"),
        F.sum("order_amount").alias("order_amount"),
    ).select("level", *columns, "orders", "customers", "order_amount")


def sales_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly sales from the gold orders, with subtotals."""
    orders = repair_orders(read_raw(spark, raw_dir, "orders"), read_raw(spark, raw_dir, "customers"))
    return monthly_sales(orders, read_table(spark, raw_dir, "shop_customer_changes"))


SALES_REPORT_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at NULLS FIRST, order_date, customer_id NULLS FIRST,
      product_id NULLS FIRST, channel NULLS FIRST, quantity NULLS FIRST, unit_price_at_order NULLS FIRST, discount_rate NULLS FIRST,
      shipping_amount NULLS FIRST, order_amount NULLS FIRST) AS rn
    FROM shop_orders),
  gold AS (SELECT order_id, customer_id, order_date, lower(trim(coalesce(channel, 'unknown'))) AS channel,
      CASE WHEN NOT isnan(order_amount) THEN order_amount ELSE 0 END AS amount, date_trunc('day', order_date) + INTERVAL 1 DAY AS day_end
    FROM ranked WHERE rn = 1 AND customer_id IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)),
  found AS (
    SELECT g.*, coalesce(lower(trim((SELECT arg_max(struct_pack(s := c.customer_segment), (c.changed_at, c.change_id))
      FROM shop_customer_changes c WHERE c.customer_id = g.customer_id AND c.changed_at < g.day_end).s)), 'unknown') AS segment
    FROM gold g)
SELECT CASE grouping(channel) * 2 + grouping(segment) WHEN 0 THEN 'channel_segment' WHEN 1 THEN 'channel' WHEN 2 THEN 'segment'
         ELSE 'total' END AS level,
       year(order_date)::INT AS year, month(order_date)::INT AS month, channel, segment AS customer_segment,
       count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(amount)::DOUBLE AS order_amount
FROM found
GROUP BY GROUPING SETS ((year(order_date), month(order_date)), (year(order_date), month(order_date), channel),
  (year(order_date), month(order_date), segment), (year(order_date), month(order_date), channel, segment))
"""
