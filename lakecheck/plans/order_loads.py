"""Incremental loads into the stored gold orders.

The table is partitioned by the order's calendar date. A load only looks at new arrivals: those whose id the
table has, or once refused, change nothing, since the earliest record of an order decides. Days that gain
orders are written anew in full to a staging table first and then replaced in the table, so a load that was
stopped can be finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.model import RAW_SCHEMAS
from lakecheck.operators.keys import parent_keys
from lakecheck.operators.repair import keep_first
from lakecheck.plans.gold import repair_order_values, repair_orders
from lakecheck.session import output_dir
from lakecheck.sources.sinks import replace_partitions, write_parquet
from lakecheck.sources.tables import layer_path, read_raw

DAY = "order_day"
TABLE, REFUSED, STAGED = "orders_by_day", "orders_refused", "orders_staged"
#: What the latest load found new, and its report; stored, since the tables that they follow from change.
NEW, REPORT = "orders_new", "orders_loaded"
SCHEMA = f"{RAW_SCHEMAS['orders']}, {DAY} DATE"


def by_day(orders: DataFrame) -> DataFrame:
    return orders.withColumn(DAY, F.to_date("order_date"))


def stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One of the tables; without any rows a partitioned one has no file to take the schema from."""
    return spark.read.schema("order_id BIGINT" if table == REFUSED else SCHEMA).parquet(layer_path(root, "gold", table))


def start_table(raw_orders: DataFrame, customers: DataFrame, root: str) -> None:
    """Stores the gold orders of the given raw orders as a new table, replacing an earlier one."""
    spark = raw_orders.sparkSession
    gold = by_day(repair_orders(raw_orders, customers))
    # Nothing staged: otherwise the next load would take up one that belongs to the earlier table.
    write_parquet(spark.createDataFrame([], gold.schema), layer_path(root, "gold", STAGED))
    write_parquet(gold, layer_path(root, "gold", TABLE), partition_by=[DAY])
    kept = stored(spark, root, TABLE).select("order_id")
    write_parquet(raw_orders.select("order_id").distinct().join(kept, "order_id", "left_anti"), layer_path(root, "gold", REFUSED))


def stored_orders(spark: SparkSession, root: str) -> DataFrame:
    """The gold orders as last loaded."""
    return stored(spark, root, TABLE).drop(DAY)


def days_of(orders: DataFrame) -> list:
    """The days on which there are orders, at most one for each day of the calendar."""
    return [r[DAY] for r in orders.select(DAY).distinct().collect()]


def on_days(table: DataFrame, days: list) -> DataFrame:
    """The orders of some days; only their partitions are read."""
    return table.filter(F.col(DAY).isin(days) | (F.col(DAY).isNull() & F.lit(None in days)))


def finish_stopped_load(spark: SparkSession, root: str) -> None:
    """Publishes staged days again if the table lacks any of their orders."""
    staged = stored(spark, root, STAGED)
    published = on_days(stored(spark, root, TABLE), days_of(staged))
    if not staged.select("order_id").join(published.select("order_id"), "order_id", "left_anti").isEmpty():
        replace_partitions(staged, layer_path(root, "gold", TABLE), [DAY])


def known_ids(spark: SparkSession, root: str, arrived: DataFrame) -> DataFrame:
    """Which of the arrived ids the table has or has refused.

    The few arrivals are the side that can be broadcast, so the ids of the large table need not be shuffled.
    """
    ids = arrived.select("order_id").distinct()
    seen = [stored(spark, root, t).select("order_id") for t in (TABLE, REFUSED)]
    return seen[0].join(ids, "order_id", "left_semi").unionByName(seen[1].join(ids, "order_id", "left_semi"))


def keep(df: DataFrame, root: str, table: str) -> DataFrame:
    write_parquet(df, layer_path(root, "gold", table))
    return df.sparkSession.read.parquet(layer_path(root, "gold", table))


def load_orders(arrived: DataFrame, customers: DataFrame, root: str) -> DataFrame:
    """Adds the orders that are new among ``arrived`` to the stored table.

    Returns ``order_date, orders_before, orders_added`` for each day that gains orders. Only these days' files
    change. Loading the same rows again adds nothing. A load that was stopped is finished first.
    """
    spark = arrived.sparkSession
    finish_stopped_load(spark, root)
    first = keep_first(arrived, ["order_id"], ["received_at"]).join(known_ids(spark, root, arrived), "order_id", "left_anti")
    customer_ids = parent_keys(customers, "customer_id", "_customer").withColumn("_known", F.lit(True))
    new = keep(by_day(repair_order_values(first)).join(customer_ids, F.col("customer_id") == F.col("_customer"), "left"), root, NEW)
    # A refused order stays refused, also when its customer arrives later.
    new.filter("_known IS NULL").select("order_id").write.mode("append").parquet(layer_path(root, "gold", REFUSED))

    added = new.filter("_known").drop("_customer", "_known")
    days = days_of(added)
    before = on_days(stored(spark, root, TABLE), days)
    counts = keep(
        before.groupBy(DAY).agg(F.count("*").alias("before"), F.lit(0).cast("long").alias("added"))
        .unionByName(added.groupBy(DAY).agg(F.lit(0).cast("long").alias("before"), F.count("*").alias("added")))
        .groupBy(F.col(DAY).alias("order_date")).agg(F.sum("before").alias("orders_before"), F.sum("added").alias("orders_added")), root, REPORT)
    if days:
        write_parquet(before.unionByName(added), layer_path(root, "gold", STAGED), partition_by=[DAY])
        replace_partitions(stored(spark, root, STAGED), layer_path(root, "gold", TABLE), [DAY])
    return counts


def refresh_gold_orders(spark: SparkSession, raw_dir: str, out_dir: str | None = None, loaded_until: str = "2025-12-01 00:00:00") -> DataFrame:
    """Stores the gold orders received before ``loaded_until``, loads the rest, and reports the days that grew."""
    root = out_dir or output_dir(spark)
    orders, customers = read_raw(spark, raw_dir, "orders"), read_raw(spark, raw_dir, "customers")
    late = F.coalesce(F.col("received_at") >= F.lit(loaded_until).cast("timestamp_ntz"), F.lit(False))
    start_table(orders.filter(~late), customers, root)
    return load_orders(orders.filter(late), customers, root)


REFRESH_GOLD_ORDERS_SQL = """
WITH ranked AS (
    SELECT order_id, order_date, customer_id, received_at, row_number() OVER (PARTITION BY order_id ORDER BY received_at NULLS FIRST,
      order_date, customer_id NULLS FIRST) AS rn FROM shop_orders),
  gold AS (SELECT order_date::DATE AS order_date, coalesce(received_at >= TIMESTAMP '2025-12-01', false) AS late FROM ranked
    WHERE rn = 1 AND customer_id IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL))
SELECT order_date, count(*) FILTER (NOT late) AS orders_before, count(*) FILTER (late) AS orders_added
FROM gold GROUP BY order_date HAVING count(*) FILTER (late) > 0
"""
