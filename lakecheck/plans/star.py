"""The star schema over the gold tables, published as a whole.

Each build writes its five tables into a folder of their own and, when all are complete, adds one row to the
list of builds. Readers take the newest build in that list, so they see the old star or the new one, never a
mix, and a build that was stopped is never seen. Older builds stay until an operator deletes their folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.model import RAW_SCHEMAS
from lakecheck.operators.keys import parent_keys
from lakecheck.operators.profile import combine_rows, union_all
from lakecheck.operators.repair import keep_first
from lakecheck.plans.gold import customer_dimension, repair_layer
from lakecheck.session import output_dir
from lakecheck.sources.sinks import run_concurrently, write_parquet
from lakecheck.sources.tables import read_raw_layer

DIMENSIONS = ("dim_customer", "dim_product")
#: Each fact's business time, by whose calendar date it is partitioned.
FACTS = {"fact_order": "order_date", "fact_payment": "payment_date", "fact_event": "event_timestamp"}
#: Keys of facts, with the table and column they point at.
LINKS = {
    "fact_order": {"customer_id": ("dim_customer", "customer_id"), "product_id": ("dim_product", "product_id")},
    "fact_payment": {"order_id": ("fact_order", "order_id")},
    "fact_event": {"customer_id": ("dim_customer", "customer_id"), "order_id": ("fact_order", "order_id")},
}
DAY = "calendar_date"
BUILDS = "build string, published_at timestamp"


def star_tables(gold: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The five tables from the gold tables. Redelivered payments and events count once."""
    facts = {
        "fact_order": gold["orders"],
        "fact_payment": keep_first(gold["payments"], ["payment_id"], ["received_at"]),
        "fact_event": keep_first(gold["events"], ["event_id"], ["received_at"]),
    }
    return {
        "dim_customer": customer_dimension(gold["customers"]),
        "dim_product": gold["products"],
        **{name: df.withColumn(DAY, F.to_date(FACTS[name])) for name, df in facts.items()},
    }


def publish_star(tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Stores the tables as a new build and makes it the one that readers see."""
    spark = next(iter(tables.values())).sparkSession
    build = uuid.uuid4().hex
    run_concurrently([
        lambda n=name, df=df: write_parquet(df, f"{root}/star/{build}/{n}", partition_by=[DAY] if n in FACTS else [])
        for name, df in tables.items()
    ])
    # One row is one file, which appears at once.
    row = spark.range(1).select(F.lit(build).alias("build"), F.current_timestamp().alias("published_at"))
    row.coalesce(1).write.mode("append").parquet(f"{root}/star/builds")
    return read_star(spark, root)


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest complete build."""
    newest = spark.read.schema(BUILDS).parquet(f"{root}/star/builds").agg(F.max_by("build", "published_at")).first()[0]
    # An empty fact has no file to take the schema from.
    facts = {name: spark.read.schema(f"{RAW_SCHEMAS[dataset]}, {DAY} DATE") for name, dataset in zip(FACTS, ("orders", "payments", "events"))}
    return {name: facts.get(name, spark.read).parquet(f"{root}/star/{newest}/{name}") for name in (*DIMENSIONS, *FACTS)}


def dangling(star: Mapping[str, DataFrame], fact: str) -> DataFrame:
    """One row, ``dangling_rows``: rows of a fact that have a key without a match in the star.

    Rows are first counted by their keys, so one busy customer is a few rows in the joins.
    """
    links = LINKS[fact]
    rows = star[fact].groupBy(*links).agg(F.count("*").alias("n"))
    for column, (table, key) in links.items():
        found = parent_keys(star[table], key, f"_{column}")
        rows = rows.join(found, F.col(column) == F.col(f"_{column}"), "left")
    lost = " OR ".join(f"({c} IS NOT NULL AND _{c} IS NULL)" for c in links)
    return rows.agg(F.expr(f"coalesce(sum(n) FILTER (WHERE {lost}), 0L)").alias("dangling_rows"))


def star_report(star: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, rows, days, dangling_rows`` of each table; dimensions have no days."""
    parts = []
    for name, df in star.items():
        if name in FACTS:
            size = df.groupBy(DAY).agg(F.count("*").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(DAY).alias("days"))
            size = combine_rows([size, dangling(star, name)])
        else:
            size = df.agg(F.count("*").alias("rows")).select("rows", F.lit(None).cast("long").alias("days"), F.lit(0).cast("long").alias("dangling_rows"))
        parts.append(size.select(F.lit(name).alias("table_name"), "rows", "days", "dangling_rows"))
    return union_all(parts)


def build_star_schema(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repairs the raw tables, publishes the star built from them, and reports on it."""
    return star_report(publish_star(star_tables(repair_layer(read_raw_layer(spark, raw_dir))), out_dir or output_dir(spark)))


BUILD_STAR_SCHEMA_SQL = """
WITH gold_orders AS (
    SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at NULLS FIRST, order_date,
      customer_id NULLS FIRST, product_id NULLS FIRST) AS rn FROM shop_orders)
    WHERE rn = 1 AND customer_id IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)),
  payments AS (SELECT payment_id, any_value(payment_date) AS payment_date FROM shop_payments
    WHERE order_id IN (SELECT order_id FROM gold_orders) GROUP BY payment_id),
  events AS (SELECT DISTINCT event_id, least(coalesce(event_timestamp, TIMESTAMP '2025-12-31 23:59:59'), TIMESTAMP '2025-12-31 23:59:59')
    AS event_timestamp, customer_id, order_id FROM shop_events)
SELECT 'dim_customer' AS table_name, count(DISTINCT customer_id) AS rows, NULL::BIGINT AS days, 0::BIGINT AS dangling_rows FROM shop_customers
UNION ALL SELECT 'dim_product', count(*), NULL, 0 FROM shop_products
UNION ALL SELECT 'fact_order', count(*), count(DISTINCT order_date::DATE),
  count(*) FILTER (product_id NOT IN (SELECT product_id FROM shop_products)) FROM gold_orders
UNION ALL SELECT 'fact_payment', count(*), count(DISTINCT payment_date::DATE), 0 FROM payments
UNION ALL SELECT 'fact_event', count(*), count(DISTINCT event_timestamp::DATE),
  count(*) FILTER ((customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers))
    OR (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM gold_orders))) FROM events
"""
