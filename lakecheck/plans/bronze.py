"""Land raw deliveries unchanged in the bronze layer, with ingest metadata.

Each source file is read with its declared schema (a missing file fails the job),
and every row and column is written unchanged plus ``ingest_date``, ``ingested_at``
and the source file name, partitioned by ``ingest_date``. A rerun for the same date
replaces only that date's partition; other days stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.model import DATASETS
from lakecheck.operators.profile import union_all
from lakecheck.session import output_dir
from lakecheck.sources.sinks import replace_partitions, run_concurrently
from lakecheck.sources.tables import layer_path, read_raw

BRONZE = "bronze"
DEFAULT_INGEST_DATE = "2026-01-01"
DEFAULT_INGESTED_AT = "2026-01-01 00:00:00"


def with_ingest_metadata(df: DataFrame, ingest_date: str, ingested_at: str) -> DataFrame:
    return df.select(
        "*",
        F.lit(ingest_date).cast("date").alias("ingest_date"),
        F.lit(ingested_at).cast("timestamp_ntz").alias("ingested_at"),
        F.col("_metadata.file_name").alias("source_file"),
    )


def bronze_ingest(spark: SparkSession, raw_dir: str, ingest_date: str = DEFAULT_INGEST_DATE,
                  ingested_at: str = DEFAULT_INGESTED_AT, out_dir: str | None = None) -> DataFrame:
    """Land all five raw tables; one row per dataset with the rows landed."""
    root = out_dir or output_dir(spark)

    def land(name: str) -> None:
        source = read_raw(spark, raw_dir, name, declared=True)
        replace_partitions(with_ingest_metadata(source, ingest_date, ingested_at), layer_path(root, BRONZE, name),
                           ["ingest_date"])

    run_concurrently([lambda n=name: land(n) for name in DATASETS])
    parts = []
    for name in DATASETS:
        landed = spark.read.parquet(layer_path(root, BRONZE, name)).filter(
            F.col("ingest_date") == F.lit(ingest_date).cast("date"))
        parts.append(landed.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), F.lit(ingest_date).cast("date").alias("ingest_date"),
            F.col("rows").cast("bigint").alias("rows")))
    return union_all(parts)


# Reference SQL (DuckDB, over the raw tables as views): rows landed with the default ingest date.
BRONZE_INGEST_SQL = f"""
SELECT * FROM (VALUES
  ('customers', DATE '{DEFAULT_INGEST_DATE}', (SELECT count(*) FROM shop_customers)),
  ('products', DATE '{DEFAULT_INGEST_DATE}', (SELECT count(*) FROM shop_products)),
  ('orders', DATE '{DEFAULT_INGEST_DATE}', (SELECT count(*) FROM shop_orders)),
  ('payments', DATE '{DEFAULT_INGEST_DATE}', (SELECT count(*) FROM shop_payments)),
  ('events', DATE '{DEFAULT_INGEST_DATE}', (SELECT count(*) FROM shop_events))
) AS t(dataset, ingest_date, rows)
"""
