"""Reading the raw delivery and the layers.

A raw folder holds one Parquet file per table (``<dir>/<table>.parquet``). A layer
folder holds one Parquet directory per dataset (``<root>/<layer>/<dataset>``). A
missing file raises, so a run never silently validates nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecheck.model import DATASETS, HISTORY_TABLE, RAW_SCHEMAS, RAW_TABLES


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str, schema: str | None = None) -> DataFrame:
    """One Parquet table of a folder, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, table))


def read_raw(spark: SparkSession, raw_dir: str, dataset: str, declared: bool = False) -> DataFrame:
    """The raw delivery of one shop dataset (customers, products, orders, payments, events)."""
    schema = RAW_SCHEMAS[dataset] if declared else None
    return read_table(spark, raw_dir, RAW_TABLES[dataset], schema)


def read_raw_layer(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, raw_dir, name) for name in DATASETS}


def read_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The delivered history of earlier quality runs."""
    return read_table(spark, raw_dir, HISTORY_TABLE)


def layer_path(root: str, layer: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{dataset}"


def read_layer(spark: SparkSession, root: str, layer: str, dataset: str) -> DataFrame:
    return spark.read.parquet(layer_path(root, layer, dataset))


def read_layer_tables(spark: SparkSession, root: str, layer: str) -> dict[str, DataFrame]:
    return {name: read_layer(spark, root, layer, name) for name in DATASETS}
