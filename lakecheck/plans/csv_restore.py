"""CSV copies that can be restored without loss, and the proof of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.model import DATASETS
from lakecheck.operators.profile import union_all
from lakecheck.session import output_dir
from lakecheck.sources.sinks import write_parquet
from lakecheck.sources.tables import layer_path, read_raw_layer

#: Every field is quoted, quotes are doubled, and spaces and line breaks stay. Null is \N.
LOSSLESS = {
    "header": True, "quoteAll": True, "escape": '"', "nullValue": r"\N", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8",
}


def write_lossless_csv(df: DataFrame, path: str) -> None:
    """A gzipped copy. Texts that start with a backslash get another one, so none is taken for null."""
    fields = [
        F.when(F.col(f"`{f.name}`").startswith("\\"), F.concat(F.lit("\\"), f"`{f.name}`")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`").cast("string").alias(f.name)
        for f in df.schema.fields
    ]
    df.select(*fields).write.mode("overwrite").options(**LOSSLESS, compression="gzip").csv(path)


def read_lossless_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table that ``write_lossless_csv`` wrote, with the types of ``schema``."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(texts).options(**LOSSLESS, multiLine=True).csv(path)
    return raw.select(*[
        F.when(F.col(f"`{f.name}`").startswith("\\"), F.expr(f"substr(`{f.name}`, 2)")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def row_differences(before: DataFrame, after: DataFrame, dataset: str) -> DataFrame:
    """Rows of both tables and how many each lacks of the other; copies count, null and NaN equal themselves."""
    both = before.withColumn("_side", F.lit(1)).union(after.withColumn("_side", F.lit(-1)))
    rows = both.groupBy(*[f"`{c}`" for c in before.columns]).agg(
        F.sum("_side").alias("_more"), F.count_if(F.col("_side") == 1).alias("_before"), F.count_if(F.col("_side") == -1).alias("_after"))
    return rows.selectExpr(
        f"'{dataset}' AS dataset", "coalesce(sum(_before), 0L) AS rows", "coalesce(sum(_after), 0L) AS restored_rows",
        "coalesce(sum(greatest(_more, 0L)), 0L) AS lost_rows", "coalesce(sum(greatest(-_more, 0L)), 0L) AS extra_rows")


def restore_from_csv(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes each raw table as CSV, restores it from there, and compares the two row by row."""
    root = out_dir or output_dir(spark)
    parts = []
    for name, raw in read_raw_layer(spark, raw_dir).items():
        copy, restored = f"{root}/csv/lossless/{name}", layer_path(root, "restored", name)
        write_lossless_csv(raw, copy)
        write_parquet(read_lossless_csv(spark, copy, raw.schema), restored)
        parts.append(row_differences(raw, spark.read.parquet(restored), name))
    assert len(parts) == len(DATASETS)
    return union_all(parts)
