"""Drafts data contracts from the data itself, as a starting point for new tables.

A first scan measures every column at once, with distinct values only estimated. The estimates tell for most columns
that they are neither unique nor have a short list of values. Only the few others are read again and settled exactly.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.columns import nan_to_null, norm_domain_text, simple_type_name
from lakecheck.model import RAW_SCHEMAS, RAW_TABLES
from lakecheck.operators.checks import sql_text
from lakecheck.operators.profile import union_all
from lakecheck.plans.contracts import load_contract
from lakecheck.session import output_dir
from lakecheck.sources.sinks import run_concurrently
from lakecheck.sources.tables import read_raw_layer

#: Longest list of accepted values.
MOST_VALUES = 20
#: Relative error of estimated distinct counts. What they rule out is many times that away.
ERROR = 0.02

DRAFT = ("dataset string, column_name string, data_type string, nullable boolean, is_unique boolean, accepted_values array<string>, "
         "min_num double, max_num double, min_time timestamp_ntz, max_time timestamp_ntz")
TIMES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def measures(df: DataFrame, name: str) -> Column:
    """One struct for a column: present values, estimates of distinct ones, and the range of numbers or times."""
    kind, value = df.schema[name].dataType, nan_to_null(df, name)
    number = value.cast("double") if isinstance(kind, T.NumericType) else F.lit(None).cast("double")
    time = value.cast("timestamp_ntz") if isinstance(kind, TIMES) else F.lit(None).cast("timestamp_ntz")
    is_text = isinstance(kind, T.StringType)
    return F.struct(
        F.count(value).alias("present"),
        (F.approx_count_distinct(value, ERROR) if isinstance(kind, T.AtomicType) else F.lit(0).cast("long")).alias("distinct"),
        (F.approx_count_distinct(norm_domain_text(value), ERROR) if is_text else F.lit(None).cast("long")).alias("texts"),
        F.min(number).alias("min_num"), F.max(number).alias("max_num"), F.min(time).alias("min_time"), F.max(time).alias("max_time"),
    )


def repeated(df: DataFrame, names: list[str]) -> set[str]:
    """The columns in which some present value occurs more than once; each is read and shuffled by itself."""
    if not names:
        return set()
    found = [
        df.select(nan_to_null(df, c).alias("v")).filter("v IS NOT NULL").groupBy("v").agg(F.count("*").alias("n")).filter("n > 1")
        .agg(F.count("*").alias("n")).select(F.lit(c).alias("c"), "n") for c in names
    ]
    return {r.c for r in union_all(found).filter("n > 0").collect()}


def draft(df: DataFrame, dataset: str, most_values: int = MOST_VALUES) -> list[tuple]:
    """A row in the form of ``DRAFT`` for each column: what all rows of the table keep to.

    Text values count trimmed and in lower case. Columns with more than ``most_values`` of them have no list.
    """
    if not df.columns:
        return []
    seen = df.agg(F.count("*").alias("rows"), *[measures(df, c).alias(f"m{i}") for i, c in enumerate(df.columns)]).first()
    found = {c: seen[f"m{i}"] for i, c in enumerate(df.columns)}
    not_unique = {c for c, m in found.items() if m.distinct < 0.8 * m.present}
    not_unique |= repeated(df, [c for c in df.columns if c not in not_unique and found[c].present > 1])
    short = [c for c, m in found.items() if m.texts is not None and m.texts <= 2 * most_values]
    values = df.agg(F.lit(0), *[F.array_sort(F.collect_set(norm_domain_text(c))).alias(f"v{i}") for i, c in enumerate(short)]).first()
    lists = {c: values[f"v{i}"] for i, c in enumerate(short) if len(values[f"v{i}"]) <= most_values}
    return [
        (dataset, c, simple_type_name(df.schema[c].dataType), m.present < seen["rows"], c not in not_unique, lists.get(c), m.min_num, m.max_num, m.min_time, m.max_time)
        for c, m in found.items()
    ]


def contract_document(rows: list[tuple], table: str) -> dict:
    """A contract that holds exactly what the draft rows of one dataset say."""
    document = {"dataset": rows[0][0], "table": table, "schema": {r[1]: r[2] for r in rows}}
    document["required"] = {"columns": [r[1] for r in rows if not r[3]], "severity": "error"}
    document["candidate_keys"] = [{"columns": [r[1]], "severity": "error"} for r in rows if r[4] and not r[3]]
    rules = []
    for _, column, _, _, _, values, low, high, first, last in rows:
        if values:
            rules.append((column, "accepted", f"lower(trim(value)) IN ({', '.join(sql_text(v) for v in values)})"))
        if low is not None:
            rules.append((column, "range", f"value BETWEEN CAST('{low!r}' AS DOUBLE) AND CAST('{high!r}' AS DOUBLE)"))
        if first is not None:
            rules.append((column, "period", f"value BETWEEN TIMESTAMP_NTZ'{first}' AND TIMESTAMP_NTZ'{last}'"))
    document["constraints"] = [{"rule": f"{c}_{kind}", "column": c, "condition": condition, "severity": "error"} for c, kind, condition in rules]
    return document


def stored_contracts(spark: SparkSession, path: str) -> dict[str, dict]:
    """The contract documents under ``path`` by dataset, as ``contract_suite_all`` takes them."""
    return {r.dataset: load_contract(json.loads(r.value)) for r in spark.read.text(path).collect()}


def infer_contracts(spark: SparkSession, raw_dir: str, out_dir: str | None = None, most_values: int = MOST_VALUES) -> DataFrame:
    """Drafts a contract for each raw table and writes the documents, one per dataset."""
    tables = read_raw_layer(spark, raw_dir)
    drafts = run_concurrently([lambda n=name, df=df: draft(df, n, most_values) for name, df in tables.items()])
    documents = [(rows[0][0], json.dumps(contract_document(rows, RAW_TABLES[rows[0][0]]))) for rows in drafts if rows]
    written = spark.createDataFrame(documents, "dataset string, value string")
    written.write.mode("overwrite").partitionBy("dataset").text(f"{out_dir or output_dir(spark)}/contracts")
    return spark.createDataFrame([row for rows in drafts for row in rows], DRAFT)


def _draft_sql(dataset: str, column: str, kind: str) -> str:
    value = f"CASE WHEN NOT isnan({column}) THEN {column} END" if kind == "DOUBLE" else column
    text = f"list_sort(coalesce(list(DISTINCT lower(trim({column}))) FILTER ({column} IS NOT NULL), []))"
    number, time = kind in ("BIGINT", "INT", "DOUBLE"), kind == "TIMESTAMP_NTZ"
    return f"""
SELECT '{dataset}' AS dataset, '{column}' AS column_name, '{kind.lower()}' AS data_type, count({value}) < count(*) AS nullable,
  count({value}) = count(DISTINCT {value}) AS is_unique,
  {f"CASE WHEN len({text}) <= {MOST_VALUES} THEN {text} END" if kind == "STRING" else "NULL::VARCHAR[]"} AS accepted_values,
  {f"min({value})" if number else "NULL"}::DOUBLE AS min_num, {f"max({value})" if number else "NULL"}::DOUBLE AS max_num,
  {f"min({value})" if time else "NULL"}::TIMESTAMP AS min_time, {f"max({value})" if time else "NULL"}::TIMESTAMP AS max_time
FROM {RAW_TABLES[dataset]}"""


INFER_CONTRACTS_SQL = " UNION ALL ".join(
    _draft_sql(dataset, *field.split(" ")) for dataset, schema in RAW_SCHEMAS.items() for field in schema.split(", "))
