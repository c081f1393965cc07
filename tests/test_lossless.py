"""Values survive fingerprints, CSV copies, partitioned writes and conforming."""

import datetime as dt

from pyspark.sql import functions as F

from lakecheck.functions.columns import row_digest_parts
from lakecheck.plans.history import UNIFIED_COLUMNS, UNIFIED_TYPES, append_runs, read_runs
from lakecheck.plans.silver import ORDERS, _content_tags
from lakecheck.sources.sinks import write_csv, write_parquet

TIME = dt.datetime(2025, 1, 2, 3, 4, 5, 123456)


def test_a_microsecond_changes_the_digest(spark):
    rows = spark.createDataFrame([(TIME,), (TIME + dt.timedelta(microseconds=1),)], "at timestamp_ntz")
    parts = row_digest_parts(rows)
    assert len({tuple(r) for r in rows.select(*parts).collect()}) == 2


def test_csv_copies_keep_microseconds(spark, tmp_path):
    rows = spark.createDataFrame([(1, TIME, TIME)], "id int, a timestamp_ntz, b timestamp")
    write_csv(rows, str(tmp_path / "copy"))
    assert spark.read.schema(rows.schema).csv(str(tmp_path / "copy"), header=True).collect() == rows.collect()


def test_partitioned_writes_replace_the_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_parquet(spark.range(10).withColumn("day", F.lit("a")), path, ["day"])
    write_parquet(spark.range(5).withColumn("day", F.lit("b")), path, ["day"])
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {(i, "b") for i in range(5)}


def test_run_ids_of_digits_stay_text(spark, tmp_path):
    row = spark.range(1).select(*[F.lit("007" if c == "run_id" else None).cast(UNIFIED_TYPES[c]).alias(c) for c in UNIFIED_COLUMNS])
    append_runs(row, str(tmp_path / "runs"))
    assert read_runs(spark, str(tmp_path / "runs")).first().run_id == "007"


def test_values_that_do_not_fit_are_tagged(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet").limit(1).withColumn("quantity", F.lit(3_000_000_000)).withColumn("order_amount", F.lit(1e17))
    tags = orders.select(_content_tags(orders, ORDERS).alias("tags")).first().tags
    assert {"quantity:range", "order_amount:range"} <= set(tags)


def test_copies_of_whole_tables_are_compressed(spark, tmp_path):
    rows = spark.range(20_000).select("id", F.lit(TIME).alias("at")).coalesce(1)
    write_csv(rows, str(tmp_path / "plain"))
    write_csv(rows, str(tmp_path / "copy"), "gzip")
    plain, copy = (sum(f.stat().st_size for f in (tmp_path / d).glob("part-*")) for d in ("plain", "copy"))
    assert copy * 4 < plain
    assert spark.read.schema(rows.schema).csv(str(tmp_path / "copy"), header=True).collect() == rows.collect()
