"""Repairs and keep-first deduplication."""

import datetime as dt

from pyspark.sql import functions as F

from lakecheck.compare import frames_match
from lakecheck.operators.repair import cap_timestamp, clip_lower, coerce_domain, fill_median, keep_first
from lakecheck.plans.gold import repair_layer
from lakecheck.sources.tables import read_raw_layer


def test_fill_median_interpolates(spark):
    df = spark.createDataFrame([(1, 98.60), (2, None), (3, 98.96), (4, float("nan"))], "id int, price double")
    out = {r.id: r.price for r in fill_median(df, "price").collect()}
    assert out == {1: 98.60, 2: 98.78, 3: 98.96, 4: 98.78}


def test_fill_median_without_values_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None)], "id int, price double")
    assert fill_median(df, "price").collect()[0].price is None


def test_clip_lower_keeps_null(spark):
    df = spark.createDataFrame([(0,), (-1,), (3,), (None,)], "q bigint")
    assert [r.q for r in clip_lower(df, "q", 1).collect()] == [1, 1, 3, None]


def test_cap_timestamp_replaces_null_and_later(spark):
    df = spark.createDataFrame([("2025-06-01 00:00:00",), ("2026-01-01 00:00:00",), (None,)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    got = [r.t for r in cap_timestamp(df, "t", "2025-12-31 23:59:59").collect()]
    end = dt.datetime(2025, 12, 31, 23, 59, 59)
    assert got == [dt.datetime(2025, 6, 1), end, end]


def test_coerce_domain_is_exact(spark):
    df = spark.createDataFrame([("wallet",), ("Wallet",), (None,), ("pix",)], "m string")
    got = [r.m for r in coerce_domain(df, "m", ["pix", "wallet"], "wallet").collect()]
    assert got == ["wallet", "wallet", "wallet", "pix"]


def test_keep_first_earliest_then_lowest_other_columns(spark):
    rows = [
        (1, "2025-01-02 00:00:00", "b"),
        (1, "2025-01-01 00:00:00", "z"),
        (1, "2025-01-01 00:00:00", None),
        (2, "2025-01-05 00:00:00", "x"),
        (2, "2025-01-05 00:00:00", "x"),
    ]
    df = spark.createDataFrame(rows, "id int, received string, v string")
    got = sorted(keep_first(df, ["id"], ["received"]).collect())
    assert [tuple(r) for r in got] == [(1, "2025-01-01 00:00:00", None), (2, "2025-01-05 00:00:00", "x")]


def test_repair_is_idempotent(spark, data_dir):
    raw = read_raw_layer(spark, str(data_dir / "odd"))
    once = repair_layer(raw)
    twice = repair_layer(once)
    for name in ("customers", "products", "orders", "payments", "events"):
        ok, why = frames_match(twice[name].toPandas(), once[name].toPandas())
        assert ok, f"{name}: {why}"


def test_repair_ignores_partitioning(spark, sf001):
    raw = read_raw_layer(spark, sf001)
    shuffled = {k: v.repartition(7) for k, v in raw.items()}
    a, b = repair_layer(raw)["payments"], repair_layer(shuffled)["payments"]
    ok, why = frames_match(a.toPandas(), b.toPandas())
    assert ok, why


def test_derive_conditional_first_case_wins(spark):
    from lakecheck.operators.repair import derive_conditional, net_amount

    df = spark.createDataFrame([("store", 5.0, "completed"), ("web", 5.0, "pending"), ("web", 7.5, None)],
                               "channel string, shipping double, status string")
    out = derive_conditional(df, "shipping", [("channel = 'store'", 0.0)], F.col("shipping"))
    assert [r.shipping for r in out.collect()] == [0.0, 5.0, 7.5]
    out = derive_conditional(df, "days", [("status = 'completed'", 3)], None, "int")
    assert [r.days for r in out.collect()] == [3, None, None]
    amounts = spark.createDataFrame([(2, 10.0, 0.1, 5.0)], "q bigint, p double, d double, s double")
    assert amounts.select(net_amount("q", "p", "d", "s").alias("a")).collect()[0].a == 23.0


def test_net_amounts_are_exact_for_large_inputs(spark):
    from decimal import ROUND_HALF_EVEN, Decimal

    from lakecheck.operators.repair import net_amount

    rows = [(3, 2e10, 0.15, 4.99), (1, 10.0, 150.0, 0.0), (79, 1e13, -3.123456, 1e9), (-1, 0.125, 0.0, 0.0), (1, 0.135, 0.5, 0.005), (2**62, 1e5, 0.999999, 0.0)]
    odd = [(None, 1.0, 0.0, 0.0), (1, float("nan"), 0.0, 0.0), (1, 1.0, float("inf"), 0.0), (1, 1e300, 0.0, 0.0)]

    def places(x, n):
        return Decimal(repr(x)).quantize(Decimal(1).scaleb(-n), ROUND_HALF_EVEN)

    want = [float((q * places(p, 2) * (1 - places(d, 6)) + places(s, 2)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)) for q, p, d, s in rows]
    df = spark.createDataFrame(rows + odd, "q bigint, p double, d double, s double").coalesce(1)
    assert [r.a for r in df.select(net_amount("q", "p", "d", "s").alias("a")).collect()] == want + [None] * 4


def test_times_are_read_from_text_to_the_microsecond(spark):
    from datetime import datetime

    from lakecheck.operators.repair import normalize_temporal

    rows = [(1, "2025-02-28 10:11:12.000013", "x"), (2, "28/02/2025 10:11:12.000013", "2025-01-01"), (3, "2025-02-30", None), (4, "31/02/2025", ""),
            (5, "unknown", None), (6, None, None), (7, "2025-03-30", None), (8, "2025-03-30 02:30:00", None)]
    df = spark.createDataFrame(rows, "id int, order_Date string, note string").withColumn("timestamp", F.lit("2025-01-01").cast("timestamp_ntz"))
    out = normalize_temporal(df)
    moment = datetime(2025, 2, 28, 10, 11, 12, 13)
    assert [r.order_Date for r in out.orderBy("id").collect()] == [moment, moment, None, None, None, None, datetime(2025, 3, 30), datetime(2025, 3, 30, 2, 30)]
    assert out.schema["order_Date"].dataType.simpleString() == "timestamp_ntz" and out.schema["note"].dataType.simpleString() == "string"


def test_history_view_answers_sql(spark, sf001):
    import tempfile

    from lakecheck.plans.history import append_runs, history_store_path, history_view, unify
    from lakecheck.sources.tables import read_history

    path = history_store_path(tempfile.mkdtemp(prefix="lakecheck-view-"))
    append_runs(unify(read_history(spark, sf001)), path)
    history_view(spark, path)
    got = spark.sql("SELECT count(*) AS n FROM quality_runs").collect()[0].n
    assert got == read_history(spark, sf001).count()
