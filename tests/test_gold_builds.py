"""Order loads, the star schema, sales, the repair's log and drafted contracts keep their promises."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakecheck.compare import frames_match
from lakecheck.plans import order_loads, star
from lakecheck.plans.contracts import contract_suite_all
from lakecheck.plans.draft_contracts import draft, infer_contracts, stored_contracts
from lakecheck.plans.gold import build_gold_layer, gold_removals, removals, repair_layer, repair_orders
from lakecheck.plans.repair_log import REPAIRED, repair_changes
from lakecheck.plans.sales import monthly_sales, sales_report
from lakecheck.session import output_dir
from lakecheck.sources.sinks import write_parquet
from lakecheck.sources.tables import layer_path, read_raw, read_raw_layer


@pytest.fixture
def root(spark):
    return f"{output_dir(spark)}/{uuid.uuid4().hex}"


@pytest.fixture
def odd(data_dir):
    return str(data_dir / "odd")


def equal(a, b):
    ok, why = frames_match(a.select(*sorted(a.columns)).toPandas(), b.select(*sorted(b.columns)).toPandas())
    assert ok, why


def files(root, day=None):
    return {str(p) for p in Path(root, "gold", order_loads.TABLE).rglob("*.parquet") if day is None or f"={day}" in str(p)}


@pytest.mark.parametrize("until", ["2024-01-01 00:00:00", "2025-06-15 12:00:00", "2025-12-01 00:00:00", "2030-01-01 00:00:00"])
def test_orders_are_the_same_however_they_are_loaded(spark, odd, root, until):
    orders, customers = read_raw(spark, odd, "orders"), read_raw(spark, odd, "customers")
    order_loads.refresh_gold_orders(spark, odd, root, until)
    equal(order_loads.stored_orders(spark, root), repair_orders(orders, customers))


def test_a_load_changes_only_days_that_gain_orders(spark, sf0001, root):
    orders, customers = read_raw(spark, sf0001, "orders"), read_raw(spark, sf0001, "customers")
    report = order_loads.refresh_gold_orders(spark, sf0001, root).collect()
    stored = files(root)
    assert report and all(r.orders_added > 0 for r in report)
    assert order_loads.load_orders(orders, customers, root).collect() == []
    assert files(root) == stored
    known = customers.filter("customer_id IS NOT NULL").first().customer_id
    one = orders.filter("order_date = '2025-03-01'").limit(1).withColumns({"order_id": F.lit(-5).cast("long"), "customer_id": F.lit(known)})
    lost = one.withColumns({"order_id": F.lit(-6).cast("long"), "customer_id": F.lit(-1).cast("long")})
    before = order_loads.stored_orders(spark, root).filter("order_date = '2025-03-01'").count()
    assert [tuple(r)[1:] for r in order_loads.load_orders(one.union(lost), customers, root).collect()] == [(before, 1)]
    assert files(root) - files(root, "2025-03-01") == stored - {f for f in stored if "=2025-03-01" in f}
    # Its customer is known by now, but the order was refused before
    assert order_loads.load_orders(lost.withColumn("customer_id", F.lit(known)), customers, root).collect() == []


@pytest.mark.parametrize("published", [False, True])
def test_a_stopped_load_is_finished_by_the_next(spark, sf0001, root, monkeypatch, published):
    orders, customers = read_raw(spark, sf0001, "orders"), read_raw(spark, sf0001, "customers")
    replace = order_loads.replace_partitions

    def stop(df, path, columns):
        if published:  # some days are replaced, others aren't
            replace(df.filter(F.dayofmonth(order_loads.DAY) < 10), path, columns)
        raise RuntimeError("stopped")

    monkeypatch.setattr(order_loads, "replace_partitions", stop)
    with pytest.raises(RuntimeError):
        order_loads.refresh_gold_orders(spark, sf0001, root)
    monkeypatch.setattr(order_loads, "replace_partitions", replace)
    order_loads.load_orders(orders, customers, root)
    equal(order_loads.stored_orders(spark, root), repair_orders(orders, customers))


def test_the_star_is_replaced_as_a_whole(spark, odd, root):
    gold = repair_layer(read_raw_layer(spark, odd))
    tables = star.star_tables(gold)
    first = star.publish_star(tables, root)
    assert set(first["dim_customer"].columns) == set(gold["customers"].columns)
    assert set(first["fact_event"].columns) == {*gold["events"].columns, star.DAY}
    equal(first["dim_product"], gold["products"])
    equal(first["fact_order"].drop(star.DAY), gold["orders"])
    ids = first["dim_customer"].select("customer_id")
    assert ids.count() == ids.distinct().count() == gold["customers"].select("customer_id").distinct().count()
    # A build that stops halfway isn't seen, a complete one is
    (tables["dim_product"].limit(1)).write.parquet(f"{root}/star/unfinished/dim_product")
    equal(star.read_star(spark, root)["dim_product"], gold["products"])
    star.publish_star({n: df.limit(3) for n, df in tables.items()}, root)
    assert {n: df.count() for n, df in star.read_star(spark, root).items()} == dict.fromkeys(tables, 3)


def test_empty_tables_make_an_empty_star_and_log(spark, odd, root):
    raw = {n: df.limit(0) for n, df in read_raw_layer(spark, odd).items()}
    built = star.publish_star(star.star_tables(repair_layer(raw)), root)
    assert {(r.rows, r.dangling_rows) for r in star.star_report(built).collect()} == {(0, 0)}
    assert repair_changes(raw).collect() == []


def test_sales_take_the_segment_of_the_day(spark):
    orders = spark.createDataFrame([
        (1, 7, "2025-03-01", " Web ", 10.0), (2, 7, "2025-03-02", "web", 5.0), (3, 7, "2025-03-09", None, float("nan")),
        (4, 8, "2025-03-02", "app", None), (5, 7, "2025-03-03", "web", 1.0),
    ], "order_id long, customer_id long, order_date string, channel string, order_amount double").withColumn("order_date", F.to_timestamp_ntz("order_date"))
    changes = spark.createDataFrame([
        (1, 7, "2025-03-02 23:59:59", "mass"), (2, 7, "2025-03-02 08:00:00", "premium"), (4, 7, "2025-03-09 00:00:00", None),
        (3, 7, "2025-03-02 23:59:59", "Corporate "), (3, 7, "2025-03-02 23:59:59", "Corporate "), (5, 9, "2025-01-01 00:00:00", "mass"),
    ], "change_id long, customer_id long, changed_at string, customer_segment string").withColumn("changed_at", F.to_timestamp_ntz("changed_at"))
    got = {tuple(r) for r in monthly_sales(orders, changes).collect()}
    month = (2025, 3)
    assert got == {
        ("total", *month, None, None, 5, 2, 16.0),
        ("channel", *month, "web", None, 3, 1, 16.0), ("channel", *month, "unknown", None, 1, 1, 0.0), ("channel", *month, "app", None, 1, 1, 0.0),
        ("segment", *month, None, "unknown", 3, 2, 10.0), ("segment", *month, None, "corporate", 2, 1, 6.0),
        ("channel_segment", *month, "web", "unknown", 1, 1, 10.0), ("channel_segment", *month, "web", "corporate", 2, 1, 6.0),
        ("channel_segment", *month, "unknown", "unknown", 1, 1, 0.0), ("channel_segment", *month, "app", "unknown", 1, 1, 0.0),
    }


def test_every_level_has_all_orders(spark, odd):
    orders = repair_orders(read_raw(spark, odd, "orders"), read_raw(spark, odd, "customers")).count()
    sums = sales_report(spark, odd).groupBy("level").agg(F.sum("orders").alias("n")).collect()
    assert {r.level: r.n for r in sums} == dict.fromkeys(("total", "channel", "segment", "channel_segment"), orders)


def test_the_repair_log_leads_from_raw_rows_to_gold_rows(spark, odd):
    raw = read_raw_layer(spark, odd)
    log, gold = repair_changes(raw).collect(), repair_layer(raw)
    for name, columns in REPAIRED.items():
        key = raw[name].columns[0]
        for column in columns:
            same = {}  # how often each key has each value, counted up from the log and down from the gold table
            for r in gold[name].select(key, F.col(column)).collect():
                same[r[0]] = same.get(r[0], 0) + 1
            changed = [r for r in log if r.dataset == name and r.column_name == column]
            assert changed and all(r.record_key in same and r.old_value != r.new_value for r in changed)
    assert repair_changes(gold).collect() == []


def test_no_row_breaks_its_own_draft(spark, odd, root):
    infer_contracts(spark, odd, root)
    documents = stored_contracts(spark, f"{root}/contracts")
    assert set(documents) == {"customers", "products", "orders", "payments", "events"}
    results = contract_suite_all(spark, odd, documents).collect()
    assert len(results) > 60 and [r for r in results if r.status != "PASS"] == []


def test_drafts_of_odd_columns(spark):
    df = spark.createDataFrame([(1, " A", float("nan"), None, [1]), (2, "a", 2.5, None, None), (3, "it's", 2.5, None, [1])],
                               "id int, t string, x double, n string, list array<int>")
    got = {r[1]: r[2:9] for r in draft(df, "d")}
    assert got["id"] == ("int", False, True, None, 1.0, 3.0, None)
    assert got["t"] == ("string", False, True, ["a", "it's"], None, None, None)
    assert got["x"] == ("double", True, False, None, 2.5, 2.5, None)
    assert got["n"] == ("string", True, True, [], None, None, None)
    assert {r[1]: r[5] for r in draft(df, "d", most_values=1)}["t"] is None
    assert [r[3:5] for r in draft(df.limit(0), "d")] == [(False, True)] * 5


def test_the_gold_report_outlives_its_tables(spark, odd, root):
    report = build_gold_layer(spark, odd, root)
    raw = read_raw_layer(spark, odd)
    # Another run replaces the tables before the report is read
    write_parquet(raw["customers"].limit(1), layer_path(root, "gold", "customers"))
    rows = {r.dataset: (r.bronze_rows, r.gold_rows) for r in report.collect()}
    assert rows["customers"] == (raw["customers"].count(),) * 2
    assert rows["orders"][1] == repair_orders(raw["orders"], raw["customers"]).count()


def test_removals_need_few_columns_of_the_orders(spark, odd):
    found = gold_removals(spark, odd)
    raw = read_raw_layer(spark, odd)
    equal(found, removals(raw, repair_orders(raw["orders"], raw["customers"])))
    assert "unit_price_at_order" not in found._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]
