"""Layer runs, the stored history and history jobs over it."""

import tempfile

from pyspark.sql import functions as F

from lakecheck.plans.history import history_store_path, read_runs, unify
from lakecheck.plans.runs import validate_layer_run


def test_layer_run_stores_history_and_blocks(spark, sf0001):
    out = tempfile.mkdtemp(prefix="lakecheck-run-")
    first = validate_layer_run(spark, sf0001, "bronze", "run_a", "2025-06-01 00:00:00", out_dir=out)
    rows = first.results.collect()
    assert len(rows) in (40, 41)
    assert len({(r.dataset, r.rule) for r in rows}) == len(rows)
    assert first.blocked == any(r.status == "FAIL" and r.severity == "critical" for r in rows)
    assert all(r.blocked == first.blocked for r in rows)
    again = validate_layer_run(spark, sf0001, "bronze", "run_a", "2025-06-01 00:00:00", out_dir=out)
    assert sorted(map(tuple, again.results.collect())) == sorted(map(tuple, rows))
    validate_layer_run(spark, sf0001, "bronze", "run_b", "2025-06-02 00:00:00", out_dir=out)
    stored = read_runs(spark, history_store_path(out))
    counts = {r.run_id: r["count"] for r in stored.groupBy("run_id").count().collect()}
    assert counts == {"run_a": len(rows), "run_b": len(rows)}
    assert spark.read.parquet(f"{out}/reports/quality_scores").count() == 5
    assert spark.read.option("header", True).csv(f"{out}/reports/quality_scores_csv").count() == 5


def test_history_layouts_merge_by_name(spark, sf001):
    from lakecheck.plans.history import append_runs

    out = tempfile.mkdtemp(prefix="lakecheck-hist-")
    path = history_store_path(out)
    legacy = spark.createDataFrame([("qr_1", "customers", "pk_unique", "PASS", "critical", "0", "0", "")],
                                   "run_id string, dataset string, rule string, status string, severity string, "
                                   "observed_value string, threshold string, detail string").withColumn(
        "run_timestamp", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    append_runs(unify(legacy), path)
    current = spark.read.parquet(f"{sf001}/check_runs.parquet").filter(F.col("executed_at").isNotNull()).limit(3)
    append_runs(unify(current), path)
    stored = read_runs(spark, path)
    layouts = {r.layout for r in stored.collect()}
    assert layouts == {"legacy", "current"}
    assert stored.filter(F.col("run_id") == "qr_1").collect()[0].executed_at is not None


def test_repair_effect_flags(spark, sf001):
    from lakecheck.plans.runs import repair_effect

    rows = {(r.dataset, r.rule): r for r in repair_effect(spark, sf001).collect()}
    assert len(rows) == 41
    assert rows[("orders", "order_id_unique")].gold_failed_rows == 0
    assert rows[("payments", "payment_method_domain")].fixed
    for r in rows.values():
        assert r.fixed == (r.raw_status == "FAIL" and r.gold_status == "PASS")


def test_command_line_gate_exit_status(spark, sf0001):
    from lakecheck.__main__ import main

    out = tempfile.mkdtemp(prefix="lakecheck-cli-")
    assert main(["validate", "--raw-dir", sf0001, "--out", out, "--fail-on-critical"]) == 1
    assert main(["validate", "--raw-dir", sf0001, "--out", out]) == 0
    assert spark.read.parquet(f"{out}/history/quality_runs").count() >= 40
