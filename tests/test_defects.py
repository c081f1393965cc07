"""Defect injection against a brute-force reading of the recipe."""

from lakecheck.plans.defects import SHOP_DEFECTS, corrupt_layer, detection
from lakecheck.sources.tables import read_raw_layer


def test_log_matches_selectors(spark, data_dir):
    raw = read_raw_layer(spark, str(data_dir / "odd"))
    corrupted, log = corrupt_layer(raw)
    counts = {(r.dataset, r.rule): r["count"] for r in log.groupBy("dataset", "rule").count().collect()}
    for dataset, defects in SHOP_DEFECTS.items():
        pdf = raw[dataset].toPandas()
        key = pdf.columns[0]
        for d in defects:
            modulo, rest = d.selector.split("%")[1].split("=")
            expected = int(((pdf[key] % int(modulo)) == int(rest)).sum())
            assert counts.get((dataset, d.rule), 0) == expected, d.rule
    extra = counts.get(("orders", "uniqueness_order_id"), 0)
    assert corrupted["orders"].count() == raw["orders"].count() + extra


def test_inputs_stay_untouched_and_changes_apply(spark, sf001):
    raw = read_raw_layer(spark, sf001)
    before = raw["customers"].filter("state IS NULL").count()
    corrupted, _ = corrupt_layer(raw)
    assert raw["customers"].filter("state IS NULL").count() == before
    assert corrupted["customers"].filter("customer_id % 100 = 7 AND state IS NOT NULL").count() == 0
    assert corrupted["orders"].filter("order_id % 857 = 11 AND order_status <> 'in_review'").count() == 0


def test_every_checked_family_is_detected(spark, sf001):
    rows = detection(spark, read_raw_layer(spark, sf001)).collect()
    assert len(rows) == 10
    for r in rows:
        if r.check_rule is None:
            assert r.detected is None
        elif r.injected > 0:
            assert r.detected, r.defect_rule
