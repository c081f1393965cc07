"""Conform jobs: accepted plus rejected rows account for every input row."""

import pytest
from pyspark.sql import functions as F

from lakecheck.plans.silver import SPECS, conform
from lakecheck.sources.tables import read_raw


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("dataset", ["products", "orders", "payments", "events"])
def test_accepted_plus_rejected_equals_input(spark, data_dir, folder, dataset):
    raw = read_raw(spark, str(data_dir / folder), dataset)
    accepted, rejected = conform(raw, SPECS[dataset])
    assert accepted.count() + rejected.count() == raw.count()
    assert rejected.filter(F.size("reasons") == 0).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_collapse_identical_copies(spark, data_dir, folder):
    raw = read_raw(spark, str(data_dir / folder), "customers")
    accepted, rejected = conform(raw, SPECS["customers"])
    assert accepted.select("customer_id").distinct().count() == accepted.count()
    assert accepted.count() + rejected.count() <= raw.count()
    accepted_ids = accepted.select("customer_id")
    collapsed = raw.join(accepted_ids, "customer_id", "left_semi").count() - accepted.count()
    assert accepted.count() + rejected.count() + collapsed == raw.count()


def test_duplicate_is_every_row_but_the_earliest(spark):
    rows = [
        (7, "2025-01-01 00:00:00", 2, "2025-01-03 10:00:00"),
        (7, "2025-01-01 00:00:00", 1, "2025-01-02 10:00:00"),
        (7, "2025-01-01 00:00:00", 1, "2025-01-02 10:00:00"),
    ]
    df = spark.createDataFrame(rows, "event_id bigint, event_timestamp string, customer_id bigint, received_at string")
    df = df.select(
        "event_id", F.col("event_timestamp").cast("timestamp_ntz").alias("event_timestamp"), "customer_id",
        F.lit(None).cast("bigint").alias("order_id"), F.lit(" Purchase ").alias("event_type"),
        F.lit("mobile").alias("device_type"), F.lit(30).cast("bigint").alias("session_duration_seconds"),
        F.lit("/p").alias("page_path"), F.col("received_at").cast("timestamp_ntz").alias("received_at"))
    accepted, rejected = conform(df, SPECS["events"])
    got = accepted.collect()
    assert len(got) == 1 and got[0].customer_id == 1 and got[0].event_type == "purchase"
    assert sorted(r.reasons for r in rejected.collect()) == [["event_id:duplicate"], ["event_id:duplicate"]]


def test_reasons_are_sorted_and_complete(spark):
    rows = [(1, None, "crypto", " APPROVED ", -5.0, 0, "2025-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "payment_id bigint, order_id bigint, payment_method string, "
                                     "payment_status string, amount_paid double, installments bigint, received_at string")
    df = df.select("payment_id", "order_id", F.lit("2025-01-01").cast("timestamp_ntz").alias("payment_date"),
                   "payment_method", "payment_status", "amount_paid", "installments",
                   F.col("received_at").cast("timestamp_ntz").alias("received_at"))
    _, rejected = conform(df, SPECS["payments"])
    assert rejected.collect()[0].reasons == ["amount_paid:range", "installments:range", "order_id:null",
                                             "payment_method:domain"]
