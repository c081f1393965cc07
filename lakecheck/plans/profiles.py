"""Profiles, key reports, business figures and delivery-time reports over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecheck.functions.columns import in_set, missing, present, truth
from lakecheck.model import (
    DATASETS,
    FRESHNESS_SLA,
    PERIOD_END,
    PERIOD_START,
    PRIMARY_KEYS,
    REFERENCE_TIME,
    RELATIONSHIPS,
    RETENTION,
)
from lakecheck.operators.checks import foreign_key_counts
from lakecheck.operators.keys import orphans
from lakecheck.operators.profile import (
    combine_rows,
    duplicate_keys,
    fingerprint,
    key_cardinality,
    null_profile,
    rare_values,
    share_where,
    stack_columns,
    tukey_outliers,
    union_all,
)
from lakecheck.operators.quantiles import exact_percentiles
from lakecheck.operators.repair import keep_first
from lakecheck.plans.gold import release, repair_layer, repair_orders, write_gold_layer
from lakecheck.plans.validation import TOLERANCE_RUN_ID, TOLERANCE_RUN_TIME, tolerance_suite_tables
from lakecheck.session import output_dir, reliable_checkpoint
from lakecheck.sources.sinks import run_concurrently, write_json, write_parquet
from lakecheck.sources.tables import read_raw, read_raw_layer


def _tables(spark: SparkSession, raw_dir: str, names=DATASETS) -> dict[str, DataFrame]:
    return {n: read_raw(spark, raw_dir, n) for n in names}


# ---------------------------------------------------------------------------
# Column and key profiles
# ---------------------------------------------------------------------------


def null_profile_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing values and complete share for every column of every raw table."""
    tables = _tables(spark, raw_dir)
    return union_all([null_profile(tables[n], n) for n in DATASETS])


# Keys and candidate keys whose repeated values are reported.
KEY_COLUMNS = (
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("products", "sku"),
    ("orders", "order_id"),
    ("payments", "payment_id"),
    ("events", "event_id"),
)


def duplicate_key_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every repeated key value, with copies and distinct versions, per key column."""
    tables = _tables(spark, raw_dir)
    return union_all([duplicate_keys(tables[d], d, c) for d, c in KEY_COLUMNS])


def key_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of child rows with a valid parent for every relationship of the shop model."""
    tables = _tables(spark, raw_dir)
    parts = []
    for name, child, column, parent, parent_column, skip_null in RELATIONSHIPS:
        counts = foreign_key_counts(tables[child], [column], tables[parent], [parent_column], skip_null)
        valid = F.col("child_rows") - F.col("orphan_rows")
        parts.append(counts.select(
            F.lit(name).alias("relationship"),
            F.col("child_rows").cast("bigint").alias("child_rows"),
            valid.cast("bigint").alias("valid_rows"),
            F.try_divide(valid.cast("double"), F.col("child_rows").cast("double")).alias("coverage"),
        ))
    return union_all(parts)


def orphan_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every child row whose foreign key has no parent, per relationship."""
    tables = _tables(spark, raw_dir)
    parts = []
    for name, child, column, parent, parent_column, skip_null in RELATIONSHIPS:
        rows = orphans(tables[child], tables[parent], column, parent_column, skip_null)
        parts.append(rows.select(F.lit(name).alias("relationship"),
                                 F.col(PRIMARY_KEYS[child]).cast("bigint").alias("child_key"),
                                 F.col(column).cast("bigint").alias("foreign_key")))
    return union_all(parts)


def table_fingerprint(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order- and partitioning-independent digest of each raw table."""
    tables = _tables(spark, raw_dir)
    return union_all([fingerprint(tables[n], n) for n in DATASETS])


# Numeric measures profiled for outliers.
OUTLIER_COLUMNS = (
    ("orders", "order_amount"),
    ("orders", "quantity"),
    ("payments", "amount_paid"),
    ("events", "session_duration_seconds"),
)


def outlier_rate_check(spark: SparkSession, raw_dir: str, max_rate: float = 0.05) -> DataFrame:
    """Share of Tukey-fence outliers per numeric measure, against a maximum rate."""
    tables = _tables(spark, raw_dir, ("orders", "payments", "events"))
    stacked = union_all([
        stack_columns(tables[d], d, [c for dd, c in OUTLIER_COLUMNS if dd == d])
        for d in ("orders", "payments", "events")])
    return tukey_outliers(stacked, max_rate, OUTLIER_COLUMNS)


# Categorical columns profiled for rare values.
CATEGORICAL_COLUMNS = (
    ("customers", ("customer_segment", "state", "customer_status")),
    ("products", ("department", "product_status")),
    ("orders", ("channel", "order_status")),
    ("payments", ("payment_method", "payment_status")),
    ("events", ("event_type", "device_type")),
)


def rare_value_check(spark: SparkSession, raw_dir: str, min_share: float = 0.001,
                     max_rate: float = 0.01) -> DataFrame:
    """Share of rows carrying rare values in each categorical column."""
    tables = _tables(spark, raw_dir)
    stacked = union_all([stack_columns(tables[d], d, list(cols), "string") for d, cols in CATEGORICAL_COLUMNS])
    return rare_values(stacked, min_share, max_rate, [(d, c) for d, cols in CATEGORICAL_COLUMNS for c in cols])


# Key and foreign-key columns screened for cardinality.
CARDINALITY_COLUMNS = (
    ("customers", ("customer_id",)),
    ("products", ("product_id",)),
    ("orders", ("order_id", "customer_id", "product_id")),
    ("payments", ("payment_id", "order_id")),
    ("events", ("event_id", "customer_id", "order_id")),
)


def approx_key_cardinality(spark: SparkSession, raw_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counts of every key and foreign-key column."""
    tables = _tables(spark, raw_dir)
    return union_all([key_cardinality(tables[d], d, list(cols), rsd) for d, cols in CARDINALITY_COLUMNS])


def order_amount_quantiles_approx(spark: SparkSession, raw_dir: str, accuracy: int = 10000) -> DataFrame:
    """Monthly order-amount quantiles from mergeable sketches (rank error 1/accuracy)."""
    orders = read_raw(spark, raw_dir, "orders")
    rows = orders.filter(F.col("order_date").isNotNull() & present(orders, "order_amount"))
    q = F.percentile_approx("order_amount", [0.5, 0.95, 0.99], accuracy)
    monthly = rows.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return monthly.select("year", "month", F.col("rows").cast("bigint").alias("rows"),
                          F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


# ---------------------------------------------------------------------------
# Business rules and reconciliation
# ---------------------------------------------------------------------------


def _rule_rows(df: DataFrame, dataset: str, rules: list[tuple[str, object, object]]) -> DataFrame:
    """Scope and failure counts of several rules in one aggregate over ``df``."""
    aggs = []
    for i, (_, scope, fail) in enumerate(rules):
        aggs += [F.count_if(truth(scope)).alias(f"_s{i}"), F.count_if(truth(scope) & truth(fail)).alias(f"_f{i}")]
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(f"_s{i}").alias("scope_rows"),
                              F.col(f"_f{i}").alias("failed_rows")) for i, (rule, _, _) in enumerate(rules)])
    share = F.try_divide((F.col("scope_rows") - F.col("failed_rows")).cast("double"),
                         F.col("scope_rows").cast("double"))
    return counts.select(F.inline(rows)).select(
        F.lit(dataset).alias("dataset"), "rule", F.col("scope_rows").cast("bigint").alias("scope_rows"),
        F.col("failed_rows").cast("bigint").alias("failed_rows"), share.alias("observed_num"),
        F.when(F.col("failed_rows") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"))


def earliest_orders(orders: DataFrame) -> DataFrame:
    """Each order id's earliest received record (ties: lowest other columns)."""
    return keep_first(orders, ["order_id"], ["received_at"])


def payments_with_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment rows with their order's date and amount (null when the order is unknown)."""
    first = earliest_orders(orders).select(F.col("order_id").alias("_oid"), F.col("order_date").alias("_order_date"),
                                           F.col("order_amount").alias("_order_amount"))
    return payments.join(first, payments["order_id"] == first["_oid"], "left")


def business_rules(products: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Cross-column and cross-table rules, one result row per rule."""
    both_prices = present(products, "cost_price") & present(products, "unit_price")
    product_rules = [("cost_below_price", both_prices, F.col("cost_price") >= F.col("unit_price"))]
    formula_inputs = present(orders, "quantity") & present(orders, "unit_price_at_order") & present(
        orders, "discount_rate") & present(orders, "shipping_amount") & present(orders, "order_amount")
    expected = (F.col("quantity") * F.col("unit_price_at_order") * (1 - F.col("discount_rate"))
                + F.col("shipping_amount"))
    order_rules = [
        ("amount_formula", formula_inputs, F.abs(F.col("order_amount") - expected) > 0.01),
        ("free_shipping_in_store", F.col("channel") == "store", F.col("shipping_amount") != 0),
        ("delivery_days_only_completed", F.lit(True),
         F.col("delivery_days").isNotNull() & ~truth(F.col("order_status") == "completed")),
    ]
    joined = payments_with_orders(payments, orders)
    days = F.datediff(F.to_date("payment_date"), F.to_date("_order_date"))
    payment_rules = [
        ("paid_within_two_days", F.col("_oid").isNotNull(), ~truth(days.between(0, 2))),
        ("installments_only_cards", F.col("installments") > 1, ~truth(F.col("payment_method") == "credit_card")),
        ("amount_only_when_settled", ~in_set(F.col("payment_status"), ["approved", "refunded"]),
         missing(joined, "amount_paid") | truth(F.col("amount_paid") != 0)),
    ]
    return union_all([
        _rule_rows(products, "products", product_rules),
        _rule_rows(orders, "orders", order_rules),
        _rule_rows(joined, "payments", payment_rules),
    ])


def business_rule_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Business rules of orders, products and payments on the raw tables."""
    t = _tables(spark, raw_dir, ("products", "orders", "payments"))
    return business_rules(t["products"], t["orders"], t["payments"])


def reconcile_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Each payment matched to its order: found, days after the order, amount agreement."""
    joined = payments_with_orders(payments, orders)
    found = F.col("_oid").isNotNull()
    days = F.datediff(F.to_date("payment_date"), F.to_date("_order_date"))
    settled = in_set(F.col("payment_status"), ["approved", "refunded"])
    matches = F.when(settled, F.abs(F.col("amount_paid") - F.col("_order_amount")) <= 0.005).otherwise(
        F.col("amount_paid") == 0)
    return joined.select(
        "payment_id",
        "order_id",
        found.alias("order_found"),
        F.when(found, days).cast("int").alias("days_after_order"),
        F.when(found, days.between(0, 2)).alias("within_two_days"),
        F.when(found & present(joined, "amount_paid"), matches).alias("amount_matches"),
    )


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw payment matched to its order, with mismatches flagged."""
    t = _tables(spark, raw_dir, ("payments", "orders"))
    return reconcile_payments(t["payments"], t["orders"])


# ---------------------------------------------------------------------------
# Time: retention, freshness, late arrival
# ---------------------------------------------------------------------------


def retention_counts(tables: dict[str, DataFrame], as_of: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Kept and removed counts per dataset, and the kept rows of each table."""
    parts, kept = [], {}
    for dataset, column, days in RETENTION:
        df = tables[dataset]
        cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
        keep = F.col(column).isNull() | (F.col(column) >= cutoff)
        kept[dataset] = df.filter(keep)
        parts.append(df.agg(F.count_if(keep).alias("kept_rows"), F.count_if(~keep).alias("removed_rows")).select(
            F.lit(dataset).alias("dataset"), cutoff.alias("cutoff"),
            F.col("kept_rows").cast("bigint").alias("kept_rows"),
            F.col("removed_rows").cast("bigint").alias("removed_rows")))
    return union_all(parts), kept


def retention_purge(spark: SparkSession, raw_dir: str, as_of: str = REFERENCE_TIME,
                    out_dir: str | None = None) -> DataFrame:
    """Drop rows older than each dataset's retention window; rewrite the kept rows."""
    root = out_dir or output_dir(spark)
    tables = _tables(spark, raw_dir, tuple(d for d, _, _ in RETENTION))
    counts, kept = retention_counts(tables, as_of)
    run_concurrently([lambda d=dataset, df=df: write_parquet(df, f"{root}/retained/{d}")
                      for dataset, df in kept.items()])
    return counts


def freshness_sla(tables: dict[str, DataFrame], as_of: str) -> DataFrame:
    """Whether each dataset's newest arrival is within its SLA before ``as_of``."""
    ref = F.lit(as_of).cast("timestamp_ntz")
    parts = []
    for dataset, column, sla in FRESHNESS_SLA:
        df = tables[dataset]
        newest = df.agg(F.max(F.when(F.col(column) <= ref, F.col(column))).alias("newest"))
        lag = F.timestamp_diff("MICROSECOND", F.col("newest"), ref).cast("double") / 60_000_000.0
        parts.append(newest.select(
            F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"), "newest",
            lag.alias("lag_minutes"), F.lit(sla).cast("int").alias("sla_minutes"),
            F.when(truth(lag <= sla), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status")))
    return union_all(parts)


def freshness_sla_check(spark: SparkSession, raw_dir: str, as_of: str = REFERENCE_TIME) -> DataFrame:
    """Real staleness of each dataset against its delivery SLA."""
    return freshness_sla(_tables(spark, raw_dir, tuple(d for d, _, _ in FRESHNESS_SLA)), as_of)


def late_arrivals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and late rows per dataset and business day."""
    specs = (
        ("orders", "order_date",
         lambda: F.to_date("order_date").cast("timestamp_ntz") + F.expr("INTERVAL '1 00:30' DAY TO MINUTE")),
        ("payments", "payment_date",
         lambda: F.to_date("payment_date").cast("timestamp_ntz") + F.expr("INTERVAL '1 00:15' DAY TO MINUTE")),
        ("events", "event_timestamp", lambda: F.col("event_timestamp") + F.expr("INTERVAL 10 MINUTES")),
    )
    parts = []
    for dataset, column, deadline in specs:
        df = tables[dataset].filter(F.col(column).isNotNull())
        late = truth(F.col("received_at") > deadline())
        parts.append(df.groupBy(F.to_date(column).alias("business_date")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")).select(
            F.lit(dataset).alias("dataset"), "business_date", F.col("rows").cast("bigint").alias("rows"),
            F.col("late_rows").cast("bigint").alias("late_rows")))
    return union_all(parts)


def late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows that arrived later than their dataset's SLA, per dataset and business day."""
    return late_arrivals(_tables(spark, raw_dir, ("orders", "payments", "events")))


# ---------------------------------------------------------------------------
# Gold figures
# ---------------------------------------------------------------------------


def kpis(bronze_orders: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """Raw gross amount, gold median amount and gold completion/approval/purchase shares."""
    gross = bronze_orders.agg(F.sum(F.when(present(bronze_orders, "order_amount"), F.col("order_amount"))).alias(
        "gross_order_amount_bronze"))
    median = exact_percentiles(gold["orders"], "order_amount", [0.5]).select(
        F.col("percentile").alias("median_order_amount"))
    rates = [
        gold["orders"].agg(share_where(F.col("order_status") == "completed").alias("completed_order_rate")),
        gold["payments"].agg(share_where(F.col("payment_status") == "approved").alias("approved_payment_rate")),
        gold["events"].agg(share_where(F.col("event_type") == "purchase").alias("event_purchase_share")),
    ]
    out = combine_rows([gross, median, *rates])
    return out.select("gross_order_amount_bronze", "median_order_amount", "completed_order_rate",
                      "approved_payment_rate", "event_purchase_share")


def business_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Headline shop figures over the raw and gold layers."""
    return kpis(read_raw(spark, raw_dir, "orders"), repair_layer(_tables(spark, raw_dir, ("customers", "orders", "payments", "events"))))


def amount_profile(orders: DataFrame) -> DataFrame:
    """Median, P95, P99 of amount; mean and P99 of quantity (missing values ignored)."""
    stacked = stack_columns(orders, "orders", ["order_amount", "quantity"])
    pct = exact_percentiles(stacked, "value", [0.5, 0.95, 0.99], ["column_name"])

    def pick(column: str, prob: float):
        return F.max(F.when((F.col("column_name") == column) & (F.col("prob") == prob), F.col("percentile")))

    quantiles = pct.agg(
        pick("order_amount", 0.5).alias("amount_median"),
        pick("order_amount", 0.95).alias("amount_p95"),
        pick("order_amount", 0.99).alias("amount_p99"),
        pick("quantity", 0.99).alias("quantity_p99"),
    )
    mean = orders.agg(F.avg(F.when(present(orders, "quantity"), F.col("quantity"))).alias("quantity_mean"))
    return combine_rows([quantiles, mean]).select("amount_median", "amount_p95", "amount_p99", "quantity_mean",
                                                  "quantity_p99")


def order_amount_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distribution profile of the gold orders."""
    t = _tables(spark, raw_dir, ("orders", "customers"))
    return amount_profile(reliable_checkpoint(repair_orders(t["orders"], t["customers"])))


def quarter_shares(orders: DataFrame) -> DataFrame:
    """Orders and share of all orders per calendar year and quarter of the order date."""
    grouped = orders.groupBy(F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter")).agg(
        F.count(F.lit(1)).alias("orders"))
    # One row per year and quarter (plus one for null dates): a small window.
    total = F.sum("orders").over(Window.partitionBy())
    return grouped.select("year", "quarter", F.col("orders").cast("bigint").alias("orders"),
                          (F.col("orders") / total).alias("share")).filter(F.col("year").isNotNull())


def orders_by_quarter(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of gold orders per calendar quarter."""
    t = _tables(spark, raw_dir, ("orders", "customers"))
    return quarter_shares(repair_orders(t["orders"], t["customers"]))


def run_summary(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                run_id: str = TOLERANCE_RUN_ID, run_time: str = TOLERANCE_RUN_TIME) -> DataFrame:
    """The one-record run summary, also saved as one JSON document.

    Builds and stores the gold layer, runs the threshold suite on the raw layer, and
    gathers row counts, check counts, business figures, pass rates and a fingerprint
    of the gold orders.
    """
    root = out_dir or output_dir(spark)
    raw = read_raw_layer(spark, raw_dir)
    gold = write_gold_layer(spark, raw, f"{root}/summary_layers")
    checks = tolerance_suite_tables(raw, run_id, run_time)
    counts = union_all(
        [raw[n].agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("d"), F.lit("bronze").alias("layer"), "n")
         for n in DATASETS]
        + [gold[n].agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("d"), F.lit("gold").alias("layer"), "n")
           for n in DATASETS])
    count_maps = counts.agg(
        F.map_from_entries(F.collect_list(F.when(F.col("layer") == "bronze", F.struct("d", "n")))).alias(
            "row_counts_bronze"),
        F.map_from_entries(F.collect_list(F.when(F.col("layer") == "gold", F.struct("d", "n")))).alias(
            "row_counts_gold"),
    )
    check_counts = checks.agg(
        F.count(F.lit(1)).alias("quality_checks"),
        F.count_if(F.col("status") == "FAIL").alias("failed_checks"),
        F.count_if((F.col("status") == "FAIL") & (F.col("severity") == "critical")).alias("critical_failures"),
    )
    rates = checks.groupBy("dataset").agg(
        F.bround(100.0 * F.count_if(F.col("status") == "PASS") / F.count(F.lit(1)), 2).alias("rate")).agg(
        F.map_from_entries(F.collect_list(F.struct("dataset", "rate"))).alias("pass_rates"))
    figures = kpis(raw["orders"], gold)
    digest = fingerprint(gold["orders"], "orders").select(F.col("fingerprint").alias("dataset_fingerprint"))
    period = spark.range(1).select(F.lit(PERIOD_START).cast("date").alias("period_start"),
                                   F.lit(PERIOD_END).cast("date").alias("period_end"))
    record = combine_rows([period, count_maps, check_counts, figures, rates, digest]).select(
        "period_start", "period_end", "row_counts_bronze", "row_counts_gold",
        F.col("quality_checks").cast("bigint").alias("quality_checks"),
        F.col("failed_checks").cast("bigint").alias("failed_checks"),
        F.col("critical_failures").cast("bigint").alias("critical_failures"),
        "gross_order_amount_bronze", "median_order_amount", "completed_order_rate", "approved_payment_rate",
        "event_purchase_share", "pass_rates", "dataset_fingerprint")
    path = f"{root}/reports/summary"
    write_json(record, path)
    release(gold)
    return spark.read.schema(record.schema).json(path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) used by the test suite
# ---------------------------------------------------------------------------

NULL_PROFILE_SQL = """
WITH m AS (
  SELECT 'customers' AS dataset, count(*) AS rows,
    [count_if(customer_id IS NULL), count_if(customer_segment IS NULL), count_if(state IS NULL),
     count_if(city IS NULL), count_if(registration_date IS NULL), count_if(marketing_opt_in IS NULL),
     count_if(customer_status IS NULL)] AS missing,
    ['customer_id', 'customer_segment', 'state', 'city', 'registration_date', 'marketing_opt_in',
     'customer_status'] AS names
  FROM shop_customers
  UNION ALL
  SELECT 'products', count(*),
    [count_if(product_id IS NULL), count_if(sku IS NULL), count_if(department IS NULL), count_if(category IS NULL),
     count_if(unit_price IS NULL OR isnan(unit_price)), count_if(cost_price IS NULL OR isnan(cost_price)),
     count_if(supplier_id IS NULL), count_if(product_status IS NULL)],
    ['product_id', 'sku', 'department', 'category', 'unit_price', 'cost_price', 'supplier_id', 'product_status']
  FROM shop_products
  UNION ALL
  SELECT 'orders', count(*),
    [count_if(order_id IS NULL), count_if(order_date IS NULL), count_if(customer_id IS NULL),
     count_if(product_id IS NULL), count_if(channel IS NULL), count_if(quantity IS NULL),
     count_if(unit_price_at_order IS NULL OR isnan(unit_price_at_order)),
     count_if(discount_rate IS NULL OR isnan(discount_rate)),
     count_if(shipping_amount IS NULL OR isnan(shipping_amount)),
     count_if(order_amount IS NULL OR isnan(order_amount)), count_if(order_status IS NULL),
     count_if(delivery_days IS NULL), count_if(received_at IS NULL)],
    ['order_id', 'order_date', 'customer_id', 'product_id', 'channel', 'quantity', 'unit_price_at_order',
     'discount_rate', 'shipping_amount', 'order_amount', 'order_status', 'delivery_days', 'received_at']
  FROM shop_orders
  UNION ALL
  SELECT 'payments', count(*),
    [count_if(payment_id IS NULL), count_if(order_id IS NULL), count_if(payment_date IS NULL),
     count_if(payment_method IS NULL), count_if(payment_status IS NULL),
     count_if(amount_paid IS NULL OR isnan(amount_paid)), count_if(installments IS NULL),
     count_if(received_at IS NULL)],
    ['payment_id', 'order_id', 'payment_date', 'payment_method', 'payment_status', 'amount_paid', 'installments',
     'received_at']
  FROM shop_payments
  UNION ALL
  SELECT 'events', count(*),
    [count_if(event_id IS NULL), count_if(event_timestamp IS NULL), count_if(customer_id IS NULL),
     count_if(order_id IS NULL), count_if(event_type IS NULL), count_if(device_type IS NULL),
     count_if(session_duration_seconds IS NULL), count_if(page_path IS NULL), count_if(received_at IS NULL)],
    ['event_id', 'event_timestamp', 'customer_id', 'order_id', 'event_type', 'device_type',
     'session_duration_seconds', 'page_path', 'received_at']
  FROM shop_events
)
SELECT dataset, names[i] AS column_name, rows, missing[i] AS missing,
       CASE WHEN rows = 0 THEN NULL ELSE (rows - missing[i]) / rows::DOUBLE END AS complete_share
FROM m, range(1, len(names) + 1) r(i)
"""

_KEY_TABLES = """
  SELECT 'customers' AS dataset, 'customer_id' AS column_name, customer_id::VARCHAR AS key_value,
         md5(to_json(t)) AS row_hash FROM shop_customers t
  UNION ALL SELECT 'products', 'product_id', product_id::VARCHAR, md5(to_json(t)) FROM shop_products t
  UNION ALL SELECT 'products', 'sku', sku, md5(to_json(t)) FROM shop_products t
  UNION ALL SELECT 'orders', 'order_id', order_id::VARCHAR, md5(to_json(t)) FROM shop_orders t
  UNION ALL SELECT 'payments', 'payment_id', payment_id::VARCHAR, md5(to_json(t)) FROM shop_payments t
  UNION ALL SELECT 'events', 'event_id', event_id::VARCHAR, md5(to_json(t)) FROM shop_events t
"""

DUPLICATE_KEYS_SQL = f"""
WITH k AS ({_KEY_TABLES})
SELECT dataset, column_name, key_value, count(*) AS copies, count(DISTINCT row_hash) AS versions
FROM k GROUP BY dataset, column_name, key_value HAVING count(*) > 1
"""

_RELATIONSHIP_ROWS = """
  SELECT 'orders.customer_id->customers.customer_id' AS relationship, o.order_id AS child_key,
         o.customer_id AS foreign_key,
         EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id IS NOT DISTINCT FROM o.customer_id) AS valid
  FROM shop_orders o
  UNION ALL
  SELECT 'orders.product_id->products.product_id', o.order_id, o.product_id,
         EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id IS NOT DISTINCT FROM o.product_id)
  FROM shop_orders o
  UNION ALL
  SELECT 'payments.order_id->orders.order_id', p.payment_id, p.order_id,
         EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id IS NOT DISTINCT FROM p.order_id)
  FROM shop_payments p
  UNION ALL
  SELECT 'events.customer_id->customers.customer_id', e.event_id, e.customer_id,
         EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id IS NOT DISTINCT FROM e.customer_id)
  FROM shop_events e
  UNION ALL
  SELECT 'events.order_id->orders.order_id', e.event_id, e.order_id,
         EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = e.order_id)
  FROM shop_events e WHERE e.order_id IS NOT NULL
"""

KEY_COVERAGE_SQL = f"""
WITH r AS ({_RELATIONSHIP_ROWS})
SELECT relationship, count(*) AS child_rows, count_if(valid) AS valid_rows,
       CASE WHEN count(*) = 0 THEN NULL ELSE count_if(valid) / count(*)::DOUBLE END AS coverage
FROM r GROUP BY relationship
"""

ORPHAN_ROWS_SQL = f"""
WITH r AS ({_RELATIONSHIP_ROWS})
SELECT relationship, child_key, foreign_key FROM r WHERE NOT valid
"""

# Gold orders as the repair defines them, for the SQL of jobs over gold tables.
GOLD_ORDERS_CTE = """
  ranked AS (
    SELECT *, row_number() OVER (
      PARTITION BY order_id ORDER BY received_at NULLS FIRST, order_date NULLS FIRST, customer_id NULLS FIRST,
      product_id NULLS FIRST, channel NULLS FIRST, quantity NULLS FIRST, unit_price_at_order NULLS FIRST,
      discount_rate NULLS FIRST, shipping_amount NULLS FIRST, order_amount NULLS FIRST, order_status NULLS FIRST,
      delivery_days NULLS FIRST) AS rn
    FROM shop_orders
  ),
  gold_orders AS (
    SELECT order_id, order_date, customer_id, product_id, coalesce(channel, 'unknown') AS channel,
           CASE WHEN quantity < 1 THEN 1 ELSE quantity END AS quantity, unit_price_at_order, discount_rate,
           shipping_amount, order_amount,
           CASE WHEN order_status IN ('completed', 'cancelled', 'returned', 'pending') THEN order_status
                ELSE 'pending' END AS order_status,
           delivery_days, received_at
    FROM ranked
    WHERE rn = 1 AND customer_id IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
  )
"""

ORDERS_BY_QUARTER_SQL = f"""
WITH {GOLD_ORDERS_CTE}
SELECT year(order_date)::INT AS year, quarter(order_date)::INT AS quarter, count(*) AS orders,
       count(*) / (SELECT count(*) FROM gold_orders)::DOUBLE AS share
FROM gold_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

ORDER_AMOUNT_PROFILE_SQL = f"""
WITH {GOLD_ORDERS_CTE},
  v AS (SELECT CASE WHEN isnan(order_amount) THEN NULL ELSE order_amount END AS amount, quantity FROM gold_orders)
SELECT quantile_cont(amount, 0.5) AS amount_median, quantile_cont(amount, 0.95) AS amount_p95,
       quantile_cont(amount, 0.99) AS amount_p99, avg(quantity) AS quantity_mean,
       quantile_cont(quantity::DOUBLE, 0.99) AS quantity_p99
FROM v
"""

BUSINESS_KPIS_SQL = f"""
WITH {GOLD_ORDERS_CTE},
  gold_payments AS (
    SELECT * FROM shop_payments WHERE order_id IN (SELECT order_id FROM gold_orders)
  )
SELECT
  (SELECT sum(order_amount) FILTER (WHERE NOT isnan(order_amount)) FROM shop_orders) AS gross_order_amount_bronze,
  (SELECT median(order_amount) FILTER (WHERE NOT isnan(order_amount)) FROM gold_orders) AS median_order_amount,
  (SELECT coalesce(count_if(order_status = 'completed') / count(*)::DOUBLE, 0.0) FROM gold_orders)
    AS completed_order_rate,
  (SELECT coalesce(count_if(payment_status = 'approved') / count(*)::DOUBLE, 0.0) FROM gold_payments)
    AS approved_payment_rate,
  (SELECT coalesce(count_if(event_type = 'purchase') / count(*)::DOUBLE, 0.0) FROM shop_events)
    AS event_purchase_share
"""

_FIRST_ORDERS_CTE = """
  first_orders AS (
    SELECT order_id, order_date, order_amount FROM (
      SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY received_at NULLS FIRST, order_date NULLS FIRST, customer_id NULLS FIRST,
        product_id NULLS FIRST, channel NULLS FIRST, quantity NULLS FIRST, unit_price_at_order NULLS FIRST,
        discount_rate NULLS FIRST, shipping_amount NULLS FIRST, order_amount NULLS FIRST,
        order_status NULLS FIRST, delivery_days NULLS FIRST) AS rn
      FROM shop_orders) WHERE rn = 1
  )
"""

BUSINESS_RULES_SQL = f"""
WITH {_FIRST_ORDERS_CTE},
  p AS (SELECT p.*, f.order_id AS found_id, f.order_date AS o_date FROM shop_payments p
        LEFT JOIN first_orders f ON p.order_id = f.order_id),
  rules AS (
    SELECT 'products' AS dataset, 'cost_below_price' AS rule,
      count_if(cost_price IS NOT NULL AND NOT isnan(cost_price) AND unit_price IS NOT NULL
               AND NOT isnan(unit_price)) AS scope_rows,
      count_if(cost_price IS NOT NULL AND NOT isnan(cost_price) AND unit_price IS NOT NULL
               AND NOT isnan(unit_price) AND cost_price >= unit_price) AS failed_rows
    FROM shop_products
    UNION ALL
    SELECT 'orders', 'amount_formula',
      count_if(quantity IS NOT NULL AND unit_price_at_order IS NOT NULL AND NOT isnan(unit_price_at_order)
               AND discount_rate IS NOT NULL AND NOT isnan(discount_rate) AND shipping_amount IS NOT NULL
               AND NOT isnan(shipping_amount) AND order_amount IS NOT NULL AND NOT isnan(order_amount)),
      count_if(quantity IS NOT NULL AND unit_price_at_order IS NOT NULL AND NOT isnan(unit_price_at_order)
               AND discount_rate IS NOT NULL AND NOT isnan(discount_rate) AND shipping_amount IS NOT NULL
               AND NOT isnan(shipping_amount) AND order_amount IS NOT NULL AND NOT isnan(order_amount)
               AND abs(order_amount - (quantity * unit_price_at_order * (1 - discount_rate) + shipping_amount))
                   > 0.01)
    FROM shop_orders
    UNION ALL
    SELECT 'orders', 'free_shipping_in_store', count_if(channel = 'store'),
           count_if(channel = 'store' AND shipping_amount <> 0)
    FROM shop_orders
    UNION ALL
    SELECT 'orders', 'delivery_days_only_completed', count(*),
           count_if(delivery_days IS NOT NULL AND order_status IS DISTINCT FROM 'completed')
    FROM shop_orders
    UNION ALL
    SELECT 'payments', 'paid_within_two_days', count_if(found_id IS NOT NULL),
           count_if(found_id IS NOT NULL AND NOT coalesce(
             date_diff('day', o_date::DATE, payment_date::DATE) BETWEEN 0 AND 2, false))
    FROM p
    UNION ALL
    SELECT 'payments', 'installments_only_cards', count_if(installments > 1),
           count_if(installments > 1 AND payment_method IS DISTINCT FROM 'credit_card')
    FROM p
    UNION ALL
    SELECT 'payments', 'amount_only_when_settled',
           count_if(NOT coalesce(payment_status IN ('approved', 'refunded'), false)),
           count_if(NOT coalesce(payment_status IN ('approved', 'refunded'), false)
                    AND (amount_paid IS NULL OR isnan(amount_paid) OR amount_paid <> 0))
    FROM p
  )
SELECT dataset, rule, scope_rows, failed_rows,
       CASE WHEN scope_rows = 0 THEN NULL ELSE (scope_rows - failed_rows) / scope_rows::DOUBLE END AS observed_num,
       CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM rules
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH {_FIRST_ORDERS_CTE}
SELECT p.payment_id, p.order_id, f.order_id IS NOT NULL AS order_found,
       CASE WHEN f.order_id IS NOT NULL THEN date_diff('day', f.order_date::DATE, p.payment_date::DATE) END::INT
         AS days_after_order,
       CASE WHEN f.order_id IS NOT NULL THEN date_diff('day', f.order_date::DATE, p.payment_date::DATE)
         BETWEEN 0 AND 2 END AS within_two_days,
       CASE WHEN f.order_id IS NULL OR p.amount_paid IS NULL OR isnan(p.amount_paid) THEN NULL
            WHEN coalesce(p.payment_status IN ('approved', 'refunded'), false)
              THEN abs(p.amount_paid - f.order_amount) <= 0.005
            ELSE p.amount_paid = 0 END AS amount_matches
FROM shop_payments p LEFT JOIN first_orders f ON p.order_id = f.order_id
"""

RETENTION_SQL = """
WITH t AS (
  SELECT 'customers' AS dataset, TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 730 DAY AS cutoff,
         registration_date AS v FROM shop_customers
  UNION ALL SELECT 'orders', TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 730 DAY, order_date FROM shop_orders
  UNION ALL SELECT 'payments', TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 2555 DAY, payment_date FROM shop_payments
  UNION ALL SELECT 'events', TIMESTAMP '2025-12-31 23:59:59' - INTERVAL 365 DAY, event_timestamp FROM shop_events
)
SELECT dataset, cutoff, count_if(v IS NULL OR v >= cutoff) AS kept_rows,
       count_if(NOT (v IS NULL OR v >= cutoff)) AS removed_rows
FROM t GROUP BY dataset, cutoff
"""

FRESHNESS_SQL = """
WITH t AS (
  SELECT 'customers' AS dataset, 'registration_date' AS column_name, 60 AS sla_minutes,
         max(registration_date) FILTER (WHERE registration_date <= TIMESTAMP '2025-12-31 23:59:59') AS newest
  FROM shop_customers
  UNION ALL SELECT 'orders', 'received_at', 30,
         max(received_at) FILTER (WHERE received_at <= TIMESTAMP '2025-12-31 23:59:59') FROM shop_orders
  UNION ALL SELECT 'payments', 'received_at', 15,
         max(received_at) FILTER (WHERE received_at <= TIMESTAMP '2025-12-31 23:59:59') FROM shop_payments
  UNION ALL SELECT 'events', 'received_at', 10,
         max(received_at) FILTER (WHERE received_at <= TIMESTAMP '2025-12-31 23:59:59') FROM shop_events
)
SELECT dataset, column_name, newest,
       epoch_us(TIMESTAMP '2025-12-31 23:59:59') / 60000000.0 - epoch_us(newest) / 60000000.0 AS lag_minutes,
       sla_minutes::INT AS sla_minutes,
       CASE WHEN newest IS NOT NULL
                 AND (epoch_us(TIMESTAMP '2025-12-31 23:59:59') - epoch_us(newest)) / 60000000.0 <= sla_minutes
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM t
"""

LATE_ARRIVAL_SQL = """
SELECT 'orders' AS dataset, order_date::DATE AS business_date, count(*) AS rows,
       count_if(received_at > order_date::DATE + INTERVAL 1 DAY + INTERVAL 30 MINUTE) AS late_rows
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'payments', payment_date::DATE, count(*),
       count_if(received_at > payment_date::DATE + INTERVAL 1 DAY + INTERVAL 15 MINUTE)
FROM shop_payments WHERE payment_date IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'events', event_timestamp::DATE, count(*),
       count_if(received_at > event_timestamp + INTERVAL 10 MINUTE)
FROM shop_events WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
"""

_OUTLIER_VALUES = """
  SELECT 'orders' AS dataset, 'order_amount' AS column_name, order_amount AS v FROM shop_orders
    WHERE order_amount IS NOT NULL AND NOT isnan(order_amount)
  UNION ALL SELECT 'orders', 'quantity', quantity::DOUBLE FROM shop_orders WHERE quantity IS NOT NULL
  UNION ALL SELECT 'payments', 'amount_paid', amount_paid FROM shop_payments
    WHERE amount_paid IS NOT NULL AND NOT isnan(amount_paid)
  UNION ALL SELECT 'events', 'session_duration_seconds', session_duration_seconds::DOUBLE FROM shop_events
    WHERE session_duration_seconds IS NOT NULL
"""

OUTLIER_RATE_SQL = f"""
WITH v AS ({_OUTLIER_VALUES}),
  q AS (SELECT dataset, column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
        FROM v GROUP BY 1, 2),
  f AS (SELECT dataset, column_name, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM q)
SELECT f.dataset, f.column_name, f.lower_fence, f.upper_fence, count(*) AS values,
       count_if(v.v < f.lower_fence OR v.v > f.upper_fence) AS outlier_rows,
       coalesce(count_if(v.v < f.lower_fence OR v.v > f.upper_fence) / count(*)::DOUBLE, 0.0) AS outlier_rate,
       CASE WHEN coalesce(count_if(v.v < f.lower_fence OR v.v > f.upper_fence) / count(*)::DOUBLE, 0.0) <= 0.05
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM v JOIN f USING (dataset, column_name)
GROUP BY f.dataset, f.column_name, f.lower_fence, f.upper_fence
"""

_CATEGORY_VALUES = """
  SELECT 'customers' AS dataset, 'customer_segment' AS column_name, customer_segment AS v FROM shop_customers
  UNION ALL SELECT 'customers', 'state', state FROM shop_customers
  UNION ALL SELECT 'customers', 'customer_status', customer_status FROM shop_customers
  UNION ALL SELECT 'products', 'department', department FROM shop_products
  UNION ALL SELECT 'products', 'product_status', product_status FROM shop_products
  UNION ALL SELECT 'orders', 'channel', channel FROM shop_orders
  UNION ALL SELECT 'orders', 'order_status', order_status FROM shop_orders
  UNION ALL SELECT 'payments', 'payment_method', payment_method FROM shop_payments
  UNION ALL SELECT 'payments', 'payment_status', payment_status FROM shop_payments
  UNION ALL SELECT 'events', 'event_type', event_type FROM shop_events
  UNION ALL SELECT 'events', 'device_type', device_type FROM shop_events
"""

RARE_VALUES_SQL = f"""
WITH v AS (SELECT * FROM ({_CATEGORY_VALUES}) WHERE v IS NOT NULL),
  freq AS (SELECT dataset, column_name, v, count(*) AS n FROM v GROUP BY ALL),
  tot AS (SELECT dataset, column_name, sum(n) AS total FROM freq GROUP BY ALL),
  r AS (SELECT f.dataset, f.column_name, count_if(f.n < 0.001 * t.total) AS rare_values,
               coalesce(sum(f.n) FILTER (WHERE f.n < 0.001 * t.total), 0) AS rare_rows, max(t.total) AS total
        FROM freq f JOIN tot t USING (dataset, column_name) GROUP BY ALL)
SELECT dataset, column_name, rare_values, rare_rows::BIGINT AS rare_rows,
       coalesce(rare_rows / total::DOUBLE, 0.0) AS rare_share,
       CASE WHEN coalesce(rare_rows / total::DOUBLE, 0.0) <= 0.01 THEN 'PASS' ELSE 'FAIL' END AS status
FROM r
"""
