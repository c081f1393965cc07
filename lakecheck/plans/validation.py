"""The shop's quality suites: one per dataset, a whole-layer run, and a threshold suite.

Each suite is a list of :class:`~lakecheck.operators.checks.Check` specs handed to
``run_checks``, so a table is scanned once for all of its row checks plus once per
uniqueness or foreign-key check.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.functions.columns import in_set, missing, simple_type_name, truth
from lakecheck.model import (
    CONTRACT_COLUMNS,
    CUSTOMER_SEGMENTS,
    CUSTOMER_STATUSES,
    DATASETS,
    DEVICE_TYPES,
    DOMAIN_CHECKS,
    EVENT_TYPES,
    HISTORY_TABLE,
    ORDER_CHANNELS,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    PRODUCT_STATUSES,
    RAW_TABLES,
    REFERENCE_TIME,
)
from lakecheck.operators import checks as C
from lakecheck.sources.tables import read_history, read_raw, read_raw_layer

# Default inclusive row-count bounds of each suite.
ROW_COUNT_BOUNDS = {
    "customers": (4500, 5500),
    "products": (250, 350),
    "orders": (28000, 32000),
    "payments": (28000, 32000),
    "events": (55000, 65000),
}


def customer_checks(bounds: tuple[int, int | None] = ROW_COUNT_BOUNDS["customers"]) -> list[C.Check]:
    return [
        C.schema_matches(CONTRACT_COLUMNS["customers"]),
        C.not_null("customer_id"),
        C.unique("customer_id"),
        C.accepted_values("customer_status", CUSTOMER_STATUSES),
        C.accepted_values("customer_segment", CUSTOMER_SEGMENTS),
        C.completeness("state", minimum=0.99),
        C.row_count(*bounds),
    ]


def product_checks(bounds: tuple[int, int | None] = ROW_COUNT_BOUNDS["products"]) -> list[C.Check]:
    return [
        C.schema_matches(CONTRACT_COLUMNS["products"]),
        C.not_null("product_id"),
        C.unique("product_id"),
        C.unique("sku"),
        C.positive("unit_price"),
        C.positive("cost_price"),
        C.accepted_values("product_status", PRODUCT_STATUSES),
        C.row_count(*bounds),
    ]


def order_checks(customers: DataFrame, products: DataFrame,
                 bounds: tuple[int, int | None] = ROW_COUNT_BOUNDS["orders"]) -> list[C.Check]:
    return [
        C.not_null("order_id"),
        C.unique("order_id"),
        C.not_null("customer_id"),
        C.foreign_key("customer_id", customers, "customer_id"),
        C.foreign_key("product_id", products, "product_id"),
        C.accepted_values("order_status", ORDER_STATUSES),
        C.accepted_values("channel", ORDER_CHANNELS),
        C.positive("quantity"),
        C.completeness("channel", minimum=0.998),
        C.row_count(*bounds),
    ]


def payment_checks(orders: DataFrame, bounds: tuple[int, int | None] = ROW_COUNT_BOUNDS["payments"]) -> list[C.Check]:
    return [
        C.not_null("payment_id"),
        C.unique("payment_id"),
        C.foreign_key("order_id", orders, "order_id"),
        C.accepted_values("payment_method", PAYMENT_METHODS),
        C.accepted_values("payment_status", PAYMENT_STATUSES),
        C.positive("amount_paid", scope=lambda df: "payment_status = 'approved'"),
        C.row_count(*bounds),
    ]


def event_checks(customers: DataFrame, orders: DataFrame, reference_time: str = REFERENCE_TIME,
                 bounds: tuple[int, int | None] = ROW_COUNT_BOUNDS["events"]) -> list[C.Check]:
    return [
        C.not_null("event_id"),
        C.unique("event_id"),
        C.foreign_key("customer_id", customers, "customer_id"),
        C.accepted_values("event_type", EVENT_TYPES),
        C.accepted_values("device_type", DEVICE_TYPES),
        C.not_in_future("event_timestamp", reference_time),
        C.positive("session_duration_seconds"),
        C.row_count(*bounds),
        C.foreign_key("order_id", orders, "order_id", skip_null_keys=True, drop_when_empty=True),
    ]


def validate_tables(tables: Mapping[str, DataFrame], dataset: str, reference_time: str = REFERENCE_TIME,
                    bounds: Mapping[str, tuple[int, int | None]] | None = None,
                    run: Callable[..., DataFrame] = C.run_checks) -> DataFrame:
    """Run one dataset's suite on a dict of the five shop tables."""
    b = dict(ROW_COUNT_BOUNDS)
    if bounds:
        b.update(bounds)
    if dataset == "customers":
        specs = customer_checks(b["customers"])
    elif dataset == "products":
        specs = product_checks(b["products"])
    elif dataset == "orders":
        specs = order_checks(tables["customers"], tables["products"], b["orders"])
    elif dataset == "payments":
        specs = payment_checks(tables["orders"], b["payments"])
    elif dataset == "events":
        specs = event_checks(tables["customers"], tables["orders"], reference_time, b["events"])
    else:
        raise ValueError(f"unknown dataset {dataset!r}")
    return run(tables[dataset], dataset, specs)


def validate_layer_tables(tables: Mapping[str, DataFrame], reference_time: str = REFERENCE_TIME,
                          bounds: Mapping[str, tuple[int, int | None]] | None = None,
                          run: Callable[..., DataFrame] = C.run_checks) -> DataFrame:
    """All five suites over one layer: 41 result rows (40 without event order keys)."""
    return C.union_results([validate_tables(tables, name, reference_time, bounds, run) for name in DATASETS])


def _raw_tables_for(spark: SparkSession, raw_dir: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    return {name: read_raw(spark, raw_dir, name) for name in names}


def validate_customers(spark: SparkSession, raw_dir: str, min_rows: int = 4500, max_rows: int | None = 5500) -> DataFrame:
    """Customer suite on the raw customer table: one scored result per check."""
    tables = _raw_tables_for(spark, raw_dir, ("customers",))
    return validate_tables(tables, "customers", bounds={"customers": (min_rows, max_rows)})


def validate_products(spark: SparkSession, raw_dir: str, min_rows: int = 250, max_rows: int | None = 350) -> DataFrame:
    """Product suite on the raw product table."""
    tables = _raw_tables_for(spark, raw_dir, ("products",))
    return validate_tables(tables, "products", bounds={"products": (min_rows, max_rows)})


def validate_orders(spark: SparkSession, raw_dir: str, min_rows: int = 28000, max_rows: int | None = 32000) -> DataFrame:
    """Order suite, with keys to customers and products."""
    tables = _raw_tables_for(spark, raw_dir, ("orders", "customers", "products"))
    return validate_tables(tables, "orders", bounds={"orders": (min_rows, max_rows)})


def validate_payments(spark: SparkSession, raw_dir: str, min_rows: int = 28000, max_rows: int | None = 32000) -> DataFrame:
    """Payment suite, with the key to orders."""
    tables = _raw_tables_for(spark, raw_dir, ("payments", "orders"))
    return validate_tables(tables, "payments", bounds={"payments": (min_rows, max_rows)})


def validate_events(spark: SparkSession, raw_dir: str, reference_time: str = REFERENCE_TIME,
                    min_rows: int = 55000, max_rows: int | None = 65000) -> DataFrame:
    """Event suite, with keys to customers and, where set, orders."""
    tables = _raw_tables_for(spark, raw_dir, ("events", "customers", "orders"))
    return validate_tables(tables, "events", reference_time, bounds={"events": (min_rows, max_rows)})


# ---------------------------------------------------------------------------
# Threshold suite: sixteen checks with fixed run id and time
# ---------------------------------------------------------------------------

TOLERANCE_RUN_ID = "qr_20251006_001"
TOLERANCE_RUN_TIME = "2025-12-31 23:59:59"


def _share_check(rule: str, ok, minimum: float, exact: bool, severity: str = "critical") -> C.Check:
    """A check on the unrounded share of rows where ``ok`` holds (null counts as not ok)."""
    return C.predicate(rule, lambda df: ~truth(ok(df)), severity=severity,
                       mode="share_eq" if exact else "share_min", minimum=minimum,
                       threshold=str(minimum))


def tolerance_checks(tables: Mapping[str, DataFrame], run_time: str = TOLERANCE_RUN_TIME) -> dict[str, list[C.Check]]:
    customers, orders = tables["customers"], tables["orders"]
    cust_ids = customers
    return {
        "customers": [
            C.column_set(list(CONTRACT_COLUMNS["customers"]), rule="schema_columns"),
            C.not_null("customer_id", rule="pk_not_null", mode="count_zero"),
            C.unique("customer_id", rule="pk_unique", observe="surplus"),
            C.completeness("state", minimum=0.99, rounded=False),
        ],
        "products": [
            C.predicate(
                "unit_price_positive",
                lambda df: ~truth(F.col("unit_price") > 0),
                severity="critical",
                scope=lambda df: ~missing(df, "unit_price"),
                mode="share_eq",
                minimum=1.0,
            ),
            C.unique("sku", rule="sku_unique", observe="surplus"),
        ],
        "orders": [
            C.unique("order_id", rule="pk_unique", observe="surplus"),
            C.foreign_key("customer_id", cust_ids, "customer_id", rule="customer_referential_integrity",
                          mode="share_eq", minimum=1.0),
            _share_check("status_domain", lambda df: in_set(F.col("order_status"), ORDER_STATUSES), 0.999, False),
            _share_check("quantity_positive", lambda df: F.col("quantity") > 0, 0.999, False),
            C.completeness("channel", minimum=0.998, rounded=False),
        ],
        "payments": [
            C.foreign_key("order_id", orders, "order_id", rule="order_referential_integrity",
                          mode="share_eq", minimum=1.0),
            _share_check("payment_method_domain", lambda df: in_set(F.col("payment_method"), PAYMENT_METHODS),
                         0.999, False),
        ],
        "events": [
            C.unique("event_id", rule="event_id_unique", observe="surplus"),
            _share_check("timestamp_freshness",
                         lambda df: F.col("event_timestamp") <= F.lit(run_time).cast("timestamp_ntz"), 1.0, True),
            C.foreign_key("customer_id", cust_ids, "customer_id", rule="customer_referential_integrity",
                          mode="share_eq", minimum=1.0),
        ],
    }


def tolerance_suite_tables(tables: Mapping[str, DataFrame], run_id: str = TOLERANCE_RUN_ID,
                           run_time: str = TOLERANCE_RUN_TIME) -> DataFrame:
    """The sixteen threshold checks over one layer, stamped with a fixed run id and time."""
    specs = tolerance_checks(tables, run_time)
    results = C.union_results([C.run_checks(tables[name], name, specs[name]) for name in DATASETS])
    return results.select(
        F.lit(run_id).alias("run_id"),
        F.lit(run_time).cast("timestamp_ntz").alias("run_timestamp"),
        "dataset", "rule", "status", "severity", "observed_num", "observed_value", "threshold", "detail",
    )


# ---------------------------------------------------------------------------
# Schema reports (metadata only)
# ---------------------------------------------------------------------------

SCHEMA_CONFORMANCE_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("missing", T.ArrayType(T.StringType())),
    T.StructField("unexpected", T.ArrayType(T.StringType())),
    T.StructField("wrong_types", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
])


def schema_conformance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Missing, unexpected and wrongly typed columns of each raw table; reads no rows."""
    rows = []
    for name in DATASETS:
        schema = read_raw(spark, raw_dir, name).schema
        miss, unexp, wrong = C.schema_diff(schema, CONTRACT_COLUMNS[name])
        rows.append((name, miss, unexp, wrong, "PASS" if not (miss or unexp or wrong) else "FAIL"))
    return spark.createDataFrame(rows, SCHEMA_CONFORMANCE_SCHEMA)


DESCRIBE_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
])


def describe_frame_schema(spark: SparkSession, named: Mapping[str, DataFrame]) -> DataFrame:
    rows = []
    for name, df in named.items():
        for pos, f in enumerate(df.schema.fields, start=1):
            rows.append((name, f.name, pos, simple_type_name(f.dataType)))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def describe_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every column of each raw table with its position and type; metadata only."""
    named = {RAW_TABLES[name]: read_raw(spark, raw_dir, name) for name in DATASETS}
    named[HISTORY_TABLE] = read_history(spark, raw_dir)
    return describe_frame_schema(spark, named)


# ---------------------------------------------------------------------------
# Offending values of the domain checks
# ---------------------------------------------------------------------------


def invalid_value_sample(df: DataFrame, column: str, allowed, limit: int = 10) -> DataFrame:
    """Up to ``limit`` distinct offending values, lowest first, null first when present.

    Distinct values are found with one shuffle; the lowest ``limit`` are then taken
    with a top-k that keeps at most ``limit`` rows per partition, so no task ever
    holds all offending values.
    """
    value = F.col(column).cast("string")
    bad = df.select(value.alias("value")).filter(~in_set(F.col("value"), [str(a) for a in allowed]))
    lowest = bad.distinct().orderBy(F.col("value").asc_nulls_first()).limit(limit)
    return lowest.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("value").isNotNull().alias("present"), F.col("value")))),
            lambda s: s["value"],
        ).alias("sample")
    )


def invalid_values_for(tables: Mapping[str, DataFrame], limit: int = 10) -> DataFrame:
    """For every domain check: rows outside the set, and the lowest offending values."""
    parts = []
    no_sample = F.lit(None).cast("array<string>")
    for dataset in DATASETS:
        cols = [(c, allowed) for d, c, allowed in DOMAIN_CHECKS if d == dataset]
        if not cols:
            continue
        df = tables[dataset]
        # One scan counts the offending rows of all domain columns of the table.
        counts = df.agg(*[F.count_if(~in_set(F.col(c), allowed)).alias(c) for c, allowed in cols])
        counts = counts.select(F.inline(F.array(*[
            F.struct(F.lit(dataset).alias("dataset"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("invalid_rows"), no_sample.alias("sample"))
            for c, _ in cols])))
        parts.append(counts)
        for c, allowed in cols:
            sample = invalid_value_sample(df, c, allowed, limit)
            parts.append(sample.select(F.lit(dataset).alias("dataset"), F.lit(c).alias("column_name"),
                                       F.lit(None).cast("bigint").alias("invalid_rows"), "sample"))
    merged = C.union_results(parts).groupBy("dataset", "column_name").agg(
        F.max("invalid_rows").alias("invalid_rows"), F.first("sample", ignorenulls=True).alias("sample"))
    return merged.select("dataset", "column_name", "invalid_rows",
                         F.coalesce("sample", F.array().cast("array<string>")).alias("sample"))


def invalid_value_samples(spark: SparkSession, raw_dir: str, limit: int = 10) -> DataFrame:
    """Rows outside the allowed set and up to ten offending values, per domain check."""
    return invalid_values_for(read_raw_layer(spark, raw_dir), limit)


def tolerance_suite(spark: SparkSession, raw_dir: str, run_id: str = TOLERANCE_RUN_ID,
                    run_time: str = TOLERANCE_RUN_TIME, out_dir: str | None = None) -> DataFrame:
    """The sixteen threshold checks over the raw layer; they replace the stored history.

    Returns the run as stored, so it is computed once.
    """
    from lakecheck.plans.history import UNIFIED_COLUMNS, UNIFIED_TYPES, history_store_path
    from lakecheck.session import output_dir
    from lakecheck.sources.sinks import write_parquet

    root = out_dir or output_dir(spark)
    results = tolerance_suite_tables(read_raw_layer(spark, raw_dir), run_id, run_time)
    as_history = results.select(*[
        (F.lit("legacy") if c == "layout" else F.col("run_timestamp") if c == "executed_at"
         else F.col(c) if c in results.columns else F.lit(None)).cast(UNIFIED_TYPES[c]).alias(c)
        for c in UNIFIED_COLUMNS])
    path = history_store_path(root)
    write_parquet(as_history, path, partition_by=["run_id"])
    stored = spark.read.parquet(path)
    return stored.select(
        "run_id", F.col("executed_at").alias("run_timestamp"), "dataset", "rule", "status", "severity",
        "observed_num", "observed_value", "threshold", "detail")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) used by the test suite
# ---------------------------------------------------------------------------


def _share(failed: str, scoped: str = "n") -> str:
    return f"coalesce(round_even(({scoped} - {failed}) / nullif({scoped}, 0)::DOUBLE, 6), 0.0)"


def _row(dataset: str, rule: str, severity: str, failed: str, threshold: str, label: str, scoped: str = "n",
         status: str | None = None) -> str:
    share = _share(failed, scoped)
    ok = status or f"{failed} = 0"
    return (f"SELECT '{dataset}', '{rule}', CASE WHEN {ok} THEN 'PASS' ELSE 'FAIL' END, '{severity}', {share}, "
            f"{failed}::BIGINT, CAST({share} AS VARCHAR), '{threshold}', '{label}=' || {failed} FROM a")


def _unique_row(dataset: str, column: str, table: str) -> str:
    return (f"SELECT '{dataset}', '{column}_unique', CASE WHEN dup = 0 THEN 'PASS' ELSE 'FAIL' END, 'critical', "
            f"k::DOUBLE, dup::BIGINT, CAST(k AS VARCHAR), 'unique', 'duplicate_rows=' || dup FROM "
            f"(SELECT coalesce(sum(c) FILTER (WHERE c > 1), 0) AS dup, count(*) AS k FROM "
            f"(SELECT {column}, count(*) AS c FROM {table} GROUP BY {column}))")


def _fk_row(dataset: str, column: str, table: str, parent: str, parent_column: str, skip_nulls: bool = False) -> str:
    scope = f" WHERE {column} IS NOT NULL" if skip_nulls else ""
    share = _share("f", "s")
    out = (f"SELECT '{dataset}', '{column}_referential_integrity', CASE WHEN f = 0 THEN 'PASS' ELSE 'FAIL' END, "
           f"'critical', {share}, f::BIGINT, CAST({share} AS VARCHAR), '1.0', 'orphan_rows=' || f FROM "
           f"(SELECT count(*) AS s, count_if(NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_column} IS NOT "
           f"DISTINCT FROM c.{column})) AS f FROM {table} c{scope})")
    return out + (" WHERE s > 0" if skip_nulls else "")


def _row_count(dataset: str, lo: int, hi: int) -> str:
    return (f"SELECT '{dataset}', 'row_count_expected', CASE WHEN n BETWEEN {lo} AND {hi} THEN 'PASS' ELSE 'FAIL' "
            f"END, 'error', n::DOUBLE, CASE WHEN n BETWEEN {lo} AND {hi} THEN 0 ELSE 1 END::BIGINT, "
            f"CAST(n AS VARCHAR), 'min={lo}; max={hi}', 'min={lo}; max={hi}' FROM a")


def _schema_row(dataset: str, table: str, expected: dict[str, str]) -> str:
    values = ", ".join(f"('{c}', '{t}')" for c, t in expected.items())
    threshold = str(dict(expected)).replace("'", "''")

    def listing(filter_sql: str) -> str:
        return (f"'[' || coalesce((SELECT string_agg('''' || column_name || '''', ', ' ORDER BY column_name) "
                f"FROM ({filter_sql})), '') || ']'")

    actual = (f"SELECT column_name, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' "
              f"WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' "
              f"WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS t "
              f"FROM information_schema.columns WHERE table_name = '{table}'")
    expect = f"SELECT * FROM (VALUES {values}) e(column_name, t)"
    miss = f"SELECT column_name FROM ({expect}) WHERE column_name NOT IN (SELECT column_name FROM ({actual}))"
    unexp = f"SELECT column_name FROM ({actual}) WHERE column_name NOT IN (SELECT column_name FROM ({expect}))"
    wrong = (f"SELECT e.column_name FROM ({expect}) e JOIN ({actual}) a USING (column_name) WHERE e.t <> a.t")
    failed = (f"((SELECT count(*) FROM ({miss})) + (SELECT count(*) FROM ({unexp})) "
              f"+ (SELECT count(*) FROM ({wrong})))")
    detail = f"'missing=' || {listing(miss)} || '; unexpected=' || {listing(unexp)} || '; wrong_types=' || {listing(wrong)}"
    return (f"SELECT '{dataset}', 'schema_columns_and_types', CASE WHEN {failed} = 0 THEN 'PASS' ELSE 'FAIL' END, "
            f"'critical', {failed}::DOUBLE, {failed}::BIGINT, {detail}, '{threshold}', {detail}")


_RESULT_NAMES = ("dataset, rule, status, severity, observed_num, failed_rows, observed_value, threshold, detail")


def _suite_sql(aggregates: str, table: str, rows: list[str]) -> str:
    body = "\nUNION ALL\n".join(rows)
    return f"WITH a AS (SELECT count(*) AS n, {aggregates} FROM {table})\nSELECT * FROM ({body}) r({_RESULT_NAMES})"


VALIDATE_CUSTOMERS_SQL = _suite_sql(
    "count_if(customer_id IS NULL) AS f_id, "
    "count_if(NOT coalesce(customer_status IN ('active', 'inactive'), false)) AS f_status, "
    "count_if(NOT coalesce(customer_segment IN ('mass', 'premium', 'corporate'), false)) AS f_segment, "
    "count_if(state IS NULL) AS f_state",
    "shop_customers",
    [
        _schema_row("customers", "shop_customers", CONTRACT_COLUMNS["customers"]),
        _row("customers", "customer_id_not_null", "critical", "f_id", "1.0", "null_rows"),
        _unique_row("customers", "customer_id", "shop_customers"),
        _row("customers", "customer_status_domain", "error", "f_status", "[''active'', ''inactive'']",
             "invalid_rows"),
        _row("customers", "customer_segment_domain", "error", "f_segment",
             "[''corporate'', ''mass'', ''premium'']", "invalid_rows"),
        _row("customers", "state_completeness", "warning", "f_state", "0.99", "null_rows",
             status=f"{_share('f_state')} >= 0.99"),
        _row_count("customers", 4500, 5500),
    ],
)

VALIDATE_PRODUCTS_SQL = _suite_sql(
    "count_if(product_id IS NULL) AS f_id, "
    "count_if(unit_price IS NULL OR isnan(unit_price) OR unit_price <= 0) AS f_unit, "
    "count_if(cost_price IS NULL OR isnan(cost_price) OR cost_price <= 0) AS f_cost, "
    "count_if(NOT coalesce(product_status IN ('active', 'discontinued'), false)) AS f_status",
    "shop_products",
    [
        _schema_row("products", "shop_products", CONTRACT_COLUMNS["products"]),
        _row("products", "product_id_not_null", "critical", "f_id", "1.0", "null_rows"),
        _unique_row("products", "product_id", "shop_products"),
        _unique_row("products", "sku", "shop_products"),
        _row("products", "unit_price_positive", "error", "f_unit", "1.0", "non_positive_rows"),
        _row("products", "cost_price_positive", "error", "f_cost", "1.0", "non_positive_rows"),
        _row("products", "product_status_domain", "error", "f_status", "[''active'', ''discontinued'']",
             "invalid_rows"),
        _row_count("products", 250, 350),
    ],
)

VALIDATE_ORDERS_SQL = _suite_sql(
    "count_if(order_id IS NULL) AS f_id, count_if(customer_id IS NULL) AS f_cust, "
    "count_if(NOT coalesce(order_status IN ('completed', 'cancelled', 'returned', 'pending'), false)) AS f_status, "
    "count_if(NOT coalesce(channel IN ('app', 'web', 'store', 'marketplace', 'unknown'), false)) AS f_channel, "
    "count_if(quantity IS NULL OR quantity <= 0) AS f_qty, count_if(channel IS NULL) AS f_channel_null",
    "shop_orders",
    [
        _row("orders", "order_id_not_null", "critical", "f_id", "1.0", "null_rows"),
        _unique_row("orders", "order_id", "shop_orders"),
        _row("orders", "customer_id_not_null", "critical", "f_cust", "1.0", "null_rows"),
        _fk_row("orders", "customer_id", "shop_orders", "shop_customers", "customer_id"),
        _fk_row("orders", "product_id", "shop_orders", "shop_products", "product_id"),
        _row("orders", "order_status_domain", "error", "f_status",
             "[''cancelled'', ''completed'', ''pending'', ''returned'']", "invalid_rows"),
        _row("orders", "channel_domain", "error", "f_channel",
             "[''app'', ''marketplace'', ''store'', ''unknown'', ''web'']", "invalid_rows"),
        _row("orders", "quantity_positive", "error", "f_qty", "1.0", "non_positive_rows"),
        _row("orders", "channel_completeness", "warning", "f_channel_null", "0.998", "null_rows",
             status=f"{_share('f_channel_null')} >= 0.998"),
        _row_count("orders", 28000, 32000),
    ],
)

VALIDATE_PAYMENTS_SQL = _suite_sql(
    "count_if(payment_id IS NULL) AS f_id, "
    "count_if(NOT coalesce(payment_method IN ('pix', 'credit_card', 'boleto', 'wallet'), false)) AS f_method, "
    "count_if(NOT coalesce(payment_status IN ('approved', 'refunded', 'failed', 'pending'), false)) AS f_status, "
    "count_if(payment_status = 'approved') AS s_amount, "
    "count_if(payment_status = 'approved' AND (amount_paid IS NULL OR isnan(amount_paid) OR amount_paid <= 0)) "
    "AS f_amount",
    "shop_payments",
    [
        _row("payments", "payment_id_not_null", "critical", "f_id", "1.0", "null_rows"),
        _unique_row("payments", "payment_id", "shop_payments"),
        _fk_row("payments", "order_id", "shop_payments", "shop_orders", "order_id"),
        _row("payments", "payment_method_domain", "error", "f_method",
             "[''boleto'', ''credit_card'', ''pix'', ''wallet'']", "invalid_rows"),
        _row("payments", "payment_status_domain", "error", "f_status",
             "[''approved'', ''failed'', ''pending'', ''refunded'']", "invalid_rows"),
        _row("payments", "amount_paid_positive", "error", "f_amount", "1.0", "non_positive_rows", scoped="s_amount"),
        _row_count("payments", 28000, 32000),
    ],
)

VALIDATE_EVENTS_SQL = _suite_sql(
    "count_if(event_id IS NULL) AS f_id, "
    "count_if(NOT coalesce(event_type IN ('page_view', 'search', 'add_to_cart', 'checkout_started', 'purchase', "
    "'support_contact'), false)) AS f_type, "
    "count_if(NOT coalesce(device_type IN ('mobile', 'desktop', 'tablet'), false)) AS f_device, "
    "count_if(event_timestamp IS NULL OR event_timestamp > TIMESTAMP '2025-12-31 23:59:59') AS f_future, "
    "count_if(session_duration_seconds IS NULL OR session_duration_seconds <= 0) AS f_session",
    "shop_events",
    [
        _row("events", "event_id_not_null", "critical", "f_id", "1.0", "null_rows"),
        _unique_row("events", "event_id", "shop_events"),
        _fk_row("events", "customer_id", "shop_events", "shop_customers", "customer_id"),
        _row("events", "event_type_domain", "error", "f_type",
             "[''add_to_cart'', ''checkout_started'', ''page_view'', ''purchase'', ''search'', "
             "''support_contact'']", "invalid_rows"),
        _row("events", "device_type_domain", "error", "f_device", "[''desktop'', ''mobile'', ''tablet'']",
             "invalid_rows"),
        _row("events", "event_timestamp_freshness", "critical", "f_future", "1.0", "future_or_invalid_rows"),
        _row("events", "session_duration_seconds_positive", "error", "f_session", "1.0", "non_positive_rows"),
        _row_count("events", 55000, 65000),
        _fk_row("events", "order_id", "shop_events", "shop_orders", "order_id", skip_nulls=True),
    ],
)

_DOMAIN_VALUES = """
  SELECT 'customers' AS dataset, 'customer_status' AS column_name, customer_status AS v,
         coalesce(customer_status IN ('active', 'inactive'), false) AS ok FROM shop_customers
  UNION ALL SELECT 'customers', 'customer_segment', customer_segment,
         coalesce(customer_segment IN ('mass', 'premium', 'corporate'), false) FROM shop_customers
  UNION ALL SELECT 'products', 'product_status', product_status,
         coalesce(product_status IN ('active', 'discontinued'), false) FROM shop_products
  UNION ALL SELECT 'orders', 'order_status', order_status,
         coalesce(order_status IN ('completed', 'cancelled', 'returned', 'pending'), false) FROM shop_orders
  UNION ALL SELECT 'orders', 'channel', channel,
         coalesce(channel IN ('app', 'web', 'store', 'marketplace', 'unknown'), false) FROM shop_orders
  UNION ALL SELECT 'payments', 'payment_method', payment_method,
         coalesce(payment_method IN ('pix', 'credit_card', 'boleto', 'wallet'), false) FROM shop_payments
  UNION ALL SELECT 'payments', 'payment_status', payment_status,
         coalesce(payment_status IN ('approved', 'refunded', 'failed', 'pending'), false) FROM shop_payments
  UNION ALL SELECT 'events', 'event_type', event_type,
         coalesce(event_type IN ('page_view', 'search', 'add_to_cart', 'checkout_started', 'purchase',
                                 'support_contact'), false) FROM shop_events
  UNION ALL SELECT 'events', 'device_type', device_type,
         coalesce(device_type IN ('mobile', 'desktop', 'tablet'), false) FROM shop_events
"""

INVALID_VALUE_SAMPLES_SQL = f"""
WITH d AS ({_DOMAIN_VALUES}),
  counts AS (SELECT dataset, column_name, count_if(NOT ok) AS invalid_rows FROM d GROUP BY ALL),
  bad AS (SELECT DISTINCT dataset, column_name, v FROM d WHERE NOT ok),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY dataset, column_name
                                          ORDER BY v IS NOT NULL, v) AS rn FROM bad)
SELECT c.dataset, c.column_name, c.invalid_rows,
       coalesce((SELECT list(r.v ORDER BY r.rn) FROM ranked r
                 WHERE r.dataset = c.dataset AND r.column_name = c.column_name AND r.rn <= 10), []) AS sample
FROM counts c
"""

DESCRIBE_SCHEMA_SQL = """
SELECT table_name AS dataset, column_name, ordinal_position::INT AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int'
            ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('shop_customers', 'shop_products', 'shop_orders', 'shop_payments', 'shop_events', 'check_runs')
"""


def _tolerance_row(dataset: str, rule: str, status: str, severity: str, observed: str, threshold: str,
                   detail: str, observed_text: str | None = None) -> str:
    text = observed_text or f"CAST({observed} AS VARCHAR)"
    return (f"SELECT '{dataset}', '{rule}', CASE WHEN {status} THEN 'PASS' ELSE 'FAIL' END, '{severity}', "
            f"{observed}::DOUBLE, {text}, '{threshold}', {detail}")


def _tolerance_share(table: str, ok: str) -> str:
    return f"(SELECT count_if(coalesce({ok}, false)) / nullif(count(*), 0)::DOUBLE FROM {table})"


def _tolerance_fk(table: str, column: str, parent: str, parent_column: str) -> str:
    return (f"(SELECT count_if(EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_column} IS NOT DISTINCT FROM "
            f"c.{column})) / nullif(count(*), 0)::DOUBLE FROM {table} c)")


def _tolerance_orphans(table: str, column: str, parent: str, parent_column: str) -> str:
    return (f"(SELECT count_if(NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_column} IS NOT DISTINCT FROM "
            f"c.{column})) FROM {table} c)")


def _surplus(table: str, column: str) -> str:
    return f"(SELECT count(*) - count(DISTINCT {column}) - max(CASE WHEN has_null THEN 1 ELSE 0 END) FROM " \
           f"(SELECT {column}, bool_or({column} IS NULL) OVER () AS has_null FROM {table}))"


def _dups(table: str, column: str) -> str:
    return (f"(SELECT coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM (SELECT {column}, count(*) AS c FROM {table} "
            f"GROUP BY {column}))")


def _count_if(table: str, condition: str) -> str:
    return f"(SELECT count_if({condition}) FROM {table})"


_STATUS_SHARE_OK = "order_status IN ('completed', 'cancelled', 'returned', 'pending')"
_METHOD_OK = "payment_method IN ('pix', 'credit_card', 'boleto', 'wallet')"
_PRICE_SHARE = ("(SELECT count_if(unit_price > 0) / nullif(count(*), 0)::DOUBLE FROM shop_products "
                "WHERE unit_price IS NOT NULL AND NOT isnan(unit_price))")

TOLERANCE_SUITE_SQL = "SELECT 'qr_20251006_001' AS run_id, TIMESTAMP '2025-12-31 23:59:59' AS run_timestamp, r.* " \
    "FROM (" + "\nUNION ALL\n".join([
        _tolerance_row("customers", "schema_columns", "(SELECT count(*) FROM information_schema.columns WHERE "
                       "table_name = 'shop_customers' AND column_name IN ('customer_id', 'customer_segment', 'state', "
                       "'city', 'registration_date', 'marketing_opt_in', 'customer_status')) = 7 AND (SELECT count(*) "
                       "FROM information_schema.columns WHERE table_name = 'shop_customers') = 7", "critical",
                       "(SELECT count(*) FROM information_schema.columns WHERE table_name = 'shop_customers')", "7",
                       "'columns=' || (SELECT '[' || string_agg('''' || column_name || '''', ', ' ORDER BY "
                       "column_name) || ']' FROM information_schema.columns WHERE table_name = 'shop_customers')",
                       "CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'shop_customers') "
                       "AS VARCHAR)"),
        _tolerance_row("customers", "pk_not_null", _count_if("shop_customers", "customer_id IS NULL") + " = 0",
                       "critical", _count_if("shop_customers", "customer_id IS NULL"), "0",
                       "'null_rows=' || " + _count_if("shop_customers", "customer_id IS NULL"),
                       "CAST(" + _count_if("shop_customers", "customer_id IS NULL") + " AS VARCHAR)"),
        _tolerance_row("customers", "pk_unique", _surplus("shop_customers", "customer_id") + " = 0", "critical",
                       _surplus("shop_customers", "customer_id"), "0",
                       "'duplicate_rows=' || " + _dups("shop_customers", "customer_id"),
                       "CAST(" + _surplus("shop_customers", "customer_id") + " AS VARCHAR)"),
        _tolerance_row("customers", "state_completeness",
                       _tolerance_share("shop_customers", "state IS NOT NULL") + " >= 0.99", "warning",
                       _tolerance_share("shop_customers", "state IS NOT NULL"), "0.99",
                       "'null_rows=' || " + _count_if("shop_customers", "state IS NULL")),
        _tolerance_row("products", "unit_price_positive", _PRICE_SHARE + " = 1.0", "critical", _PRICE_SHARE, "1.0",
                       "'failed_rows=' || " + _count_if("shop_products", "unit_price IS NOT NULL AND NOT "
                                                        "isnan(unit_price) AND NOT unit_price > 0")),
        _tolerance_row("products", "sku_unique", _surplus("shop_products", "sku") + " = 0", "critical",
                       _surplus("shop_products", "sku"), "0", "'duplicate_rows=' || " + _dups("shop_products", "sku"),
                       "CAST(" + _surplus("shop_products", "sku") + " AS VARCHAR)"),
        _tolerance_row("orders", "pk_unique", _surplus("shop_orders", "order_id") + " = 0", "critical",
                       _surplus("shop_orders", "order_id"), "0", "'duplicate_rows=' || " + _dups("shop_orders", "order_id"),
                       "CAST(" + _surplus("shop_orders", "order_id") + " AS VARCHAR)"),
        _tolerance_row("orders", "customer_referential_integrity",
                       _tolerance_fk("shop_orders", "customer_id", "shop_customers", "customer_id") + " = 1.0",
                       "critical", _tolerance_fk("shop_orders", "customer_id", "shop_customers", "customer_id"), "1.0",
                       "'orphan_rows=' || " + _tolerance_orphans("shop_orders", "customer_id", "shop_customers",
                                                                 "customer_id")),
        _tolerance_row("orders", "status_domain", _tolerance_share("shop_orders", _STATUS_SHARE_OK) + " >= 0.999",
                       "critical", _tolerance_share("shop_orders", _STATUS_SHARE_OK), "0.999",
                       "'failed_rows=' || " + _count_if("shop_orders", f"NOT coalesce({_STATUS_SHARE_OK}, false)")),
        _tolerance_row("orders", "quantity_positive", _tolerance_share("shop_orders", "quantity > 0") + " >= 0.999",
                       "critical", _tolerance_share("shop_orders", "quantity > 0"), "0.999",
                       "'failed_rows=' || " + _count_if("shop_orders", "NOT coalesce(quantity > 0, false)")),
        _tolerance_row("orders", "channel_completeness",
                       _tolerance_share("shop_orders", "channel IS NOT NULL") + " >= 0.998", "warning",
                       _tolerance_share("shop_orders", "channel IS NOT NULL"), "0.998",
                       "'null_rows=' || " + _count_if("shop_orders", "channel IS NULL")),
        _tolerance_row("payments", "order_referential_integrity",
                       _tolerance_fk("shop_payments", "order_id", "shop_orders", "order_id") + " = 1.0", "critical",
                       _tolerance_fk("shop_payments", "order_id", "shop_orders", "order_id"), "1.0",
                       "'orphan_rows=' || " + _tolerance_orphans("shop_payments", "order_id", "shop_orders",
                                                                 "order_id")),
        _tolerance_row("payments", "payment_method_domain", _tolerance_share("shop_payments", _METHOD_OK)
                       + " >= 0.999", "critical", _tolerance_share("shop_payments", _METHOD_OK), "0.999",
                       "'failed_rows=' || " + _count_if("shop_payments", f"NOT coalesce({_METHOD_OK}, false)")),
        _tolerance_row("events", "event_id_unique", _surplus("shop_events", "event_id") + " = 0", "critical",
                       _surplus("shop_events", "event_id"), "0", "'duplicate_rows=' || " + _dups("shop_events", "event_id"),
                       "CAST(" + _surplus("shop_events", "event_id") + " AS VARCHAR)"),
        _tolerance_row("events", "timestamp_freshness", _tolerance_share(
            "shop_events", "event_timestamp <= TIMESTAMP '2025-12-31 23:59:59'") + " = 1.0", "critical",
            _tolerance_share("shop_events", "event_timestamp <= TIMESTAMP '2025-12-31 23:59:59'"), "1.0",
            "'failed_rows=' || " + _count_if("shop_events", "NOT coalesce(event_timestamp <= "
                                             "TIMESTAMP '2025-12-31 23:59:59', false)")),
        _tolerance_row("events", "customer_referential_integrity",
                       _tolerance_fk("shop_events", "customer_id", "shop_customers", "customer_id") + " = 1.0",
                       "critical", _tolerance_fk("shop_events", "customer_id", "shop_customers", "customer_id"), "1.0",
                       "'orphan_rows=' || " + _tolerance_orphans("shop_events", "customer_id", "shop_customers",
                                                                 "customer_id")),
    ]) + ") r(dataset, rule, status, severity, observed_num, observed_value, threshold, detail)"


def _schema_lists_sql(dataset: str, table: str, expected: dict[str, str]) -> str:
    values = ", ".join(f"('{c}', '{t}')" for c, t in expected.items())
    actual = (f"SELECT column_name, CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' "
              f"WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' "
              f"WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS t "
              f"FROM information_schema.columns WHERE table_name = '{table}'")
    expect = f"SELECT * FROM (VALUES {values}) e(column_name, t)"
    miss = (f"coalesce((SELECT list(column_name ORDER BY column_name) FROM ({expect}) "
            f"WHERE column_name NOT IN (SELECT column_name FROM ({actual}))), [])")
    unexp = (f"coalesce((SELECT list(column_name ORDER BY column_name) FROM ({actual}) "
             f"WHERE column_name NOT IN (SELECT column_name FROM ({expect}))), [])")
    wrong = (f"coalesce((SELECT list(e.column_name ORDER BY e.column_name) FROM ({expect}) e "
             f"JOIN ({actual}) a USING (column_name) WHERE e.t <> a.t), [])")
    return f"SELECT '{dataset}' AS dataset, {miss} AS missing, {unexp} AS unexpected, {wrong} AS wrong_types"


SCHEMA_CONFORMANCE_SQL = (
    "SELECT dataset, missing, unexpected, wrong_types, "
    "CASE WHEN len(missing) + len(unexpected) + len(wrong_types) = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM ("
    + " UNION ALL ".join(_schema_lists_sql(d, RAW_TABLES[d], CONTRACT_COLUMNS[d]) for d in DATASETS) + ")"
)
