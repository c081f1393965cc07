"""Raw -> silver: conform each table to its contract and quarantine what does not fit.

A conform job normalises domain text (trimmed, lower case), checks every row against
the contract and tags violations as ``<column>:<kind>`` with kind ``null`` (null or
NaN), ``domain``, ``range`` or ``duplicate``. Rows without tags are accepted and cast
to contract types; the others go to quarantine with all their tags and the raw row.

Repeated deliveries are handled without sorting key groups: identical raw rows are
first collapsed to one row with a copy count (map-side, so even a key delivered a
billion times shuffles once per task), the winning version of each key is a grouped
``min`` of a struct, and copies are expanded again only for the output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.columns import EXACT_TIMES, missing, norm_domain_text
from lakecheck.functions.text import unicode_nfc
from lakecheck.model import (
    CUSTOMER_SEGMENTS,
    CUSTOMER_STATUSES,
    DATASETS,
    DEVICE_TYPES,
    EVENT_TYPES,
    ORDER_CHANNELS,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    PRIMARY_KEYS,
    PRODUCT_STATUSES,
    REFERENCE_TIME,
)
from lakecheck.session import output_dir, reliable_checkpoint
from lakecheck.sources.sinks import run_concurrently, write_parquet
from lakecheck.sources.tables import layer_path, read_raw

SILVER = "silver"
REJECTS_COLUMNS = ("dataset", "record_key", "reasons", "record")


@dataclass(frozen=True)
class ConformSpec:
    """How one dataset is conformed."""

    dataset: str
    key: str
    normalise: dict[str, Callable[[], Column]] = field(default_factory=dict)
    null_columns: tuple[str, ...] = ()
    domains: tuple[tuple[str, tuple[str, ...]], ...] = ()
    ranges: tuple[tuple[str, Callable[[], Column]], ...] = ()
    dedup: str | None = None  # earliest | conflicting | shared_value
    dedup_order: tuple[str, ...] = ("received_at",)
    shared_value: str | None = None
    output: dict[str, Callable[[], Column]] = field(default_factory=dict)
    partition_by: tuple[str, Callable[[], Column]] | None = None


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def _money(name: str, places: int = 2, precision: int = 18) -> Callable[[], Column]:
    return lambda: F.col(name).try_cast(f"decimal({precision},{places})")


def _as_int(name: str) -> Callable[[], Column]:
    return lambda: F.col(name).try_cast("int")


def _as_date(name: str) -> Callable[[], Column]:
    return lambda: F.to_date(name)


ORDERS = ConformSpec(
    dataset="orders",
    key="order_id",
    normalise={
        "channel": lambda: F.coalesce(norm_domain_text("channel"), F.lit("unknown")),
        "order_status": lambda: norm_domain_text("order_status"),
    },
    null_columns=("order_id", "order_date", "customer_id", "product_id", "quantity", "unit_price_at_order",
                  "discount_rate", "shipping_amount", "order_amount", "order_status"),
    domains=(("channel", ORDER_CHANNELS), ("order_status", ORDER_STATUSES)),
    ranges=(("quantity", lambda: F.col("quantity") <= 0),
            ("discount_rate", lambda: (F.col("discount_rate") < 0) | (F.col("discount_rate") > 1))),
    dedup="earliest",
    output={
        "order_id": _c("order_id"), "order_date": _as_date("order_date"), "customer_id": _c("customer_id"),
        "product_id": _c("product_id"), "channel": _c("channel"), "quantity": _as_int("quantity"),
        "unit_price_at_order": _money("unit_price_at_order"), "discount_rate": _money("discount_rate", 6, 8),
        "shipping_amount": _money("shipping_amount"), "order_amount": _money("order_amount"),
        "order_status": _c("order_status"), "delivery_days": _c("delivery_days"), "received_at": _c("received_at"),
    },
    partition_by=("order_date", _c("order_date")),
)

PAYMENTS = ConformSpec(
    dataset="payments",
    key="payment_id",
    normalise={
        "payment_method": lambda: norm_domain_text("payment_method"),
        "payment_status": lambda: norm_domain_text("payment_status"),
    },
    null_columns=("payment_id", "order_id", "payment_date", "payment_method", "payment_status", "amount_paid",
                  "installments"),
    domains=(("payment_method", PAYMENT_METHODS), ("payment_status", PAYMENT_STATUSES)),
    ranges=(("installments", lambda: F.col("installments") < 1),
            ("amount_paid", lambda: (F.col("amount_paid") <= 0) & (F.col("payment_status") == "approved"))),
    dedup="earliest",
    output={
        "payment_id": _c("payment_id"), "order_id": _c("order_id"), "payment_date": _as_date("payment_date"),
        "payment_method": _c("payment_method"), "payment_status": _c("payment_status"),
        "amount_paid": _money("amount_paid"), "installments": _as_int("installments"),
        "received_at": _c("received_at"),
    },
    partition_by=("payment_date", _c("payment_date")),
)

EVENTS = ConformSpec(
    dataset="events",
    key="event_id",
    normalise={
        "event_type": lambda: norm_domain_text("event_type"),
        "device_type": lambda: norm_domain_text("device_type"),
    },
    null_columns=("event_id", "event_timestamp", "customer_id", "event_type", "device_type",
                  "session_duration_seconds"),
    domains=(("event_type", EVENT_TYPES), ("device_type", DEVICE_TYPES)),
    ranges=(("session_duration_seconds", lambda: F.col("session_duration_seconds") <= 0),),
    dedup="earliest",
    output={
        "event_id": _c("event_id"), "event_timestamp": _c("event_timestamp"), "customer_id": _c("customer_id"),
        "order_id": _c("order_id"), "event_type": _c("event_type"), "device_type": _c("device_type"),
        "session_duration_seconds": _as_int("session_duration_seconds"), "page_path": _c("page_path"),
        "received_at": _c("received_at"),
    },
    partition_by=("event_date", lambda: F.to_date("event_timestamp")),
)

CUSTOMERS = ConformSpec(
    dataset="customers",
    key="customer_id",
    normalise={
        "customer_segment": lambda: norm_domain_text("customer_segment"),
        "customer_status": lambda: norm_domain_text("customer_status"),
        "state": lambda: F.upper(F.trim("state")),
        "city": lambda: unicode_nfc(F.trim("city")),
    },
    null_columns=("customer_segment", "customer_status"),
    domains=(("customer_segment", CUSTOMER_SEGMENTS), ("customer_status", CUSTOMER_STATUSES)),
    ranges=(("registration_date", lambda: F.col("registration_date") > F.lit(REFERENCE_TIME).cast("timestamp_ntz")),),
    dedup="conflicting",
    output={
        "customer_id": _c("customer_id"), "customer_segment": _c("customer_segment"), "state": _c("state"),
        "city": _c("city"), "registration_date": _as_date("registration_date"),
        "marketing_opt_in": _c("marketing_opt_in"), "customer_status": _c("customer_status"),
    },
)

PRODUCTS = ConformSpec(
    dataset="products",
    key="product_id",
    normalise={
        "sku": lambda: F.upper(F.trim("sku")),
        "product_status": lambda: norm_domain_text("product_status"),
    },
    null_columns=("sku", "unit_price", "product_status"),
    domains=(("product_status", PRODUCT_STATUSES),),
    ranges=(("unit_price", lambda: F.col("unit_price") <= 0),
            ("cost_price", lambda: F.col("cost_price") <= 0)),
    dedup="shared_value",
    shared_value="sku",
    output={
        "product_id": _c("product_id"), "sku": _c("sku"), "department": _c("department"),
        "category": _c("category"), "unit_price": _money("unit_price"), "cost_price": _money("cost_price"),
        "supplier_id": _c("supplier_id"), "product_status": _c("product_status"),
    },
)

SPECS = {s.dataset: s for s in (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS, EVENTS)}


def _content_tags(df: DataFrame, spec: ConformSpec) -> Column:
    """Null, domain and range tags of a normalised row (duplicates come later)."""
    tags = []
    for c in spec.null_columns:
        tags.append(F.when(missing(df, c), F.lit(f"{c}:null")))
    for c, allowed in spec.domains:
        tags.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(allowed)), F.lit(f"{c}:domain")))
    for c, bad in spec.ranges:
        tags.append(F.when(~missing(df, c) & F.coalesce(bad(), F.lit(False)), F.lit(f"{c}:range")))
    for c, value in spec.output.items():
        if c in df.columns:  # a value that the declared type can't hold
            tags.append(F.when(~missing(df, c) & value().isNull(), F.lit(f"{c}:range")))
    return F.array_distinct(F.array_compact(F.array(*tags))) if tags else F.array().cast("array<string>")


def _raw_row(raw_columns: Sequence[str]) -> Column:
    """The raw row as a struct; it becomes text only for quarantined rows."""
    return F.struct(*[F.col(c) for c in raw_columns])


def record_text(raw: Column) -> Column:
    """The raw row as JSON text, nulls written out."""
    return F.to_json(raw, {"ignoreNullFields": "false", **EXACT_TIMES})


def _expand(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row ``copies`` times (copy counts come from collapsed deliveries)."""
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col(copies).cast("int")))).drop(
        "_copy", copies)


def tag_rows(raw: DataFrame, spec: ConformSpec) -> DataFrame:
    """Every input row (repeats included) normalised, with its sorted tag list and raw text.

    Returns the normalised columns plus ``_tags`` (array) and ``_record`` (the raw row as a struct).
    """
    raw_cols = raw.columns
    key = spec.key
    dup_tag = F.lit(f"{key}:duplicate")
    if spec.dedup == "earliest":
        # Collapse identical deliveries, pick each key's earliest version, expand back.
        versions = raw.groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("_m"))
        order = [*spec.dedup_order, *[c for c in raw_cols if c != key and c not in spec.dedup_order]]
        ranked = F.struct(*[F.col(c) for c in order])
        winners = versions.groupBy(key).agg(F.min(ranked).alias("_w")).withColumnRenamed(key, "_wk")
        joined = versions.join(winners, versions[key].eqNullSafe(winners["_wk"]), "left")
        is_winner = F.coalesce(ranked.eqNullSafe(F.col("_w")), F.lit(False))
        split = joined.select(*raw_cols, F.inline(F.array(
            F.struct(F.lit(False).alias("_dup"), F.when(is_winner, F.lit(1)).otherwise(F.lit(0)).alias("_k")),
            F.struct(F.lit(True).alias("_dup"),
                     (F.col("_m") - F.when(is_winner, F.lit(1)).otherwise(F.lit(0))).alias("_k")),
        ))).filter(F.col("_k") > 0)
        normal = split.select(*[spec.normalise[c]().alias(c) if c in spec.normalise else F.col(c) for c in raw_cols],
                              "_dup", "_k", _raw_row(raw_cols).alias("_record"))
        tags = F.array_sort(F.concat(_content_tags(normal, spec),
                                     F.when(F.col("_dup"), F.array(dup_tag)).otherwise(F.array().cast("array<string>"))))
        return _expand(normal.withColumn("_tags", tags).drop("_dup"), "_k")
    normal = raw.select(*[spec.normalise[c]().alias(c) if c in spec.normalise else F.col(c) for c in raw_cols],
                        _raw_row(raw_cols).alias("_record"))
    if spec.dedup == "conflicting":
        # Same key with differing normalised rows: every row of the key is rejected.
        versions = normal.groupBy(*raw_cols, "_record").agg(F.count(F.lit(1)).alias("_m"))
        distinct = versions.groupBy(key).agg(
            F.count_distinct(F.struct(*[F.col(c) for c in raw_cols])).alias("_nv")).withColumnRenamed(key, "_vk")
        joined = versions.join(distinct, versions[key].eqNullSafe(distinct["_vk"]), "left")
        conflict = F.coalesce(F.col("_nv") > 1, F.lit(False))
        tags = F.array_sort(F.concat(_content_tags(joined, spec),
                                     F.when(conflict, F.array(dup_tag)).otherwise(F.array().cast("array<string>"))))
        return joined.select(*raw_cols, "_record", "_m", tags.alias("_tags"))
    if spec.dedup == "shared_value":
        # The same normalised value on more than one key: all such rows are rejected.
        value = spec.shared_value
        owners = normal.filter(F.col(value).isNotNull()).groupBy(value).agg(
            F.count_distinct(key).alias("_owners")).withColumnRenamed(value, "_sv")
        joined = normal.join(owners, normal[value] == owners["_sv"], "left")
        shared = F.coalesce(F.col("_owners") > 1, F.lit(False))
        tags = F.array_sort(F.concat(_content_tags(joined, spec),
                                     F.when(shared, F.array(F.lit(f"{value}:duplicate"))).otherwise(
                                         F.array().cast("array<string>"))))
        return joined.select(*raw_cols, "_record", tags.alias("_tags"))
    return normal.withColumn("_tags", F.array_sort(_content_tags(normal, spec)))


def conform(raw: DataFrame, spec: ConformSpec, checkpoint: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted rows cast to contract types, rejected rows with their tags).

    With ``checkpoint`` the tagged rows are computed once and saved to the shared
    checkpoint folder, so writing both outputs does not run the conform plan twice.
    """
    tagged = tag_rows(raw, spec)
    if checkpoint:
        tagged = reliable_checkpoint(tagged)
    ok = F.size("_tags") == 0
    accepted = tagged.filter(ok)
    rejected = tagged.filter(~ok)
    if spec.dedup == "conflicting":
        # One accepted row per key: its rows are identical once normalised.
        accepted = accepted.dropDuplicates([spec.key])
        rejected = _expand(rejected, "_m")
    out_cols = [expr().alias(name) for name, expr in spec.output.items()]
    accepted = accepted.select(*out_cols)
    rejected = rejected.select(
        F.lit(spec.dataset).alias("dataset"),
        F.col(PRIMARY_KEYS[spec.dataset]).cast("bigint").alias("record_key"),
        F.col("_tags").alias("reasons"),
        record_text(F.col("_record")).alias("record"),
    )
    return accepted, rejected


def _root(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or output_dir(spark)


def store_silver(accepted: DataFrame, spec: ConformSpec, root: str) -> None:
    """Write accepted rows, partitioned where the contract says so."""
    path = layer_path(root, SILVER, spec.dataset)
    if spec.partition_by is None:
        write_parquet(accepted, path)
        return
    name, expr = spec.partition_by
    if name in spec.output:
        write_parquet(accepted, path, partition_by=[name])
    else:
        write_parquet(accepted.withColumn(name, expr()), path, partition_by=[name])


def rejects_path(root: str) -> str:
    return layer_path(root, SILVER, "rejects")


def store_rejects(rejected: DataFrame, root: str) -> None:
    """Replace this dataset's quarantine partition only."""
    (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset")
     .parquet(rejects_path(root)))


def conform_dataset(spark: SparkSession, raw_dir: str, dataset: str, out_dir: str | None = None) -> DataFrame:
    """Conform one raw table: write accepted rows to silver and rejects to quarantine."""
    root = _root(spark, out_dir)
    spec = SPECS[dataset]
    accepted, rejected = conform(read_raw(spark, raw_dir, dataset), spec, checkpoint=True)
    run_concurrently([lambda: store_rejects(rejected, root), lambda: store_silver(accepted, spec, root)])
    return accepted


def silver_orders(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conformed orders, one per order_id, partitioned by order date."""
    return conform_dataset(spark, raw_dir, "orders", out_dir)


def silver_payments(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conformed payments, one per payment_id, partitioned by payment date."""
    return conform_dataset(spark, raw_dir, "payments", out_dir)


def silver_events(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conformed events without redeliveries, partitioned by event date."""
    return conform_dataset(spark, raw_dir, "events", out_dir)


def silver_customers(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conformed customers: normalised text and Unicode, one row per customer."""
    return conform_dataset(spark, raw_dir, "customers", out_dir)


def silver_products(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conformed products: normalised SKU and status, prices as decimals."""
    return conform_dataset(spark, raw_dir, "products", out_dir)


def rejected_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine rows of all five conform jobs (without writing)."""
    parts = [conform(read_raw(spark, raw_dir, d), SPECS[d])[1] for d in DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_rejects(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw row a conform job rejects, with key and reasons; stored by dataset."""
    root = _root(spark, out_dir)
    path = rejects_path(root)
    (rejected_rows(spark, raw_dir).write.mode("overwrite").partitionBy("dataset").parquet(path))
    return spark.read.parquet(path).select(*REJECTS_COLUMNS)


def row_rule_tags(raw: DataFrame, spec: ConformSpec) -> DataFrame:
    """Normalised rows with the tags of the row rules only (no duplicate handling).

    Used by streaming jobs, which decide duplicates across batches themselves.
    """
    normal = raw.select(*[spec.normalise[c]().alias(c) if c in spec.normalise else F.col(c) for c in raw.columns],
                        _raw_row(raw.columns).alias("_record"))
    return normal.withColumn("_tags", F.array_sort(_content_tags(normal, spec)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) used by the test suite
# ---------------------------------------------------------------------------

_ORDER_TIES = ("received_at NULLS FIRST, order_date NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST, "
               "channel NULLS FIRST, quantity NULLS FIRST, unit_price_at_order NULLS FIRST, "
               "discount_rate NULLS FIRST, shipping_amount NULLS FIRST, order_amount NULLS FIRST, "
               "order_status NULLS FIRST, delivery_days NULLS FIRST")

SILVER_ORDERS_SQL = f"""
WITH n AS (
  SELECT *, coalesce(lower(trim(channel)), 'unknown') AS n_channel, lower(trim(order_status)) AS n_status,
         row_number() OVER (PARTITION BY order_id ORDER BY {_ORDER_TIES}) AS rn
  FROM shop_orders
), t AS (
  SELECT *, list_filter([
    CASE WHEN order_id IS NULL THEN 'order_id:null' END,
    CASE WHEN order_date IS NULL THEN 'order_date:null' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id:null' END,
    CASE WHEN product_id IS NULL THEN 'product_id:null' END,
    CASE WHEN quantity IS NULL THEN 'quantity:null' END,
    CASE WHEN unit_price_at_order IS NULL OR isnan(unit_price_at_order) THEN 'unit_price_at_order:null' END,
    CASE WHEN discount_rate IS NULL OR isnan(discount_rate) THEN 'discount_rate:null' END,
    CASE WHEN shipping_amount IS NULL OR isnan(shipping_amount) THEN 'shipping_amount:null' END,
    CASE WHEN order_amount IS NULL OR isnan(order_amount) THEN 'order_amount:null' END,
    CASE WHEN n_status IS NULL THEN 'order_status:null' END,
    CASE WHEN n_channel NOT IN ('app', 'web', 'store', 'marketplace', 'unknown') THEN 'channel:domain' END,
    CASE WHEN n_status NOT IN ('completed', 'cancelled', 'returned', 'pending') THEN 'order_status:domain' END,
    CASE WHEN quantity <= 0 THEN 'quantity:range' END,
    CASE WHEN NOT isnan(discount_rate) AND (discount_rate < 0 OR discount_rate > 1) THEN 'discount_rate:range' END,
    CASE WHEN rn > 1 THEN 'order_id:duplicate' END], lambda x: x IS NOT NULL) AS reasons
  FROM n
)
SELECT order_id, order_date::DATE AS order_date, customer_id, product_id, n_channel AS channel,
       quantity::INT AS quantity, unit_price_at_order::DECIMAL(18,2) AS unit_price_at_order,
       discount_rate::DECIMAL(8,6) AS discount_rate, shipping_amount::DECIMAL(18,2) AS shipping_amount,
       order_amount::DECIMAL(18,2) AS order_amount, n_status AS order_status, delivery_days, received_at
FROM t WHERE len(reasons) = 0
"""

SILVER_PAYMENTS_SQL = """
WITH n AS (
  SELECT *, lower(trim(payment_method)) AS n_method, lower(trim(payment_status)) AS n_status,
         row_number() OVER (PARTITION BY payment_id ORDER BY received_at NULLS FIRST, order_id NULLS FIRST,
           payment_date NULLS FIRST, payment_method NULLS FIRST, payment_status NULLS FIRST,
           amount_paid NULLS FIRST, installments NULLS FIRST) AS rn
  FROM shop_payments
), t AS (
  SELECT *, list_filter([
    CASE WHEN payment_id IS NULL THEN 'payment_id:null' END,
    CASE WHEN order_id IS NULL THEN 'order_id:null' END,
    CASE WHEN payment_date IS NULL THEN 'payment_date:null' END,
    CASE WHEN n_method IS NULL THEN 'payment_method:null' END,
    CASE WHEN n_status IS NULL THEN 'payment_status:null' END,
    CASE WHEN amount_paid IS NULL OR isnan(amount_paid) THEN 'amount_paid:null' END,
    CASE WHEN installments IS NULL THEN 'installments:null' END,
    CASE WHEN n_method NOT IN ('pix', 'credit_card', 'boleto', 'wallet') THEN 'payment_method:domain' END,
    CASE WHEN n_status NOT IN ('approved', 'refunded', 'failed', 'pending') THEN 'payment_status:domain' END,
    CASE WHEN installments < 1 THEN 'installments:range' END,
    CASE WHEN NOT isnan(amount_paid) AND amount_paid <= 0 AND n_status = 'approved' THEN 'amount_paid:range' END,
    CASE WHEN rn > 1 THEN 'payment_id:duplicate' END], lambda x: x IS NOT NULL) AS reasons
  FROM n
)
SELECT payment_id, order_id, payment_date::DATE AS payment_date, n_method AS payment_method,
       n_status AS payment_status, amount_paid::DECIMAL(18,2) AS amount_paid, installments::INT AS installments,
       received_at
FROM t WHERE len(reasons) = 0
"""

SILVER_EVENTS_SQL = """
WITH n AS (
  SELECT *, lower(trim(event_type)) AS n_type, lower(trim(device_type)) AS n_device,
         row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS FIRST, event_timestamp NULLS FIRST,
           customer_id NULLS FIRST, order_id NULLS FIRST, event_type NULLS FIRST, device_type NULLS FIRST,
           session_duration_seconds NULLS FIRST, page_path NULLS FIRST) AS rn
  FROM shop_events
), t AS (
  SELECT *, list_filter([
    CASE WHEN event_id IS NULL THEN 'event_id:null' END,
    CASE WHEN event_timestamp IS NULL THEN 'event_timestamp:null' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id:null' END,
    CASE WHEN n_type IS NULL THEN 'event_type:null' END,
    CASE WHEN n_device IS NULL THEN 'device_type:null' END,
    CASE WHEN session_duration_seconds IS NULL THEN 'session_duration_seconds:null' END,
    CASE WHEN n_type NOT IN ('page_view', 'search', 'add_to_cart', 'checkout_started', 'purchase',
                             'support_contact') THEN 'event_type:domain' END,
    CASE WHEN n_device NOT IN ('mobile', 'desktop', 'tablet') THEN 'device_type:domain' END,
    CASE WHEN session_duration_seconds <= 0 THEN 'session_duration_seconds:range' END,
    CASE WHEN rn > 1 THEN 'event_id:duplicate' END], lambda x: x IS NOT NULL) AS reasons
  FROM n
)
SELECT event_id, event_timestamp, customer_id, order_id, n_type AS event_type, n_device AS device_type,
       session_duration_seconds::INT AS session_duration_seconds, page_path, received_at
FROM t WHERE len(reasons) = 0
"""

SILVER_CUSTOMERS_SQL = """
WITH n AS (
  SELECT customer_id, lower(trim(customer_segment)) AS customer_segment, upper(trim(state)) AS state,
         nfc_normalize(trim(city)) AS city, registration_date, marketing_opt_in,
         lower(trim(customer_status)) AS customer_status
  FROM shop_customers
), versions AS (
  SELECT customer_id, count(DISTINCT (customer_segment, state, city, registration_date, marketing_opt_in,
                                      customer_status)) AS nv
  FROM n GROUP BY customer_id
), t AS (
  SELECT DISTINCT n.*, list_filter([
    CASE WHEN n.customer_segment IS NULL THEN 'customer_segment:null' END,
    CASE WHEN n.customer_status IS NULL THEN 'customer_status:null' END,
    CASE WHEN n.customer_segment NOT IN ('mass', 'premium', 'corporate') THEN 'customer_segment:domain' END,
    CASE WHEN n.customer_status NOT IN ('active', 'inactive') THEN 'customer_status:domain' END,
    CASE WHEN n.registration_date > TIMESTAMP '2025-12-31 23:59:59' THEN 'registration_date:range' END,
    CASE WHEN v.nv > 1 THEN 'customer_id:duplicate' END], lambda x: x IS NOT NULL) AS reasons
  FROM n JOIN versions v ON n.customer_id IS NOT DISTINCT FROM v.customer_id
)
SELECT customer_id, customer_segment, state, city, registration_date::DATE AS registration_date,
       marketing_opt_in, customer_status
FROM t WHERE len(reasons) = 0
"""

SILVER_PRODUCTS_SQL = """
WITH n AS (
  SELECT product_id, upper(trim(sku)) AS sku, department, category, unit_price, cost_price, supplier_id,
         lower(trim(product_status)) AS product_status
  FROM shop_products
), owners AS (
  SELECT sku, count(DISTINCT product_id) AS k FROM n WHERE sku IS NOT NULL GROUP BY sku
), t AS (
  SELECT n.*, list_filter([
    CASE WHEN n.sku IS NULL THEN 'sku:null' END,
    CASE WHEN n.unit_price IS NULL OR isnan(n.unit_price) THEN 'unit_price:null' END,
    CASE WHEN n.product_status IS NULL THEN 'product_status:null' END,
    CASE WHEN n.product_status NOT IN ('active', 'discontinued') THEN 'product_status:domain' END,
    CASE WHEN NOT isnan(n.unit_price) AND n.unit_price <= 0 THEN 'unit_price:range' END,
    CASE WHEN NOT isnan(n.cost_price) AND n.cost_price <= 0 THEN 'cost_price:range' END,
    CASE WHEN o.k > 1 THEN 'sku:duplicate' END], lambda x: x IS NOT NULL) AS reasons
  FROM n LEFT JOIN owners o ON n.sku = o.sku
)
SELECT product_id, sku, department, category, unit_price::DECIMAL(18,2) AS unit_price,
       CASE WHEN isnan(cost_price) THEN NULL ELSE cost_price END::DECIMAL(18,2) AS cost_price, supplier_id,
       product_status
FROM t WHERE len(reasons) = 0
"""
