"""The online-shop data model the bundled jobs run on.

Five business datasets (two dimensions, three facts) plus the stored history of
quality runs. Everything else in the library takes column names as arguments, so
these constants are only the defaults for the shop tables.
"""

from __future__ import annotations

DATASETS = ("customers", "products", "orders", "payments", "events")

# Raw table name of each dataset, as delivered.
RAW_TABLES = {
    "customers": "shop_customers",
    "products": "shop_products",
    "orders": "shop_orders",
    "payments": "shop_payments",
    "events": "shop_events",
}
HISTORY_TABLE = "check_runs"

# Declared schema of each raw delivery (what bronze ingest reads the files with).
RAW_SCHEMAS = {
    "customers": "customer_id BIGINT, customer_segment STRING, state STRING, city STRING, "
    "registration_date TIMESTAMP_NTZ, marketing_opt_in BOOLEAN, customer_status STRING",
    "products": "product_id BIGINT, sku STRING, department STRING, category STRING, "
    "unit_price DOUBLE, cost_price DOUBLE, supplier_id BIGINT, product_status STRING",
    "orders": "order_id BIGINT, order_date TIMESTAMP_NTZ, customer_id BIGINT, product_id BIGINT, "
    "channel STRING, quantity BIGINT, unit_price_at_order DOUBLE, discount_rate DOUBLE, "
    "shipping_amount DOUBLE, order_amount DOUBLE, order_status STRING, delivery_days INT, "
    "received_at TIMESTAMP_NTZ",
    "payments": "payment_id BIGINT, order_id BIGINT, payment_date TIMESTAMP_NTZ, "
    "payment_method STRING, payment_status STRING, amount_paid DOUBLE, installments BIGINT, "
    "received_at TIMESTAMP_NTZ",
    "events": "event_id BIGINT, event_timestamp TIMESTAMP_NTZ, customer_id BIGINT, order_id BIGINT, "
    "event_type STRING, device_type STRING, session_duration_seconds BIGINT, page_path STRING, "
    "received_at TIMESTAMP_NTZ",
}

# Column names and types each dataset's contract expects (order does not matter).
CONTRACT_COLUMNS = {
    "customers": {
        "customer_id": "bigint",
        "customer_segment": "string",
        "state": "string",
        "city": "string",
        "registration_date": "timestamp_ntz",
        "marketing_opt_in": "boolean",
        "customer_status": "string",
    },
    "products": {
        "product_id": "bigint",
        "sku": "string",
        "department": "string",
        "category": "string",
        "unit_price": "double",
        "cost_price": "double",
        "supplier_id": "bigint",
        "product_status": "string",
    },
    "orders": {
        "order_id": "bigint",
        "order_date": "timestamp_ntz",
        "customer_id": "bigint",
        "product_id": "bigint",
        "channel": "string",
        "quantity": "bigint",
        "unit_price_at_order": "double",
        "discount_rate": "double",
        "shipping_amount": "double",
        "order_amount": "double",
        "order_status": "string",
        "delivery_days": "int",
    },
    "payments": {
        "payment_id": "bigint",
        "order_id": "bigint",
        "payment_date": "timestamp_ntz",
        "payment_method": "string",
        "payment_status": "string",
        "amount_paid": "double",
        "installments": "bigint",
    },
    "events": {
        "event_id": "bigint",
        "event_timestamp": "timestamp_ntz",
        "customer_id": "bigint",
        "order_id": "bigint",
        "event_type": "string",
        "device_type": "string",
        "session_duration_seconds": "bigint",
    },
}

PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "payments": "payment_id",
    "events": "event_id",
}

# Accepted values of the domain-checked columns.
CUSTOMER_STATUSES = ("active", "inactive")
CUSTOMER_SEGMENTS = ("mass", "premium", "corporate")
PRODUCT_STATUSES = ("active", "discontinued")
ORDER_STATUSES = ("completed", "cancelled", "returned", "pending")
ORDER_CHANNELS = ("app", "web", "store", "marketplace", "unknown")
PAYMENT_METHODS = ("pix", "credit_card", "boleto", "wallet")
PAYMENT_STATUSES = ("approved", "refunded", "failed", "pending")
EVENT_TYPES = ("page_view", "search", "add_to_cart", "checkout_started", "purchase", "support_contact")
DEVICE_TYPES = ("mobile", "desktop", "tablet")

# Domain checks of the validation suites, in suite order: (dataset, column, allowed).
DOMAIN_CHECKS = (
    ("customers", "customer_status", CUSTOMER_STATUSES),
    ("customers", "customer_segment", CUSTOMER_SEGMENTS),
    ("products", "product_status", PRODUCT_STATUSES),
    ("orders", "order_status", ORDER_STATUSES),
    ("orders", "channel", ORDER_CHANNELS),
    ("payments", "payment_method", PAYMENT_METHODS),
    ("payments", "payment_status", PAYMENT_STATUSES),
    ("events", "event_type", EVENT_TYPES),
    ("events", "device_type", DEVICE_TYPES),
)

# Relationships of the star schema: (name, child, column, parent, parent column, skip nulls).
RELATIONSHIPS = (
    ("orders.customer_id->customers.customer_id", "orders", "customer_id", "customers", "customer_id", False),
    ("orders.product_id->products.product_id", "orders", "product_id", "products", "product_id", False),
    ("payments.order_id->orders.order_id", "payments", "order_id", "orders", "order_id", False),
    ("events.customer_id->customers.customer_id", "events", "customer_id", "customers", "customer_id", False),
    ("events.order_id->orders.order_id", "events", "order_id", "orders", "order_id", True),
)

# End of the business period; later business times are in the future.
REFERENCE_TIME = "2025-12-31 23:59:59"
PERIOD_START = "2025-01-01"
PERIOD_END = "2025-12-31"

# Delivery SLA in minutes and the column that shows the newest arrival.
FRESHNESS_SLA = (
    ("customers", "registration_date", 60),
    ("orders", "received_at", 30),
    ("payments", "received_at", 15),
    ("events", "received_at", 10),
)

# Retention in days and the column it applies to.
RETENTION = (
    ("customers", "registration_date", 730),
    ("orders", "order_date", 730),
    ("payments", "payment_date", 2555),
    ("events", "event_timestamp", 365),
)

# Default severity weights of the score.
DEFAULT_WEIGHTS = {"critical": 5.0, "error": 3.0, "warning": 1.0}
