"""Names, keys and schemas that every job in the library agrees on.

The four source tables are an online shop's nightly extract.  Each has one
primary key, one time column and a loader stamp ``ingested_at``.  The output
of the library is a snapshot: one row per customer and run date with 17
features, always in the column order of :data:`SNAPSHOT_COLUMNS`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class SourceSpec:
    """What the library needs from one raw source table."""

    name: str
    key: str
    time_col: str
    required: tuple[str, ...]
    parent_key: str | None = None


CUSTOMERS = SourceSpec(
    "shop_customers", "customer_id", "signup_date", ("customer_id", "signup_date")
)
SESSIONS = SourceSpec(
    "shop_sessions",
    "session_id",
    "start_time",
    ("session_id", "customer_id", "start_time"),
    parent_key="customer_id",
)
EVENTS = SourceSpec(
    "shop_events",
    "event_id",
    "timestamp",
    ("event_id", "session_id", "timestamp", "event_type", "product_id"),
    parent_key="session_id",
)
ORDERS = SourceSpec(
    "shop_orders",
    "order_id",
    "order_time",
    ("order_id", "customer_id", "order_time", "total_usd"),
    parent_key="customer_id",
)

SOURCES: dict[str, SourceSpec] = {
    "customers": CUSTOMERS,
    "sessions": SESSIONS,
    "events": EVENTS,
    "orders": ORDERS,
}

LOAD_STAMP = "ingested_at"

# What the columns of the source tables hold; a column has the same meaning in every table.
COLUMN_KINDS = {
    "customer_id": "id",
    "session_id": "id",
    "event_id": "id",
    "order_id": "id",
    "product_id": "id",
    "signup_date": "time",
    "start_time": "time",
    "timestamp": "time",
    "order_time": "time",
    "event_type": "text",
    "total_usd": "amount",
}
KIND_TYPES = {
    "id": (T.IntegralType,),
    "time": (T.TimestampType, T.TimestampNTZType, T.DateType, T.StringType),
    "text": (T.StringType,),
    "amount": (T.StringType, T.NumericType),
}

# Funnel stages in order; event types must match these exactly.
FUNNEL = ("page_view", "add_to_cart", "checkout", "purchase")

DEFAULT_RUN_DATE = "2025-10-01"
DEFAULT_WINDOWS = (7, 30)

# Snapshot columns in contract order.
SNAPSHOT_COLUMNS = [
    "customer_id", "run_date",
    "page_view_cnt_7d", "page_view_cnt_30d",
    "add_to_cart_cnt_7d", "add_to_cart_cnt_30d",
    "view_to_cart_conv_7d", "view_to_cart_conv_30d",
    "cart_to_purchase_conv_7d", "cart_to_purchase_conv_30d",
    "unique_products_7d", "unique_products_30d",
    "avg_session_duration_sec_30d",
    "sessions_cnt_7d", "sessions_cnt_30d",
    "days_since_last_purchase",
    "orders_cnt_30d", "orders_sum_usd_30d", "orders_avg_usd_30d",
]

SNAPSHOT_KEY = ("customer_id", "run_date")

_DOUBLE_COLUMNS = {
    "view_to_cart_conv_7d", "view_to_cart_conv_30d",
    "cart_to_purchase_conv_7d", "cart_to_purchase_conv_30d",
    "avg_session_duration_sec_30d",
    "orders_sum_usd_30d", "orders_avg_usd_30d",
}


def _snapshot_type(name: str) -> T.DataType:
    if name == "run_date":
        return T.StringType()
    if name in _DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.LongType()


SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField(c, _snapshot_type(c), True) for c in SNAPSHOT_COLUMNS]
)

FEATURE_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c not in SNAPSHOT_KEY]
RATIO_COLUMNS = [c for c in FEATURE_COLUMNS if "_conv_" in c]
MONOTONIC_PAIRS = [
    ("page_view_cnt_7d", "page_view_cnt_30d"),
    ("add_to_cart_cnt_7d", "add_to_cart_cnt_30d"),
    ("unique_products_7d", "unique_products_30d"),
    ("sessions_cnt_7d", "sessions_cnt_30d"),
]
