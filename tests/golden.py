"""A small hand-checked shop extract for run date 2025-10-01.

The rows are made up for the tests.  Each one exercises an ordering rule:
window bounds, drops before deduplication, deduplication before the cut,
events attributed through sessions that start later, durations without a
lower bound, bad amounts, recency flooring.  ``seq`` is the arrival order; it
becomes ``ingested_at`` so the first-arrival rule sees it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from shopsnap.sources.tables import Sources

RUN_DATE = "2025-10-01"
_LOAD = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text)


def loaded(seq: int) -> dt.datetime:
    return _LOAD + dt.timedelta(minutes=seq)


CUSTOMERS = [
    # seq, customer_id, signup_date
    (1, 1, "2024-01-01"),
    (2, 2, "2024-01-01"),
    (3, 3, "2025-10-15"),
    (4, 4, "junk"),
    (5, 5, "2024-01-01"),
    (6, 5, "2024-02-02"),
    (7, 6, "2024-01-01"),
]

SESSIONS = [
    # seq, session_id, customer_id, start_time
    (1, 10, 1, "2025-09-24 00:00:00"),
    (2, 11, 1, "2025-09-01 00:00:00"),
    (3, 12, 1, "2025-09-30 23:50:00"),
    (4, 13, 1, "2025-08-31 23:59:00"),
    (5, 50, 5, "2025-09-10 12:00:00"),
    (6, 60, 6, "2025-10-01 00:00:00"),
    (7, 40, 4, "2025-09-28 00:00:00"),
    (8, 10, 2, "2025-09-25 00:00:00"),
    (9, 51, 5, "2025-09-01 00:00:10"),
]

EVENTS = [
    # seq, event_id, session_id, timestamp, event_type, product_id
    (1, 1, 10, "2025-09-24 00:00:00", "page_view", 100),
    (2, 2, 10, "2025-09-24 00:01:00", "page_view", 100),
    (3, 3, 10, "2025-09-24 00:02:00", "add_to_cart", 101),
    (4, 4, 10, "2025-09-24 00:03:00", "checkout", None),
    (5, 5, 10, "2025-09-24 00:05:00", "purchase", None),
    (6, 6, 12, "2025-09-30 23:50:00", "page_view", 102),
    (7, 7, 12, "2025-09-30 23:51:00.500000", "wishlist", 103),
    (8, 8, 12, "2025-10-01 00:00:00", "add_to_cart", 104),
    (9, 9, 13, "2025-08-31 23:59:59", "page_view", 105),
    (10, 10, 13, "2025-09-01 00:00:00", "page_view", 106),
    (11, 11, 50, "2025-09-10 12:00:00", "page_view", None),
    (12, 12, 50, "2025-09-10 12:00:10", "add_to_cart", 200),
    (13, 13, 50, "2025-09-10 12:00:20", "add_to_cart", 201),
    (14, 14, 60, "2025-09-30 23:59:59", "page_view", 300),
    (15, 15, 99, "2025-09-29 00:00:00", "page_view", 400),
    (16, 16, 40, "2025-09-28 00:00:00", "page_view", 500),
    (17, 17, 10, None, "page_view", 107),
    (18, 2, 10, "2025-09-24 00:09:00", "add_to_cart", 108),
    (19, 19, 51, "2025-08-31 23:59:30", "page_view", 202),
    (20, 20, 51, "2025-09-01 00:00:30", "checkout", None),
]

ORDERS = [
    # seq, order_id, customer_id, order_time, total_usd
    (1, 1, 1, "2025-09-24 00:05:00", "100.50"),
    (2, 2, 1, "2025-09-30 23:00:00", "abc"),
    (3, 3, 1, "2025-10-01 00:00:00", "999"),
    (4, 4, 5, "2024-01-01 07:08:00", "20"),
    (5, 5, 6, None, "5"),
    (6, 5, 6, "2025-09-01 00:00:00", "40"),
    (7, 6, 2, "2025-10-05 00:00:00", "10"),
    (8, 6, 2, "2025-09-20 00:00:00", "10"),
]

CUSTOMER_SCHEMA = "customer_id bigint, signup_date string, country string, acquisition_channel string, ingested_at timestamp"
SESSION_SCHEMA = (
    "session_id bigint, customer_id bigint, start_time timestamp_ntz, device string, user_agent string, "
    "ingested_at timestamp"
)
EVENT_SCHEMA = (
    "event_id bigint, session_id bigint, timestamp timestamp_ntz, event_type string, product_id bigint, "
    "qty int, payment string, page_url string, ingested_at timestamp"
)
ORDER_SCHEMA = (
    "order_id bigint, customer_id bigint, order_time timestamp_ntz, total_usd string, payment_method string, "
    "ingested_at timestamp"
)


def golden_sources(
    spark: SparkSession,
    customers=CUSTOMERS,
    sessions=SESSIONS,
    events=EVENTS,
    orders=ORDERS,
) -> Sources:
    """The golden rows as raw source tables."""
    return Sources(
        customers=spark.createDataFrame(
            [(c, s, "DE", "ads", loaded(q)) for q, c, s in customers], CUSTOMER_SCHEMA
        ),
        sessions=spark.createDataFrame(
            [(sid, cid, ts(t), "mobile", "agent", loaded(q)) for q, sid, cid, t in sessions], SESSION_SCHEMA
        ),
        events=spark.createDataFrame(
            [(eid, sid, ts(t), et, pid, None, None, "/p", loaded(q)) for q, eid, sid, t, et, pid in events],
            EVENT_SCHEMA,
        ),
        orders=spark.createDataFrame(
            [(oid, cid, ts(t), amt, "card", loaded(q)) for q, oid, cid, t, amt in orders], ORDER_SCHEMA
        ),
    )


# Expected snapshot, one column per customer (1, 2, 3, 5, 6).
EXPECTED = {
    "page_view_cnt_7d": [3, 0, 0, 0, 1],
    "page_view_cnt_30d": [4, 0, 0, 1, 1],
    "add_to_cart_cnt_7d": [1, 0, 0, 0, 0],
    "add_to_cart_cnt_30d": [1, 0, 0, 2, 0],
    "view_to_cart_conv_7d": [1 / 3, 0.0, 0.0, 0.0, 0.0],
    "view_to_cart_conv_30d": [0.25, 0.0, 0.0, 2.0, 0.0],
    "cart_to_purchase_conv_7d": [1.0, 0.0, 0.0, 0.0, 0.0],
    "cart_to_purchase_conv_30d": [1.0, 0.0, 0.0, 0.0, 0.0],
    "unique_products_7d": [4, 0, 0, 0, 1],
    "unique_products_30d": [5, 0, 0, 2, 1],
    "avg_session_duration_sec_30d": [120.166667, 0.0, 0.0, 40.0, 0.0],
    "sessions_cnt_7d": [2, 0, 0, 0, 0],
    "sessions_cnt_30d": [3, 0, 0, 2, 0],
    "days_since_last_purchase": [0, -1, -1, 638, 30],
    "orders_cnt_30d": [2, 0, 0, 0, 1],
    "orders_sum_usd_30d": [100.5, 0.0, 0.0, 0.0, 40.0],
    "orders_avg_usd_30d": [50.25, 0.0, 0.0, 0.0, 40.0],
}
EXPECTED_CUSTOMERS = [1, 2, 3, 5, 6]
