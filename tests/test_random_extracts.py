"""Random small dirty extracts: the Spark jobs agree with the plain SQL.

Every table is generated from tiny value pools, so keys repeat with tied
load times, times sit on window bounds and the cut-off, and sign-up dates and
amounts are often junk.  All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from support import assert_same_rows, duckdb_rows, spark_rows
from golden import CUSTOMER_SCHEMA, EVENT_SCHEMA, ORDER_SCHEMA, SESSION_SCHEMA
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopsnap.plans import jobs
from shopsnap.plans import plain_sql as sql

UTC = dt.timezone.utc
LOADS = [dt.datetime(2025, 10, 1, h, tzinfo=UTC) for h in (1, 1, 2, 3)]
TIMES = [
    None,
    dt.datetime(2025, 8, 31, 23, 59, 59),
    dt.datetime(2025, 9, 1),
    dt.datetime(2025, 9, 23, 23, 59),
    dt.datetime(2025, 9, 24),
    dt.datetime(2025, 9, 30, 23),
    dt.datetime(2025, 10, 1),
    dt.datetime(2025, 10, 2, 12),
]
SIGNUPS = [None, "2024-01-01", "2025-10-15", "junk", "2025-02-30", "2024-03-01T10:00:00+03:00", " 2024-01-01"]
TYPES = [None, "page_view", "add_to_cart", "checkout", "purchase", "wishlist", "Page_View", "page_view "]
AMOUNTS = [None, "20", "-5.5", "1e2", "abc", "", "NaN", "1,299.00", "$45.00", "1d"]

customers = st.lists(
    st.tuples(st.integers(1, 5), st.sampled_from(SIGNUPS), st.sampled_from(["DE", None]), st.sampled_from(LOADS)),
    max_size=8,
)
sessions = st.lists(
    st.tuples(
        st.integers(1, 6), st.one_of(st.none(), st.integers(1, 6)), st.sampled_from(TIMES),
        st.sampled_from(["mobile", None]), st.sampled_from(LOADS),
    ),
    max_size=10,
)
events = st.lists(
    st.tuples(
        st.integers(1, 12), st.integers(1, 7), st.sampled_from(TIMES), st.sampled_from(TYPES),
        st.one_of(st.none(), st.integers(1, 3)), st.sampled_from(LOADS),
    ),
    max_size=25,
)
orders = st.lists(
    st.tuples(
        st.integers(1, 6), st.integers(1, 6), st.sampled_from(TIMES), st.sampled_from(AMOUNTS), st.sampled_from(LOADS)
    ),
    max_size=8,
)


def _write(spark, cs, ss, es, os_) -> str:
    folder = tempfile.mkdtemp(prefix="shopsnap-random-")
    tables = {
        "shop_customers": (spark.createDataFrame([(c, s, k, "ads", ld) for c, s, k, ld in cs], CUSTOMER_SCHEMA)),
        "shop_sessions": spark.createDataFrame([(s, c, t, d, "ua", ld) for s, c, t, d, ld in ss], SESSION_SCHEMA),
        "shop_events": spark.createDataFrame(
            [(e, s, t, ty, p, None, None, "/p", ld) for e, s, t, ty, p, ld in es], EVENT_SCHEMA
        ),
        "shop_orders": spark.createDataFrame([(o, c, t, a, "card", ld) for o, c, t, a, ld in os_], ORDER_SCHEMA),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(customers, sessions, events, orders)
def test_random_extract_snapshot_matches_sql(spark, cs, ss, es, os_):
    folder = _write(spark, cs, ss, es, os_)
    for job, statement in (
        (jobs.feature_snapshot, sql.FEATURE_SNAPSHOT_SQL),
        (jobs.clean_events, sql.CLEAN_EVENTS_SQL),
        (jobs.clean_orders, sql.CLEAN_ORDERS_SQL),
        (jobs.clean_customers, sql.CLEAN_CUSTOMERS_SQL),
        (jobs.rejected_source_rows, sql.REJECTED_SOURCE_ROWS_SQL),
    ):
        assert_same_rows(spark_rows(job(spark, folder)), duckdb_rows(statement, folder), None)
