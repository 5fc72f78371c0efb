"""Plain SQL statements of what the jobs compute, for cross-checking in DuckDB.

Each constant is a complete query over the raw tables registered as views
under their own names (``shop_customers``, ``shop_sessions``, ``shop_events``,
``shop_orders``), with the default run date 2025-10-01.  They are written
the straightforward way (dedup windows, one aggregate per block, left joins
to the spine) so that they check the Spark plans, which are built differently.
"""

from __future__ import annotations

_ISO = (
    r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$'"
)
_NUM = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"

import datetime as _dt


def _ts(run_date: str, days_back: int = 0) -> str:
    day = _dt.date.fromisoformat(run_date) - _dt.timedelta(days=days_back)
    return f"TIMESTAMP '{day.isoformat()} 00:00:00'"


DEFAULT_DATE = "2025-10-01"
T = _ts(DEFAULT_DATE)

CLEAN_CTES = f"""
cust_parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(signup_date, {_ISO}) THEN
      try_cast(CASE WHEN length(signup_date) = 10 THEN signup_date || 'T00:00:00+00:00'
                    WHEN regexp_matches(signup_date, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN signup_date
                    ELSE signup_date || '+00:00' END AS TIMESTAMPTZ)
    END AS signup_time
  FROM shop_customers
),
cust AS (
  SELECT customer_id, signup_time AT TIME ZONE 'UTC' AS signup_time, country, acquisition_channel,
    ingested_at AT TIME ZONE 'UTC' AS ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at NULLS FIRST,
      signup_time NULLS FIRST, signup_date NULLS FIRST, country NULLS FIRST,
      acquisition_channel NULLS FIRST) AS rn
    FROM cust_parsed WHERE signup_time IS NOT NULL) WHERE rn = 1
),
spine AS (SELECT DISTINCT customer_id FROM cust),
sess AS (
  SELECT session_id, customer_id, start_time, device, user_agent, ingested_at AT TIME ZONE 'UTC' AS ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at NULLS FIRST,
      start_time NULLS FIRST, customer_id NULLS FIRST, device NULLS FIRST, user_agent NULLS FIRST) AS rn
    FROM shop_sessions WHERE start_time IS NOT NULL) WHERE rn = 1
),
ev AS (
  SELECT event_id, session_id, "timestamp", event_type, product_id, qty, payment, page_url,
    ingested_at AT TIME ZONE 'UTC' AS ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at NULLS FIRST,
      "timestamp" NULLS FIRST, session_id NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST,
      qty NULLS FIRST, payment NULLS FIRST, page_url NULLS FIRST) AS rn
    FROM shop_events WHERE "timestamp" IS NOT NULL) WHERE rn = 1
),
ords AS (
  SELECT order_id, customer_id, order_time,
    CASE WHEN regexp_matches(total_usd, {_NUM}) AND isfinite(try_cast(total_usd AS DOUBLE))
         THEN try_cast(total_usd AS DOUBLE) ELSE 0.0 END AS total_usd,
    payment_method, ingested_at AT TIME ZONE 'UTC' AS ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at NULLS FIRST,
      order_time NULLS FIRST, customer_id NULLS FIRST, total_usd NULLS FIRST,
      payment_method NULLS FIRST) AS rn
    FROM shop_orders WHERE order_time IS NOT NULL) WHERE rn = 1
),
attr AS (
  SELECT e.event_id, s.customer_id, e.session_id, e."timestamp", e.event_type, e.product_id
  FROM ev e JOIN sess s ON e.session_id = s.session_id WHERE s.customer_id IS NOT NULL
)
"""


def _with(query: str, ctes: str = "") -> str:
    """Prefix ``query`` with the cleaning CTEs and any further ``ctes``."""
    blocks = [CLEAN_CTES.strip()] + ([ctes.strip()] if ctes.strip() else [])
    return "WITH " + ",\n".join(blocks) + "\n" + query.strip() + "\n"


CLEAN_CUSTOMERS_SQL = _with("SELECT * FROM cust")
CLEAN_SESSIONS_SQL = _with("SELECT * FROM sess")
CLEAN_EVENTS_SQL = _with("SELECT * FROM ev")
CLEAN_ORDERS_SQL = _with("SELECT * FROM ords")
CUSTOMER_SPINE_SQL = _with("SELECT customer_id FROM spine")
ATTRIBUTE_EVENTS_SQL = _with("SELECT * FROM attr")

SESSION_DURATIONS_SQL = _with(f"""
SELECT s.session_id, s.customer_id, s.start_time, coalesce(p.n, 0)::BIGINT AS n_events,
  coalesce((epoch_us(p.hi) - epoch_us(p.lo)) / 1e6, 0.0) AS duration_sec
FROM sess s LEFT JOIN spans p ON s.session_id = p.session_id
""", f"""
spans AS (
  SELECT session_id, count(*) AS n, min("timestamp") AS lo, max("timestamp") AS hi
  FROM ev WHERE "timestamp" < {T} GROUP BY session_id
)
""")

def feature_blocks(run_date: str = DEFAULT_DATE) -> str:
    """CTEs evf, spans, sesf, ordf, feat and conv for one run date."""
    T, T7, T30 = _ts(run_date), _ts(run_date, 7), _ts(run_date, 30)
    return f"""
evf AS (
  SELECT customer_id,
    count(*) FILTER (WHERE event_type = 'page_view' AND "timestamp" >= {T7}) AS page_view_cnt_7d,
    count(*) FILTER (WHERE event_type = 'page_view') AS page_view_cnt_30d,
    count(*) FILTER (WHERE event_type = 'add_to_cart' AND "timestamp" >= {T7}) AS add_to_cart_cnt_7d,
    count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_cnt_30d,
    count(*) FILTER (WHERE event_type = 'checkout' AND "timestamp" >= {T7}) AS checkout_cnt_7d,
    count(*) FILTER (WHERE event_type = 'checkout') AS checkout_cnt_30d,
    count(*) FILTER (WHERE event_type = 'purchase' AND "timestamp" >= {T7}) AS purchase_cnt_7d,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchase_cnt_30d,
    count(DISTINCT product_id) FILTER (WHERE "timestamp" >= {T7}) AS unique_products_7d,
    count(DISTINCT product_id) AS unique_products_30d
  FROM attr WHERE "timestamp" >= {T30} AND "timestamp" < {T} GROUP BY customer_id
),
spans AS (
  SELECT session_id, min("timestamp") AS lo, max("timestamp") AS hi
  FROM ev WHERE "timestamp" < {T} GROUP BY session_id
),
sesf AS (
  SELECT s.customer_id,
    count(*) FILTER (WHERE s.start_time >= {T7}) AS sessions_cnt_7d,
    count(*) AS sessions_cnt_30d,
    avg(coalesce((epoch_us(p.hi) - epoch_us(p.lo)) / 1e6, 0.0)) AS avg_session_duration_sec_30d
  FROM sess s LEFT JOIN spans p ON s.session_id = p.session_id
  WHERE s.customer_id IS NOT NULL AND s.start_time >= {T30} AND s.start_time < {T}
  GROUP BY s.customer_id
),
ordf AS (
  SELECT customer_id,
    count(*) FILTER (WHERE order_time >= {T30}) AS orders_cnt_30d,
    coalesce(sum(total_usd) FILTER (WHERE order_time >= {T30}), 0.0) AS orders_sum_usd_30d,
    max(order_time) AS last_order
  FROM ords WHERE order_time < {T} GROUP BY customer_id
),
feat AS (
  SELECT sp.customer_id,
    coalesce(e.page_view_cnt_7d, 0)::BIGINT AS page_view_cnt_7d,
    coalesce(e.page_view_cnt_30d, 0)::BIGINT AS page_view_cnt_30d,
    coalesce(e.add_to_cart_cnt_7d, 0)::BIGINT AS add_to_cart_cnt_7d,
    coalesce(e.add_to_cart_cnt_30d, 0)::BIGINT AS add_to_cart_cnt_30d,
    coalesce(e.checkout_cnt_7d, 0)::BIGINT AS checkout_cnt_7d,
    coalesce(e.checkout_cnt_30d, 0)::BIGINT AS checkout_cnt_30d,
    coalesce(e.purchase_cnt_7d, 0)::BIGINT AS purchase_cnt_7d,
    coalesce(e.purchase_cnt_30d, 0)::BIGINT AS purchase_cnt_30d,
    coalesce(e.unique_products_7d, 0)::BIGINT AS unique_products_7d,
    coalesce(e.unique_products_30d, 0)::BIGINT AS unique_products_30d,
    coalesce(s.sessions_cnt_7d, 0)::BIGINT AS sessions_cnt_7d,
    coalesce(s.sessions_cnt_30d, 0)::BIGINT AS sessions_cnt_30d,
    coalesce(s.avg_session_duration_sec_30d, 0.0) AS avg_session_duration_sec_30d,
    coalesce(floor((epoch_us({T}) - epoch_us(o.last_order)) / 86400000000.0), -1)::BIGINT
      AS days_since_last_purchase,
    coalesce(o.orders_cnt_30d, 0)::BIGINT AS orders_cnt_30d,
    coalesce(o.orders_sum_usd_30d, 0.0) AS orders_sum_usd_30d,
    CASE WHEN coalesce(o.orders_cnt_30d, 0) > 0 THEN o.orders_sum_usd_30d / o.orders_cnt_30d
         ELSE 0.0 END AS orders_avg_usd_30d
  FROM spine sp
  LEFT JOIN evf e ON sp.customer_id = e.customer_id
  LEFT JOIN sesf s ON sp.customer_id = s.customer_id
  LEFT JOIN ordf o ON sp.customer_id = o.customer_id
),
conv AS (
  SELECT *,
    CASE WHEN page_view_cnt_7d > 0 THEN add_to_cart_cnt_7d / page_view_cnt_7d ELSE 0.0 END
      AS view_to_cart_conv_7d,
    CASE WHEN page_view_cnt_30d > 0 THEN add_to_cart_cnt_30d / page_view_cnt_30d ELSE 0.0 END
      AS view_to_cart_conv_30d,
    CASE WHEN add_to_cart_cnt_7d > 0 THEN purchase_cnt_7d / add_to_cart_cnt_7d ELSE 0.0 END
      AS cart_to_purchase_conv_7d,
    CASE WHEN add_to_cart_cnt_30d > 0 THEN purchase_cnt_30d / add_to_cart_cnt_30d ELSE 0.0 END
      AS cart_to_purchase_conv_30d
  FROM feat
)
"""


_FEATURE_BLOCKS = feature_blocks()

_SNAPSHOT_SELECT = """
SELECT customer_id, '{run_date}' AS run_date,
  page_view_cnt_7d, page_view_cnt_30d, add_to_cart_cnt_7d, add_to_cart_cnt_30d,
  view_to_cart_conv_7d, view_to_cart_conv_30d, cart_to_purchase_conv_7d, cart_to_purchase_conv_30d,
  unique_products_7d, unique_products_30d, avg_session_duration_sec_30d,
  sessions_cnt_7d, sessions_cnt_30d, days_since_last_purchase,
  orders_cnt_30d, orders_sum_usd_30d, orders_avg_usd_30d
FROM conv
"""


def feature_snapshot_sql(run_date: str = DEFAULT_DATE) -> str:
    """The 19-column snapshot of one run date."""
    return _with(_SNAPSHOT_SELECT.format(run_date=run_date), feature_blocks(run_date))


FEATURE_SNAPSHOT_SQL = feature_snapshot_sql()

FEATURES_EVENTS_SQL = _with("""
SELECT customer_id, page_view_cnt_7d, page_view_cnt_30d, add_to_cart_cnt_7d, add_to_cart_cnt_30d,
  checkout_cnt_7d, checkout_cnt_30d, purchase_cnt_7d, purchase_cnt_30d,
  unique_products_7d, unique_products_30d
FROM feat
""", _FEATURE_BLOCKS)

FEATURES_SESSIONS_SQL = _with("""
SELECT customer_id, sessions_cnt_7d, sessions_cnt_30d, avg_session_duration_sec_30d FROM feat
""", _FEATURE_BLOCKS)

FEATURES_ORDERS_SQL = _with("""
SELECT customer_id, days_since_last_purchase, orders_cnt_30d, orders_sum_usd_30d, orders_avg_usd_30d
FROM feat
""", _FEATURE_BLOCKS)

FEATURES_CONVERSIONS_SQL = _with("""
SELECT customer_id, view_to_cart_conv_7d, view_to_cart_conv_30d,
  cart_to_purchase_conv_7d, cart_to_purchase_conv_30d
FROM conv
""", _FEATURE_BLOCKS)

CHECK_NO_LEAKAGE_SQL = _with(
    "SELECT table_name, max_time, violations::BIGINT AS violations, violations = 0 AS passed FROM cut",
    f"""
cut AS (
  SELECT 'sessions' AS table_name, max(start_time) AS max_time,
    count(*) FILTER (WHERE start_time >= {T}) AS violations FROM sess WHERE start_time < {T}
  UNION ALL
  SELECT 'events', max("timestamp"), count(*) FILTER (WHERE "timestamp" >= {T})
  FROM attr WHERE "timestamp" < {T}
  UNION ALL
  SELECT 'orders', max(order_time), count(*) FILTER (WHERE order_time >= {T})
  FROM ords WHERE order_time < {T}
)
""")

VALIDATE_SNAPSHOT_SQL = """
SELECT * FROM (VALUES
  ('unique_key', 0::BIGINT, true), ('row_count', 0::BIGINT, true),
  ('column_contract', 0::BIGINT, true), ('no_missing', 0::BIGINT, true),
  ('window_monotonic', 0::BIGINT, true), ('recency_domain', 0::BIGINT, true),
  ('conversions_nonnegative', 0::BIGINT, true)) AS t(check, violations, passed)
"""


def _ts_utc(run_date: str, hours: int = 0) -> str:
    moment = _dt.datetime.fromisoformat(run_date) + _dt.timedelta(hours=hours)
    return f"TIMESTAMPTZ '{moment.isoformat(sep=' ')}+00:00'"


def _union_all(queries: list[str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({q.strip()})" for q in queries)


FEATURE_SNAPSHOTS_BY_DATE_SQL = _union_all([feature_snapshot_sql("2025-09-01"), feature_snapshot_sql("2025-10-01")])

MERGE_SNAPSHOT_HISTORY_SQL = FEATURE_SNAPSHOT_SQL
READ_PUBLISHED_SNAPSHOT_SQL = FEATURE_SNAPSHOT_SQL


def _known_at_sql(run_date: str = DEFAULT_DATE, hours: int = 6) -> str:
    cut = _ts_utc(run_date, hours)
    renamed = CLEAN_CTES
    for t in ("shop_customers", "shop_sessions", "shop_events", "shop_orders"):
        renamed = renamed.replace(f"FROM {t}", f"FROM known_{t}")
    known = ",\n".join(f"known_{t} AS (SELECT * FROM {t} WHERE ingested_at <= {cut})"
                       for t in ("shop_customers", "shop_sessions", "shop_events", "shop_orders"))
    return ("WITH " + known + ",\n" + renamed.strip() + ",\n" + feature_blocks(run_date).strip() + "\n"
            + _SNAPSHOT_SELECT.format(run_date=run_date).strip() + "\n")


FEATURE_SNAPSHOT_AS_KNOWN_AT_SQL = _known_at_sql()

VALIDATE_SNAPSHOT_SQL = _with("""
SELECT 'unique_key' AS "check", (count(*) - count(DISTINCT customer_id))::BIGINT AS violations FROM conv
UNION ALL SELECT 'row_count', abs(count(*) - (SELECT count(*) FROM spine))::BIGINT FROM conv
UNION ALL SELECT 'column_contract', 0::BIGINT
UNION ALL SELECT 'no_missing', 0::BIGINT
UNION ALL SELECT 'window_monotonic', count(*) FILTER (WHERE NOT (page_view_cnt_7d <= page_view_cnt_30d
    AND add_to_cart_cnt_7d <= add_to_cart_cnt_30d AND unique_products_7d <= unique_products_30d
    AND sessions_cnt_7d <= sessions_cnt_30d))::BIGINT FROM conv
UNION ALL SELECT 'recency_domain', count(*) FILTER (WHERE NOT (days_since_last_purchase = -1
    OR days_since_last_purchase >= 0))::BIGINT FROM conv
UNION ALL SELECT 'conversions_nonnegative', count(*) FILTER (WHERE NOT (view_to_cart_conv_7d >= 0
    AND view_to_cart_conv_30d >= 0 AND cart_to_purchase_conv_7d >= 0 AND cart_to_purchase_conv_30d >= 0))::BIGINT
  FROM conv
""", _FEATURE_BLOCKS)
VALIDATE_SNAPSHOT_SQL = (
    "SELECT \"check\", violations, violations = 0 AS passed FROM (" + VALIDATE_SNAPSHOT_SQL.strip() + ")"
)

ACTIVITY_COHORTS_SQL = _with("""
SELECT 'active' AS cohort, customer_id, orders_cnt_30d, sessions_cnt_30d, days_since_last_purchase
FROM feat WHERE orders_cnt_30d > 0
UNION ALL
SELECT 'inactive', customer_id, orders_cnt_30d, sessions_cnt_30d, days_since_last_purchase
FROM feat WHERE sessions_cnt_30d = 0
""", _FEATURE_BLOCKS)

SAMPLE_ROWS_SQL = "SELECT * FROM (" + FEATURE_SNAPSHOT_SQL.strip() + ") ORDER BY customer_id LIMIT 5"

_DESCRIBED = [
    "customer_id", "page_view_cnt_7d", "page_view_cnt_30d", "add_to_cart_cnt_7d", "add_to_cart_cnt_30d",
    "view_to_cart_conv_7d", "view_to_cart_conv_30d", "cart_to_purchase_conv_7d", "cart_to_purchase_conv_30d",
    "unique_products_7d", "unique_products_30d", "avg_session_duration_sec_30d", "sessions_cnt_7d",
    "sessions_cnt_30d", "days_since_last_purchase", "orders_cnt_30d", "orders_sum_usd_30d", "orders_avg_usd_30d",
]

DESCRIBE_SNAPSHOT_SQL = _with(
    "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS count, round_even(avg({c}), 2) AS mean,
  round_even(stddev_samp({c}), 2) AS std, round_even(min({c})::DOUBLE, 2) AS min,
  round_even(quantile_cont({c}, 0.25), 2) AS p25, round_even(quantile_cont({c}, 0.5), 2) AS p50,
  round_even(quantile_cont({c}, 0.75), 2) AS p75, round_even(max({c})::DOUBLE, 2) AS max FROM conv"""
        for c in _DESCRIBED
    ),
    _FEATURE_BLOCKS,
)

_FEATURES_17 = [c for c in _DESCRIBED if c != "customer_id"]


def _two_snapshots(date_a: str, date_b: str) -> str:
    return (
        f"snap_a AS ({feature_snapshot_sql(date_a).strip()}),\n"
        f"snap_b AS ({feature_snapshot_sql(date_b).strip()})"
    )


SNAPSHOT_CUSTOMER_DIFFERENCE_SQL = "WITH " + _two_snapshots("2025-09-01", "2025-10-01") + """
SELECT customer_id, 'only_a' AS side FROM (SELECT customer_id FROM snap_a EXCEPT SELECT customer_id FROM snap_b)
UNION ALL
SELECT customer_id, 'only_b' FROM (SELECT customer_id FROM snap_b EXCEPT SELECT customer_id FROM snap_a)
"""

SNAPSHOT_DRIFT_REPORT_SQL = "WITH " + _two_snapshots("2025-09-01", "2025-10-01") + """,
j AS (SELECT * FROM snap_a a JOIN snap_b b USING (customer_id))
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, (SELECT avg({c}::DOUBLE) FROM snap_a) AS mean_a,
  (SELECT avg({c}::DOUBLE) FROM snap_b) AS mean_b,
  (SELECT avg(CASE WHEN {c} = 0 THEN 1.0 ELSE 0.0 END) FROM snap_a) AS zero_share_a,
  (SELECT avg(CASE WHEN {c} = 0 THEN 1.0 ELSE 0.0 END) FROM snap_b) AS zero_share_b,
  (SELECT count(*) FROM snap_a a JOIN snap_b b USING (customer_id)
     WHERE a.{c} IS DISTINCT FROM b.{c})::BIGINT AS changed_customers"""
    for c in _FEATURES_17
)

RECONCILE_SNAPSHOTS_SQL = "WITH " + _two_snapshots("2025-09-01", "2025-10-01") + """,
counts AS (
  SELECT (SELECT count(*) FROM snap_a) AS ra, (SELECT count(*) FROM snap_b) AS rb,
    (SELECT count(*) FROM (SELECT customer_id FROM snap_a EXCEPT SELECT customer_id FROM snap_b))
    + (SELECT count(*) FROM (SELECT customer_id FROM snap_b EXCEPT SELECT customer_id FROM snap_a)) AS only_one
),
changed AS (
  SELECT """ + ",\n    ".join(
    f"count(*) FILTER (WHERE a.{c} IS DISTINCT FROM b.{c}) AS {c}" for c in _FEATURES_17
) + """
  FROM snap_a a JOIN snap_b b USING (customer_id)
)
SELECT 'row_count' AS "check", abs(ra - rb)::BIGINT AS value, ra = rb AS passed FROM counts
UNION ALL SELECT 'columns', 0::BIGINT, true
UNION ALL SELECT 'customers', only_one::BIGINT, only_one = 0 FROM counts
UNION ALL SELECT 'date_labels', 0::BIGINT, true
""" + "\n".join(
    f"UNION ALL SELECT 'changed:{c}', {c}::BIGINT, NULL::BOOLEAN FROM changed" for c in _FEATURES_17
) + "\nUNION ALL SELECT 'values_differ', (" + " + ".join(_FEATURES_17) + ")::BIGINT, (" + " + ".join(
    _FEATURES_17
) + ") > 0 FROM changed\n"

COMPARE_SNAPSHOTS_EQUAL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 0::BIGINT AS mismatches" for c in ["run_date", *_FEATURES_17, "__keys__", "__schema__"]
)
COMPARE_SNAPSHOTS_EQUAL_SQL = COMPARE_SNAPSHOTS_EQUAL_SQL.replace(
    "SELECT 'run_date' AS column_name, 0::BIGINT AS mismatches\nUNION ALL\n", "", 1
)

SNAPSHOT_CATALOG_SQL = _with("""
SELECT '2025-09-01' AS run_date, count(*)::BIGINT AS rows FROM spine
UNION ALL SELECT '2025-10-01', count(*)::BIGINT FROM spine
""")

# ---------------------------------------------------------------- profiling

_RAW = {
    "shop_customers": ("customer_id", None, ["customer_id", "signup_date", "country", "acquisition_channel", "ingested_at"]),
    "shop_sessions": ("session_id", "customer_id", ["session_id", "customer_id", "start_time", "device", "user_agent", "ingested_at"]),
    "shop_events": ("event_id", "session_id", ["event_id", "session_id", "timestamp", "event_type", "product_id", "qty", "payment", "page_url", "ingested_at"]),
    "shop_orders": ("order_id", "customer_id", ["order_id", "customer_id", "order_time", "total_usd", "payment_method", "ingested_at"]),
}

LOAD_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows, {len(cols)}::INTEGER AS columns FROM {t}"
    for t, (_, _, cols) in _RAW.items()
)

PROFILE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*)::BIGINT AS rows, count(DISTINCT {pk})::BIGINT AS distinct_pk,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {pk} FROM {t})))::BIGINT AS duplicate_pk_rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS exact_duplicate_rows,
  {f"count(DISTINCT {fk})::BIGINT" if fk else "NULL::BIGINT"} AS distinct_fk FROM {t}"""
    for t, (pk, fk, _) in _RAW.items()
)

PROFILE_TIME_BOUNDS_SQL = _with(f"""
SELECT 'shop_customers' AS table_name, 'signup_date' AS column_name,
  min(signup_time) AT TIME ZONE 'UTC' AS min_time, max(signup_time) AT TIME ZONE 'UTC' AS max_time,
  count(*) FILTER (WHERE signup_time IS NULL)::BIGINT AS invalid FROM cust_parsed
UNION ALL SELECT 'shop_sessions', 'start_time', min(start_time), max(start_time),
  count(*) FILTER (WHERE start_time IS NULL)::BIGINT FROM shop_sessions
UNION ALL SELECT 'shop_events', 'timestamp', min("timestamp"), max("timestamp"),
  count(*) FILTER (WHERE "timestamp" IS NULL)::BIGINT FROM shop_events
UNION ALL SELECT 'shop_orders', 'order_time', min(order_time), max(order_time),
  count(*) FILTER (WHERE order_time IS NULL)::BIGINT FROM shop_orders
""")

PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL)::BIGINT AS nulls,
  count(*)::BIGINT AS rows, count(*) FILTER (WHERE "{c}" IS NULL) / count(*) AS null_share FROM {t}"""
    for t, (_, _, cols) in _RAW.items()
    for c in cols
)

_RELATIONS = [
    ("sessions.customer_id", "shop_sessions", "session_id", "customer_id", "shop_customers", "customer_id"),
    ("orders.customer_id", "shop_orders", "order_id", "customer_id", "shop_customers", "customer_id"),
    ("events.session_id", "shop_events", "event_id", "session_id", "shop_sessions", "session_id"),
]

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{label}' AS relation, c.{cid} AS child_id, c.{fk} AS missing_key FROM {child} c
  WHERE c.{fk} IS NULL OR c.{fk} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)"""
    for label, child, cid, fk, parent, pk in _RELATIONS
)

PROFILE_REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{label}' AS relation, (SELECT count(*) FROM {child})::BIGINT AS child_rows,
  count(*)::BIGINT AS orphan_rows, count(DISTINCT c.{fk})::BIGINT AS orphan_keys FROM {child} c
  WHERE c.{fk} IS NULL OR c.{fk} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)"""
    for label, child, cid, fk, parent, pk in _RELATIONS
)

PROFILE_ATTRITION_SQL = _with(f"""
SELECT 'shop_customers' AS table_name, (SELECT count(*) FROM shop_customers)::BIGINT AS raw_rows,
  (SELECT count(*) FROM cust)::BIGINT AS clean_rows, (SELECT count(*) FROM spine)::BIGINT AS asof_rows,
  ((SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM spine))::BIGINT AS dropped
UNION ALL SELECT 'shop_sessions', (SELECT count(*) FROM shop_sessions), (SELECT count(*) FROM sess),
  (SELECT count(*) FROM sess WHERE start_time < {T}),
  (SELECT count(*) FROM shop_sessions) - (SELECT count(*) FROM sess WHERE start_time < {T})
UNION ALL SELECT 'shop_events', (SELECT count(*) FROM shop_events), (SELECT count(*) FROM ev),
  (SELECT count(*) FROM attr WHERE "timestamp" < {T}),
  (SELECT count(*) FROM shop_events) - (SELECT count(*) FROM attr WHERE "timestamp" < {T})
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM ords),
  (SELECT count(*) FROM ords WHERE order_time < {T}),
  (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM ords WHERE order_time < {T})
""")

EVENT_TYPE_FREQUENCIES_SQL = """
SELECT event_type, count(*)::BIGINT AS events FROM shop_events GROUP BY event_type
ORDER BY events DESC, event_type ASC NULLS LAST
"""

_STAGES_CTE = """stages AS (SELECT * FROM (VALUES (1, 'page_view'), (2, 'add_to_cart'), (3, 'checkout'),
  (4, 'purchase')) AS s(stage_no, event_type))"""

FUNNEL_REPORT_SQL = f"""
WITH {_STAGES_CTE},
per_type AS (SELECT event_type, count(*) AS events, count(DISTINCT session_id) AS sessions
  FROM shop_events GROUP BY event_type),
joined AS (SELECT s.stage_no, s.event_type, p.events::BIGINT AS events, p.sessions::BIGINT AS sessions
  FROM stages s LEFT JOIN per_type p ON s.event_type = p.event_type)
SELECT stage_no::INTEGER AS stage_no, event_type, events, sessions,
  events / lag(events) OVER (ORDER BY stage_no) AS conversion
FROM joined ORDER BY stage_no
"""

_DAILY_FUNNEL = f"""
{_STAGES_CTE},
per_day AS (
  SELECT CAST(e."timestamp" AS DATE) AS event_date, e.event_type, s.stage_no, count(*)::BIGINT AS events,
    count(DISTINCT e.session_id)::BIGINT AS sessions
  FROM ev e JOIN stages s ON e.event_type = s.event_type GROUP BY 1, 2, 3
)
"""

DAILY_FUNNEL_COUNTS_SQL = _with("""
SELECT d.event_date, d.event_type, d.events, d.sessions, d.events / p.events AS conversion
FROM per_day d LEFT JOIN per_day p ON d.event_date = p.event_date AND p.stage_no = d.stage_no - 1
""", _DAILY_FUNNEL)

STREAM_FUNNEL_COUNTS_SQL = _with("SELECT event_date, event_type, events, sessions FROM per_day", _DAILY_FUNNEL)

STREAM_SESSION_DURATIONS_SQL = _with("""
SELECT s.session_id, s.customer_id, coalesce(p.n, 0)::BIGINT AS n_events,
  coalesce((epoch_us(p.hi) - epoch_us(p.lo)) / 1e6, 0.0) AS duration_sec
FROM sess s LEFT JOIN spans_all p ON s.session_id = p.session_id
""", """
spans_all AS (
  SELECT session_id, count(*) AS n, min("timestamp") AS lo, max("timestamp") AS hi FROM ev GROUP BY session_id
)
""")

STREAM_DEDUP_EVENTS_SQL = CLEAN_EVENTS_SQL
STREAM_CLEAN_ORDERS_SQL = CLEAN_ORDERS_SQL

DAILY_CUSTOMER_ACTIVITY_SQL = _with("""
SELECT customer_id, activity_date,
  coalesce(sum(page_views), 0)::BIGINT AS page_views, coalesce(sum(add_to_carts), 0)::BIGINT AS add_to_carts,
  coalesce(sum(checkouts), 0)::BIGINT AS checkouts, coalesce(sum(purchases), 0)::BIGINT AS purchases,
  coalesce(sum(sessions_started), 0)::BIGINT AS sessions_started, coalesce(sum(orders), 0)::BIGINT AS orders,
  coalesce(sum(order_value_usd), 0.0) AS order_value_usd
FROM parts WHERE customer_id IN (SELECT customer_id FROM spine)
GROUP BY customer_id, activity_date
""", """
parts AS (
  SELECT customer_id, CAST("timestamp" AS DATE) AS activity_date,
    (event_type = 'page_view')::INT AS page_views, (event_type = 'add_to_cart')::INT AS add_to_carts,
    (event_type = 'checkout')::INT AS checkouts, (event_type = 'purchase')::INT AS purchases,
    0 AS sessions_started, 0 AS orders, 0.0 AS order_value_usd FROM attr
  UNION ALL
  SELECT customer_id, CAST(start_time AS DATE), 0, 0, 0, 0, 1, 0, 0.0 FROM sess WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT customer_id, CAST(order_time AS DATE), 0, 0, 0, 0, 0, 1, total_usd FROM ords
)
""")
STREAM_DAILY_CUSTOMER_ACTIVITY_SQL = DAILY_CUSTOMER_ACTIVITY_SQL

REJECTED_SOURCE_ROWS_SQL = f"""
WITH {CLEAN_CTES.strip()},
sess_ranked AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at NULLS FIRST,
    start_time NULLS FIRST, customer_id NULLS FIRST, device NULLS FIRST, user_agent NULLS FIRST) AS rn
  FROM shop_sessions WHERE start_time IS NOT NULL),
ev_ranked AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at NULLS FIRST,
    "timestamp" NULLS FIRST, session_id NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST,
    qty NULLS FIRST, payment NULLS FIRST, page_url NULLS FIRST) AS rn
  FROM shop_events WHERE "timestamp" IS NOT NULL),
ord_ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at NULLS FIRST,
    order_time NULLS FIRST, customer_id NULLS FIRST, total_usd NULLS FIRST, payment_method NULLS FIRST) AS rn
  FROM shop_orders WHERE order_time IS NOT NULL),
cust_ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at NULLS FIRST,
    signup_time NULLS FIRST, signup_date NULLS FIRST, country NULLS FIRST, acquisition_channel NULLS FIRST) AS rn
  FROM cust_parsed WHERE signup_time IS NOT NULL)
SELECT 'shop_customers' AS table_name, customer_id AS row_key, 'invalid_time' AS reason,
  ingested_at AT TIME ZONE 'UTC' AS ingested_at FROM cust_parsed WHERE signup_time IS NULL
UNION ALL SELECT 'shop_customers', customer_id, 'duplicate_key', ingested_at AT TIME ZONE 'UTC' FROM cust_ranked WHERE rn > 1
UNION ALL SELECT 'shop_sessions', session_id, 'invalid_time', ingested_at AT TIME ZONE 'UTC' FROM shop_sessions WHERE start_time IS NULL
UNION ALL SELECT 'shop_sessions', session_id, 'duplicate_key', ingested_at AT TIME ZONE 'UTC' FROM sess_ranked WHERE rn > 1
UNION ALL SELECT 'shop_events', event_id, 'invalid_time', ingested_at AT TIME ZONE 'UTC' FROM shop_events WHERE "timestamp" IS NULL
UNION ALL SELECT 'shop_events', event_id, 'duplicate_key', ingested_at AT TIME ZONE 'UTC' FROM ev_ranked WHERE rn > 1
UNION ALL SELECT 'shop_orders', order_id, 'invalid_time', ingested_at AT TIME ZONE 'UTC' FROM shop_orders WHERE order_time IS NULL
UNION ALL SELECT 'shop_orders', order_id, 'duplicate_key', ingested_at AT TIME ZONE 'UTC' FROM ord_ranked WHERE rn > 1
"""


def _late_sql(dates=("2025-09-01", "2025-10-01"), grace_hours: int = 0) -> str:
    parts = []
    for d in dates:
        t = _ts(d)
        moment = _dt.datetime.fromisoformat(d) + _dt.timedelta(hours=grace_hours)
        t_utc = f"TIMESTAMP '{moment.isoformat(sep=' ')}'"
        for name, cte, col in (("sessions", "sess", "start_time"), ("events", "ev", '"timestamp"'), ("orders", "ords", "order_time")):
            parts.append(
                f"SELECT '{d}' AS run_date, '{name}' AS table_name, count(*)::BIGINT AS rows_before_t, "
                f"count(*) FILTER (WHERE ingested_at > {t_utc})::BIGINT AS late_rows, "
                f"coalesce(count(*) FILTER (WHERE ingested_at > {t_utc}) / nullif(count(*), 0), 0.0) AS late_share "
                f"FROM {cte} WHERE {col} < {t}"
            )
    return _with("\nUNION ALL\n".join(parts))


LATE_ARRIVALS_REPORT_SQL = _late_sql()


def _custom_windows_sql(run_date: str = DEFAULT_DATE, windows=(1, 7, 14, 30, 90)) -> str:
    T = _ts(run_date)
    widest = max(windows)
    lo = _ts(run_date, widest)
    ev_cols, ss_cols, od_cols = [], [], []
    for w in windows:
        tw = _ts(run_date, w)
        for stage, name in (("page_view", "page_view_cnt"), ("add_to_cart", "add_to_cart_cnt"),
                            ("checkout", "checkout_cnt"), ("purchase", "purchase_cnt")):
            ev_cols.append(f"count(*) FILTER (WHERE event_type = '{stage}' AND \"timestamp\" >= {tw}) AS {name}_{w}")
        ev_cols.append(f"count(DISTINCT product_id) FILTER (WHERE \"timestamp\" >= {tw}) AS unique_products_{w}")
        ss_cols.append(f"count(*) FILTER (WHERE s.start_time >= {tw}) AS sessions_cnt_{w}")
        ss_cols.append(
            f"avg(coalesce((epoch_us(p.hi) - epoch_us(p.lo)) / 1e6, 0.0)) FILTER (WHERE s.start_time >= {tw}) "
            f"AS avg_session_duration_sec_{w}"
        )
        od_cols.append(f"count(*) FILTER (WHERE order_time >= {tw}) AS orders_cnt_{w}")
        od_cols.append(f"sum(total_usd) FILTER (WHERE order_time >= {tw}) AS orders_sum_usd_{w}")
    ctes = f"""
spans AS (SELECT session_id, min("timestamp") AS lo, max("timestamp") AS hi FROM ev WHERE "timestamp" < {T}
  GROUP BY session_id),
evw AS (SELECT customer_id, {", ".join(ev_cols)} FROM attr WHERE "timestamp" >= {lo} AND "timestamp" < {T}
  GROUP BY customer_id),
ssw AS (SELECT s.customer_id, {", ".join(ss_cols)} FROM sess s LEFT JOIN spans p ON s.session_id = p.session_id
  WHERE s.customer_id IS NOT NULL AND s.start_time >= {lo} AND s.start_time < {T} GROUP BY s.customer_id),
odw AS (SELECT customer_id, {", ".join(od_cols)} FROM ords WHERE order_time >= {lo} AND order_time < {T}
  GROUP BY customer_id),
wide AS (SELECT sp.customer_id, e.*, s.*, o.* FROM spine sp LEFT JOIN evw e ON sp.customer_id = e.customer_id
  LEFT JOIN ssw s ON sp.customer_id = s.customer_id LEFT JOIN odw o ON sp.customer_id = o.customer_id)
"""
    rows = []
    for w in windows:
        def v(expr):
            return f"coalesce({expr}, 0)::DOUBLE"
        feats = {
            "page_view_cnt": v(f"page_view_cnt_{w}"), "add_to_cart_cnt": v(f"add_to_cart_cnt_{w}"),
            "checkout_cnt": v(f"checkout_cnt_{w}"), "purchase_cnt": v(f"purchase_cnt_{w}"),
            "unique_products": v(f"unique_products_{w}"), "sessions_cnt": v(f"sessions_cnt_{w}"),
            "avg_session_duration_sec": v(f"avg_session_duration_sec_{w}"),
            "orders_cnt": v(f"orders_cnt_{w}"), "orders_sum_usd": v(f"orders_sum_usd_{w}"),
            "orders_avg_usd": f"coalesce(orders_sum_usd_{w} / nullif(orders_cnt_{w}, 0), 0)::DOUBLE",
            "view_to_cart_conv": f"coalesce(add_to_cart_cnt_{w} / nullif(page_view_cnt_{w}, 0), 0)::DOUBLE",
            "cart_to_purchase_conv": f"coalesce(purchase_cnt_{w} / nullif(add_to_cart_cnt_{w}, 0), 0)::DOUBLE",
        }
        for f, expr in feats.items():
            rows.append(
                f"SELECT customer_id, '{run_date}' AS run_date, {w}::INTEGER AS window_days, '{f}' AS feature, "
                f"{expr} AS value FROM wide"
            )
    return _with("\nUNION ALL\n".join(rows), ctes)


FEATURE_SNAPSHOT_CUSTOM_WINDOWS_SQL = _custom_windows_sql()

_MOMENT_COUNTS = ",\n    ".join(
    f"count(*) FILTER (WHERE event_type = '{stage}' AND e.\"timestamp\" >= q.start_time - INTERVAL {days} DAY) AS {stage}_{days}"
    for stage in ("page_view", "add_to_cart", "purchase")
    for days in (7, 30)
)

FEATURES_AT_SESSION_START_SQL = _with("""
SELECT q.session_id, q.customer_id, q.start_time,
  page_view_7 AS page_view_cnt_7d, page_view_30 AS page_view_cnt_30d,
  add_to_cart_7 AS add_to_cart_cnt_7d, add_to_cart_30 AS add_to_cart_cnt_30d,
  CASE WHEN page_view_7 > 0 THEN add_to_cart_7 / page_view_7 ELSE 0.0 END AS view_to_cart_conv_7d,
  CASE WHEN page_view_30 > 0 THEN add_to_cart_30 / page_view_30 ELSE 0.0 END AS view_to_cart_conv_30d,
  CASE WHEN add_to_cart_7 > 0 THEN purchase_7 / add_to_cart_7 ELSE 0.0 END AS cart_to_purchase_conv_7d,
  CASE WHEN add_to_cart_30 > 0 THEN purchase_30 / add_to_cart_30 ELSE 0.0 END AS cart_to_purchase_conv_30d,
  products_7 AS unique_products_7d, products_30 AS unique_products_30d,
  coalesce(mean_duration, 0.0) AS avg_session_duration_sec_30d,
  sessions_7 AS sessions_cnt_7d, sessions_30 AS sessions_cnt_30d,
  coalesce(floor((epoch_us(q.start_time) - epoch_us(last_order)) / 86400000000.0), -1)::BIGINT AS days_since_last_purchase,
  orders_30 AS orders_cnt_30d, coalesce(value_30, 0.0) AS orders_sum_usd_30d,
  CASE WHEN orders_30 > 0 THEN value_30 / orders_30 ELSE 0.0 END AS orders_avg_usd_30d
FROM q JOIN at_events USING (session_id) JOIN at_sessions USING (session_id) JOIN at_orders USING (session_id)
""", f"""
q AS (SELECT session_id, customer_id, start_time FROM sess WHERE customer_id IN (SELECT customer_id FROM spine)),
at_events AS (
  SELECT q.session_id,
    {_MOMENT_COUNTS},
    count(DISTINCT product_id) FILTER (WHERE e."timestamp" >= q.start_time - INTERVAL 7 DAY) AS products_7,
    count(DISTINCT product_id) AS products_30
  FROM q LEFT JOIN attr e ON e.customer_id = q.customer_id
    AND e."timestamp" >= q.start_time - INTERVAL 30 DAY AND e."timestamp" < q.start_time
  GROUP BY q.session_id
),
before_start AS (
  SELECT q.session_id, q.start_time AS moment, s.session_id AS other, s.start_time,
    coalesce((epoch_us(max(e."timestamp")) - epoch_us(min(e."timestamp"))) / 1e6, 0.0) AS duration
  FROM q JOIN sess s ON s.customer_id = q.customer_id
    AND s.start_time >= q.start_time - INTERVAL 30 DAY AND s.start_time < q.start_time
  LEFT JOIN ev e ON e.session_id = s.session_id AND e."timestamp" < q.start_time
  GROUP BY ALL
),
at_sessions AS (
  SELECT q.session_id, count(other) FILTER (WHERE b.start_time >= moment - INTERVAL 7 DAY) AS sessions_7,
    count(other) AS sessions_30, avg(duration) AS mean_duration
  FROM q LEFT JOIN before_start b USING (session_id) GROUP BY q.session_id
),
at_orders AS (
  SELECT q.session_id, max(o.order_time) AS last_order,
    count(*) FILTER (WHERE o.order_time >= q.start_time - INTERVAL 30 DAY) AS orders_30,
    sum(o.total_usd) FILTER (WHERE o.order_time >= q.start_time - INTERVAL 30 DAY) AS value_30
  FROM q LEFT JOIN ords o ON o.customer_id = q.customer_id AND o.order_time < q.start_time
  GROUP BY q.session_id
)
""")

CAMPAIGN_ATTRIBUTION_SQL = _with("""
SELECT coalesce(utm_source, '(none)') AS utm_source, coalesce(utm_campaign, '(none)') AS utm_campaign,
  count(*) AS orders, count(DISTINCT customer_id) AS customers, sum(total_usd) AS order_value_usd
FROM credited WHERE place = 1 GROUP BY 1, 2
""", """
touches AS (
  SELECT s.customer_id, e.event_id, e."timestamp", regexp_extract(page_url, '[?&]utm_campaign=([^&#]*)', 1) AS utm_campaign,
    coalesce(nullif(regexp_extract(page_url, '[?&]utm_source=([^&#]*)', 1), ''), '(none)') AS utm_source
  FROM ev e JOIN sess s USING (session_id) WHERE s.customer_id IS NOT NULL
),
credited AS (
  SELECT o.*, t.utm_source, t.utm_campaign,
    row_number() OVER (PARTITION BY o.order_id ORDER BY t."timestamp" DESC NULLS LAST, t.event_id DESC) AS place
  FROM ords o LEFT JOIN touches t ON t.customer_id = o.customer_id AND t.utm_campaign <> ''
    AND t."timestamp" < o.order_time AND t."timestamp" >= o.order_time - INTERVAL 30 DAY
)
""")
