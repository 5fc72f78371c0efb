"""Daily per-customer activity roll-up.

One row per spine customer and UTC day with any attributed event, session
start or order.  Summing a customer's rows over ``[T - w, T)`` gives the
snapshot's page-view, add-to-cart, session and order counts, so dashboards
and re-windowing jobs can read this small table instead of raw events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsnap.contract import DEFAULT_WINDOWS, FUNNEL, SNAPSHOT_COLUMNS
from shopsnap.functions import exact_sum, parse_run_date, safe_ratio, utc_day
from shopsnap.operators.features import conversion_columns
from shopsnap.operators.rows import deal_by_customer

ACTIVITY_COLUMNS = [
    "customer_id", "activity_date", "page_views", "add_to_carts", "checkouts", "purchases",
    "sessions_started", "orders", "order_value_usd",
]

#: Snapshot columns that follow from daily totals; distinct products, durations and recency do not.
DAILY_FEATURES = [
    c for c in SNAPSHOT_COLUMNS
    if not c.startswith(("unique_products", "avg_session_duration", "days_since"))
]

_STAGE_COLUMNS = dict(zip(FUNNEL, ["page_views", "add_to_carts", "checkouts", "purchases"]))


def activity_contributions(attributed: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Narrow per-row contributions keyed by customer and day."""
    typed = F.col("event_type")
    ev = attributed.select(
        "customer_id",
        utc_day("timestamp").alias("activity_date"),
        *[F.when(typed == F.lit(s), 1).otherwise(0).cast("bigint").alias(c) for s, c in _STAGE_COLUMNS.items()],
    )
    ss = sessions.where(F.col("customer_id").isNotNull()).select(
        "customer_id", utc_day("start_time").alias("activity_date"), F.lit(1).cast("bigint").alias("sessions_started")
    )
    od = orders.select(
        "customer_id",
        utc_day("order_time").alias("activity_date"),
        F.lit(1).cast("bigint").alias("orders"),
        F.col("total_usd").alias("order_value_usd"),
    )
    return ev.unionByName(ss, allowMissingColumns=True).unionByName(od, allowMissingColumns=True)


def daily_totals(attributed: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Activity per customer and day, customers outside the spine included."""
    parts = activity_contributions(attributed, sessions, orders)
    counts = [c for c in ACTIVITY_COLUMNS[2:] if c != "order_value_usd"]
    return parts.groupBy("customer_id", "activity_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        exact_sum("order_value_usd").alias("order_value_usd"),
    )


def daily_customer_activity(
    spine: DataFrame, attributed: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Funnel events, sessions started, orders and order value per customer and day."""
    totals = daily_totals(attributed, sessions, orders)
    return totals.join(spine, "customer_id", "left_semi").select(*ACTIVITY_COLUMNS)


def snapshots_from_daily(spine: DataFrame, daily: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    """Count, conversion and order-value features of many run dates from daily totals.

    Every customer of ``spine`` (each id once) gets a row per run date.  These
    rows and the customer's days are sorted together, and each row sums the 7 and
    30 days before it.  So the events are read once, whatever the number of
    dates, and a customer never has more rows to sort than days and dates.
    """
    dates = sorted({parse_run_date(d).date() for d in run_dates})
    if not dates:
        raise ValueError("at least one run date is needed")
    widest = max(DEFAULT_WINDOWS)
    first, last = dates[0] - dt.timedelta(days=widest), dates[-1]
    days = daily.where(F.col("activity_date").between(F.lit(first), F.lit(last)))
    asked = spine.select("customer_id", F.explode(F.lit([d.isoformat() for d in dates])).alias("run_date"))
    rows = asked.withColumn("activity_date", F.to_date("run_date")).unionByName(days, allowMissingColumns=True)
    rows = deal_by_customer(rows, spine.count() * len(dates))
    in_order = Window.partitionBy("customer_id").orderBy("_day")

    def total(column: str, days_back: int) -> Column:
        return F.coalesce(F.sum(column).over(in_order.rangeBetween(-days_back, -1)), F.lit(0)).cast("bigint")

    counts = {
        "page_view_cnt": "page_views", "add_to_cart_cnt": "add_to_carts", "purchase_cnt": "purchases",
        "sessions_cnt": "sessions_started", "orders_cnt": "orders",
    }
    summed = rows.withColumn("_day", F.unix_date("activity_date")).select(
        "customer_id",
        "run_date",
        *[total(column, w).alias(f"{name}_{w}d") for name, column in counts.items() for w in DEFAULT_WINDOWS],
        exact_sum("order_value_usd", in_order.rangeBetween(-30, -1)).alias("orders_sum_usd_30d"),
    )
    kept = summed.where(F.col("run_date").isNotNull())
    ratios = [*conversion_columns(DEFAULT_WINDOWS), safe_ratio("orders_sum_usd_30d", "orders_cnt_30d").alias("orders_avg_usd_30d")]
    return kept.select("*", *ratios).select(*DAILY_FEATURES)
