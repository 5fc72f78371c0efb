"""Per-customer feature blocks over look-back windows before a cut-off.

Each block is first expressed as *contributions*: narrow rows keyed by
``customer_id`` that carry partial counts, sums and maxima.  A block, or the
whole snapshot, is the union of the contributions it needs grouped once by
``customer_id``.  Compared with one aggregate and one left join per block
this needs a single shuffle on the customer key, every input is reduced
map-side before that shuffle (a customer owning a large share of all
activity costs one row per map task), and there is no join on the skewed
customer key at all.  The spine contributes a marker row per customer, so
customers without activity get the defaults and activity of customers
outside the spine is dropped after the aggregation.

Windows are ``[T - w days, T)`` with ``T`` the run date's midnight UTC.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsnap.contract import FUNNEL
from shopsnap.functions import (
    before,
    cutoff,
    elapsed_micros,
    elapsed_whole_days,
    exact_sum,
    in_window,
    safe_ratio,
)

SPINE_FLAG = "_in_spine"
EVENTS_MAX = "_events_max_time"
EVENTS_LATE = "_events_late"
SESSIONS_MAX = "_sessions_max_time"
SESSIONS_LATE = "_sessions_late"
ORDERS_MAX = "_orders_max_time"
ORDERS_LATE = "_orders_late"


def _windows(windows: Iterable[int]) -> list[int]:
    out = sorted({int(w) for w in windows})
    if not out or out[0] <= 0:
        raise ValueError(f"windows must be positive whole days, got {list(windows)}")
    return out


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


# --------------------------------------------------------------- contributions


def spine_contributions(spine: DataFrame) -> DataFrame:
    """One marker row per spine customer."""
    return spine.select("customer_id", F.lit(1).alias(SPINE_FLAG))


def activity_contributions(
    attributed: DataFrame, run_date: str, windows: Sequence[int], products: bool = True, durations: bool = True
) -> DataFrame:
    """Funnel counts, distinct products and session durations from one pass over the events.

    ``attributed`` carries each event's customer and its session's ``start_time``.
    Its events before the cut-off are grouped twice at once, by customer and
    product and by customer and session (grouping sets), so they are cleaned,
    joined and read a single time:

    * a product group adds its stage counts and, when its product is not NULL,
      one product to every window that holds its latest event.  That is an
      exact distinct count without a per-customer set;
    * a session group adds the time between its first and last event, in whole
      microseconds, to every window in which the session started.  All events
      before the cut-off count, those before the session's start included.

    Events too old for any window fall into one group per customer.  Both
    groupings reduce map-side, so a session or product with very many events
    costs one row per map task.
    """
    ws = _windows(windows)
    widest = ws[-1]
    ts, start, typed = F.col("timestamp"), F.col("start_time"), F.col("event_type")
    kept = attributed.where(before(ts, run_date))
    if not durations:
        kept = kept.where(in_window(ts, run_date, widest))
    if not products:
        kept = kept.where(in_window(start, run_date, widest))
    keyed = kept.select(
        "customer_id",
        "timestamp",
        "event_type",
        "start_time",
        F.when(in_window(ts, run_date, widest), F.col("product_id")).alias("_product"),
        F.when(in_window(start, run_date, widest), F.col("session_id")).alias("_session"),
    )
    stages = {f"{s}_cnt_{w}d": (typed == F.lit(s)) & (ts >= cutoff(run_date, w)) for s in FUNNEL for w in ws}
    sets = [["customer_id", "_product"]] * products + [["customer_id", "_session"]] * durations
    grouped = keyed.groupingSets(sets, "customer_id", "_product", "_session").agg(
        F.grouping("_session").alias("_by_product"),
        F.min(ts).alias("_first_ts"),
        F.max(ts).alias("_last_ts"),
        F.max(start).alias("_start"),
        _count_if(ts >= cutoff(run_date)).alias("_late"),
        *[_count_if(cond).alias(name) for name, cond in stages.items()],
    )
    by_product = F.col("_by_product") == 1

    def only_if(cond: Column, value: Column, name: str) -> Column:
        return F.when(cond, value).otherwise(F.lit(0)).cast("bigint").alias(name)

    cols = [F.col("customer_id")]
    if products:
        cols += [only_if(by_product, F.col(name), name) for name in stages]
        for w in ws:
            seen = by_product & F.col("_product").isNotNull() & (F.col("_last_ts") >= cutoff(run_date, w))
            cols.append(only_if(seen, F.lit(1), f"unique_products_{w}d"))
    if durations:
        for w in ws:
            begun = ~by_product & F.col("_session").isNotNull() & (F.col("_start") >= cutoff(run_date, w))
            cols.append(only_if(begun, elapsed_micros("_first_ts", "_last_ts"), f"_duration_micros_{w}d"))
    return grouped.select(*cols, F.col("_last_ts").alias(EVENTS_MAX), F.col("_late").alias(EVENTS_LATE))


def session_event_spans(events: DataFrame, run_date: str) -> DataFrame:
    """Per session: events before the cut-off and their first and last time.

    There is no lower bound and ``start_time`` plays no part: an event before
    its session's start counts, and so does the whole history of a session
    that started inside the window.
    """
    ts = F.col("timestamp")
    return (
        events.where(before(ts, run_date))
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.min(ts).alias("_first_ts"),
            F.max(ts).alias("_last_ts"),
        )
    )


def session_durations(sessions: DataFrame, events: DataFrame, run_date: str) -> DataFrame:
    """Every clean session with its event count and duration in seconds.

    The duration spans the session's events before the cut-off, keeps
    microsecond fractions, and is 0.0 for zero or one event.
    """
    spans = session_event_spans(events.select("session_id", "timestamp"), run_date)
    joined = sessions.select("session_id", "customer_id", "start_time").join(
        spans, "session_id", "left"
    )
    micros = F.coalesce(elapsed_micros("_first_ts", "_last_ts"), F.lit(0))
    return joined.select(
        "session_id",
        "customer_id",
        "start_time",
        F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events"),
        (micros / F.lit(1e6)).alias("duration_sec"),
    )


def session_contributions(sessions: DataFrame, run_date: str, windows: Sequence[int]) -> DataFrame:
    """Sessions started in each window, wherever their events lie.

    All sessions before the cut-off are kept with their start, for the leakage
    guard; they are reduced map-side to one row per customer.
    """
    ws = _windows(windows)
    start = F.col("start_time")
    cols = [F.col("customer_id")]
    for w in ws:
        cols.append(F.when(start >= cutoff(run_date, w), 1).otherwise(0).cast("bigint").alias(f"sessions_cnt_{w}d"))
    cols += [start.alias(SESSIONS_MAX), F.when(start >= cutoff(run_date), 1).otherwise(0).alias(SESSIONS_LATE)]
    return sessions.where(before(start, run_date)).select(*cols)


def order_contributions(orders: DataFrame, run_date: str, windows: Sequence[int]) -> DataFrame:
    """Orders before the cut-off: per-window counts and values, and the time.

    All history before the cut-off is kept for the recency feature.
    """
    ws = _windows(windows)
    t = F.col("order_time")
    kept = orders.select("customer_id", "order_time", "total_usd").where(before(t, run_date))
    cols = [F.col("customer_id")]
    for w in ws:
        inside = t >= cutoff(run_date, w)
        cols.append(F.when(inside, 1).otherwise(0).cast("bigint").alias(f"orders_cnt_{w}d"))
        cols.append(F.when(inside, F.col("total_usd")).otherwise(F.lit(0.0)).alias(f"orders_sum_usd_{w}d"))
    cols.append(t.alias(ORDERS_MAX))
    cols.append(F.when(t >= cutoff(run_date), 1).otherwise(0).alias(ORDERS_LATE))
    return kept.select(*cols)


# ------------------------------------------------------------------ combining


def combine(parts: Sequence[DataFrame]) -> DataFrame:
    """Union contributions; columns missing from a part are NULL there."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def aggregate_contributions(union: DataFrame) -> DataFrame:
    """One row per customer: sums of counts and values, maxima of times."""
    aggs = []
    for name, dtype in union.dtypes:
        if name == "customer_id":
            continue
        if name == SPINE_FLAG or name.endswith("_max_time"):
            aggs.append(F.max(name).alias(name))
        elif dtype == "double":
            aggs.append(exact_sum(name).alias(name))
        else:
            aggs.append(F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name))
    return union.groupBy("customer_id").agg(*aggs)


def finish_events(agg: DataFrame, windows: Sequence[int]) -> list[Column]:
    """Event counts and distinct products of every window."""
    ws = _windows(windows)
    cols = []
    for s in FUNNEL:
        for w in ws:
            cols.append(F.coalesce(F.col(f"{s}_cnt_{w}d"), F.lit(0)).cast("bigint").alias(f"{s}_cnt_{w}d"))
    for w in ws:
        cols.append(
            F.coalesce(F.col(f"unique_products_{w}d"), F.lit(0)).cast("bigint").alias(f"unique_products_{w}d")
        )
    return cols


def conversion_columns(windows: Sequence[int]) -> list[Column]:
    """View-to-cart and cart-to-purchase ratios; 0.0 when nothing to divide by."""
    cols = []
    for w in _windows(windows):
        cols.append(safe_ratio(f"add_to_cart_cnt_{w}d", f"page_view_cnt_{w}d").alias(f"view_to_cart_conv_{w}d"))
        cols.append(safe_ratio(f"purchase_cnt_{w}d", f"add_to_cart_cnt_{w}d").alias(f"cart_to_purchase_conv_{w}d"))
    return cols


def finish_sessions(windows: Sequence[int], mean_windows: Sequence[int] | None = None) -> list[Column]:
    """Session counts of every window and the mean duration of chosen windows."""
    ws = _windows(windows)
    cols = [
        F.coalesce(F.col(f"sessions_cnt_{w}d"), F.lit(0)).cast("bigint").alias(f"sessions_cnt_{w}d")
        for w in ws
    ]
    for w in mean_windows if mean_windows is not None else ws:
        n = F.col(f"sessions_cnt_{w}d")
        total = F.col(f"_duration_micros_{w}d")
        cols.append(
            F.coalesce(
                F.when(n > 0, F.try_divide(total.cast("double"), n.cast("double")) / F.lit(1e6)),
                F.lit(0.0),
            ).alias(f"avg_session_duration_sec_{w}d")
        )
    return cols


def finish_orders(run_date: str, windows: Sequence[int], recency: bool = True) -> list[Column]:
    """Order counts, sums and means of every window; recency over all history."""
    cols = []
    if recency:
        cols.append(
            F.coalesce(elapsed_whole_days(F.col(ORDERS_MAX), cutoff(run_date)), F.lit(-1))
            .cast("bigint")
            .alias("days_since_last_purchase")
        )
    for w in _windows(windows):
        n = F.coalesce(F.col(f"orders_cnt_{w}d"), F.lit(0)).cast("bigint")
        total = F.coalesce(F.col(f"orders_sum_usd_{w}d"), F.lit(0.0))
        cols.append(n.alias(f"orders_cnt_{w}d"))
        cols.append(total.alias(f"orders_sum_usd_{w}d"))
        cols.append(safe_ratio(total, n).alias(f"orders_avg_usd_{w}d"))
    return cols


def keep_spine(agg: DataFrame) -> DataFrame:
    """Only customers of the spine."""
    return agg.where(F.col(SPINE_FLAG) == 1)


# ------------------------------------------------------------ other shapes

LONG_FEATURES = [
    "page_view_cnt", "add_to_cart_cnt", "checkout_cnt", "purchase_cnt", "unique_products",
    "sessions_cnt", "avg_session_duration_sec", "orders_cnt", "orders_sum_usd", "orders_avg_usd",
    "view_to_cart_conv", "cart_to_purchase_conv",
]


def long_features(agg: DataFrame, run_date: str, windows: Sequence[int]) -> DataFrame:
    """Spine customers' features for every window, one row per customer, window and feature."""
    ws = _windows(windows)
    kept = keep_spine(agg)
    wide = kept.select(
        "customer_id",
        *finish_events(kept, ws),
        *finish_sessions(ws),
        *finish_orders(run_date, ws, recency=False),
    )
    wide = wide.select("*", *conversion_columns(ws))
    cells = F.array(
        *[
            F.struct(
                F.lit(w).cast("int").alias("window_days"),
                F.lit(f).alias("feature"),
                F.col(f"{f}_{w}d").cast("double").alias("value"),
            )
            for w in ws
            for f in LONG_FEATURES
        ]
    )
    return wide.select("customer_id", F.lit(run_date).alias("run_date"), F.inline(cells))


def approx_unique_products(
    spine: DataFrame, attributed: DataFrame, run_date: str, windows: Sequence[int], rsd: float = 0.01
) -> DataFrame:
    """Distinct products per customer and window from HyperLogLog sketches.

    Each customer holds a sketch per window instead of a set of products.  A
    sketch starts as a short list, grows to a fixed size at most, and merges
    map-side.  Small counts are exact in practice, larger ones carry at most
    about ``rsd`` relative standard error.
    """
    ws = _windows(windows)
    widest = ws[-1]
    size_log2 = min(21, max(4, ceil(2 * log2(1.04 / rsd))))
    ts = F.col("timestamp")
    ev = attributed.where(in_window(ts, run_date, widest)).select(
        "customer_id",
        *[
            (F.col("product_id") if w == widest else F.when(ts >= cutoff(run_date, w), F.col("product_id"))).alias(
                f"_p{w}"
            )
            for w in ws
        ],
    )
    union = spine_contributions(spine).unionByName(ev, allowMissingColumns=True)
    agg = union.groupBy("customer_id").agg(
        F.max(SPINE_FLAG).alias(SPINE_FLAG),
        *[
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(f"_p{w}", size_log2)), F.lit(0)).cast("bigint").alias(f"unique_products_{w}d")
            for w in ws
        ],
    )
    return keep_spine(agg).select("customer_id", *[f"unique_products_{w}d" for w in ws])
