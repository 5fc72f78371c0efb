"""Snapshot features of many run dates from one pass over the facts.

A fact counts for the run dates after it until its window has passed: an event
at ``t`` for every date ``T`` with ``t < T <= t + w``.  On the sorted list of run
dates that is a stretch, so the fact adds 1 where the stretch begins and takes 1
off where it ends, and a running sum over the dates gives the feature.  The
same holds for things that are not simple counts:

* a product counts once per customer, so its stretch ends early where a later
  event with the product begins another;
* a session's duration holds until a later date sees more of its events.

Facts with the same customer and stretches are added up first, as narrow rows.
Only then are they dealt out by customer and turned into changes per date, and a
customer has a row only for dates on which something changes.  The dates between
are filled in at the end, so what a task holds depends neither on how many
dates are asked for nor on how large the tables are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsnap.contract import DEFAULT_WINDOWS, FUNNEL, SNAPSHOT_COLUMNS
from shopsnap.functions import cutoff, elapsed_micros, elapsed_whole_days, exact_sum, utc_day
from shopsnap.operators import features as fx
from shopsnap.operators.rows import deal_by_customer

#: Place of a run date in the sorted list, from 0.
DATE_INDEX = "_date_index"
#: Place of the first later run date on which the customer's sums change.
UNTIL = "_until"

_COUNTS = [f"{s}_cnt_{w}d" for s in FUNNEL for w in DEFAULT_WINDOWS]
_PRODUCTS = [f"unique_products_{w}d" for w in DEFAULT_WINDOWS]
_SESSIONS = [f"sessions_cnt_{w}d" for w in DEFAULT_WINDOWS]
_DURATION = "_duration_micros_30d"
_CHANGES = [*_COUNTS, *_PRODUCTS, *_SESSIONS, _DURATION]
_TIMES = [fx.EVENTS_MAX, fx.SESSIONS_MAX, fx.ORDERS_MAX]
_STAGES = [f"_{s}" for s in FUNNEL]
_SHORT, _LONG = DEFAULT_WINDOWS


def _dates_upto(t: str, run_dates: Sequence[str], days: int = 0) -> Column:
    """How many run dates lie at or before ``t`` plus ``days``: the index of the first one after it.

    Run dates begin at midnight, so the day of ``t`` decides and is looked up.
    """
    listed = [dt.date.fromisoformat(d) for d in run_dates]
    span = (listed[-1] - listed[0]).days
    upto, n = [], 0
    for i in range(span + 1):
        n += n < len(listed) and listed[n] == listed[0] + dt.timedelta(days=i)
        upto.append(n)
    day = F.unix_date(utc_day(t)) - F.lit((listed[0] - dt.date(1970, 1, 1)).days - days)
    return F.when(day < 0, 0).when(day >= span, len(listed)).otherwise(F.get(F.lit(upto), day))


def event_stretches(attributed: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    """Stretches of the stage counts, distinct products and session durations."""
    keyed = attributed.select(
        "customer_id",
        "timestamp",
        "event_type",
        "start_time",
        "product_id",
        "session_id",
        _dates_upto("timestamp", run_dates).alias("_begin"),
        _dates_upto("timestamp", run_dates, _SHORT).alias("_end_short"),
        _dates_upto("timestamp", run_dates, _LONG).alias("_end_long"),
    ).where(F.col("_begin") < len(run_dates))
    by_product = ["customer_id", "_begin", "_end_short", "_end_long", "product_id"]
    by_session = ["customer_id", "_begin", "session_id"]
    grouped = keyed.groupingSets([by_product, by_session], *by_product, "session_id").agg(
        (F.grouping("session_id") == 1).alias("_by_product"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.max("start_time").alias("_start"),
        *[F.count_if(F.col("event_type") == s).alias(c) for s, c in zip(FUNNEL, _STAGES)],
    )
    thing = Window.partitionBy("customer_id", "_by_product", F.coalesce("product_id", "session_id")).orderBy("_begin", "_last")
    so_far = thing.rowsBetween(Window.unboundedPreceding, 0)
    followed = grouped.select(
        "*",
        F.coalesce(F.lead("_begin").over(thing), F.lit(len(run_dates))).alias("_next"),
        elapsed_micros(F.min("_first").over(so_far), F.max("_last").over(so_far)).alias("_micros"),
    )
    products = F.col("_by_product")
    session_end = F.least(F.col("_next"), _dates_upto("_start", run_dates, _LONG))
    end = F.when(products, F.col("_end_long")).otherwise(session_end)
    return followed.select(
        "customer_id",
        F.when(products, F.col("_begin")).otherwise(F.greatest(F.col("_begin"), _dates_upto("_start", run_dates))).alias("_begin"),
        F.when(products, F.col("_end_short")).otherwise(end).alias("_end_short"),
        end.alias("_end_long"),
        F.least(end, F.col("_next")).alias("_next"),
        *[F.when(products, F.col(c)).otherwise(0).alias(c) for c in _STAGES],
        (products & F.col("product_id").isNotNull()).cast("bigint").alias("_products"),
        F.when(products, 0).otherwise(F.col("_micros")).alias("_micros"),
        F.when(products, F.col("_last")).alias(fx.EVENTS_MAX),
    )


def session_stretches(sessions: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    """Stretches of the numbers of sessions."""
    end = _dates_upto("start_time", run_dates, _LONG)
    return sessions.select(
        "customer_id",
        _dates_upto("start_time", run_dates).alias("_begin"),
        _dates_upto("start_time", run_dates, _SHORT).alias("_end_short"),
        end.alias("_end_long"),
        end.alias("_next"),
        F.lit(1).cast("bigint").alias("_sessions"),
        F.col("start_time").alias(fx.SESSIONS_MAX),
    )


def order_stretches(orders: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    """Every order with the dates whose 30 days hold it."""
    return orders.select(
        "customer_id",
        _dates_upto("order_time", run_dates).alias("_begin"),
        _dates_upto("order_time", run_dates, 30).alias("_end_long"),
        F.col("total_usd").alias("_usd"),
        F.col("order_time").alias(fx.ORDERS_MAX),
    )


def _summed_facts(facts: DataFrame) -> DataFrame:
    """One row for all facts of a customer that share their stretches."""
    sums = [*_STAGES, "_products", "_micros", "_sessions"]
    times = [fx.EVENTS_MAX, fx.SESSIONS_MAX]
    return facts.groupBy("customer_id", "_begin", "_end_short", "_end_long", "_next").agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in times])


def _change(end: Column, value: str) -> Column:
    """What a stretch from ``_begin`` until before ``end`` adds to or takes off the running sum at a date."""
    at, begin = F.col(DATE_INDEX), F.col("_begin")
    return F.when(end > begin, F.when(at == begin, F.col(value)).when(at == end, -F.col(value)))


def later_buyers(orders: DataFrame, run_dates: Sequence[str], days: int = 7) -> DataFrame:
    """``customer_id`` and index of every run date within ``days`` before, or at, one of the customer's orders."""
    begin, end = _dates_upto("order_time", run_dates, -days), _dates_upto("order_time", run_dates)
    held = F.when(end > begin, F.sequence(begin, end - 1))
    return orders.select("customer_id", F.explode(held).alias(DATE_INDEX)).distinct()


def sums_by_change(
    spine: DataFrame, attributed: DataFrame, sessions: DataFrame, orders: DataFrame, run_dates: Sequence[str], customers: int | None = None
) -> DataFrame:
    """All sums a snapshot needs, per spine customer and run date on which one of them changes.

    They hold until before the date ``UNTIL``, except that no order counts on
    the dates between.  ``run_dates`` must be sorted and without repeats;
    ``customers`` is the size of the spine, which is counted if it is not given.
    """
    n = len(run_dates)
    facts = _summed_facts(fx.combine([event_stretches(attributed, run_dates), session_stretches(sessions, run_dates)]))
    known = spine.select("customer_id", F.lit(0).alias("_begin"), F.lit(1).alias(fx.SPINE_FLAG))
    stretches = fx.combine([facts, order_stretches(orders, run_dates), known]).where(F.col("_begin") < n)
    dealt = deal_by_customer(stretches, (spine.count() if customers is None else customers) * n)

    begin, short, long, following = (F.col(c) for c in ("_begin", "_end_short", "_end_long", "_next"))
    ends = F.array(begin, *[F.greatest(begin, end) for end in (short, long, F.least(short, following), following)])
    # Amounts are added per date and never taken off again, so sums stay exact.
    order = F.col(fx.ORDERS_MAX).isNotNull()
    dates = F.when(order, F.sequence(begin, F.greatest(begin, long - 1))).otherwise(F.array_distinct(ends))
    rows = dealt.select("*", F.explode(dates).alias(DATE_INDEX)).where(F.col(DATE_INDEX) < n)
    ordered = order & (F.col(DATE_INDEX) < long)
    changes = {f"{s}_cnt_{w}d": _change(end, f"_{s}") for s in FUNNEL for w, end in ((_SHORT, short), (_LONG, long))}
    changes |= {f"unique_products_{w}d": _change(F.least(end, following), "_products") for w, end in ((_SHORT, short), (_LONG, long))}
    changes |= {f"sessions_cnt_{w}d": _change(end, "_sessions") for w, end in ((_SHORT, short), (_LONG, long))}
    changes[_DURATION] = _change(long, "_micros")
    summed = rows.groupBy("customer_id", DATE_INDEX).agg(
        F.max(fx.SPINE_FLAG).alias(fx.SPINE_FLAG),
        *[F.coalesce(F.sum(changes[c]), F.lit(0)).alias(c) for c in _CHANGES],
        F.count_if(ordered).alias("orders_cnt_30d"),
        exact_sum(F.when(ordered, F.col("_usd"))).alias("orders_sum_usd_30d"),
        *[F.max(c).alias(c) for c in _TIMES],
    )
    in_order = Window.partitionBy("customer_id").orderBy(DATE_INDEX)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    running = [F.sum(c).over(so_far).alias(c) for c in _CHANGES] + [F.max(c).over(so_far).alias(c) for c in [*_TIMES, fx.SPINE_FLAG]]
    until = F.coalesce(F.lead(DATE_INDEX).over(in_order), F.lit(n)).alias(UNTIL)
    return fx.keep_spine(summed.select("customer_id", DATE_INDEX, until, "orders_cnt_30d", "orders_sum_usd_30d", *running))


def sums_by_date(changed: DataFrame) -> DataFrame:
    """The rows of :func:`sums_by_change` repeated for the dates on which they hold."""
    at = F.explode(F.sequence(F.col(DATE_INDEX), F.col(UNTIL) - 1)).alias("_at")
    first = F.col("_at") == F.col(DATE_INDEX)
    kept = [c for c in changed.columns if c not in (DATE_INDEX, UNTIL, "orders_cnt_30d", "orders_sum_usd_30d")]
    return changed.select("*", at).select(
        *kept,
        F.col("_at").alias(DATE_INDEX),
        F.when(first, F.col("orders_cnt_30d")).otherwise(0).alias("orders_cnt_30d"),
        F.when(first, F.col("orders_sum_usd_30d")).otherwise(0.0).alias("orders_sum_usd_30d"),
    )


def features_by_date(spine: DataFrame, attributed: DataFrame, sessions: DataFrame, orders: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    """All sums a snapshot needs, per spine customer and run date."""
    return sums_by_date(sums_by_change(spine, attributed, sessions, orders, run_dates))


def snapshots_from_features(features: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    """The snapshot rows of every run date, in contract columns."""
    moment = F.get(F.array(*[cutoff(d) for d in run_dates]), F.col(DATE_INDEX))
    recency = F.coalesce(elapsed_whole_days(F.col(fx.ORDERS_MAX), moment), F.lit(-1)).cast("bigint")
    staged = features.select(
        "customer_id",
        F.get(F.array(*map(F.lit, run_dates)), F.col(DATE_INDEX)).alias("run_date"),
        recency.alias("days_since_last_purchase"),
        *fx.finish_events(features, DEFAULT_WINDOWS),
        *fx.finish_sessions(DEFAULT_WINDOWS, mean_windows=[30]),
        *fx.finish_orders(run_dates[0], [30], recency=False),
    )
    return staged.select("*", *fx.conversion_columns(DEFAULT_WINDOWS)).select(*SNAPSHOT_COLUMNS)


def late_facts(features: DataFrame, run_dates: Sequence[str]) -> DataFrame:
    """Per run date, the customers for whom a fact at or after its cut-off was used."""
    moment = F.get(F.array(*[cutoff(d) for d in run_dates]), F.col(DATE_INDEX))
    late = F.greatest(*_TIMES) >= moment
    return features.groupBy(DATE_INDEX).agg(F.count_if(late).alias("violations")).where("violations > 0")
