"""What was true of a customer at any moment: features per visit, and the campaign behind an order.

Facts and questions are put into one table and sorted together.  A running
total then answers each question with the facts strictly before it, so no fact
is ever paired with a question.  A window ``[q - w, q)`` is the total at ``q``
less the total at ``q - w``: every question asks once per window end, and facts
travel once, however many windows hold them.

Sorting happens within a customer's day; only daily totals are carried from day
to day.  A customer with a large share of all rows is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsnap.contract import DEFAULT_RUN_DATE, DEFAULT_WINDOWS, FEATURE_COLUMNS, FUNNEL
from shopsnap.functions import elapsed_whole_days, exact_sum
from shopsnap.functions.times import MICROS_PER_DAY
from shopsnap.operators import features as fx
from shopsnap.session import materialize

#: Amounts from here on are added as doubles, smaller ones exactly.
_LARGE_AMOUNT = 1e15
_LONG = max(DEFAULT_WINDOWS) * MICROS_PER_DAY
NO_CAMPAIGN = "(none)"


def _day(at: str | Column) -> Column:
    return F.floor((F.col(at) if isinstance(at, str) else at) / MICROS_PER_DAY)


def totals_before(facts: DataFrame, questions: DataFrame, sums: Sequence[str] = (), latest: Sequence[str] = ()) -> DataFrame:
    """Answer every question with its customer's facts strictly before it.

    Both tables have ``customer_id`` and ``at`` in microseconds; ``questions``
    has one more column, ``asked``, which is never NULL and comes back with the
    ``sums`` (0 for no facts) and the ``latest``, that is largest, values (NULL
    for no facts) of the columns of ``facts``.
    """
    columns = [*sums, *latest]

    def total(name: str, over: Window) -> Column:
        return (F.sum if name in sums else F.max)(name).over(over).alias(name)

    rows = facts.select("customer_id", "at", *columns).unionByName(questions.select("customer_id", "at", "asked"), allowMissingColumns=True)
    in_day = Window.partitionBy("customer_id", "_day").orderBy("at", F.col("asked").isNull())
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)
    running = rows.withColumn("_day", _day("at")).select(
        "customer_id", "_day", "asked", F.lead(F.lit(1)).over(in_day).isNull().alias("_closes"), *[total(c, so_far) for c in columns]
    )
    kept = materialize(running.where("asked is not null or _closes"))
    earlier_days = Window.partitionBy("customer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = kept.where("_closes").select("customer_id", "_day", F.struct(*[total(c, earlier_days) for c in columns]).alias("_carried"))
    asked = kept.where("asked is not null").join(carried, ["customer_id", "_day"], "left")
    both = {c: (F.col(c), F.col(f"_carried.{c}")) for c in columns}
    return asked.select(
        "customer_id",
        "asked",
        *[(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).alias(c) for c, (a, b) in both.items() if c in sums],
        *[F.greatest(a, b).alias(c) for c, (a, b) in both.items() if c in latest],
    )


def _with_neighbours(rows: DataFrame, source: DataFrame, keys: list[str], previous: str, following: str) -> DataFrame:
    """Add the times of the rows before and after each row of equal ``keys``.

    ``source`` has the same keys and times as ``rows``; from it come the first
    and last time of every day, which link the days' sorted stretches.
    """
    in_day = Window.partitionBy(*keys, "_day").orderBy("at")
    by_day = Window.partitionBy(*keys).orderBy("_day")
    ends = source.dropna(subset=keys).groupBy(*keys, _day("at").alias("_day")).agg(F.min("at").alias("_first"), F.max("at").alias("_last"))
    links = ends.select(*keys, "_day", F.lag("_last").over(by_day).alias("_before"), F.lead("_first").over(by_day).alias("_after"))
    near = rows.withColumn("_day", _day("at")).select("*", F.lag("at").over(in_day).alias("_lag"), F.lead("at").over(in_day).alias("_lead"))
    joined = near.join(links, [*keys, "_day"], "left")
    found = joined.withColumns({previous: F.coalesce("_lag", "_before"), following: F.coalesce("_lead", "_after")})
    return found.drop("_day", "_lag", "_lead", "_before", "_after")


def _event_facts(attributed: DataFrame) -> DataFrame:
    """Stage counts, distinct products and session durations as amounts that can be summed.

    * A product enters a window with an event that none of the same product
      precedes within the window's length, and leaves it after one that none
      follows; entries before ``q`` less exits before ``q - w`` are the products
      in the window.
    * A session's duration grows with each event by the time since the one
      before.  Growth from before the session's start counts from the start on.
    """
    clicks = materialize(
        attributed.select(
            "customer_id", "session_id", "product_id", "event_type", F.unix_micros("timestamp").alias("at"), F.unix_micros("start_time").alias("start")
        )
    )
    stepped = _with_neighbours(clicks, clicks, ["session_id"], "_step_from", "_step_to")
    near = _with_neighbours(stepped, clicks, ["customer_id", "product_id"], "_seen_before", "_seen_after")
    at, start = F.col("at"), F.col("start")
    known = F.col("product_id").isNotNull()

    def flag(condition: Column, name: str) -> Column:
        return F.when(condition, 1).otherwise(0).cast("bigint").alias(name)

    flags = [flag(F.col("event_type") == stage, stage) for stage in FUNNEL]
    for w in DEFAULT_WINDOWS:
        span = w * MICROS_PER_DAY
        flags.append(flag(known & F.coalesce(at - F.col("_seen_before") > span, F.lit(True)), f"enters_{w}"))
        flags.append(flag(known & F.coalesce(F.col("_seen_after") - at > span, F.lit(True)), f"leaves_{w}"))
    counted = (at >= start) & (at < start + _LONG)
    growth = F.when(counted, F.coalesce(at - F.col("_step_from"), F.lit(0))).otherwise(0)
    events = near.select("customer_id", "at", *flags, growth.alias("grown"))
    spans = clicks.groupBy("customer_id", "session_id", "start").agg(
        F.min("at").alias("first"), F.max(F.when(at < start, at)).alias("early"), F.max(F.when(at < start + _LONG, at)).alias("last")
    )
    begun = spans.select(
        "customer_id",
        F.col("start").alias("at"),
        F.coalesce(F.col("early") - F.col("first"), F.lit(0)).alias("grown"),
        F.coalesce(F.col("last") - F.col("first"), F.lit(0)).alias("whole"),
    )
    return events.unionByName(begun, allowMissingColumns=True)


def _order_facts(orders: DataFrame) -> DataFrame:
    usual = F.abs("total_usd") < _LARGE_AMOUNT
    return orders.select(
        "customer_id",
        F.unix_micros("order_time").alias("at"),
        F.lit(1).cast("bigint").alias("orders"),
        F.when(usual, F.col("total_usd")).cast("decimal(27,12)").alias("value"),
        F.when(~usual, F.col("total_usd")).alias("large_value"),
        F.when(~usual, 1).cast("bigint").alias("large_orders"),
        F.col("order_time").alias(fx.ORDERS_MAX),
    )


def features_at_session_start(spine: DataFrame, attributed: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """The snapshot's features of every session's customer, as they stood when the session began.

    Takes cleaned tables; ``attributed`` carries its sessions' ``start_time``.
    One row per session of a spine customer: ``session_id``, ``customer_id``,
    ``start_time`` and the 17 features over ``[start - 7 or 30 days, start)``.
    """
    owned = sessions.where("customer_id is not null").select("session_id", "customer_id", "start_time")
    started = owned.select("customer_id", F.unix_micros("start_time").alias("at"), F.lit(1).cast("bigint").alias("sessions"))
    facts = fx.combine([_event_facts(attributed), started, _order_facts(orders)])
    back = F.explode(F.array(*[F.lit(w) for w in (0, *DEFAULT_WINDOWS)])).alias("back")
    questions = owned.join(spine.select("customer_id"), "customer_id", "left_semi").select("*", back)
    questions = questions.select(
        "customer_id",
        (F.unix_micros("start_time") - F.col("back") * F.lit(MICROS_PER_DAY)).alias("at"),
        F.struct("session_id", "start_time", "back").alias("asked"),
    )
    sums = [c for c in facts.columns if c not in ("customer_id", "at", fx.ORDERS_MAX)]
    answers = totals_before(facts, questions, sums, [fx.ORDERS_MAX]).select("*", "asked.*")

    def within(days: int, gained: str, lost: str | None = None) -> Column:
        lost_part = F.when(F.col("back") == days, -F.col(lost or gained))
        return F.sum(F.when(F.col("back") == 0, F.col(gained)).otherwise(lost_part))

    now = F.max(F.when(F.col("back") == 0, F.col(fx.ORDERS_MAX)))
    columns = [within(w, s).alias(f"{s}_cnt_{w}d") for s in FUNNEL for w in DEFAULT_WINDOWS]
    columns += [within(w, f"enters_{w}", f"leaves_{w}").alias(f"unique_products_{w}d") for w in DEFAULT_WINDOWS]
    columns += [within(w, "sessions").alias(f"sessions_cnt_{w}d") for w in DEFAULT_WINDOWS]
    large = F.when(within(30, "large_orders") > 0, within(30, "large_value")).otherwise(0.0)
    summed = answers.groupBy("session_id", "customer_id", "start_time").agg(
        *columns,
        within(30, "grown", "whole").alias("_duration_micros_30d"),
        within(30, "orders").alias("orders_cnt_30d"),
        (within(30, "value").cast("double") + large).alias("orders_sum_usd_30d"),
        F.coalesce(elapsed_whole_days(now, F.col("start_time")), F.lit(-1)).cast("bigint").alias("days_since_last_purchase"),
    )
    finished = summed.select(
        "session_id",
        "customer_id",
        "start_time",
        "days_since_last_purchase",
        *fx.finish_events(summed, DEFAULT_WINDOWS),
        *fx.finish_sessions(DEFAULT_WINDOWS, mean_windows=[30]),
        *fx.finish_orders(DEFAULT_RUN_DATE, [30], recency=False),
    )
    return finished.select("*", *fx.conversion_columns(DEFAULT_WINDOWS)).select("session_id", "customer_id", "start_time", *FEATURE_COLUMNS)


def url_parameter(url: str, name: str) -> Column:
    """The first value of a query parameter as it stands in the URL; empty if there is none."""
    return F.regexp_extract(url, f"[?&]{name}=([^&#]*)", 1)


def campaign_attribution(events: DataFrame, sessions: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Orders, customers and order value per campaign through which the customer last came.

    A touch is an event whose URL names a campaign.  Each order belongs to its
    customer's latest touch before it and at most ``days`` back, or to
    ``(none)``.  Takes cleaned tables; ``events`` needs ``page_url``.
    """
    owners = sessions.where("customer_id is not null").select("session_id", "customer_id")
    source = F.coalesce(F.nullif(url_parameter("page_url", "utm_source"), F.lit("")), F.lit(NO_CAMPAIGN))
    touches = events.withColumn("utm_campaign", url_parameter("page_url", "utm_campaign")).where("utm_campaign <> ''")
    at = F.unix_micros("timestamp").alias("at")
    touches = touches.join(owners, "session_id").select(
        "customer_id", at, F.struct(at, "event_id", source.alias("utm_source"), "utm_campaign").alias("touch")
    )
    asked = F.struct("order_id", F.unix_micros("order_time").alias("at"), "total_usd").alias("asked")
    credited = totals_before(touches, orders.select("customer_id", F.unix_micros("order_time").alias("at"), asked), latest=["touch"])
    recent = F.col("touch.at") >= F.col("asked.at") - days * MICROS_PER_DAY
    campaign = [F.coalesce(F.when(recent, F.col(f"touch.{c}")), F.lit(NO_CAMPAIGN)).alias(c) for c in ("utm_source", "utm_campaign")]
    rows = credited.select(*campaign, "customer_id", "asked.total_usd")
    return _per_campaign(rows)


def _per_campaign(rows: DataFrame) -> DataFrame:
    """Totals per campaign; a campaign's customers are counted by grouping, not in a set."""
    keys = ["utm_source", "utm_campaign"]
    each = F.grouping("customer_id") == 0
    both = rows.groupingSets([[*map(F.col, keys), F.col("customer_id")], [*map(F.col, keys)]], *keys, "customer_id").agg(
        each.alias("_each"), F.count("*").alias("orders"), exact_sum("total_usd").alias("order_value_usd")
    )
    return both.groupBy(*keys).agg(
        F.sum(F.when(~F.col("_each"), F.col("orders"))).alias("orders"),
        F.count_if(F.col("_each") & F.col("customer_id").isNotNull()).alias("customers"),
        F.max(F.when(~F.col("_each"), F.col("order_value_usd"))).alias("order_value_usd"),
    )
