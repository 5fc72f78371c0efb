"""Sessions seen as sequences: progress through the funnel, and visits rebuilt from clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsnap.contract import FUNNEL
from shopsnap.functions import utc_day
from shopsnap.session import materialize

_MICROS_PER_MINUTE = 60_000_000


def funnel_progress(events: DataFrame, limit_minutes: float = 30) -> DataFrame:
    """How far each session got through the funnel in order, and when it first got there.

    A stage counts where an event of the stage before it, itself reached in
    order, lies strictly earlier and at most ``limit_minutes`` back; other
    events may lie between.  Sessions without a page view have stage 0.

    Repeats of a stage at one moment, and all events outside the funnel, are
    collapsed before the shuffle.  One sort per session then serves all stages.
    """
    staged = F.when(F.col("event_type").isin(*FUNNEL), F.col("event_type"))
    steps = events.select("session_id", staged.alias("stage"), F.when(staged.isNotNull(), F.unix_micros("timestamp")).alias("at")).distinct()
    limit = round(limit_minutes * _MICROS_PER_MINUTE)
    recent = Window.partitionBy("session_id").orderBy("at").rangeBetween(-limit, -1)
    reached = steps.withColumn("_reached_1", F.col("stage") == FUNNEL[0])
    for n, stage in enumerate(FUNNEL[1:], 2):
        before = F.coalesce(F.max(f"_reached_{n - 1}").over(recent), F.lit(False))
        reached = reached.withColumn(f"_reached_{n}", (F.col("stage") == stage) & before)
    levels = range(len(FUNNEL), 0, -1)
    first = reached.groupBy("session_id").agg(*[F.min(F.when(F.col(f"_reached_{n}"), F.col("at"))).alias(f"_at_{n}") for n in levels])
    stage_reached = F.coalesce(*[F.when(F.col(f"_at_{n}").isNotNull(), n) for n in levels], F.lit(0))
    return first.select(
        "session_id", stage_reached.cast("int").alias("stage_reached"), F.timestamp_micros(F.coalesce(*[f"_at_{n}" for n in levels])).alias("reached_at")
    )


def visits_from_clicks(events: DataFrame, sessions: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """A visitor's events without a break of more than ``gap_minutes``, whatever session they were recorded in.

    The visitor is the session's customer, or the session itself where it is
    unknown or has no customer.

    Breaks are first sought within each day, so a visitor with a large share of
    all events is spread over many tasks.  Only the stretches found, a few
    dozen a day at most, are then put together across days.
    """
    owners = sessions.where("customer_id is not null").select("session_id", "customer_id")
    owned = F.col("customer_id").isNotNull()
    clicks = events.select("session_id", "timestamp").join(owners, "session_id", "left").select(
        F.when(owned, "customer").otherwise("session").alias("visitor_type"),
        F.coalesce("customer_id", "session_id").alias("visitor_id"),
        "session_id",
        "timestamp",
        utc_day("timestamp").alias("_day"),
    )
    visitor = ["visitor_type", "visitor_id"]
    gap = round(gap_minutes * _MICROS_PER_MINUTE)

    def breaks(last: str, start: str, order: Window):
        return F.when(F.unix_micros(start) - F.unix_micros(F.lag(last).over(order)) <= gap, 0).otherwise(1)

    in_day = Window.partitionBy(*visitor, "_day").orderBy("timestamp")
    cut = clicks.withColumn("_new", breaks("timestamp", "timestamp", in_day))
    cut = cut.withColumn("_stretch", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    # Per recorded session and stretch: small enough to keep, and all that is needed from here on.
    parts = materialize(
        cut.groupBy(*visitor, "_day", "_stretch", "session_id").agg(
            F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), F.count("*").alias("events")
        )
    )
    stretches = parts.groupBy(*visitor, "_day", "_stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    in_order = Window.partitionBy(*visitor).orderBy("start")
    begins = F.when(breaks("end", "start", in_order) == 1, F.col("start"))
    visits = stretches.withColumn("_begins", begins).select(
        *visitor, "_day", "_stretch", F.last("_begins", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("visit_start")
    )
    joined = parts.join(visits, [*visitor, "_day", "_stretch"])
    per_session = joined.groupBy(*visitor, "visit_start", "session_id").agg(F.max("end").alias("end"), F.sum("events").alias("events"))
    return per_session.groupBy(*visitor, "visit_start").agg(
        F.max("end").alias("visit_end"), F.sum("events").alias("events"), F.count("*").alias("recorded_sessions")
    )
