"""The point-in-time feature snapshot, built as one lazy plan.

::

    customers -- valid ids ----------------------------------------- spine --+
    events -- first arrival -- join sessions (any start) -- before T, by      |
              customer and product / customer and session --------------------+ union,
    sessions -- first arrival -- before T -------------------------------------+ one group-by
    orders -- first arrival -- before T ---------------------------------------+ customer_id
                                                                               |
                              defaults, ratios, contract column order <--------+

Deduplication comes before every cut (a key whose first arrival lies at or
after the cut-off has no row), events join sessions before sessions are cut,
and durations use every event before the cut-off with no lower bound.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsnap.contract import DEFAULT_WINDOWS, LOAD_STAMP, SNAPSHOT_COLUMNS
from shopsnap.functions import parse_run_date
from shopsnap.operators import cleaning
from shopsnap.operators import features as fx
from shopsnap.operators.checks import (
    leakage_from_aggregate,
    raise_on_failure,
    snapshot_checks,
)
from shopsnap.session import materialize
from shopsnap.sources.tables import Sources

EVENT_COLUMNS = ["event_id", "session_id", "timestamp", "event_type", "product_id"]
SESSION_COLUMNS = ["session_id", "customer_id", "start_time"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_time", "total_usd"]


@dataclass
class Prepared:
    """Cleaned inputs, narrowed to what features need.

    ``spine`` holds each valid customer id once; ``spine_ids`` may repeat an
    id (one per valid source row), which is enough wherever rows are grouped
    or semi-joined by customer afterwards and spares a shuffle.
    """

    spine: DataFrame
    sessions: DataFrame
    events: DataFrame
    attributed: DataFrame
    orders: DataFrame
    spine_ids: DataFrame | None = None

    def __post_init__(self):
        if self.spine_ids is None:
            self.spine_ids = self.spine


def prepare(raw: Sources) -> Prepared:
    """Clean the four sources for feature computation (lazy)."""
    sessions = cleaning.clean_sessions(raw.sessions, needed=SESSION_COLUMNS)
    events = cleaning.clean_events(raw.events, needed=EVENT_COLUMNS)
    return Prepared(
        spine=cleaning.customer_spine(raw.customers),
        sessions=sessions,
        events=events,
        attributed=cleaning.attribute_events(events, sessions, carry=["start_time"]),
        orders=cleaning.clean_orders(raw.orders, needed=ORDER_COLUMNS),
        spine_ids=cleaning.valid_customer_ids(raw.customers),
    )


def prepare_once(raw: Sources) -> Prepared:
    """Clean the sources and keep the results, for several run dates.

    Feature plans read the attributed events, not the cleaned events
    themselves, so only the attributed ones are kept (the largest table is
    written once, not twice).
    """
    p = prepare(raw)
    sessions = materialize(p.sessions)
    return Prepared(
        spine=materialize(p.spine),
        sessions=sessions,
        events=p.events,
        attributed=materialize(cleaning.attribute_events(p.events, sessions, carry=["start_time"])),
        orders=materialize(p.orders),
    )


def prepare_with_load_times(raw: Sources) -> Prepared:
    """As :func:`prepare_once`, every row with the ``ingested_at`` from which on it counts (see :func:`as_known_at`)."""
    sessions = materialize(cleaning.clean_sessions(raw.sessions, needed=[*SESSION_COLUMNS, LOAD_STAMP]))
    events = cleaning.clean_events(raw.events, needed=[*EVENT_COLUMNS, LOAD_STAMP])
    owners = sessions.withColumnRenamed(LOAD_STAMP, "_owner_known")
    attributed = cleaning.attribute_events(events, owners, carry=["start_time", "_owner_known"], keep=[LOAD_STAMP])
    return Prepared(
        spine=materialize(cleaning.valid_customers(raw.customers).groupBy("customer_id").agg(F.min(LOAD_STAMP).alias(LOAD_STAMP))),
        sessions=sessions,
        events=events,
        attributed=materialize(attributed.withColumn(LOAD_STAMP, F.greatest(LOAD_STAMP, "_owner_known")).drop("_owner_known")),
        orders=materialize(cleaning.clean_orders(raw.orders, needed=[*ORDER_COLUMNS, LOAD_STAMP])),
    )


def as_known_at(prep: Prepared, known_at: Column) -> Prepared:
    """What cleaning only the rows loaded by ``known_at`` would give.

    The earliest loaded copy of a key is the one that counts, so the copies
    loaded by then have the same first arrival as all copies, or none.
    """
    known = F.col(LOAD_STAMP) <= known_at
    return Prepared(*[df.where(known) for df in (prep.spine, prep.sessions, prep.events, prep.attributed, prep.orders)])


def feature_aggregate(
    prep: Prepared,
    run_date: str,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    blocks: Sequence[str] = ("events", "sessions", "orders"),
) -> DataFrame:
    """Per-customer sums of all contributions, spine marker included.

    The latest time and late-row count of every kept session, event and order
    are carried along for the leakage guard.
    """
    parse_run_date(run_date)
    parts = [fx.spine_contributions(prep.spine_ids)]
    products, durations = "events" in blocks, "sessions" in blocks
    if products or durations:
        parts.append(fx.activity_contributions(prep.attributed, run_date, windows, products, durations))
    if durations:
        parts.append(fx.session_contributions(prep.sessions, run_date, windows))
    if "orders" in blocks:
        parts.append(fx.order_contributions(prep.orders, run_date, windows))
    return fx.aggregate_contributions(fx.combine(parts))


def snapshot_from_aggregate(agg: DataFrame, run_date: str) -> DataFrame:
    """Spine customers with all 17 features in contract order."""
    windows = DEFAULT_WINDOWS
    kept = fx.keep_spine(agg)
    staged = kept.select(
        "customer_id",
        *fx.finish_events(kept, windows),
        *fx.finish_sessions(windows, mean_windows=[30]),
        *fx.finish_orders(run_date, [30]),
    )
    with_ratios = staged.select("*", *fx.conversion_columns(windows))
    return with_ratios.withColumn("run_date", F.lit(run_date)).select(*SNAPSHOT_COLUMNS)


def build_snapshot(prep: Prepared, run_date: str) -> DataFrame:
    """The snapshot plan without checks (lazy)."""
    return snapshot_from_aggregate(feature_aggregate(prep, run_date), run_date)


def checked_snapshot(prep: Prepared, run_date: str) -> DataFrame:
    """Compute the snapshot once, guard against leakage, validate, return it.

    The per-customer aggregate is materialized, so the guard, the checks and
    whoever consumes the result read the same computed rows: nothing is
    recomputed between validation and a write.
    """
    agg = materialize(feature_aggregate(prep, run_date))
    snapshot = snapshot_from_aggregate(agg, run_date)
    guard = leakage_from_aggregate(agg, run_date).select(
        F.concat(F.lit("no_leakage:"), F.col("table_name")).alias("check"), "violations", "passed"
    )
    # One job for both reports: each is a small aggregate over the kept rows.
    rows = guard.unionByName(snapshot_checks(snapshot, prep.spine)).collect()
    raise_on_failure([r for r in rows if r["check"].startswith("no_leakage:")], f"leakage guard for {run_date}")
    raise_on_failure([r for r in rows if not r["check"].startswith("no_leakage:")], f"snapshot {run_date}")
    return snapshot


def feature_snapshot(raw: Sources, run_date: str, checks: bool = True) -> DataFrame:
    """Raw sources to the validated 19-column snapshot of ``run_date``."""
    prep = prepare(raw)
    if not checks:
        return build_snapshot(prep, run_date)
    return checked_snapshot(prep, run_date)


def feature_snapshots_by_date(raw: Sources, run_dates: Sequence[str], checks: bool = True) -> DataFrame:
    """Snapshots of several run dates from one cleaning of the sources, stacked."""
    dates = list(dict.fromkeys(run_dates))
    if not dates:
        raise ValueError("at least one run date is needed")
    for d in dates:
        parse_run_date(d)
    prep = prepare_once(raw)
    parts = [checked_snapshot(prep, d) if checks else build_snapshot(prep, d) for d in dates]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
