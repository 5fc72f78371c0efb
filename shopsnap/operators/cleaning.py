"""Cleaning the raw sources: valid times, one row per key, numeric amounts.

Every table goes through the same three steps:

1. convert its time column to a UTC instant (invalid text becomes NULL);
2. drop rows whose time is NULL, *before* deduplication, so a later valid
   copy of a key can survive;
3. keep the first arrival per primary key: earliest ``ingested_at``, then
   earliest time, then the smallest remaining columns in table order, NULLs
   first.  The order is total, so the result does not depend on how the
   extract happened to be split into files or partitions.

Step 3 is a ``row_number() = 1`` filter over a window partitioned by the key.
Spark plans it with a group limit on both sides of the shuffle, so even a
key with very many copies sends at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsnap.contract import CUSTOMERS, EVENTS, LOAD_STAMP, ORDERS, SESSIONS, SourceSpec
from shopsnap.functions import to_amount, to_utc_instant
from shopsnap.session import require_utc

_RANK = "_arrival_rank"
_UNORDERABLE = (T.MapType, T.VariantType) if hasattr(T, "VariantType") else (T.MapType,)


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, _UNORDERABLE):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def arrival_order(
    df: DataFrame, key: str, time_col: str, raw_columns: list[str], needed: list[str] | None = None
) -> list[str]:
    """Columns that decide the first arrival of a key, most significant first.

    ``raw_columns`` is the table order.  With ``needed`` given, the tail of
    the order after the last needed column is left out: rows that tie on
    everything before it carry the same needed values, so the kept values are
    exactly those of the full order, and the wide trailing columns need not
    travel through the shuffle.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    rest = [
        c for c in raw_columns
        if c not in (key, LOAD_STAMP, time_col) and c in types and _orderable(types[c])
    ]
    if needed is not None:
        wanted = set(needed)
        last = max((i for i, c in enumerate(rest) if c in wanted), default=-1)
        rest = rest[: last + 1]
    return [LOAD_STAMP, time_col, *rest]


def rank_arrivals(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Number the rows of each key in arrival order (1 = first arrival)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn(_RANK, F.row_number().over(w))


def first_arrival(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the first in ``order``."""
    return rank_arrivals(df, key, order).where(F.col(_RANK) == 1).drop(_RANK)


def _with_instant(raw: DataFrame, column: str, target: str) -> DataFrame:
    require_utc(raw.sparkSession)
    dtype = raw.schema[column].dataType
    return raw.withColumn(target, to_utc_instant(column, dtype))


def _clean(
    raw: DataFrame, spec: SourceSpec, time_target: str, needed: list[str] | None
) -> DataFrame:
    table_order = raw.columns
    timed = _with_instant(raw, spec.time_col, time_target)
    valid = timed.where(F.col(time_target).isNotNull())
    order = arrival_order(valid, spec.key, time_target, table_order, needed)
    if needed is not None:
        keep = list(dict.fromkeys([spec.key, *order, *needed]))
        valid = valid.select(*keep)
    return first_arrival(valid, spec.key, order)


def valid_customers(raw: DataFrame) -> DataFrame:
    """Customer rows whose sign-up date is valid ISO 8601, with ``signup_time``."""
    timed = _with_instant(raw, CUSTOMERS.time_col, "signup_time")
    return timed.where(F.col("signup_time").isNotNull())


def clean_customers(raw: DataFrame) -> DataFrame:
    """Valid customers, first arrival per ``customer_id``."""
    table_order = raw.columns
    valid = valid_customers(raw)
    # The raw sign-up text stays a tie-break after the parsed instant.
    order = arrival_order(valid, CUSTOMERS.key, "signup_time", table_order)
    kept = first_arrival(valid, CUSTOMERS.key, order)
    return kept.select("customer_id", "signup_time", "country", "acquisition_channel", LOAD_STAMP)


def valid_customer_ids(raw_customers: DataFrame) -> DataFrame:
    """The id of every valid customer row (an id repeats with its copies)."""
    return valid_customers(raw_customers.select(CUSTOMERS.key, CUSTOMERS.time_col)).select(CUSTOMERS.key)


def customer_spine(raw_customers: DataFrame) -> DataFrame:
    """Every valid customer id once: the rows every snapshot covers.

    Deduplication never changes which keys exist, so the spine needs only the
    valid rows' ids, not the first-arrival ordering.
    """
    return valid_customer_ids(raw_customers).distinct()


def clean_sessions(raw: DataFrame, needed: list[str] | None = None) -> DataFrame:
    """Sessions with a start time, first arrival per ``session_id``."""
    out = _clean(raw, SESSIONS, SESSIONS.time_col, needed)
    cols = needed or ["session_id", "customer_id", "start_time", "device", "user_agent", LOAD_STAMP]
    return out.select(*dict.fromkeys([SESSIONS.key, *cols]))


def clean_events(raw: DataFrame, needed: list[str] | None = None) -> DataFrame:
    """Events with a time, first arrival per ``event_id``; types keep their spelling."""
    out = _clean(raw, EVENTS, EVENTS.time_col, needed)
    cols = needed or [
        "event_id", "session_id", "timestamp", "event_type", "product_id",
        "qty", "payment", "page_url", LOAD_STAMP,
    ]
    return out.select(*dict.fromkeys([EVENTS.key, *cols]))


def clean_orders(raw: DataFrame, needed: list[str] | None = None) -> DataFrame:
    """Orders with a time, first arrival per ``order_id``, amounts as numbers."""
    out = _clean(raw, ORDERS, ORDERS.time_col, needed)
    cols = needed or ["order_id", "customer_id", "order_time", "total_usd", "payment_method", LOAD_STAMP]
    out = out.select(*dict.fromkeys([ORDERS.key, *cols]))
    if "total_usd" in out.columns:
        out = out.withColumn("total_usd", to_amount("total_usd"))
    return out


def attribute_events(events: DataFrame, sessions: DataFrame, carry: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Give each clean event its session's customer.

    Sessions are used whatever their start time, so an event can belong to a
    session that starts after it.  Events whose session is unknown or has no
    customer drop out.  Both sides are hash-partitioned on ``session_id``;
    a session with very many events is split by adaptive skew handling.
    ``carry`` names further session columns to give each event, ``keep`` further columns of its own.
    """
    owners = sessions.select("session_id", "customer_id", *carry).where(F.col("customer_id").isNotNull())
    ev = events.select("event_id", "session_id", "timestamp", "event_type", "product_id", *keep)
    return ev.join(owners, "session_id", "inner").select(
        "event_id", "customer_id", "session_id", "timestamp", "event_type", "product_id", *carry, *keep
    )


_COPIES_AT_ONCE = 10_000

_REJECT_SPECS = {
    "shop_customers": (CUSTOMERS, "signup_time"),
    "shop_sessions": (SESSIONS, SESSIONS.time_col),
    "shop_events": (EVENTS, EVENTS.time_col),
    "shop_orders": (ORDERS, ORDERS.time_col),
}


def rejected_rows(raw: DataFrame, table_name: str) -> DataFrame:
    """Every row that cleaning drops, with the reason.

    ``invalid_time`` when the time is missing or not valid, otherwise
    ``duplicate_key`` for a valid row that is not its key's first arrival.
    Exact repeats give one row each, so kept plus rejected rows equal the
    source rows.

    Valid rows are first collapsed to distinct rows with their multiplicity
    (map-side, so a huge group of exact copies costs one row per map task).
    Each key's winner is found with the same group-limited window as the
    cleaning, and joined back to the distinct rows by key (adaptive execution
    splits a key with very many distinct copies), so no task has to rank or
    hold all copies of one key.  The surplus copies are then generated back.
    """
    spec, target = _REJECT_SPECS[table_name]
    table_order = raw.columns
    timed = _with_instant(raw, spec.time_col, target)
    invalid = timed.where(F.col(target).isNull()).select(
        F.lit(table_name).alias("table_name"),
        F.col(spec.key).alias("row_key"),
        F.lit("invalid_time").alias("reason"),
        F.col(LOAD_STAMP),
    )
    valid = timed.where(F.col(target).isNotNull())
    order = arrival_order(valid, spec.key, target, table_order)
    copies = valid.groupBy(spec.key, *order).agg(F.count(F.lit(1)).alias("_copies"))
    winners = first_arrival(copies, spec.key, order).select(
        F.col(spec.key).alias("_winner_key"), F.struct(*order).alias("_winner")
    )
    flagged = copies.join(winners, copies[spec.key] == winners["_winner_key"], "inner")
    is_winner = F.struct(*order).eqNullSafe(F.col("_winner"))
    surplus = F.when(is_winner, F.col("_copies") - 1).otherwise(F.col("_copies"))
    losers = (
        flagged.select(spec.key, LOAD_STAMP, surplus.alias("_surplus"))
        .where(F.col("_surplus") > 0)
        # Copies come back in two steps of bounded arrays, however often one row repeats.
        .select("*", F.explode(F.expr(f"sequence(0, (_surplus - 1) div {_COPIES_AT_ONCE})")).alias("_done"))
        .select(
            spec.key,
            LOAD_STAMP,
            F.explode(
                F.expr(f"sequence(1, least({_COPIES_AT_ONCE}, _surplus - _done * {_COPIES_AT_ONCE}))")
            ).alias("_copy"),
        )
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(spec.key).alias("row_key"),
            F.lit("duplicate_key").alias("reason"),
            F.col(LOAD_STAMP),
        )
    )
    return invalid.unionByName(losers)
