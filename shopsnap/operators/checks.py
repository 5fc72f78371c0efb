"""Snapshot validation and the leakage guard.

Checks return small report DataFrames of ``(check, violations, passed)``
rows computed in one aggregate pass; :func:`raise_on_failure` turns a report
into one ``ValueError`` naming every failed check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsnap.contract import MONOTONIC_PAIRS, RATIO_COLUMNS, SNAPSHOT_COLUMNS, SNAPSHOT_KEY
from shopsnap.functions import cutoff
from shopsnap.operators.rows import deal_by_customer, side_by_side

CHECK_ORDER = [
    "unique_key",
    "row_count",
    "column_contract",
    "no_missing",
    "window_monotonic",
    "recency_domain",
    "conversions_nonnegative",
]

class SnapshotCheckError(ValueError):
    """A snapshot or its inputs failed one or more checks."""


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _not_true(cond: Column) -> Column:
    """Rows where ``cond`` is false or unknown."""
    return ~F.coalesce(cond, F.lit(False))


def _missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(name).isNull() | F.isnan(name)
    return F.col(name).isNull()


def _check_sums(snapshot: DataFrame) -> list[Column]:
    """Aggregates over a snapshot from which all checks but the column contract and unique keys follow."""
    cols = set(snapshot.columns)

    missing_cells = [F.when(_missing(snapshot, c), 1).otherwise(0) for c in snapshot.columns]
    no_missing = F.sum(sum(missing_cells[1:], missing_cells[0])).cast("bigint") if missing_cells else F.lit(0)

    mono_cond = F.lit(True)
    for a, b in MONOTONIC_PAIRS:
        if a in cols and b in cols:
            mono_cond = mono_cond & (F.col(a) <= F.col(b))

    if "days_since_last_purchase" in cols:
        d = F.col("days_since_last_purchase")
        recency = _count_if(_not_true((d == -1) | (d >= 0)))
    else:
        recency = F.lit(0).cast("bigint")

    ratio_cond = F.lit(True)
    for c in RATIO_COLUMNS:
        if c in cols:
            ratio_cond = ratio_cond & (F.col(c) >= 0) & ~F.isnan(c)

    return [
        F.count(F.lit(1)).alias("rows"),
        no_missing.alias("no_missing"),
        _count_if(_not_true(mono_cond)).alias("window_monotonic"),
        recency.alias("recency_domain"),
        _count_if(_not_true(ratio_cond)).alias("conversions_nonnegative"),
    ]


def snapshot_checks(snapshot: DataFrame, spine: DataFrame) -> DataFrame:
    """The seven snapshot checks as one report, computed in one job.

    ``spine`` holds the customers the snapshot must cover; its count is
    computed independently of the snapshot, so a lost or repeated customer
    shows up as a row-count violation.
    """
    contract_ok = snapshot.columns == SNAPSHOT_COLUMNS
    key = [c for c in SNAPSHOT_KEY if c in snapshot.columns]
    stats = snapshot.agg(*_check_sums(snapshot), F.count_distinct(F.struct(*key)).alias("keys"))
    expected = spine.agg(F.count(F.lit(1)).alias("customers"))
    both = side_by_side(stats, expected)
    values = {
        "unique_key": F.col("rows") - F.col("keys"),
        "row_count": F.abs(F.col("rows") - F.col("customers")),
        "column_contract": F.lit(0 if contract_ok else 1),
        "no_missing": F.col("no_missing"),
        "window_monotonic": F.col("window_monotonic"),
        "recency_domain": F.col("recency_domain"),
        "conversions_nonnegative": F.col("conversions_nonnegative"),
    }
    report = both.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check"), values[name].cast("bigint").alias("violations"))
                    for name in CHECK_ORDER
                ]
            )
        )
    )
    return report.select(
        "check",
        F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
        (F.coalesce(F.col("violations"), F.lit(0)) == 0).alias("passed"),
    )


def distinct_keys(snapshots: DataFrame, rows: int) -> DataFrame:
    """Each key of about ``rows`` snapshot rows once, in partitions of a fixed number of rows."""
    return deal_by_customer(snapshots.select(*SNAPSHOT_KEY), rows).distinct()


def raise_on_failed_dates(snapshots: DataFrame, spine: DataFrame, run_dates: Sequence[str]) -> None:
    """The seven checks for the snapshots of several dates at once; one error names every failed date and check."""
    found = {r["run_date"]: r.asDict() for r in snapshots.groupBy("run_date").agg(*_check_sums(snapshots)).collect()}
    customers = spine.count()
    keys = distinct_keys(snapshots, sum(sums["rows"] for sums in found.values()))
    for r in keys.groupBy("run_date").agg(F.count(F.lit(1)).alias("keys")).collect():
        found[r["run_date"]]["keys"] = r["keys"]
    failed = []
    for date in sorted({*run_dates, *found}, key=str):
        sums = found.get(date, {})
        rows = sums.get("rows", 0)
        violations = {
            "unique_key": rows - sums.get("keys", 0),
            "row_count": abs(rows - (customers if date in run_dates else 0)),
            "column_contract": int(snapshots.columns != SNAPSHOT_COLUMNS),
            **{name: sums.get(name) or 0 for name in CHECK_ORDER[3:]},
        }
        failed += [f"{name} of {date} ({n} violations)" for name, n in violations.items() if n]
    if failed:
        raise SnapshotCheckError(f"snapshots failed checks: {', '.join(failed)}")


def raise_on_failure(report_rows: Sequence, what: str = "snapshot") -> None:
    """Raise one error naming every failed check of a collected report."""
    failed = [
        f"{r['check'] if 'check' in r.asDict() else r['table_name']} "
        f"({r['violations']} violations)"
        for r in report_rows
        if not r["passed"]
    ]
    if failed:
        raise SnapshotCheckError(f"{what} failed checks: {', '.join(failed)}")


def leakage_report(frames: dict[str, tuple[DataFrame, str]], run_date: str) -> DataFrame:
    """Latest time and at-or-after-cut-off rows of each fact table.

    ``frames`` maps a table name to the frame the snapshot uses and its time
    column.  An empty frame passes with a NULL latest time.
    """
    t = cutoff(run_date)
    parts = []
    for name, (df, col) in frames.items():
        parts.append(
            df.agg(
                F.max(col).alias("max_time"),
                _count_if(F.col(col) >= t).alias("violations"),
            ).select(
                F.lit(name).alias("table_name"),
                F.col("max_time").cast("timestamp").alias("max_time"),
                F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


def leakage_from_aggregate(agg: DataFrame, run_date: str) -> DataFrame:
    """The leakage guard over the per-customer aggregate a snapshot is cut from.

    Feature aggregation keeps, per customer, the latest time and the count of
    at-or-after-cut-off rows of every fact that fed a feature, so the guard
    reads one small frame instead of recomputing the cleaned sources.
    """
    from shopsnap.operators import features as fx

    pieces = {
        "sessions": ([fx.SESSIONS_MAX], [fx.SESSIONS_LATE]),
        "events": ([fx.EVENTS_MAX], [fx.EVENTS_LATE]),
        "orders": ([fx.ORDERS_MAX], [fx.ORDERS_LATE]),
    }
    cols = set(agg.columns)
    aggs = []
    for name, (maxes, lates) in pieces.items():
        present_max = [F.col(c) for c in maxes if c in cols]
        present_late = [F.coalesce(F.col(c), F.lit(0)) for c in lates if c in cols]
        mx = F.greatest(*present_max) if len(present_max) > 1 else (present_max[0] if present_max else F.lit(None).cast("timestamp"))
        late = sum(present_late[1:], present_late[0]) if present_late else F.lit(0)
        aggs.append(F.max(mx).alias(f"{name}_max"))
        aggs.append(F.sum(late).cast("bigint").alias(f"{name}_late"))
    one = agg.agg(*aggs)
    rows = [
        F.struct(
            F.lit(n).alias("table_name"),
            F.col(f"{n}_max").cast("timestamp").alias("max_time"),
            F.coalesce(F.col(f"{n}_late"), F.lit(0)).cast("bigint").alias("violations"),
        )
        for n in pieces
    ]
    return one.select(F.inline(F.array(*rows))).withColumn("passed", F.col("violations") == 0)
