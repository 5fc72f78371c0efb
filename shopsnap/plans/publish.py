"""Publishing jobs: the nightly snapshot, backfills and the history table.

The nightly job is one sequence: clean the sources, build the snapshot,
guard it against leakage and validate it (the snapshot is materialized, so
what is validated is exactly what is written), refuse an empty or failing
snapshot, write it under its date, read it back to verify, and return a
one-row manifest.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.contract import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from shopsnap.functions import parse_run_date
from shopsnap.plans import snapshot as snap
from shopsnap.sources import snapshots as pub
from shopsnap.sources.tables import Sources

LEDGER = "_published_dates"
_LEDGER_SCHEMA = "run_date string, rows bigint, written_at bigint"
BACKFILL_SCHEMA = "run_date string, rows bigint, status string"


def publish_prepared(prep: snap.Prepared, run_date: str, root: str, fmt: str) -> pub.Manifest:
    """Build, check, write and verify one date from prepared sources."""
    snapshot = snap.checked_snapshot(prep, run_date)
    manifest = pub.write_snapshot(snapshot, root, run_date, fmt)
    spark = prep.spine.sparkSession
    pub.verify_published(spark, root, run_date, manifest.rows, fmt, raise_error=True)
    record_published(spark, root, run_date, manifest.rows)
    return manifest


def publish_snapshot(raw: Sources, run_date: str, root: str, fmt: str = "csv", prep: snap.Prepared | None = None) -> DataFrame:
    """The nightly job for one date, from cleaned sources if given; returns its manifest row."""
    spark = raw.customers.sparkSession
    manifest = publish_prepared(prep or snap.prepare(raw), run_date, root, fmt)
    return pub.manifest_frame(spark, [manifest])


def date_range(start: str, end: str, step_days: int = 1) -> list[str]:
    """Dates from ``start`` to ``end`` inclusive, every ``step_days`` days."""
    if step_days <= 0:
        raise ValueError("step_days must be positive")
    lo, hi = parse_run_date(start).date(), parse_run_date(end).date()
    out, d = [], lo
    while d <= hi:
        out.append(d.isoformat())
        d += dt.timedelta(days=step_days)
    return out


def _ledger(spark: SparkSession, root: str) -> dict[str, int]:
    path = f"{root.rstrip('/')}/{LEDGER}"
    if not pub.path_exists(spark, path):
        return {}
    entries = spark.read.schema(_LEDGER_SCHEMA).json(path)
    newest = entries.groupBy("run_date").agg(F.max_by("rows", F.coalesce("written_at", F.lit(0))).alias("rows"))
    return {r["run_date"]: int(r["rows"]) for r in newest.collect()}


def record_published(spark: SparkSession, root: str, run_date: str, rows: int) -> None:
    """Note in the root's ledger that a date was written and verified."""
    path = f"{root.rstrip('/')}/{LEDGER}"
    entry = spark.createDataFrame([(run_date, rows, time.time_ns())], _LEDGER_SCHEMA)
    entry.coalesce(1).write.mode("append").json(path)


def backfill_snapshots(
    raw: Sources, start: str, end: str, root: str, fmt: str = "csv", step_days: int = 1
) -> DataFrame:
    """Publish every date in a range, resuming where an earlier run stopped.

    Every publish, nightly ones included, is recorded in a ledger under the
    root after it is written and verified.  A date in the ledger whose folder is complete and
    still verifies is skipped; any other date (never written, interrupted,
    or damaged since) is written again, which replaces only that date.  The
    sources are cleaned once for the whole range.
    """
    spark = raw.customers.sparkSession
    dates = date_range(start, end, step_days)
    done = _ledger(spark, root)
    prep = None
    results = []
    for d in dates:
        if d in done and pub.is_complete(spark, root, d, fmt):
            check = pub.verify_published(spark, root, d, done[d], fmt, raise_error=False).first()
            if check["passed"]:
                results.append((d, done[d], "skipped"))
                continue
        if prep is None:
            prep = snap.prepare_once(raw)
        manifest = publish_prepared(prep, d, root, fmt)
        results.append((d, manifest.rows, "written"))
    return spark.createDataFrame(results, BACKFILL_SCHEMA)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot history table (partitioned by run date); empty if absent."""
    if not pub.path_exists(spark, path):
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path).select(*SNAPSHOT_COLUMNS)


def merge_snapshot_history(raw: Sources, run_date: str, history_path: str) -> DataFrame:
    """Upsert one date's validated snapshot into the history table.

    The history is stored partitioned by ``run_date``, so the merge rewrites
    only that date's partition (dynamic partition overwrite) however large
    the history grows: other dates keep exactly their rows, and merging a
    date twice leaves the same history as merging it once.  Validation runs
    before anything is written, so a failing snapshot leaves the history
    unchanged.
    """
    spark = raw.customers.sparkSession
    snapshot = snap.checked_snapshot(snap.prepare(raw), run_date)
    if snapshot.isEmpty():
        raise pub.PublishError(f"snapshot {run_date} has no rows; history left unchanged")
    (
        snapshot.select(*SNAPSHOT_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(history_path)
    )
    return read_history(spark, history_path)


def published_dates(spark: SparkSession, root: str, dates: Sequence[str], fmt: str) -> DataFrame:
    """The published rows of several dates, stacked."""
    parts = [pub.read_published_snapshot(spark, root, d, fmt) for d in dates]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
