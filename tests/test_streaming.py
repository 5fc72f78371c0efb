"""Streaming pipelines end where batch cleaning and roll-ups end, across restarts.

The golden rows land as Parquet files in arrival order, in three windows;
the pipelines run after the first window (a stop) and again after the rest
(a restart from the same checkpoints).
"""

from __future__ import annotations

import tempfile
from pathlib import Path
from pyspark.sql import functions as F
from shopsnap.operators import cleaning
from shopsnap.streaming import snapshots

CUTS = ("2025-11-01 00:06:00", "2025-11-01 00:14:00")


def _land(df, folder, phase):
    t = F.col("ingested_at")
    lo, hi = CUTS
    part = {0: t < F.lit(lo).cast("timestamp"), 1: (t >= F.lit(lo).cast("timestamp")) & (t < F.lit(hi).cast("timestamp")),
            2: t >= F.lit(hi).cast("timestamp")}[phase]
    df.where(part).coalesce(1).write.mode("append").parquet(folder)


def test_only_touched_customers_are_computed_again(spark):
    """Made-up logs: a session changes its owner, and a late event belongs to a session with two owners."""
    logs = {
        "customers": spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "customer_id long, batch_id long"),
        "sessions": spark.createDataFrame([(10, 1, 0), (10, 2, 1), (11, 3, 0), (12, None, 0)], "session_id long, customer_id long, batch_id long"),
        "events": spark.createDataFrame([(100, 11, 0), (101, 12, 1)], "event_id long, session_id long, batch_id long"),
        "orders": spark.createDataFrame([(7, 3, 0)], "order_id long, customer_id long, batch_id long"),
    }

    def touched(**applied):
        return {r[0] for r in snapshots.touched_customers(logs, applied).collect()}

    everything = {"customers": 1, "sessions": 1, "events": 1, "orders": 0}
    assert touched(**everything) == set()
    assert touched(**everything | {"sessions": 0}) == {1, 2}
    assert touched(**everything | {"customers": 0, "events": -1}) == {3, 4}
    assert touched() == {1, 2, 3, 4}


def _state_files(run, name):
    return {path.suffix for path in Path(run.checkpoint(name), "state").rglob("*") if path.is_file() and not path.name.startswith(".")}
