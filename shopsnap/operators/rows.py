"""Putting one-row aggregates side by side, and dealing rows out to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task holds where customers' rows of many dates are sorted or grouped.
ROWS_PER_TASK = 500_000


def side_by_side(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row aggregates.

    Each frame must have exactly one row and column names of its own.  The
    rows are stacked (missing columns are NULL) and folded with ``max``, which
    keeps each column's only non-NULL value.
    """
    names = [c for f in frames for c in f.columns]
    if len(names) != len(set(names)):
        raise ValueError(f"column names repeat across frames: {names}")
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.max(F.col(f"`{c}`")).alias(c) for c in names])


def deal_by_customer(df: DataFrame, rows: int) -> DataFrame:
    """Deal ``df`` out by customer for a step that makes about ``rows`` rows of it.

    Rows of neighbouring dates are nearly alike and shuffle as very few bytes, so
    partitions sized by their bytes would hold far too many of them.
    """
    return df.repartition(max(1, -(-rows // ROWS_PER_TASK)), "customer_id")
