"""Joins with tables whose size is checked before they are sent to every executor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows up to which a table is broadcast; above, both sides are shuffled.
BROADCAST_ROWS = 100_000


def join_small(rows: DataFrame, small: DataFrame, on: Column | str | list[str], how: str = "inner") -> DataFrame:
    """Join with a table of short rows that is broadcast only if it is small."""
    fits = small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(small) if fits else small, on, how)
