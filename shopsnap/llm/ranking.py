"""Number the rows of a large table in order without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsnap.session import materialize

#: The lowest bits of a generated row id count the rows of one partition.
_POSITION_BITS = 33


def with_rank(rows: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``rows`` with their place (from 1) in ``order``.

    Rows are dealt to partitions by range and sorted there; what the partitions
    before it hold is added to a row's place in its own.
    """
    generated = F.monotonically_increasing_id()
    dealt = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", generated))
    part = F.shiftright("_place", _POSITION_BITS)
    sizes = sorted((r["part"], r["n"]) for r in dealt.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    before, offsets = 0, []
    for number, n in sizes:
        offsets.append((number, before))
        before += n
    starts = rows.sparkSession.createDataFrame(offsets, "_part long, _before long")
    position = F.col("_place").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    ranked = dealt.join(F.broadcast(starts), part == F.col("_part"))
    return ranked.withColumn(name, F.col("_before") + position + 1).drop("_place", "_part", "_before")
