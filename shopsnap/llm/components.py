"""Connected components of a link table, by randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsnap.session import materialize

#: Rounds after which the labels' lineage is cut.
_ROUNDS_PER_CUT = 4


@contextmanager
def _without_constraints(spark: SparkSession) -> Iterator[None]:
    """Stop the optimizer from carrying column constraints from round to round.

    A checkpointed frame keeps the constraints of its plan.  Each round would
    multiply them until planning takes longer than the work itself.
    """
    key = "spark.sql.constraintPropagation.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` holds pairs of 64-bit ids in its first two columns; repeats,
    both directions, self-links and nulls are allowed (self-links and nulls
    are ignored).  Returns ``node`` and ``component``, the smallest node id
    reachable from it.

    In every round each node hooks onto the neighbour (or itself) that comes
    first in a pseudo-random order drawn for that round, and links move to
    the hooked nodes.  The number of links left shrinks by a constant factor
    per round whatever the graph's shape, long chains included.  A node with
    very many links is reduced map-side, and its rows are joined with Spark's
    skew splitting, so it never fills one task.
    """
    with _without_constraints(links.sparkSession):
        labels = materialize(_contract(links))
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")


def _contract(links: DataFrame) -> DataFrame:
    """``node`` and ``label``: nodes share a label if and only if they are connected."""
    a, b = links.columns[:2]
    edges = materialize(
        links.select(F.col(a).cast("long").alias("u"), F.col(b).cast("long").alias("v"))
        .where("u <> v")
        .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .distinct()
    )
    ends = F.explode(F.array("u", "v"))
    labels = edges.select(ends.alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.select(
            F.explode(
                F.array(
                    F.struct(F.col("u").alias("x"), F.col("v").alias("y")),
                    F.struct(F.col("v").alias("x"), F.col("u").alias("y")),
                    F.struct(F.col("u").alias("x"), F.col("u").alias("y")),
                    F.struct(F.col("v").alias("x"), F.col("v").alias("y")),
                )
            ).alias("p")
        )
        order = F.struct(F.xxhash64(F.col("p.y"), F.lit(turn)).alias("h"), F.col("p.y").alias("y"))
        hooks = materialize(
            both.groupBy(F.col("p.x").alias("x")).agg(F.min(order).alias("m")).select("x", F.col("m.y").alias("to"))
        )
        left = hooks.select(F.col("x").alias("u"), F.col("to").alias("u_to"))
        right = hooks.select(F.col("x").alias("v"), F.col("to").alias("v_to"))
        edges = materialize(
            edges.join(left, "u")
            .join(right, "v")
            .where("u_to <> v_to")
            .select(F.least("u_to", "v_to").alias("u"), F.greatest("u_to", "v_to").alias("v"))
            .distinct()
        )
        labels = labels.join(hooks.withColumnRenamed("x", "label"), "label", "left").select(
            "node", F.coalesce("to", "label").alias("label")
        )
        if turn % _ROUNDS_PER_CUT == 0:
            labels = materialize(labels)
    return labels
