"""Reports over a computed snapshot: summaries, cohorts and sample rows.

Exact quartiles are found without gathering a column into one task: the
values are reduced to distinct values with counts, range-partitioned, and
ranks are assembled from per-partition totals (a table of at most
partitions x columns rows).  Only the handful of rows that hold a target
rank are then read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsnap.contract import FEATURE_COLUMNS
from shopsnap.functions import round_half_even
from shopsnap.session import materialize

DESCRIBE_COLUMNS = ["customer_id", *FEATURE_COLUMNS]
QUARTILES = (0.25, 0.5, 0.75)


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` rows, values as DOUBLE, NULLs dropped."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def moments(long: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column."""
    return long.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def exact_quantiles(long: DataFrame, probs: Sequence[float] = QUARTILES, partitions: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``q (n - 1)``.

    Returns ``(column_name, q, value)``.  Work is spread by value range, so a
    column with as many distinct values as rows is still split over tasks.
    """
    spark = long.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hist = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    # Partition ids must be the same wherever ``ranged`` is read, so the
    # range-partitioned histogram is computed once and kept.
    ranged = materialize(
        hist.repartitionByRange(n_parts, "column_name", "value").withColumn("pid", F.spark_partition_id())
    )
    totals = ranged.groupBy("pid", "column_name").agg(F.sum("c").alias("part_total"))
    by_pid = Window.partitionBy("column_name").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "pid",
        "column_name",
        F.coalesce(F.sum("part_total").over(by_pid), F.lit(0)).alias("offset"),
    )
    sizes = totals.groupBy("column_name").agg(F.sum("part_total").alias("n"))
    within = Window.partitionBy("pid", "column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(F.broadcast(offsets), ["pid", "column_name"]).select(
        "column_name",
        "value",
        (F.col("offset") + F.sum("c").over(within) - F.col("c")).alias("rank_lo"),
        (F.col("offset") + F.sum("c").over(within)).alias("rank_hi"),
    )
    targets = sizes.select(
        "column_name",
        F.inline(F.array(*[F.struct(F.lit(q).alias("q")) for q in probs])),
        "n",
    ).select(
        "column_name",
        "q",
        (F.col("q") * (F.col("n") - 1)).alias("pos"),
    ).select(
        "column_name",
        "q",
        "pos",
        F.floor("pos").cast("bigint").alias("lo"),
        F.ceil("pos").cast("bigint").alias("hi"),
    )
    at_lo = ranked.join(F.broadcast(targets), "column_name").where(
        (F.col("rank_lo") <= F.col("lo")) & (F.col("lo") < F.col("rank_hi"))
    ).select("column_name", "q", "pos", "lo", F.col("value").alias("v_lo"))
    at_hi = ranked.join(F.broadcast(targets.select("column_name", "q", "hi")), "column_name").where(
        (F.col("rank_lo") <= F.col("hi")) & (F.col("hi") < F.col("rank_hi"))
    ).select("column_name", "q", F.col("value").alias("v_hi"))
    both = at_lo.join(at_hi, ["column_name", "q"])
    return both.select(
        "column_name",
        "q",
        (F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("value"),
    )


def _quartile_columns(q: DataFrame) -> DataFrame:
    return q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == F.lit(p), F.col("value"))).alias(name) for p, name in zip(QUARTILES, ("p25", "p50", "p75"))]
    )


def describe(df: DataFrame, columns: Sequence[str] = DESCRIBE_COLUMNS, approximate: bool = False) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric column.

    Exact statistics are rounded to two places, half to even.  With
    ``approximate`` the quartiles come from Spark's quantile sketch (rank
    error at most 1/10000 of the rows), unrounded, and everything else stays
    exact and rounded.
    """
    long = long_values(df, columns)
    m = moments(long)
    if approximate:
        pct = F.percentile_approx("value", list(QUARTILES), 10000)
        quart = long.groupBy("column_name").agg(pct.alias("_p")).select(
            "column_name", *[F.col("_p")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75"))]
        )
    else:
        quart = _quartile_columns(exact_quantiles(long))
    names = df.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(i).alias("_ord"), F.lit(c).alias("column_name")) for i, c in enumerate(columns)]))
    )
    joined = names.join(m, "column_name", "left").join(quart, "column_name", "left")

    def r(c: str) -> Column:
        return round_half_even(F.col(c), 2).alias(c)

    quart_cols = [F.col(c) for c in ("p25", "p50", "p75")] if approximate else [r(c) for c in ("p25", "p50", "p75")]
    return joined.orderBy("_ord").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        r("mean"),
        r("std"),
        r("min"),
        *quart_cols,
        r("max"),
    )


def activity_cohorts(snapshot: DataFrame) -> DataFrame:
    """Recent buyers ('active') and customers without recent sessions ('inactive')."""
    cols = ["customer_id", "orders_cnt_30d", "sessions_cnt_30d", "days_since_last_purchase"]
    active = snapshot.where(F.col("orders_cnt_30d") > 0).select(F.lit("active").alias("cohort"), *cols)
    inactive = snapshot.where(F.col("sessions_cnt_30d") == 0).select(F.lit("inactive").alias("cohort"), *cols)
    return active.unionByName(inactive)


def sample_rows(df: DataFrame, key: Sequence[str], n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key, ties broken by the other columns, NULLs first."""
    order = list(key) + [c for c in df.columns if c not in key]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(int(n))
