"""Audience sizes over trailing windows of any length from small daily summaries.

A day's summary holds sketches of its customers and products, its number of
orders and a sketch of their values.  Sketches merge without loss of accuracy,
so a window needs no events.  Days are merged into blocks of 2, 4, 8, ... days
first, and every window is put together from a few blocks: its cost grows with
the logarithm of its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsnap.functions import utc_day

#: Log2 of the registers of a distinct-count sketch: a standard error of about 1.6 %.
DISTINCT_LOG2 = 12
#: Size of a quantile sketch: ranks are off by about 0.7 % at most.
QUANTILE_K = 400


def daily_summaries(attributed: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per UTC day with events of known customers or with orders."""
    seen = attributed.groupBy(utc_day("timestamp").alias("activity_date")).agg(
        F.hll_sketch_agg("customer_id", DISTINCT_LOG2).alias("customers"),
        F.hll_sketch_agg("product_id", DISTINCT_LOG2).alias("products"),
    )
    bought = orders.groupBy(utc_day("order_time").alias("activity_date")).agg(
        F.count("*").alias("orders"), F.kll_sketch_agg_double("total_usd", QUANTILE_K).alias("order_values")
    )
    return seen.join(bought, "activity_date", "full")


def rolling_audience(summaries: DataFrame, windows: Sequence[int] = (1, 7, 30, 90)) -> DataFrame:
    """Active customers, products seen and orders over the ``windows`` days up to each active day.

    Distinct counts are estimates, the number of orders is exact and the
    quantiles of order values are estimates, NULL without orders.
    """
    if not windows or min(windows) < 1:
        raise ValueError(f"windows must be positive whole days, got {list(windows)}")
    levels = range(max(windows).bit_length())
    day = F.unix_date("activity_date")
    level = F.explode(F.array(*map(F.lit, levels))).alias("level")
    merged = [
        F.hll_union_agg("customers").alias("customers"),
        F.hll_union_agg("products").alias("products"),
        F.sum("orders").alias("orders"),
        F.kll_merge_agg_double("order_values", QUANTILE_K).alias("order_values"),
    ]
    blocks = summaries.select("*", level).groupBy("level", F.expr("shiftright(unix_date(activity_date), level)").alias("block")).agg(*merged)

    length = F.explode(F.array(*[F.lit(w) for w in sorted(set(windows))])).alias("window_days")
    asked = summaries.where("customers is not null").select("activity_date", length)
    # Odd ends of the window are taken as blocks of this level; the rest halves into the next level.
    first, end, needed = day - F.col("window_days") + 1, day + 1, []
    for n in levels:
        inside = first < end
        for block, odd in ((first, first), (end - 1, end)):
            needed.append(F.when(inside & (odd.bitwiseAND(1) == 1), F.struct(F.lit(n).alias("level"), block.alias("block"))))
        first, end = F.shiftright(first + 1, 1), F.shiftright(end, 1)
    parts = asked.select("*", F.inline(F.array_compact(F.array(*needed))))
    found = parts.join(blocks, ["level", "block"]).groupBy("activity_date", "window_days").agg(*merged)
    quantiles = [
        F.when(F.col("orders") > 0, F.kll_sketch_get_quantile_double("order_values", F.lit(q / 100))).alias(f"order_value_p{q}") for q in (50, 95)
    ]
    return found.select(
        "activity_date",
        "window_days",
        F.hll_sketch_estimate("customers").alias("customers"),
        F.hll_sketch_estimate("products").alias("products"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        *quantiles,
    )
