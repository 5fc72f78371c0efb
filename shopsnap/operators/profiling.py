"""Source profiling: key health, time ranges, missing values, orphans, shapes.

Reports are small DataFrames computed with distributed aggregates; nothing
but report rows reaches the Spark driver.  Where a count over a possibly
skewed key is needed (a foreign key owned by one very large customer), rows
are first reduced per key, so the hot key costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsnap.contract import CUSTOMERS, EVENTS, FUNNEL, ORDERS, SESSIONS, SourceSpec
from shopsnap.functions import is_missing, to_utc_instant
from shopsnap.operators.rows import side_by_side
from shopsnap.sources.tables import Sources

RELATIONS = [
    # (relation label, child table, child id, foreign key, parent table, parent key)
    ("sessions.customer_id", "sessions", "session_id", "customer_id", "customers", "customer_id"),
    ("orders.customer_id", "orders", "order_id", "customer_id", "customers", "customer_id"),
    ("events.session_id", "events", "event_id", "session_id", "sessions", "session_id"),
]

SPECS: dict[str, SourceSpec] = {
    "customers": CUSTOMERS,
    "sessions": SESSIONS,
    "events": EVENTS,
    "orders": ORDERS,
}


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_profile(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Rows, distinct keys, surplus duplicate-key rows and exact repeats of one table.

    Repeated keys are found from the key column alone.  Exact repeats share a
    key, so whole rows are compared only where a key repeats.
    """
    per_key = df.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n"))
    keys = per_key.agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(spec.key).cast("bigint").alias("distinct_pk"),
        F.count(F.lit(1)).cast("bigint").alias("_key_groups"),
    )
    repeated = per_key.where("_n > 1").select(F.col(spec.key).alias("_key"))
    again = df.join(repeated, F.col(spec.key).eqNullSafe(F.col("_key")), "left_semi")
    copies = again.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_extra"))
    exact = copies.agg(F.sum("_extra").cast("bigint").alias("_repeats"))
    if spec.parent_key:
        fk = (
            df.select(spec.parent_key)
            .where(F.col(spec.parent_key).isNotNull())
            .distinct()
            .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_fk"))
        )
    else:
        fk = df.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("distinct_fk"))
    one = side_by_side(keys, exact, fk)
    return one.select(
        F.lit(spec.name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_pk"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("_key_groups")).cast("bigint").alias("duplicate_pk_rows"),
        F.coalesce("_repeats", F.lit(0)).cast("bigint").alias("exact_duplicate_rows"),
        F.col("distinct_fk"),
    )


def profile_keys(raw: Sources) -> DataFrame:
    """Key health of every raw source table."""
    return _union([key_profile(getattr(raw, n), SPECS[n]) for n in SPECS])


def profile_time_bounds(raw: Sources) -> DataFrame:
    """Valid range and invalid count of each raw time column."""
    parts = []
    for name, spec in SPECS.items():
        df = getattr(raw, name)
        t = to_utc_instant(spec.time_col, df.schema[spec.time_col].dataType)
        parts.append(
            df.select(t.alias("_t")).agg(
                F.min("_t").alias("min_time"),
                F.max("_t").alias("max_time"),
                _count_if(F.col("_t").isNull()).alias("invalid"),
            ).select(
                F.lit(spec.name).alias("table_name"),
                F.lit(spec.time_col).alias("column_name"),
                "min_time",
                "max_time",
                F.coalesce(F.col("invalid"), F.lit(0)).cast("bigint").alias("invalid"),
            )
        )
    return _union(parts)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values (NULL, or NaN in floating columns) of every column."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        aggs.append(_count_if(is_missing(F.col(f"`{f.name}`"), floating)).alias(f"_c{i}"))
    one = df.agg(*aggs)
    rows = [
        F.struct(F.lit(f.name).alias("column_name"), F.coalesce(F.col(f"_c{i}"), F.lit(0)).alias("nulls"))
        for i, f in enumerate(df.schema.fields)
    ]
    return one.select(F.col("_rows"), F.inline(F.array(*rows))).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("_rows").alias("rows"),
        F.coalesce(F.try_divide(F.col("nulls").cast("double"), F.col("_rows").cast("double")), F.lit(0.0)).alias(
            "null_share"
        ),
    )


def profile_nulls(raw: Sources) -> DataFrame:
    """Missing values per column of every raw source table."""
    return _union([null_profile(getattr(raw, n), SPECS[n].name) for n in SPECS])


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, column count and ``name:type`` schema of one table."""
    schema = ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.lit(schema).alias("schema"),
    )


def profile_table_shapes(raw: Sources) -> DataFrame:
    """Shape of every raw source table."""
    return _union([table_shape(getattr(raw, n), SPECS[n].name) for n in SPECS])


def _parent_keys(raw: Sources, parent: str, key: str) -> DataFrame:
    return getattr(raw, parent).select(F.col(key).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()


def orphan_rows(raw: Sources) -> DataFrame:
    """Child rows whose foreign key matches no raw parent row (NULL included)."""
    parts = []
    for label, child, child_id, fk, parent, pk in RELATIONS:
        rows = getattr(raw, child).select(F.col(child_id).alias("child_id"), F.col(fk).alias("missing_key"))
        parents = _parent_keys(raw, parent, pk)
        lonely = rows.join(parents, rows["missing_key"] == parents["_parent"], "left_anti")
        parts.append(lonely.select(F.lit(label).alias("relation"), "child_id", "missing_key"))
    return _union(parts)


def profile_referential_integrity(raw: Sources) -> DataFrame:
    """Orphan rows and orphan keys for each foreign key.

    Child rows are first counted per key, so the anti join sees each key once
    however many rows carry it.
    """
    parts = []
    for label, child, _, fk, parent, pk in RELATIONS:
        per_key = getattr(raw, child).groupBy(F.col(fk).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        parents = _parent_keys(raw, parent, pk)
        lonely = per_key.join(parents, per_key["_key"] == parents["_parent"], "left_anti")
        totals = per_key.agg(F.sum("_n").cast("bigint").alias("child_rows"))
        orphans = lonely.agg(
            F.sum("_n").cast("bigint").alias("orphan_rows"),
            F.count("_key").cast("bigint").alias("orphan_keys"),
        )
        parts.append(
            side_by_side(totals, orphans).select(
                F.lit(label).alias("relation"),
                F.coalesce("child_rows", F.lit(0)).cast("bigint").alias("child_rows"),
                F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.coalesce("orphan_keys", F.lit(0)).cast("bigint").alias("orphan_keys"),
            )
        )
    return _union(parts)


def event_type_frequencies(events: DataFrame) -> DataFrame:
    """Rows per raw event type, NULL included, most frequent first."""
    return (
        events.groupBy("event_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"))
        .orderBy(F.desc("events"), F.asc_nulls_last("event_type"))
    )


def stage_table(spark) -> DataFrame:
    """The four funnel stages with their order."""
    rows = F.array(*[F.struct(F.lit(i + 1).alias("stage_no"), F.lit(s).alias("event_type")) for i, s in enumerate(FUNNEL)])
    return spark.range(1).select(F.inline(rows))


def funnel_report(events: DataFrame, approximate: bool = False) -> DataFrame:
    """Events and distinct sessions per funnel stage, with stage-to-stage conversion.

    Stage ``k`` converts from stage ``k - 1`` (NULL for the first stage and
    next to a stage without rows).  Only exact stage names count.  With
    ``approximate`` the distinct sessions come from a HyperLogLog++ sketch
    (about 1% standard error) instead of an exact distinct count.
    """
    typed = events.where(F.col("event_type").isin(*FUNNEL))
    sessions = (
        F.approx_count_distinct("session_id", 0.01) if approximate else F.count_distinct("session_id")
    )
    per_type = typed.groupBy("event_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"), sessions.cast("bigint").alias("sessions")
    )
    stages = stage_table(events.sparkSession)
    joined = stages.join(F.broadcast(per_type), "event_type", "left")
    # One row per stage: the window holds four rows, whatever the data size.
    previous = F.lag("events").over(Window.orderBy("stage_no"))
    return (
        joined.withColumn("_prev", previous)
        .select(
            F.col("stage_no").cast("int").alias("stage_no"),
            "event_type",
            "events",
            "sessions",
            F.try_divide(F.col("events").cast("double"), F.col("_prev").cast("double")).alias("conversion"),
        )
        .orderBy("stage_no")
    )


def daily_funnel_counts(events: DataFrame) -> DataFrame:
    """Events and distinct sessions per UTC day and funnel stage, with day-level conversion."""
    stages = stage_table(events.sparkSession)
    typed = events.where(F.col("event_type").isin(*FUNNEL)).join(F.broadcast(stages), "event_type")
    per_day = typed.groupBy(F.to_date("timestamp").alias("event_date"), "event_type", "stage_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("session_id").cast("bigint").alias("sessions"),
    )
    prev_stage = Window.partitionBy("event_date").orderBy("stage_no").rangeBetween(-1, -1)
    prev_events = F.first("events").over(prev_stage)
    return per_day.select(
        "event_date",
        "event_type",
        "events",
        "sessions",
        F.try_divide(F.col("events").cast("double"), prev_events.cast("double")).alias("conversion"),
    )


def late_arrivals(clean: dict[str, tuple[DataFrame, str]], run_dates: Sequence[str], grace_hours: float = 0) -> DataFrame:
    """Rows before each cut-off that the loader received after it (plus grace).

    One pass per table: every run date is a pair of conditional counts, so
    the rows are never multiplied by the number of dates.
    """
    from shopsnap.functions import cutoff

    dates = list(dict.fromkeys(run_dates))
    grace_micros = int(round(grace_hours * 3600 * 1_000_000))
    parts = []
    for table, (df, col) in clean.items():
        aggs = []
        for i, d in enumerate(dates):
            t = cutoff(d)
            before_t = F.col(col) < t
            late = before_t & (F.unix_micros("ingested_at") > F.unix_micros(t) + F.lit(grace_micros))
            aggs += [_count_if(before_t).alias(f"_b{i}"), _count_if(late).alias(f"_l{i}")]
        one = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(d).alias("run_date"),
                F.coalesce(F.col(f"_b{i}"), F.lit(0)).alias("rows_before_t"),
                F.coalesce(F.col(f"_l{i}"), F.lit(0)).alias("late_rows"),
            )
            for i, d in enumerate(dates)
        ]
        parts.append(
            one.select(F.inline(F.array(*rows))).select(
                "run_date",
                F.lit(table).alias("table_name"),
                F.col("rows_before_t").cast("bigint").alias("rows_before_t"),
                F.col("late_rows").cast("bigint").alias("late_rows"),
                F.coalesce(
                    F.try_divide(F.col("late_rows").cast("double"), F.col("rows_before_t").cast("double")),
                    F.lit(0.0),
                ).alias("late_share"),
            )
        )
    return _union(parts)
