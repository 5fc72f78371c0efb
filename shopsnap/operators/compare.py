"""Comparing snapshots: equality checks, reconciliation, coverage and drift.

Two snapshots are matched on their key with one full outer join (both sides
hash-partitioned on the key), and every per-column count is one conditional
aggregate over the joined rows, so a comparison of any width is two
shuffles and one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsnap.contract import FEATURE_COLUMNS, SNAPSHOT_COLUMNS, SNAPSHOT_KEY, SNAPSHOT_SCHEMA
from shopsnap.operators.rows import side_by_side

ABS_TOL = 1e-8
REL_TOL = 1e-5


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def _side(df: DataFrame, tag: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return df.select(
        *[F.col(k).alias(f"{k}__{tag}") for k in key],
        *[F.col(c).alias(f"{c}__{tag}") for c in columns],
        F.lit(True).alias(f"_present__{tag}"),
    )


def _join(a: DataFrame, b: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    left = _side(a, "a", key, [c for c in columns if c in a.columns])
    right = _side(b, "b", key, [c for c in columns if c in b.columns])
    cond = None
    for k in key:
        c = F.col(f"{k}__a").eqNullSafe(F.col(f"{k}__b"))
        cond = c if cond is None else cond & c
    return left.join(right, cond, "full_outer")


def _values_agree(a: DataFrame, b: DataFrame, c: str, tolerant: bool) -> Column:
    x, y = F.col(f"{c}__a"), F.col(f"{c}__b")
    floating = any(
        isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)) for df in (a, b) if c in df.columns
    )
    if tolerant and floating:
        both_nan = F.isnan(x) & F.isnan(y)
        close = F.abs(x - y) <= F.lit(ABS_TOL) + F.lit(REL_TOL) * F.abs(y)
        return (x.isNull() & y.isNull()) | F.coalesce(both_nan | close, F.lit(False))
    return x.eqNullSafe(y)


def compare_snapshots_equal(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per-column mismatches between two computations of one date's snapshot.

    DOUBLE values agree when ``|a - b| <= 1e-8 + 1e-5 |b|``, others must be
    equal, and NULL equals NULL.  ``__keys__`` counts keys present on one
    side only, ``__schema__`` is 1 when names, order or types differ.
    """
    key = list(SNAPSHOT_KEY)
    columns = [c for c in SNAPSHOT_COLUMNS if c not in key]
    joined = _join(a, b, key, columns)
    both = F.col("_present__a").isNotNull() & F.col("_present__b").isNotNull()
    aggs = [_count_if(F.col("_present__a").isNull() | F.col("_present__b").isNull()).alias("__keys__")]
    for c in columns:
        if c in a.columns and c in b.columns:
            aggs.append(_count_if(both & ~_values_agree(a, b, c, True)).alias(c))
        else:
            aggs.append(_count_if(both).alias(c))
    one = joined.agg(*aggs)
    schema_differs = 0 if [(f.name, f.dataType) for f in a.schema.fields] == [
        (f.name, f.dataType) for f in b.schema.fields
    ] else 1
    names = [*columns, "__keys__"]
    rows = [
        F.struct(F.lit(n).alias("column_name"), F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("bigint").alias("mismatches"))
        for n in names
    ]
    rows.append(F.struct(F.lit("__schema__").alias("column_name"), F.lit(schema_differs).cast("bigint").alias("mismatches")))
    return one.select(F.inline(F.array(*rows)))


def snapshot_customer_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Customers present in exactly one of two snapshots, with the side."""
    ka = a.select("customer_id").distinct()
    kb = b.select("customer_id").distinct()
    only_a = ka.join(kb, "customer_id", "left_anti").select("customer_id", F.lit("only_a").alias("side"))
    only_b = kb.join(ka, "customer_id", "left_anti").select("customer_id", F.lit("only_b").alias("side"))
    return only_a.unionByName(only_b)


def reconcile_snapshots(a: DataFrame, b: DataFrame, date_a: str, date_b: str) -> DataFrame:
    """Reconcile two published dates: shape, coverage, labels and changed values.

    Other columns than the contract's, or another order, make the ``columns``
    check 1; a column that one side lacks counts as NULL there.
    """
    features = list(FEATURE_COLUMNS)
    columns_ok = a.columns == SNAPSHOT_COLUMNS and b.columns == SNAPSHOT_COLUMNS
    a, b = (
        df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(SNAPSHOT_SCHEMA[c].dataType).alias(c) for c in SNAPSHOT_COLUMNS])
        for df in (a, b)
    )
    per_side = []
    for df, d, tag in ((a, date_a, "a"), (b, date_b, "b")):
        per_side.append(
            df.agg(
                F.count(F.lit(1)).cast("bigint").alias(f"rows_{tag}"),
                _count_if(~F.coalesce(F.col("run_date") == F.lit(d), F.lit(False))).alias(f"labels_{tag}"),
            )
        )
    ka = a.select("customer_id").distinct()
    kb = b.select("customer_id").distinct()
    joined = _join(a.select("customer_id", *features), b.select("customer_id", *features), ["customer_id"], features)
    present = F.col("_present__a").isNotNull() & F.col("_present__b").isNotNull()
    changed = joined.agg(
        *[_count_if(present & ~F.col(f"{c}__a").eqNullSafe(F.col(f"{c}__b"))).alias(c) for c in features]
    )
    one_side = (
        ka.withColumn("_a", F.lit(1))
        .join(kb.withColumn("_b", F.lit(1)), "customer_id", "full_outer")
        .agg(_count_if(F.col("_a").isNull() | F.col("_b").isNull()).alias("customers"))
    )
    stats = side_by_side(per_side[0], per_side[1], one_side, changed)
    total_changed = sum((F.coalesce(F.col(c), F.lit(0)) for c in features[1:]), F.coalesce(F.col(features[0]), F.lit(0)))

    def row(name: str, value: Column, passed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check"), value.cast("bigint").alias("value"), passed.cast("boolean").alias("passed")
        )

    none = F.lit(None).cast("boolean")
    rows = [
        row("row_count", F.abs(F.col("rows_a") - F.col("rows_b")), F.col("rows_a") == F.col("rows_b")),
        row("columns", F.lit(0 if columns_ok else 1), F.lit(columns_ok)),
        row("customers", F.col("customers"), F.col("customers") == 0),
        row("date_labels", F.col("labels_a") + F.col("labels_b"), (F.col("labels_a") + F.col("labels_b")) == 0),
        *[row(f"changed:{c}", F.coalesce(F.col(c), F.lit(0)), none) for c in features],
        row("values_differ", total_changed, total_changed > 0),
    ]
    return stats.select(F.inline(F.array(*rows)))


def drift_report(a: DataFrame, b: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per feature: means and zero shares on both dates, and customers whose value changed."""
    feats = list(features)

    def side_stats(df: DataFrame, tag: str) -> DataFrame:
        aggs = []
        for c in feats:
            aggs.append(F.avg(F.col(c).cast("double")).alias(f"mean_{tag}__{c}"))
            aggs.append(
                F.coalesce(
                    F.try_divide(_count_if(F.col(c) == 0).cast("double"), F.count(F.lit(1)).cast("double")),
                    F.lit(None).cast("double"),
                ).alias(f"zero_{tag}__{c}")
            )
        return df.agg(*aggs)

    joined = _join(a.select("customer_id", *feats), b.select("customer_id", *feats), ["customer_id"], feats)
    present = F.col("_present__a").isNotNull() & F.col("_present__b").isNotNull()
    changed = joined.agg(
        *[_count_if(present & ~F.col(f"{c}__a").eqNullSafe(F.col(f"{c}__b"))).alias(f"changed__{c}") for c in feats]
    )
    stats = side_by_side(side_stats(a, "a"), side_stats(b, "b"), changed)
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"mean_a__{c}").alias("mean_a"),
            F.col(f"mean_b__{c}").alias("mean_b"),
            F.col(f"zero_a__{c}").alias("zero_share_a"),
            F.col(f"zero_b__{c}").alias("zero_share_b"),
            F.coalesce(F.col(f"changed__{c}"), F.lit(0)).cast("bigint").alias("changed_customers"),
        )
        for c in feats
    ]
    return stats.select(F.inline(F.array(*rows)))


def same_value(a: Column, b: Column, dtype: T.DataType, rel_tol: float = 1e-9) -> Column:
    """Whether two values are equal, doubles within a relative tolerance; NULL equals NULL."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
        return F.coalesce(close, F.lit(False)) | a.eqNullSafe(b)
    return a.eqNullSafe(b)


def customers_changed_by_date(published: DataFrame, current: DataFrame) -> DataFrame:
    """Per run date: customers only in ``current``, only in ``published``, and in both with another feature."""
    joined = _join(published, current, SNAPSHOT_KEY, FEATURE_COLUMNS)
    old, new = F.col("_present__a").isNotNull(), F.col("_present__b").isNotNull()
    same = F.lit(True)
    for c in FEATURE_COLUMNS:
        same = same & same_value(F.col(f"{c}__a"), F.col(f"{c}__b"), SNAPSHOT_SCHEMA[c].dataType)
    return joined.groupBy(F.coalesce("run_date__a", "run_date__b").alias("run_date")).agg(
        _count_if(~old & new).alias("added_customers"),
        _count_if(old & ~new).alias("removed_customers"),
        _count_if(old & new & ~same).alias("changed_customers"),
        _count_if(new).alias("rows"),
    )
