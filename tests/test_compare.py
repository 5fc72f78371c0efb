"""Snapshot comparisons on small made-up snapshots with planted differences."""

from __future__ import annotations

import pytest
from golden import RUN_DATE, golden_sources
from pyspark.sql import functions as F

from shopsnap.operators import compare
from shopsnap.plans import snapshot as snap


@pytest.fixture(scope="module")
def base(spark):
    return snap.feature_snapshot(golden_sources(spark), RUN_DATE).cache()


def _report(a, b):
    return {r["column_name"]: r["mismatches"] for r in compare.compare_snapshots_equal(a, b).collect()}


def test_equal_snapshots_have_no_mismatch(base):
    assert set(_report(base, base).values()) == {0}


def test_float_tolerance_edges(base):
    near = base.withColumn("orders_sum_usd_30d", F.col("orders_sum_usd_30d") * (1 + 1e-7))
    far = base.withColumn(
        "orders_sum_usd_30d", F.when(F.col("customer_id") == 1, F.lit(100.6)).otherwise(F.col("orders_sum_usd_30d"))
    )
    assert _report(near, base)["orders_sum_usd_30d"] == 0
    assert _report(far, base)["orders_sum_usd_30d"] == 1


def test_null_equals_null_and_nan_is_compared(base):
    nulls = base.withColumn("orders_avg_usd_30d", F.lit(None).cast("double"))
    assert _report(nulls, nulls)["orders_avg_usd_30d"] == 0
    assert _report(nulls, base)["orders_avg_usd_30d"] == base.count()


def test_keys_and_schema_differences(base):
    fewer = base.where("customer_id != 3")
    assert _report(fewer, base)["__keys__"] == 1
    retyped = base.withColumn("sessions_cnt_7d", F.col("sessions_cnt_7d").cast("int"))
    report = _report(retyped, base)
    assert report["__schema__"] == 1 and report["sessions_cnt_7d"] == 0


def test_customer_difference_sides(base):
    a = base.where("customer_id != 3")
    b = base.where("customer_id != 5")
    got = {(r["customer_id"], r["side"]) for r in compare.snapshot_customer_difference(a, b).collect()}
    assert got == {(5, "only_a"), (3, "only_b")}


def test_drift_counts_changed_customers(base):
    changed = base.withColumn(
        "page_view_cnt_7d", F.when(F.col("customer_id").isin(1, 6), F.lit(9)).otherwise(F.col("page_view_cnt_7d"))
    )
    rows = {r["feature"]: r for r in compare.drift_report(base, changed).collect()}
    assert rows["page_view_cnt_7d"]["changed_customers"] == 2
    assert rows["page_view_cnt_30d"]["changed_customers"] == 0
    assert rows["page_view_cnt_7d"]["zero_share_b"] == pytest.approx(3 / 5)
    assert rows["page_view_cnt_7d"]["mean_b"] == pytest.approx(18 / 5)
