"""Plan shape: no Python in tasks, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest
from support import data_dir

from shopsnap.plans import jobs
from shopsnap.plans import snapshot as snap

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PRODUCT_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def snapshot_plan(spark):
    prep = snap.prepare(jobs.sources(spark, data_dir("sf0.01")))
    return _plan(snap.build_snapshot(prep, "2025-10-01"))


def test_snapshot_plan_has_no_python(snapshot_plan):
    assert not any(node in snapshot_plan for node in PYTHON_NODES)


def test_snapshot_plan_has_no_cartesian_product(snapshot_plan):
    assert not any(node in snapshot_plan for node in PRODUCT_NODES)


def test_dedup_uses_group_limits(snapshot_plan):
    assert "WindowGroupLimit" in snapshot_plan


def test_scans_read_only_needed_columns(snapshot_plan):
    events_scans = [line for line in snapshot_plan.splitlines() if "shop_events" in line]
    assert events_scans
    for line in events_scans:
        assert "page_url" not in line and "payment" not in line and "qty" not in line


def test_valid_time_filter_reaches_the_scan(snapshot_plan):
    assert "IsNotNull(timestamp)" in snapshot_plan and "IsNotNull(order_time)" in snapshot_plan


@pytest.mark.parametrize(
    "name",
    ["daily_customer_activity", "profile_keys", "orphan_rows", "daily_funnel_counts", "late_arrivals_report"],
)
def test_reports_have_no_python(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert not any(node in _plan(df) for node in PYTHON_NODES)


def test_table_shapes_match_the_schemas(spark):
    root = data_dir("odd")
    src = jobs.sources(spark, root)
    rows = {r["table_name"]: r for r in jobs.profile_table_shapes(spark, root).collect()}
    for _, df in src.items():
        name = [n for n in rows if df.columns == [c.split(":")[0] for c in rows[n]["schema"].split(", ")]]
        assert len(name) == 1
        row = rows[name[0]]
        assert row["rows"] == df.count() and row["columns"] == len(df.columns)
        assert row["schema"] == ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
    assert rows["shop_events"]["schema"].startswith("event_id:bigint, session_id:bigint, timestamp:timestamp_ntz")


@pytest.mark.parametrize("name", ["profile_keys", "profile_attrition", "profile_referential_integrity", "snapshot_drift_report"])
def test_reports_have_no_cartesian_product(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    assert not any(node in _plan(df) for node in PRODUCT_NODES)


def test_checks_have_no_cartesian_product(spark):
    from shopsnap.operators.checks import snapshot_checks

    prep = snap.prepare(jobs.sources(spark, data_dir("sf0.001")))
    report = snapshot_checks(snap.build_snapshot(prep, "2025-10-01"), prep.spine)
    assert not any(node in _plan(report) for node in PRODUCT_NODES)


def test_snapshot_cleans_and_joins_events_once(snapshot_plan):
    assert sum("shop_events" in line and "Scan" in line for line in snapshot_plan.splitlines()) == 1


def test_wrong_column_type_is_named(spark):
    from shopsnap.contract import ORDERS
    from shopsnap.sources.tables import WrongTypeError, check_required_columns

    right = spark.createDataFrame([], "order_id long, customer_id long, order_time timestamp, total_usd string, note string")
    assert check_required_columns(right, ORDERS) is right
    wrong = spark.createDataFrame([], "order_id long, customer_id string, order_time timestamp, total_usd string")
    with pytest.raises(WrongTypeError, match="customer_id of source table shop_orders"):
        check_required_columns(wrong, ORDERS)
