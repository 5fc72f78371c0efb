"""The snapshot of the hand-checked extract, rule by rule, and its laws."""

from __future__ import annotations

import math

import pytest
from golden import (
    CUSTOMERS,
    EVENTS,
    EXPECTED,
    EXPECTED_CUSTOMERS,
    ORDERS,
    RUN_DATE,
    SESSIONS,
    golden_sources,
)

from shopsnap.contract import SNAPSHOT_COLUMNS
from shopsnap.operators import cleaning
from shopsnap.operators import features as fx
from shopsnap.plans import snapshot as snap


def _by_customer(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def golden_snapshot(spark):
    return _by_customer(snap.feature_snapshot(golden_sources(spark), RUN_DATE))


def test_rows_are_the_valid_customers(golden_snapshot):
    assert sorted(golden_snapshot) == EXPECTED_CUSTOMERS


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_golden_values(golden_snapshot, column):
    for cid, want in zip(EXPECTED_CUSTOMERS, EXPECTED[column]):
        got = golden_snapshot[cid][column]
        assert math.isclose(got, want, rel_tol=1e-6, abs_tol=1e-6), (cid, column, got, want)


def test_contract_columns_and_labels(spark):
    df = snap.feature_snapshot(golden_sources(spark), RUN_DATE)
    assert df.columns == SNAPSHOT_COLUMNS
    assert {r["run_date"] for r in df.collect()} == {RUN_DATE}
    types = dict(df.dtypes)
    assert types["customer_id"] == "bigint" and types["run_date"] == "string"
    assert types["orders_avg_usd_30d"] == "double" and types["sessions_cnt_7d"] == "bigint"


def test_session_durations_have_no_lower_bound(spark):
    src = golden_sources(spark)
    sessions = cleaning.clean_sessions(src.sessions)
    events = cleaning.clean_events(src.events)
    got = {r["session_id"]: r for r in fx.session_durations(sessions, events, RUN_DATE).collect()}
    assert got[12]["duration_sec"] == pytest.approx(60.5)
    assert got[51]["duration_sec"] == pytest.approx(60.0)
    assert got[11]["n_events"] == 0 and got[11]["duration_sec"] == 0.0
    # The duplicate session key keeps its first arrival (customer 1).
    assert got[10]["customer_id"] == 1


def test_first_arrival_wins_before_the_cut(spark):
    orders = {r["order_id"]: r for r in cleaning.clean_orders(golden_sources(spark).orders).collect()}
    # Order 6's first arrival lies after the cut-off; the earlier-timed copy loses.
    assert orders[6]["order_time"].isoformat().startswith("2025-10-05")
    # A copy without a time is dropped before deduplication, so the later copy wins.
    assert orders[5]["total_usd"] == 40.0
    assert orders[2]["total_usd"] == 0.0


def test_repeating_a_row_changes_nothing(spark, golden_snapshot):
    doubled = golden_sources(
        spark,
        customers=CUSTOMERS + CUSTOMERS[:1],
        sessions=SESSIONS + SESSIONS[:3],
        events=EVENTS + EVENTS[:6],
        orders=ORDERS + ORDERS[:2],
    )
    assert _by_customer(snap.feature_snapshot(doubled, RUN_DATE)) == golden_snapshot


def test_future_facts_change_nothing(spark, golden_snapshot):
    later_events = EVENTS + [
        (30, 900, 10, "2025-10-01 00:00:00", "page_view", 900),
        (31, 901, 50, "2025-10-03 08:00:00", "purchase", None),
    ]
    later_orders = ORDERS + [(32, 900, 5, "2025-10-02 00:00:00", "77")]
    src = golden_sources(spark, events=later_events, orders=later_orders)
    assert _by_customer(snap.feature_snapshot(src, RUN_DATE)) == golden_snapshot


def test_repartitioning_changes_nothing(spark, golden_snapshot):
    src = golden_sources(spark).map(lambda _, df: df.repartition(5))
    assert _by_customer(snap.feature_snapshot(src, RUN_DATE)) == golden_snapshot


def test_cleaning_twice_equals_cleaning_once(spark):
    once = cleaning.clean_events(golden_sources(spark).events)
    twice = cleaning.clean_events(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_empty_facts_give_default_rows(spark):
    src = golden_sources(spark, sessions=[], events=[], orders=[])
    rows = _by_customer(snap.feature_snapshot(src, RUN_DATE))
    assert sorted(rows) == EXPECTED_CUSTOMERS
    for r in rows.values():
        assert r["days_since_last_purchase"] == -1
        assert r["page_view_cnt_30d"] == 0 and r["avg_session_duration_sec_30d"] == 0.0


def test_snapshots_by_date_equal_separate_runs(spark):
    src = golden_sources(spark)
    stacked = snap.feature_snapshots_by_date(src, ["2025-09-20", RUN_DATE, RUN_DATE])
    rows = stacked.collect()
    assert len(rows) == 2 * len(EXPECTED_CUSTOMERS)
    for d in ("2025-09-20", RUN_DATE):
        alone = {r["customer_id"]: r.asDict() for r in snap.feature_snapshot(src, d).collect()}
        mine = {r["customer_id"]: r.asDict() for r in rows if r["run_date"] == d}
        assert mine == alone
