"""Each snapshot check fails on a snapshot broken in exactly its way."""

from __future__ import annotations

import pytest
from golden import RUN_DATE, golden_sources
from pyspark.sql import functions as F

from shopsnap.functions import before
from shopsnap.operators import cleaning
from shopsnap.operators.checks import (
    SnapshotCheckError,
    distinct_keys,
    leakage_report,
    raise_on_failed_dates,
    raise_on_failure,
    snapshot_checks,
)
from shopsnap.operators.rows import ROWS_PER_TASK
from shopsnap.plans import snapshot as snap


@pytest.fixture(scope="module")
def good(spark):
    prep = snap.prepare(golden_sources(spark))
    return snap.build_snapshot(prep, RUN_DATE).cache(), prep.spine.cache()


def _failed(snapshot, spine):
    return {r["check"] for r in snapshot_checks(snapshot, spine).collect() if not r["passed"]}


def test_good_snapshot_passes(good):
    snapshot, spine = good
    assert _failed(snapshot, spine) == set()


def test_relabelled_customer_fails_unique_key(good):
    snapshot, spine = good
    broken = snapshot.withColumn(
        "customer_id", F.when(F.col("customer_id") == 3, F.lit(2)).otherwise(F.col("customer_id"))
    )
    assert "unique_key" in _failed(broken, spine)


def test_missing_customer_fails_row_count(good):
    snapshot, spine = good
    assert _failed(snapshot.where("customer_id != 3"), spine) == {"row_count"}


def test_swapped_columns_fail_the_contract(good):
    snapshot, spine = good
    cols = snapshot.columns
    cols[2], cols[3] = cols[3], cols[2]
    assert "column_contract" in _failed(snapshot.select(*cols), spine)


@pytest.mark.parametrize("value", [None, float("nan")])
def test_missing_values_fail(good, value):
    snapshot, spine = good
    broken = snapshot.withColumn("orders_avg_usd_30d", F.lit(value).cast("double"))
    assert "no_missing" in _failed(broken, spine)


def test_window_inversion_fails(good):
    snapshot, spine = good
    broken = snapshot.withColumn(
        "sessions_cnt_7d", F.when(F.col("customer_id") == 1, F.lit(4)).otherwise(F.col("sessions_cnt_7d"))
    )
    assert _failed(broken, spine) == {"window_monotonic"}


def test_recency_domain_fails(good):
    snapshot, spine = good
    broken = snapshot.withColumn("days_since_last_purchase", F.lit(-2).cast("bigint"))
    assert _failed(broken, spine) == {"recency_domain"}


def test_negative_conversion_fails(good):
    snapshot, spine = good
    broken = snapshot.withColumn("view_to_cart_conv_7d", F.lit(-0.1))
    assert _failed(broken, spine) == {"conversions_nonnegative"}


def test_error_names_every_failed_check(good):
    snapshot, spine = good
    broken = snapshot.withColumn("view_to_cart_conv_7d", F.lit(-0.1)).where("customer_id != 3")
    with pytest.raises(SnapshotCheckError) as err:
        raise_on_failure(snapshot_checks(broken, spine).collect())
    assert "row_count" in str(err.value) and "conversions_nonnegative" in str(err.value)


def test_leakage_guard_catches_uncut_events(spark):
    src = golden_sources(spark)
    sessions = cleaning.clean_sessions(src.sessions)
    events = cleaning.attribute_events(cleaning.clean_events(src.events), sessions)
    cut = {"events": (events.where(before("timestamp", RUN_DATE)), "timestamp")}
    uncut = {"events": (events, "timestamp")}
    assert all(r["passed"] for r in leakage_report(cut, RUN_DATE).collect())
    rows = leakage_report(uncut, RUN_DATE).collect()
    assert rows[0]["violations"] == 1 and not rows[0]["passed"]


def test_empty_tables_pass_the_leakage_guard(spark):
    empty = spark.createDataFrame([], "t timestamp")
    rows = leakage_report({"orders": (empty, "t")}, RUN_DATE).collect()
    assert rows[0]["passed"] and rows[0]["max_time"] is None


def test_snapshot_guard_equals_the_standalone_guard(spark):
    from support import data_dir

    from shopsnap.operators.checks import leakage_from_aggregate
    from shopsnap.plans import jobs

    root = data_dir("odd")
    standalone = {r["table_name"]: tuple(r) for r in jobs.check_no_leakage(spark, root).collect()}
    prep = snap.prepare(jobs.sources(spark, root))
    folded = leakage_from_aggregate(snap.feature_aggregate(prep, RUN_DATE), RUN_DATE).collect()
    assert {r["table_name"]: tuple(r) for r in folded} == standalone


def test_keys_of_many_dates_are_counted_in_partitions_of_a_fixed_number_of_rows(spark):
    keys = spark.createDataFrame([(1, "2025-09-01"), (1, "2025-09-01"), (None, "2025-09-01"), (1, "2025-10-01")], "customer_id long, run_date string")
    found = distinct_keys(keys, 3 * ROWS_PER_TASK)
    assert found.count() == 3
    assert found.rdd.getNumPartitions() == 3


def test_a_repeated_key_fails_only_its_date(spark):
    prep = snap.prepare(golden_sources(spark))
    good, other = snap.build_snapshot(prep, RUN_DATE), snap.build_snapshot(prep, "2025-09-01")
    raise_on_failed_dates(good.unionByName(other), prep.spine, [RUN_DATE, "2025-09-01"])
    with pytest.raises(SnapshotCheckError, match=f"unique_key of {RUN_DATE} .1 violations") as err:
        raise_on_failed_dates(good.unionByName(other).unionByName(good.limit(1)), prep.spine, [RUN_DATE, "2025-09-01"])
    assert "2025-09-01" not in str(err.value)
