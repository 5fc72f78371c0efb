"""Snapshots cut from daily totals equal those computed from the sources."""

from __future__ import annotations

from support import assert_same_rows, data_dir, spark_rows

from shopsnap.operators.activity import DAILY_FEATURES
from shopsnap.plans import jobs


def test_daily_features_equal_the_snapshots(spark):
    root, dates = data_dir("sf0.001"), ("2025-09-01", "2025-10-01")
    daily = jobs.snapshot_from_daily_activity(spark, root, ("2025-10-01", "2025-09-01", "2025-10-01"))
    full = jobs.feature_snapshots_by_date(spark, root, dates).select(*DAILY_FEATURES)
    assert_same_rows(spark_rows(daily), spark_rows(full), [0, 1])


def test_events_are_read_once_for_all_dates(spark):
    plan = jobs.snapshot_from_daily_activity(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("page_url") == 1  # only the scan itself still knows that column
