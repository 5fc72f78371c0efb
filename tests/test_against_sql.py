"""Every job with a plain-SQL statement of its result matches DuckDB's answer.

The SQL is written the straightforward way, independently of the Spark plans,
and run over the same raw tables: the clean scale-factor folder and the
``odd`` folder with extra nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest
from support import assert_same_rows, data_dir, duckdb_rows, spark_rows

from shopsnap.plans import jobs
from shopsnap.plans import plain_sql as sql

CASES = {
    "clean_customers": (jobs.clean_customers, sql.CLEAN_CUSTOMERS_SQL, [0]),
    "clean_sessions": (jobs.clean_sessions, sql.CLEAN_SESSIONS_SQL, [0]),
    "clean_events": (jobs.clean_events, sql.CLEAN_EVENTS_SQL, [0]),
    "clean_orders": (jobs.clean_orders, sql.CLEAN_ORDERS_SQL, [0]),
    "customer_spine": (jobs.customer_spine, sql.CUSTOMER_SPINE_SQL, [0]),
    "attribute_events_to_customers": (jobs.attribute_events_to_customers, sql.ATTRIBUTE_EVENTS_SQL, [0]),
    "session_durations": (jobs.session_durations, sql.SESSION_DURATIONS_SQL, [0]),
    "features_events": (jobs.features_events, sql.FEATURES_EVENTS_SQL, [0]),
    "features_sessions": (jobs.features_sessions, sql.FEATURES_SESSIONS_SQL, [0]),
    "features_orders": (jobs.features_orders, sql.FEATURES_ORDERS_SQL, [0]),
    "features_conversions": (jobs.features_conversions, sql.FEATURES_CONVERSIONS_SQL, [0]),
    "feature_snapshot": (jobs.feature_snapshot, sql.FEATURE_SNAPSHOT_SQL, [0]),
    "check_no_leakage": (jobs.check_no_leakage, sql.CHECK_NO_LEAKAGE_SQL, [0]),
    "validate_snapshot": (jobs.validate_snapshot, sql.VALIDATE_SNAPSHOT_SQL, [0]),
    "feature_snapshots_by_date": (jobs.feature_snapshots_by_date, sql.FEATURE_SNAPSHOTS_BY_DATE_SQL, [0, 1]),
    "feature_snapshot_as_known_at": (jobs.feature_snapshot_as_known_at, sql.FEATURE_SNAPSHOT_AS_KNOWN_AT_SQL, [0]),
    "feature_snapshot_custom_windows": (
        jobs.feature_snapshot_custom_windows, sql.FEATURE_SNAPSHOT_CUSTOM_WINDOWS_SQL, [0, 2, 3]
    ),
    "activity_cohorts": (jobs.activity_cohorts, sql.ACTIVITY_COHORTS_SQL, [0, 1]),
    "sample_rows": (jobs.sample_rows, sql.SAMPLE_ROWS_SQL, [0]),
    "describe_snapshot": (jobs.describe_snapshot, sql.DESCRIBE_SNAPSHOT_SQL, [0]),
    "snapshot_customer_difference": (jobs.snapshot_customer_difference, sql.SNAPSHOT_CUSTOMER_DIFFERENCE_SQL, [0]),
    "snapshot_drift_report": (jobs.snapshot_drift_report, sql.SNAPSHOT_DRIFT_REPORT_SQL, [0]),
    "load_source_tables": (jobs.load_source_tables, sql.LOAD_SOURCE_TABLES_SQL, [0]),
    "profile_keys": (jobs.profile_keys, sql.PROFILE_KEYS_SQL, [0]),
    "profile_time_bounds": (jobs.profile_time_bounds, sql.PROFILE_TIME_BOUNDS_SQL, [0]),
    "profile_nulls": (jobs.profile_nulls, sql.PROFILE_NULLS_SQL, [0, 1]),
    "profile_referential_integrity": (
        jobs.profile_referential_integrity, sql.PROFILE_REFERENTIAL_INTEGRITY_SQL, [0]
    ),
    "profile_attrition": (jobs.profile_attrition, sql.PROFILE_ATTRITION_SQL, [0]),
    "orphan_rows": (jobs.orphan_rows, sql.ORPHAN_ROWS_SQL, None),
    "rejected_source_rows": (jobs.rejected_source_rows, sql.REJECTED_SOURCE_ROWS_SQL, None),
    "event_type_frequencies": (jobs.event_type_frequencies, sql.EVENT_TYPE_FREQUENCIES_SQL, [0]),
    "funnel_report": (jobs.funnel_report, sql.FUNNEL_REPORT_SQL, [0]),
    "daily_funnel_counts": (jobs.daily_funnel_counts, sql.DAILY_FUNNEL_COUNTS_SQL, [0, 1]),
    "late_arrivals_report": (jobs.late_arrivals_report, sql.LATE_ARRIVALS_REPORT_SQL, [0, 1]),
    "features_at_session_start": (jobs.features_at_session_start, sql.FEATURES_AT_SESSION_START_SQL, [0]),
    "campaign_attribution": (jobs.campaign_attribution, sql.CAMPAIGN_ATTRIBUTION_SQL, [0, 1]),
    "daily_customer_activity": (jobs.daily_customer_activity, sql.DAILY_CUSTOMER_ACTIVITY_SQL, [0, 1]),
}


# Every query on the odd tables; on a clean scale factor, the snapshot-shaped ones.
ON_SF = {"feature_snapshot", "feature_snapshots_by_date", "features_events", "session_durations", "clean_events", "features_at_session_start", "campaign_attribution"}


@pytest.mark.parametrize(
    "name,folder",
    [(n, "odd") for n in sorted(CASES)] + [(n, "sf0.01") for n in sorted(ON_SF)],
)
def test_matches_sql(spark, name, folder):
    job, statement, key = CASES[name]
    root = data_dir(folder)
    actual = spark_rows(job(spark, root))
    expected = duckdb_rows(statement, root)
    assert_same_rows(actual, expected, key)
