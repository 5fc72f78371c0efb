"""Laws that tie the jobs to each other, checked on the odd tables."""

from __future__ import annotations

import pytest
from support import data_dir
from pyspark.sql import functions as F

from shopsnap.sources.tables import MissingColumnError, check_required_columns
from shopsnap.contract import EVENTS
from shopsnap.plans import jobs


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def snapshot(spark, odd):
    return jobs.feature_snapshot(spark, odd).cache()


def test_every_row_is_kept_or_quarantined(spark, odd):
    src = jobs.sources(spark, odd)
    rejected = {r["table_name"]: r["count"] for r in jobs.rejected_source_rows(spark, odd).groupBy("table_name").count().collect()}
    cleaned = {
        "shop_customers": jobs.clean_customers(spark, odd).count(),
        "shop_sessions": jobs.clean_sessions(spark, odd).count(),
        "shop_events": jobs.clean_events(spark, odd).count(),
        "shop_orders": jobs.clean_orders(spark, odd).count(),
    }
    raw = {
        "shop_customers": src.customers.count(),
        "shop_sessions": src.sessions.count(),
        "shop_events": src.events.count(),
        "shop_orders": src.orders.count(),
    }
    for table in raw:
        assert rejected[table] + cleaned[table] == raw[table]


def test_daily_activity_sums_to_snapshot_counts(spark, odd, snapshot):
    activity = jobs.daily_customer_activity(spark, odd)
    t = F.to_date(F.lit("2025-10-01"))
    window = activity.where((F.col("activity_date") >= F.date_sub(t, 30)) & (F.col("activity_date") < t))
    sums = window.groupBy("customer_id").agg(
        F.sum("page_views").alias("pv"), F.sum("add_to_carts").alias("atc"),
        F.sum("sessions_started").alias("ss"), F.sum("orders").alias("od"),
    )
    joined = snapshot.join(sums, "customer_id", "left").fillna(0, ["pv", "atc", "ss", "od"])
    bad = joined.where(
        (F.col("pv") != F.col("page_view_cnt_30d")) | (F.col("atc") != F.col("add_to_cart_cnt_30d"))
        | (F.col("ss") != F.col("sessions_cnt_30d")) | (F.col("od") != F.col("orders_cnt_30d"))
    )
    assert bad.count() == 0


def test_custom_windows_agree_with_snapshot(spark, odd, snapshot):
    long = jobs.feature_snapshot_custom_windows(spark, odd, windows=(7, 30, 7))
    assert sorted(r[0] for r in long.select("window_days").distinct().collect()) == [7, 30]
    wide = {r["customer_id"]: r.asDict() for r in snapshot.collect()}
    checked = 0
    for r in long.collect():
        column = f"{r['feature']}_{r['window_days']}d"
        if column in wide[r["customer_id"]]:
            assert r["value"] == pytest.approx(wide[r["customer_id"]][column], rel=1e-9, abs=1e-9)
            checked += 1
    assert checked > 0


def test_known_at_after_every_load_equals_snapshot(spark, odd, snapshot):
    late = jobs.feature_snapshot_as_known_at(spark, odd, known_at="2100-01-01T00:00:00Z")
    assert sorted(map(tuple, late.collect())) == sorted(map(tuple, snapshot.collect()))


def test_missing_required_column_is_named(spark, odd):
    events = jobs.sources(spark, odd).events.drop("product_id")
    with pytest.raises(MissingColumnError, match="shop_events.*product_id"):
        check_required_columns(events, EVENTS)


def test_extra_columns_are_tolerated(spark, odd):
    src = jobs.sources(spark, odd)
    wider = src.map(lambda _, df: df.withColumn("loader_batch", F.lit("b1")))
    from shopsnap.plans import snapshot as snap

    plain = sorted(map(tuple, snap.feature_snapshot(src, "2025-10-01").collect()))
    assert sorted(map(tuple, snap.feature_snapshot(wider, "2025-10-01").collect())) == plain


def test_other_session_time_zones_are_refused(spark, odd):
    from shopsnap.operators import cleaning

    src = jobs.sources(spark, odd)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        with pytest.raises(ValueError, match="UTC"):
            cleaning.clean_events(src.events)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
