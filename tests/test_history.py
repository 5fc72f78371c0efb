"""Snapshots of many dates at once, the change history, refreshed dates and the training set."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest
from golden import RUN_DATE, golden_sources
from pyspark.sql import functions as F
from support import assert_same_rows, data_dir, spark_rows

from shopsnap.contract import FEATURE_COLUMNS, SNAPSHOT_COLUMNS
from shopsnap.operators import activity, compare, rows
from shopsnap.plans import history, jobs, publish
from shopsnap.plans import snapshot as snap
from shopsnap.sources import snapshots as pub

# Neighbouring dates, gaps shorter and longer than a window, and dates without any activity.
DATES = ["2023-01-01", "2025-06-30", "2025-07-01", "2025-07-02", "2025-07-09", "2025-08-08", "2025-10-01", "2026-03-01"]


@pytest.fixture(scope="module")
def odd(spark):
    return jobs.sources(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def one_by_one(odd):
    """Every date's snapshot computed on its own."""
    return snap.feature_snapshots_by_date(odd, DATES, checks=False).cache()


def test_one_pass_equals_a_snapshot_per_date(odd, one_by_one):
    found = history.checked_snapshots(snap.prepare(odd), DATES)
    assert found.columns == SNAPSHOT_COLUMNS
    assert_same_rows(spark_rows(found), spark_rows(one_by_one), [0, 1])


def test_events_are_scanned_once(odd):
    plan = history.timeline.features_by_date(*[getattr(snap.prepare(odd), n) for n in ("spine", "attributed", "sessions", "orders")], DATES)
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("event_type#") and text.count("Relation [event_id") <= 1
    assert "CartesianProduct" not in plan._jdf.queryExecution().executedPlan().toString()


def test_training_labels_and_features(spark, odd, one_by_one):
    rows = history.purchase_training_set(snap.prepare(odd), DATES)
    assert_same_rows(spark_rows(rows.drop("bought_7d")), spark_rows(one_by_one), [0, 1])
    orders = [(r["customer_id"], r["order_time"].date()) for r in jobs.clean_orders(spark, data_dir("odd")).collect()]
    starts = [date.fromisoformat(d) for d in DATES]
    want = {(c, str(d)) for c, day in orders for d in starts if d <= day < d + timedelta(days=7)}
    found = {(r["customer_id"], r["run_date"]) for r in rows.where("bought_7d = 1").collect()}
    customers = {r["customer_id"] for r in one_by_one.select("customer_id").distinct().collect()}
    assert found == {(c, d) for c, d in want if c in customers} and found


def test_predictive_power_equals_all_pairs(one_by_one):
    rows = one_by_one.where("run_date = '2025-10-01'").orderBy("customer_id").limit(300).withColumn("bought_7d", F.col("customer_id") % 4 == 0)
    rows = rows.withColumn("bought_7d", F.col("bought_7d").cast("int")).cache()
    own = [r.asDict() for r in rows.collect()]
    for r in history.predictive_power(rows, "bought_7d").collect():
        buyers = [o[r["feature"]] for o in own if o["bought_7d"]]
        others = [o[r["feature"]] for o in own if not o["bought_7d"]]
        wins = sum((b > o) + (b == o) / 2 for b in buyers for o in others)
        assert (r["buyers"], r["others"]) == (len(buyers), len(others))
        assert r["auc"] == pytest.approx(wins / len(buyers) / len(others))
        assert r["mean_buyers"] == pytest.approx(sum(buyers) / len(buyers))
    alone = history.predictive_power(rows.where("bought_7d = 1"), "bought_7d").collect()
    assert len(alone) == len(FEATURE_COLUMNS) and all(r["auc"] is None and r["mean_others"] is None for r in alone)


def test_change_history_grows_by_date(odd, one_by_one, scratch, spark):
    path = f"{scratch}/steps"
    assert history.read_change_history(spark, path).count() == 0
    for dates in (DATES[:1], DATES[1:4], DATES[4:], DATES[2:5]):
        grown = history.extend_change_history(odd, path, dates)
    at_once = history.extend_change_history(odd, f"{scratch}/once", DATES)
    assert_same_rows(spark_rows(grown), spark_rows(at_once), [0, 1])
    assert len(os.listdir(path)) == 3
    with pytest.raises(ValueError, match="no longer"):
        history.extend_change_history(odd, path, ["2025-07-03"])
    still_open = grown.where("valid_to is null")
    assert still_open.count() == still_open.distinct().count() == one_by_one.select("customer_id").distinct().count()
    for day in DATES:
        held = grown.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day)))
        held = held.select("customer_id", F.lit(day).alias("run_date"), *FEATURE_COLUMNS)
        assert_same_rows(spark_rows(held), spark_rows(one_by_one.where(F.col("run_date") == day)), [0])


def test_values_that_return_start_a_new_row(spark):
    cells = [F.lit(0).cast("bigint").alias(c) for c in FEATURE_COLUMNS[1:]]
    rows = spark.createDataFrame([(1, i, v) for i, v in enumerate([5, 5, 7, 5])], "customer_id long, _at long, v long")
    rows = rows.select("customer_id", F.lit(None).cast("string").alias("valid_from"), "_at", F.col("v").alias(FEATURE_COLUMNS[0]), *cells)
    found = history._runs(rows, ["a", "b", "c", "d"]).select("valid_from", "valid_to", FEATURE_COLUMNS[0]).collect()
    assert sorted(map(tuple, found)) == [("a", "b", 5), ("c", "c", 7), ("d", None, 5)]


def test_only_stale_dates_are_published_again(spark, scratch):
    src = golden_sources(spark)
    for day, fmt in (("2025-09-20", "csv"), (RUN_DATE, "parquet")):
        publish.publish_snapshot(src, day, scratch, fmt)
    kept = sorted(os.listdir(f"{scratch}/run_date=2025-09-20"))
    stale = snap.feature_snapshot(src, RUN_DATE).withColumn("orders_cnt_30d", F.col("orders_cnt_30d") + (F.col("customer_id") == 1).cast("int"))
    pub.write_snapshot(stale.where("customer_id <> 2"), scratch, RUN_DATE, "parquet")
    first = {r["run_date"]: tuple(r)[1:] for r in history.refresh_published(src, scratch).collect()}
    assert first["2025-09-20"] == (0, 0, 0, 5, "unchanged") and first[RUN_DATE] == (1, 0, 1, 5, "rewritten")
    assert sorted(os.listdir(f"{scratch}/run_date=2025-09-20")) == kept
    assert_same_rows(spark_rows(pub.read_published_snapshot(spark, scratch, RUN_DATE, "parquet")), spark_rows(snap.feature_snapshot(src, RUN_DATE)), [0])
    assert {r["status"] for r in history.refresh_published(src, scratch).collect()} == {"unchanged"}


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
@pytest.mark.parametrize("broken", ["count", "second move", "stop between moves"])
def test_a_failed_rewrite_leaves_the_old_date(spark, scratch, monkeypatch, fmt, broken):
    src = golden_sources(spark)
    publish.publish_snapshot(src, RUN_DATE, scratch, fmt)
    before = spark_rows(pub.read_published_snapshot(spark, scratch, RUN_DATE, fmt))
    fewer = snap.feature_snapshot(src, RUN_DATE).where("customer_id > 2")
    move, read = pub._move, pub._read_folder

    def failing_move(spark, source, target):
        if "_staged_" in source or (broken == "stop between moves" and "_replaced_" in source):
            raise pub.PublishError("made-up failure")
        move(spark, source, target)

    if broken == "count":
        monkeypatch.setattr(pub, "_read_folder", lambda *args: read(*args).limit(1))
    else:
        monkeypatch.setattr(pub, "_move", failing_move)
    with pytest.raises(pub.PublishError):
        pub.write_snapshot(fewer, scratch, RUN_DATE, fmt)
    monkeypatch.undo()
    assert_same_rows(spark_rows(pub.read_published_snapshot(spark, scratch, RUN_DATE, fmt)), before, [0])


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_other_columns_are_reported(spark, scratch, fmt):
    """A made-up date stored with a column too many and one too few."""
    src = golden_sources(spark)
    publish.publish_snapshot(src, "2025-09-20", scratch, fmt)
    other = snap.feature_snapshot(src, RUN_DATE).drop("orders_cnt_30d").withColumn("extra", F.lit(1))
    if fmt == "csv":
        other.write.option("header", True).csv(pub.date_folder(scratch, RUN_DATE))
    else:
        other.drop("run_date").write.parquet(pub.date_folder(scratch, RUN_DATE))
    a, b = (pub.read_as_stored(spark, scratch, d, fmt) for d in ("2025-09-20", RUN_DATE))
    assert a.columns == SNAPSHOT_COLUMNS
    rows = {r["check"]: (r["value"], r["passed"]) for r in compare.reconcile_snapshots(a, b, "2025-09-20", RUN_DATE).collect()}
    assert rows["columns"] == (1, False) and rows["row_count"] == (0, True) and rows["changed:orders_cnt_30d"][0] == 5


def test_quiet_customers_take_one_row_however_many_dates(spark):
    dates = [(date(2025, 1, 1) + timedelta(days=i)).isoformat() for i in range(200)]
    prep = snap.prepare(golden_sources(spark))
    nobody = [getattr(prep, n).where("false") for n in ("attributed", "sessions", "orders")]
    changed = history.timeline.sums_by_change(prep.spine, *nobody, dates)
    assert changed.count() == prep.spine.count()
    assert history.timeline.sums_by_date(changed).count() == 200 * prep.spine.count()


def test_training_set_tasks_hold_few_rows(spark, monkeypatch):
    """Whatever their size in bytes, customers' rows are dealt out by their number."""
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 10)
    prep = snap.prepare(golden_sources(spark))
    dates = publish.date_range("2025-09-01", "2025-09-20")
    changed = history.timeline.sums_by_change(prep.spine, prep.attributed, prep.sessions, prep.orders, dates)
    assert changed.rdd.getNumPartitions() == prep.spine.count() * 2
    assert history.purchase_training_set(prep, dates).count() == prep.spine.count() * 20


def test_change_history_tasks_hold_few_rows(spark, monkeypatch, scratch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 10)
    history.extend_change_history(golden_sources(spark), scratch + "/changes", publish.date_range("2025-09-01", "2025-09-20"))
    assert sum(name.endswith(".parquet") for folder, _, names in os.walk(f"{scratch}/changes/") for name in names if "part=open" in folder) > 1


def test_daily_snapshot_tasks_hold_few_rows(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 10)
    prep = snap.prepare(golden_sources(spark))
    daily = activity.daily_totals(prep.attributed, prep.sessions, prep.orders)
    found = activity.snapshots_from_daily(prep.spine, daily, publish.date_range("2025-09-01", "2025-09-20"))
    assert found.rdd.getNumPartitions() == prep.spine.count() * 2
