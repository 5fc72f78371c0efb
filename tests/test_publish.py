"""Publishing: round trips, reruns, verification failures, backfill and history."""

from __future__ import annotations

import os

import pytest
from support import assert_same_rows, spark_rows
from golden import RUN_DATE, golden_sources

from shopsnap.contract import SNAPSHOT_COLUMNS
from shopsnap.operators import compare
from shopsnap.plans import publish
from shopsnap.plans import snapshot as snap
from shopsnap.sources import snapshots as pub


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_round_trip_keeps_the_contract(spark, scratch, fmt):
    src = golden_sources(spark)
    manifest = publish.publish_snapshot(src, RUN_DATE, scratch, fmt).first()
    assert manifest["rows"] == 5 and manifest["format"] == fmt
    assert manifest["location"].endswith(f"run_date={RUN_DATE}")
    back = pub.read_published_snapshot(spark, scratch, RUN_DATE, fmt)
    assert back.columns == SNAPSHOT_COLUMNS
    assert dict(back.dtypes)["run_date"] == "string"
    expected = snap.feature_snapshot(src, RUN_DATE)
    assert_same_rows(spark_rows(back), spark_rows(expected), [0])
    report = {r["column_name"]: r["mismatches"] for r in compare.compare_snapshots_equal(expected, back).collect()}
    assert set(report.values()) == {0}


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_rerun_replaces_only_its_date(spark, scratch, fmt):
    src = golden_sources(spark)
    publish.publish_snapshot(src, "2025-09-20", scratch, fmt)
    publish.publish_snapshot(src, RUN_DATE, scratch, fmt)
    publish.publish_snapshot(src, RUN_DATE, scratch, fmt)
    catalog = {r["run_date"]: r["rows"] for r in pub.snapshot_catalog(spark, scratch, fmt).collect()}
    assert catalog == {"2025-09-20": 5, RUN_DATE: 5}


def test_empty_snapshot_passes_checks_but_is_not_written(spark, scratch):
    src = golden_sources(spark, customers=[])
    assert snap.feature_snapshot(src, RUN_DATE).count() == 0
    with pytest.raises(pub.PublishError, match="no rows"):
        publish.publish_snapshot(src, RUN_DATE, scratch, "csv")
    assert not pub.path_exists(spark, pub.date_folder(scratch, RUN_DATE))


def test_verify_reports_missing_empty_and_mismatch(spark, scratch):
    missing = pub.verify_published(spark, scratch, RUN_DATE, 5, "csv", raise_error=False).first()
    assert (missing["found"], missing["passed"], missing["reason"]) == (False, False, "missing")
    with pytest.raises(FileNotFoundError, match="missing"):
        pub.verify_published(spark, scratch, RUN_DATE, 5, "csv")
    folder = os.path.join(scratch, f"run_date={RUN_DATE}")
    os.makedirs(folder)
    open(os.path.join(folder, "part-00000.csv"), "w").close()
    empty = pub.verify_published(spark, scratch, RUN_DATE, 5, "csv", raise_error=False).first()
    assert (empty["found"], empty["bytes"], empty["reason"]) == (True, 0, "empty")
    with pytest.raises(pub.PublishError, match="empty"):
        pub.verify_published(spark, scratch, RUN_DATE, 5, "csv")


def test_verify_count_mismatch(spark, scratch):
    publish.publish_snapshot(golden_sources(spark), RUN_DATE, scratch, "csv")
    bad = pub.verify_published(spark, scratch, RUN_DATE, 6, "csv", raise_error=False).first()
    assert bad["reason"] == "count_mismatch" and bad["rows"] == 5


def test_reading_an_unpublished_date_fails(spark, scratch):
    with pytest.raises(pub.SnapshotNotFound):
        pub.read_published_snapshot(spark, scratch, RUN_DATE, "parquet")


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_backfill_resumes_without_redoing(spark, scratch, fmt):
    src = golden_sources(spark)
    first = publish.backfill_snapshots(src, "2025-09-29", "2025-09-30", scratch, fmt)
    assert {r["run_date"]: r["status"] for r in first.collect()} == {"2025-09-29": "written", "2025-09-30": "written"}
    second = publish.backfill_snapshots(src, "2025-09-29", RUN_DATE, scratch, fmt)
    assert {r["run_date"]: r["status"] for r in second.collect()} == {
        "2025-09-29": "skipped", "2025-09-30": "skipped", RUN_DATE: "written"
    }
    catalog = {r["run_date"]: r["rows"] for r in pub.snapshot_catalog(spark, scratch, fmt).collect()}
    assert catalog == {"2025-09-29": 5, "2025-09-30": 5, RUN_DATE: 5}


def test_backfill_rewrites_an_unfinished_date(spark, scratch):
    src = golden_sources(spark)
    publish.backfill_snapshots(src, "2025-09-30", RUN_DATE, scratch)
    # Made-up damage for the test: the commit marker of one date is gone, as after an interrupted write.
    os.remove(os.path.join(scratch, "run_date=2025-09-30", "_SUCCESS"))
    again = {r["run_date"]: r["status"] for r in publish.backfill_snapshots(src, "2025-09-30", RUN_DATE, scratch).collect()}
    assert again == {"2025-09-30": "written", RUN_DATE: "skipped"}


def test_history_merge_is_idempotent(spark, scratch):
    src = golden_sources(spark)
    path = os.path.join(scratch, "history")
    publish.merge_snapshot_history(src, "2025-09-01", path)
    publish.merge_snapshot_history(src, RUN_DATE, path)
    history = publish.merge_snapshot_history(src, "2025-09-01", path)
    expected = snap.feature_snapshots_by_date(src, ["2025-09-01", RUN_DATE])
    assert_same_rows(spark_rows(history), spark_rows(expected), [0, 1])


def test_reconcile_two_dates(spark, scratch):
    src = golden_sources(spark)
    for d in ("2025-09-20", RUN_DATE):
        publish.publish_snapshot(src, d, scratch, "csv")
    a = pub.read_published_snapshot(spark, scratch, "2025-09-20", "csv")
    b = pub.read_published_snapshot(spark, scratch, RUN_DATE, "csv")
    rows = {r["check"]: (r["value"], r["passed"]) for r in compare.reconcile_snapshots(a, b, "2025-09-20", RUN_DATE).collect()}
    assert rows["row_count"] == (0, True) and rows["customers"] == (0, True)
    assert rows["columns"] == (0, True) and rows["date_labels"] == (0, True)
    assert rows["values_differ"][1] is True
    assert rows["changed:days_since_last_purchase"][0] >= 1
    swapped = compare.reconcile_snapshots(a, b, RUN_DATE, "2025-09-20").collect()
    assert {r["check"]: r["value"] for r in swapped}["date_labels"] == 10


def test_verify_without_jvm_access(spark, scratch, monkeypatch):
    monkeypatch.setattr(pub, "_hadoop_fs", lambda *_: None)
    missing = pub.verify_published(spark, scratch, RUN_DATE, 5, "csv", raise_error=False).first()
    assert missing["reason"] == "missing"
    publish.publish_snapshot(golden_sources(spark), RUN_DATE, scratch, "csv")
    ok = pub.verify_published(spark, scratch, RUN_DATE, 5, "csv", raise_error=False).first()
    assert ok["passed"] and ok["bytes"] > 0 and ok["rows"] == 5
    assert pub.is_complete(spark, scratch, RUN_DATE, "csv")
