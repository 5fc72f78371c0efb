"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

from support import data_dir

from shopsnap.plans import jobs


def test_approx_unique_products_error(spark):
    root = data_dir("odd")
    exact = {r["customer_id"]: r for r in jobs.features_events(spark, root).collect()}
    approx = {r["customer_id"]: r for r in jobs.approx_unique_products(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for w in ("7d", "30d"):
        col = f"unique_products_{w}"
        close = 0
        for cid, row in exact.items():
            want, got = row[col], approx[cid][col]
            if want == 0:
                assert got == 0
            assert abs(got - want) <= max(1, 0.15 * want)
            close += abs(got - want) <= max(1, 0.05 * want)
        assert close >= 0.95 * len(exact)


def test_approx_funnel_sessions_error(spark):
    root = data_dir("odd")
    exact = {r["stage_no"]: r for r in jobs.funnel_report(spark, root).collect()}
    approx = {r["stage_no"]: r for r in jobs.approx_funnel_report(spark, root).collect()}
    assert sorted(approx) == [1, 2, 3, 4]
    for stage, row in exact.items():
        assert approx[stage]["events"] == row["events"]
        assert approx[stage]["conversion"] == row["conversion"]
        assert abs(approx[stage]["sessions"] - row["sessions"]) <= 0.05 * row["sessions"]


def test_approx_describe_quartiles_are_close_ranks(spark):
    root = data_dir("odd")
    snapshot = jobs.feature_snapshot(spark, root)
    exact = {r["column_name"]: r for r in jobs.describe_snapshot(spark, root).collect()}
    approx = {r["column_name"]: r for r in jobs.approx_describe_snapshot(spark, root).collect()}
    assert approx.keys() == exact.keys()
    n = snapshot.count()
    for name, row in approx.items():
        for stat in ("count", "mean", "std", "min", "max"):
            assert row[stat] == exact[name][stat]
        assert row["p25"] <= row["p50"] <= row["p75"]
        values = sorted(v[0] for v in snapshot.select(name).collect())
        for q, stat in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = q * (n - 1)
            ranks = [i for i, v in enumerate(values) if v == row[stat]]
            assert ranks, (name, stat)
            assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1
