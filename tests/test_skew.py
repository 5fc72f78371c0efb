"""One key holding a third of all rows: cleaning and quarantine stay exact."""

from __future__ import annotations

import datetime as dt

from golden import EVENT_SCHEMA, EVENTS, loaded, ts

from shopsnap.operators import cleaning


def _hot_events():
    """The golden events plus many made-up copies of event 1 (exact and differing)."""
    rows = [(eid, sid, ts(t), et, pid, None, None, "/p", loaded(q)) for q, eid, sid, t, et, pid in EVENTS]
    base = rows[0]
    extra = []
    for i in range(30):
        extra.append(base)
        extra.append((1, 10, ts("2025-09-24 00:00:00"), "page_view", 100 + i % 3, None, None, f"/p{i}", loaded(100 + i)))
    extra.append((1, 10, ts("2025-09-23 00:00:00"), "search", None, None, None, "/z", loaded(1)))
    return rows + extra


def _brute_force_first(rows):
    valid = [r for r in rows if r[2] is not None]
    best = {}
    for r in valid:
        order = (r[8], r[2], r[1], r[3], r[4], r[5], r[6], r[7])
        order = tuple((v is not None, v) for v in order)
        if r[0] not in best or order < best[r[0]][0]:
            best[r[0]] = (order, r)
    return {k: v[1] for k, v in best.items()}


def test_hot_key_keeps_its_first_arrival(spark):
    rows = _hot_events()
    df = spark.createDataFrame(rows, EVENT_SCHEMA).repartition(7)
    got = {r["event_id"]: r for r in cleaning.clean_events(df).collect()}
    want = _brute_force_first(rows)
    assert set(got) == set(want)
    for key, row in want.items():
        g = got[key]
        assert (g["session_id"], g["event_type"], g["product_id"], g["page_url"]) == (row[1], row[3], row[4], row[7])
        assert g["ingested_at"].astimezone(dt.timezone.utc) == row[8]


def test_hot_key_quarantine_counts_every_copy(spark):
    rows = _hot_events()
    df = spark.createDataFrame(rows, EVENT_SCHEMA).repartition(7)
    rejected = cleaning.rejected_rows(df, "shop_events")
    per_key = {r["row_key"]: r["count"] for r in rejected.where("reason = 'duplicate_key'").groupBy("row_key").count().collect()}
    valid_per_key = {}
    for r in rows:
        if r[2] is not None:
            valid_per_key[r[0]] = valid_per_key.get(r[0], 0) + 1
    assert per_key == {k: n - 1 for k, n in valid_per_key.items() if n > 1}
    invalid = rejected.where("reason = 'invalid_time'").count()
    assert invalid == sum(1 for r in rows if r[2] is None)
    assert rejected.count() + cleaning.clean_events(df).count() == len(rows)
