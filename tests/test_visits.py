"""Funnel progress and rebuilt visits against plain loops over random made-up clicks."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from support import data_dir

from shopsnap.contract import FUNNEL
from shopsnap.operators import visits
from shopsnap.plans import jobs

START = datetime(2025, 3, 1, 20, tzinfo=timezone.utc)
EVENTS = "event_id long, session_id long, timestamp timestamp, event_type string"


@pytest.fixture(scope="module")
def clicks():
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        minute = rng.choice([rng.randrange(600), rng.randrange(40) * 30])
        kind = rng.choice([*FUNNEL, "page_view", "page_view", "search", None, "Page_View"])
        rows.append((i, rng.randrange(120), START + timedelta(minutes=minute, microseconds=rng.choice([0, 0, 1])), kind))
    return [*rows, (9000, 500, START, "search"), (9001, 501, START, None)]


def longest_chain(events, limit):
    """Stage and earliest end of the longest chain, by trying every event after every other."""
    ends = {1: {t for t, kind in events if kind == FUNNEL[0]}}
    for n in range(2, 5):
        ends[n] = {t for t, kind in events if kind == FUNNEL[n - 1] and any(p < t <= p + limit for p in ends[n - 1])}
    stage = max((n for n, own in ends.items() if own), default=0)
    return stage, min(ends[stage]) if stage else None


@pytest.mark.parametrize("minutes", [30, 5, 0.5])
def test_funnel_progress(spark, clicks, minutes):
    by_session = defaultdict(list)
    for _, session, t, kind in clicks:
        by_session[session].append((t, kind))
    found = visits.funnel_progress(spark.createDataFrame(clicks, EVENTS).repartition(5), minutes).collect()
    got = {r["session_id"]: (r["stage_reached"], r["reached_at"] and r["reached_at"].astimezone(timezone.utc)) for r in found}
    assert len(found) == len(by_session)
    assert got == {s: longest_chain(own, timedelta(minutes=minutes)) for s, own in by_session.items()}


def test_visits(spark, clicks):
    """Half the sessions belong to few customers; some have none or are unknown."""
    owners = {s: (s % 4 if s % 3 else None) for s in range(100)}
    by_visitor = defaultdict(list)
    for _, session, t, _ in clicks:
        customer = owners.get(session)
        by_visitor[("session", session) if customer is None else ("customer", customer)].append((t, session))
    want = set()
    for visitor, own in by_visitor.items():
        visit = []
        for t, session in [*sorted(own), (datetime.max.replace(tzinfo=timezone.utc), None)]:
            if visit and t - visit[-1][0] > timedelta(minutes=30):
                want.add((*visitor, visit[0][0], visit[-1][0], len(visit), len({s for _, s in visit})))
                visit = []
            visit.append((t, session))
    sessions = spark.createDataFrame(list(owners.items()), "session_id long, customer_id long")
    found = visits.visits_from_clicks(spark.createDataFrame(clicks, EVENTS).repartition(5), sessions).collect()
    utc = {tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in found}
    assert utc == want and len(found) == len(want)


def test_every_clean_event_is_in_one_visit(spark):
    odd = data_dir("odd")
    total = jobs.visits_from_clicks(spark, odd).groupBy().sum("events").first()[0]
    assert total == jobs.clean_events(spark, odd).count()
    assert jobs.session_funnel_progress(spark, odd).count() == jobs.clean_events(spark, odd).select("session_id").distinct().count()
