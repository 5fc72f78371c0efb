"""Windows answered from daily sketches against exact sets of the same days."""

from __future__ import annotations

import bisect
from collections import defaultdict
from datetime import timedelta

import pytest
from support import data_dir

from shopsnap.operators import audience
from shopsnap.plans import jobs

WINDOWS = (1, 2, 7, 13, 30, 64, 90)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_windows_are_within_the_stated_error(spark, scratch, folder):
    root = data_dir(folder)
    customers, products, values = defaultdict(set), defaultdict(set), defaultdict(list)
    for r in jobs.attribute_events_to_customers(spark, root).collect():
        day = r["timestamp"].date()
        customers[day].add(r["customer_id"])
        products[day] |= {r["product_id"]} - {None}
    for r in jobs.clean_orders(spark, root).collect():
        values[r["order_time"].date()].append(r["total_usd"])
    found = jobs.rolling_audience(spark, root, WINDOWS, scratch).collect()
    assert {(r["activity_date"], r["window_days"]) for r in found} == {(d, w) for d in customers for w in WINDOWS}
    assert len(found) == len(customers) * len(WINDOWS)
    near = 0
    for r in found:
        days = [r["activity_date"] - timedelta(days=i) for i in range(r["window_days"])]
        for name, sets in (("customers", customers), ("products", products)):
            exact = len(set().union(*(sets.get(d, set()) for d in days)))
            off = abs(r[name] - exact)
            assert off <= max(1, 0.15 * exact) and (exact or not off)
            near += off <= max(1, 0.05 * exact)
        paid = sorted(v for d in days for v in values.get(d, []))
        assert r["orders"] == len(paid)
        for name, q in (("order_value_p50", 0.5), ("order_value_p95", 0.95)):
            if not paid:
                assert r[name] is None
                continue
            allowed, rank = max(1, 0.02 * len(paid)), q * (len(paid) - 1)
            assert bisect.bisect_left(paid, r[name]) <= rank + allowed and bisect.bisect_right(paid, r[name]) - 1 >= rank - allowed
    assert near >= 0.95 * 2 * len(found)


def test_no_days_and_wrong_windows(spark):
    src = jobs._prepared(spark, data_dir("sf0.001"))
    none = audience.daily_summaries(src.attributed.limit(0), src.orders.limit(0))
    assert audience.rolling_audience(none).count() == 0
    with pytest.raises(ValueError, match="positive"):
        audience.rolling_audience(none, (0, 7))
