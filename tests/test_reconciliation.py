"""One claim fills one order: against a plain replay, and against the best possible assignment."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from conftest import ODD, SMALL

from carelens.plans import matching
from carelens.plans.reconciliation import order_claim_reconciliation, reconcile


def replay(orders, claims, max_days=180):
    """Orders choose in turn among all free claims of their key."""
    free = defaultdict(list)
    for key, claim, day in claims:
        free[key].append((day, claim))
    rows = []
    for day, number, key in sorted(orders, key=lambda o: o[:2]):
        fits = [c for c in free[key] if key is not None and day <= c[0] <= day + dt.timedelta(max_days)]
        best = min(fits, default=None)
        if best:
            free[key].remove(best)
        rows.append((number, day, key, *(best[::-1] if best else (None, None))))
    return rows + [(None, None, key, claim, day) for key, left in free.items() for day, claim in left]


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_report_equals_a_replay(spark, folder):
    orders = {(r.order_day, r.order_number, r.link_key) for r in matching.order_extract(spark, folder).collect()}
    claims = {}
    for r in matching.claim_extract(spark, folder).collect():
        at = r.link_key, r.claim_id
        claims[at] = min(claims.get(at, r.service_date), r.service_date)
    found = order_claim_reconciliation(spark, folder).collect()
    want = replay(orders, [(*k, d) for k, d in claims.items()])
    assert sorted((tuple(r)[:5] for r in found), key=repr) == sorted(want, key=repr)
    for r in found:
        assert r.outcome == ("claim_only" if r.order_day is None else "order_only" if r.claim_id is None else "filled")
        assert r.days_to_claim == ((r.service_date - r.order_day).days if r.outcome == "filled" else None)


def most_filled(orders, claims, max_days):
    """Greatest number of pairs, by augmenting paths."""
    taker = {}

    def place(o, seen):
        for k, (day, _) in enumerate(claims):
            if 0 <= (day - orders[o][0]).days <= max_days and k not in seen:
                seen.add(k)
                if k not in taker or place(taker[k], seen):
                    taker[k] = o
                    return True
        return False

    return sum(place(o, set()) for o in range(len(orders)))


def test_no_assignment_fills_more_orders(spark):
    """Made-up patients with crowded windows; one of them has most of the rows."""
    draw, start = random.Random(3), dt.date(2024, 1, 1)
    orders, claims = [], []
    for patient in range(30):
        many = 120 if patient == 0 else draw.randrange(12)
        orders += [(k, start + dt.timedelta(draw.randrange(60)), f"p{patient}") for k in range(many)]
        claims += [(f"c{k}", start + dt.timedelta(draw.randrange(70)), f"p{patient}") for k in range(draw.randrange(many + 1))]
    found = reconcile(spark.createDataFrame(orders, "order_number long, order_day date, link_key string"),
                      spark.createDataFrame(claims, "claim_id string, service_date date, link_key string"), 7).collect()
    filled = [r for r in found if r.outcome == "filled"]
    assert len({(r.link_key, r.claim_id) for r in filled}) == len(filled) and all(0 <= r.days_to_claim <= 7 for r in filled)
    assert len(found) == len(orders) + len(claims) - len(filled)
    for patient in {o[2] for o in orders}:
        best = most_filled([(d, n) for n, d, p in orders if p == patient], [(d, c) for c, d, p in claims if p == patient], 7)
        assert sum(r.link_key == patient for r in filled) == best
