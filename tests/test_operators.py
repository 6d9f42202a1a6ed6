"""Operator checks on rows the tests build (made-up keys and values)."""

import datetime as dt

from pyspark.sql import functions as F

from carelens.operators.changes import apply_changes
from carelens.operators.joins import first_in_window, window_pairs


def test_apply_changes_latest_wins_and_deletes(spark):
    snap = spark.createDataFrame([(1, "a", 1, True), (2, "b", 1, True)], "k int, v string, seq int, live boolean")
    changes = spark.createDataFrame([(1, "a2", 2, True), (2, "b2", 3, False), (3, "c", 1, True), (3, "c0", None, True)],
                                    "k int, v string, seq int, live boolean")
    out = apply_changes(snap, changes, ["k"], ["seq"], deleted=~F.col("live"))
    assert sorted((r.k, r.v) for r in out.collect()) == [(1, "a2"), (3, "c")]
    # replaying the same changes gives the same rows
    again = apply_changes(out, changes, ["k"], ["seq"], deleted=~F.col("live"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def _brute_pairs(orders, claims, lo, hi):
    rows = []
    for key, od in orders:
        hits = [sd for k, sd in claims if k == key and key is not None and od is not None
                and (lo is None or (sd - od).days >= lo) and (hi is None or (sd - od).days <= hi)]
        rows.append((key, od, len(hits)))
    return rows


def test_window_pairs_and_first_claim_equal_brute_force(spark):
    base = dt.date(2024, 1, 1)
    orders = [("A", base), ("A", base), ("A", base + dt.timedelta(days=30)), ("B", base), (None, base)]
    claims = [("A", base + dt.timedelta(days=n)) for n in (-3, 0, 0, 5, 200, 210)] + [("C", base)]
    o = spark.createDataFrame(orders, "k string, od date")
    c = spark.createDataFrame([(k, sd, i) for i, (k, sd) in enumerate(claims)], "k string, sd date, id int")
    for lo, hi in ((0, 180), (None, None)):
        p = window_pairs(o, c, ["k"], "od", "sd", lo, hi)
        total = p.agg(F.sum("weight")).first()[0]
        want = sum(max(1, n) for _, _, n in _brute_pairs(orders, claims, lo, hi))
        assert total == want
    first = {(r.k, r.od): (r.first_date, r.id) for r in
             first_in_window(o, c, ["k"], "od", "sd", 180, payload=[], tie="id").collect()}
    assert first == {("A", base): (base, 1), ("A", base + dt.timedelta(days=30)): (base + dt.timedelta(days=200), 4)}
