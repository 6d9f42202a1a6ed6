"""Fill curves, shifts and fair rankings, name matches by words and the call list."""

import math
import random
import re

import pytest
from builder import AS_OF, d

from carelens.operators.text import similar_word_sets
from carelens.plans import fill_rates
from carelens.plans.sql import load


def test_curve_by_hand(spark):
    # filled on days 2, 2 and 10; open for 5 and 74 days; a claim after the report is not known yet
    rows = [("2024-01-01", "2024-01-03"), ("2024-02-01", "2024-02-03"), ("2024-02-01", "2024-02-11"), ("2024-03-10", None),
            ("2024-01-01", None), ("2024-03-12", "2024-04-01"), ("2024-04-01", None)]
    first = spark.createDataFrame([("TX", d(o), c and d(c), c and (d(c) - d(o)).days) for o, c in rows],
                                  "facility_state string, order_day date, claim_service_date date, days_to_claim int")
    found = fill_rates.fill_curve(first, AS_OF).orderBy("day").collect()
    assert [(r.day, r.at_risk, r.filled) for r in found] == [(2, 6, 2), (10, 2, 1)]
    assert [r.filled_share for r in found] == [pytest.approx(1 - 4 / 6), pytest.approx(1 - 4 / 6 / 2)]


def test_a_planted_drop_stands_out_from_chance(spark):
    draw, rows = random.Random(5), []
    for state in ("AA", "BB", "CC", "DD"):
        for year in (2022, 2023):
            for month in range(1, 13):
                season = 0.6 + 0.2 * math.sin(month)
                rate = 0.2 if (state, year, month) == ("BB", 2023, 8) else season
                rows += [(state, d(f"{year}-{month:02d}-15"), 30 if draw.random() < rate else None) for _ in range(150)]
    first = spark.createDataFrame(rows, "facility_state string, order_day date, days_to_claim int")
    found = fill_rates.rate_shifts(first, AS_OF).collect()
    shifts = [(r.facility_state, str(r.order_month)) for r in found if r["shift"]]
    assert ("BB", "2023-08-01") in shifts and len(shifts) <= 2
    assert len(found) == 4 * 11  # December's orders may still be filled


def test_small_facilities_do_not_top_the_ranking_by_chance(spark):
    rates = [("S", f"big {k}", 1000, 700 + 20 * (k % 3)) for k in range(9)] + [("S", "tiny", 10, 5), ("S", "bad", 800, 300)]
    found = fill_rates.fair_ranking(spark.createDataFrame(rates, "facility_state string, facility_name string, orders long, matched long"))
    rows = {r.facility_name: r for r in found.collect()}
    assert rows["bad"].review_rank == 1
    overall = 100 * sum(r[3] for r in rates) / sum(r[2] for r in rates)
    for r in rows.values():
        assert min(overall, 100 * r.matched / r.orders) - 0.01 <= r.adjusted_rate_pct <= max(overall, 100 * r.matched / r.orders) + 0.01
    assert rows["tiny"].adjusted_rate_pct > 55


@pytest.mark.parametrize("least", [0.5, 0.7, 1.0])
def test_word_sets_equal_all_pairs(spark, least):
    words, draw = ["clinic", "of", "St", "Mary", "north", "Élan", "2nd", "care", "home", "lake"], random.Random(2)
    names = [" ".join(draw.choices(words, k=draw.randrange(1, 7))) for _ in range(120)] + ["", "--", None, "St. Mary's  CLINIC", "clinic, Mary s st"]
    rows = spark.createDataFrame([(k, n, f"s{k % 2}" if k % 9 else None) for k, n in enumerate(names)], "id long, name string, state string")
    left, right = rows.withColumnRenamed("id", "a"), rows.withColumnRenamed("id", "b")
    found = {(r.a, r.b): (r.shared_words, r.similarity) for r in similar_word_sets(left, right, "a", "b", "name", "name", least, ["state"]).collect()}
    sets = [set(re.findall(r"[^\W_]+", (n or "").upper())) for n in names]
    want = {(a, b): (len(x & y), len(x & y) / len(x | y)) for a, x in enumerate(sets) for b, y in enumerate(sets)
            if a % 9 and b % 9 and a % 2 == b % 2 and x & y and len(x & y) / len(x | y) >= least}
    assert found == want
