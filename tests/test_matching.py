import pytest
from conftest import SF

from carelens.plans import matching as M
from carelens.plans.sql import load

WITH_SQL = ["order_extract", "claim_extract", "match_summary", "match_windows", "facility_match_rates",
            "first_claim_match", "latency_distribution", "match_rate_by_facility", "match_rate_by_provider",
            "match_rate_by_month", "match_rate_check", "fulfillment_status", "link_strategy_comparison"]


def test_first_claim_one_row_per_order(spark):
    assert M.first_claim_match(spark, SF).count() == M.order_extract(spark, SF).count()


def test_state_rule_never_matches_fewer_than_link_key(spark):
    rows = {r.strategy: r.matched for r in M.link_strategy_comparison(spark, SF).collect()}
    assert rows["state_mrn"] >= rows["link_key"]


def test_approximate_percentiles_keep_their_rank(spark):
    days = {}
    for r in M.first_claim_match(spark, SF).where("matched = 1").collect():
        days.setdefault(r.order_day.replace(day=1), []).append(r.days_to_claim)
    rows = M.approx_latency_percentiles(spark, SF).collect()
    assert {r.order_month: r.matched for r in rows} == {month: len(d) for month, d in days.items()}
    for r in rows:
        own = days[r.order_month]
        for p, value in ((0.5, r.p50_days), (0.9, r.p90_days), (0.95, r.p95_days)):
            assert value in own
            assert sum(d <= value for d in own) / len(own) >= p - 0.01
            assert sum(d < value for d in own) / len(own) <= p + 0.01
