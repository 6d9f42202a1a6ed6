import pytest
from conftest import ODD, SF, assert_same, duck_for

from carelens.plans import quality as Q
from carelens.plans.sql import load

NAMES = ["scored_matches", "category_coverage", "daily_quality_metrics", "constraint_violations",
         "duplicate_crosswalk_check", "order_lifecycle", "order_date_parse_audit"]


def test_alerts_run(spark):
    rows = Q.quality_alerts(spark, SF).collect()
    assert all(r.alert in {"match_rate_critical", "match_rate_warning", "p90_latency", "facility_spread",
                           "mapped_orders", "monthly_drop"} for r in rows)


@pytest.mark.parametrize("folder", [SF, ODD])
def test_vendor_delivery_performance_matches_reference_sql(spark, folder):
    assert_same(Q.vendor_delivery_performance(spark, folder), duck_for(folder), load("vendor_delivery_performance"))
