import pytest
from conftest import SF

from carelens.plans import fulfillment, matching
from carelens.plans.sql import load

CASES = [(fulfillment, "denial_breakdown"), (fulfillment, "fulfillment_rates"),
         (fulfillment, "latest_claim_per_patient"), (fulfillment, "timing_violations"),
         (matching, "facilities_to_review"), (matching, "volume_rate_correlation"), (matching, "match_rate_trend"),
         (matching, "unmatched_reasons"), (matching, "daily_match_metrics")]
WRITES = {"unmatched_reasons", "daily_match_metrics"}


def test_tracking_report_agrees_with_parts(spark, tmp_path):
    report = matching.order_tracking_report(spark, SF, output_dir=str(tmp_path / "t"))
    first = matching.first_claim_match(spark, SF)
    assert report.count() == first.count()
    by_outcome = {r.outcome: r.n for r in report.groupBy("outcome").count().withColumnRenamed("count", "n").collect()}
    totals = {}
    for r in matching.unmatched_reasons(spark, SF, output_dir=str(tmp_path / "u")).collect():
        totals[r.outcome] = totals.get(r.outcome, 0) + r.orders
    assert by_outcome == totals
    statuses = {r.status: r.n for r in report.groupBy("status").count().withColumnRenamed("count", "n").collect()}
    expected = {r.status: r.n for r in matching.fulfillment_status(spark, SF).groupBy("status").count()
                .withColumnRenamed("count", "n").collect()}
    assert statuses == expected
