"""Reports on denied orders, wider code sets and unmapped facilities, against the reports they build on."""

from builder import d
from conftest import ODD, SF
from pyspark.sql import functions as F
import pytest

from carelens.plans import fulfillment, matching, quality


@pytest.mark.parametrize("folder", [SF, ODD])
def test_denied_orders_are_those_of_the_status_report(spark, folder):
    rows = matching.denied_order_recovery(spark, folder).toPandas()
    want = matching.fulfillment_status(spark, folder).where("status = 'denied'").select("order_number").distinct().toPandas()
    assert set(rows.order_number) == set(want.order_number) and not rows.duplicated().any()
    assert (rows.groupby("txn_id").order_number.transform("nunique") == rows.orders_on_line).all()


@pytest.mark.parametrize("folder", [SF, ODD])
def test_expanded_codes_only_add_orders(spark, folder):
    rows = {r.order_month: r for r in matching.expanded_code_fill_rate(spark, folder).collect()}
    by_month = {r.order_month: r for r in matching.match_rate_by_month(spark, folder).collect()}
    assert {m: (r.orders, r.filled_current) for m, r in rows.items()} == {m: (r.orders, r.matched) for m, r in by_month.items()}
    assert all(r.newly_filled == r.filled_expanded - r.filled_current >= 0 for r in rows.values())


def test_rates_are_rounded_once_and_limits_are_exact(spark):
    counts = spark.createDataFrame([(17079, 39521)], "n long, d long")
    assert str(counts.select(quality._rate_decimal(F.col("n"), F.col("d"))).first()[0]) == "43.21"
    trend = matching.trend(spark.createDataFrame([(d("2024-01-01"), 70.1), (d("2024-02-01"), 60.1)],
                                                 "order_month date, match_rate_pct double"))
    rate, latency = spark.createDataFrame([(90.0,)], "match_rate double"), spark.createDataFrame([(5.0,)], "p90_days double")
    place = spark.createDataFrame([(32.02, 10), (12.02, 10)], "match_rate_pct double, orders long")
    mapped = spark.createDataFrame([(10, 10)], "mapped_orders long, orders long")
    assert [r.alert for r in quality.alerts(rate, latency, place, mapped, trend).collect()] == ["monthly_drop"]


def test_fill_rates_of_no_orders_have_a_total(spark):
    none = spark.createDataFrame([], "facility_state string, facility_name string, provider_name string, dme_ordered int, dme_filled int")
    row, = fulfillment.rates(none).collect()
    assert (row.level, row.ordered, row.filled, row.fill_rate_pct) == (0, 0, 0, None)
