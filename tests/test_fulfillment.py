import pytest
from conftest import SF, assert_same

from carelens.plans import fulfillment as FF
from carelens.plans.sql import load


def test_report_equals_summary_and_reruns(spark, duck, tmp_path):
    out = str(tmp_path / "report")
    first = FF.dme_fulfillment_report(spark, SF, output_dir=out)
    assert_same(first, duck, load("dme_fulfillment_report"))
    again = FF.dme_fulfillment_report(spark, SF, output_dir=out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))


def test_details_keep_every_order_rollup_row(spark):
    orders = FF.patient_order_rollup(spark, SF)
    assert FF.fulfillment_details(spark, SF).count() == orders.count()
