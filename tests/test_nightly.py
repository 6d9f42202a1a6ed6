"""The nightly run from received orders to fulfillment."""

import pytest
from conftest import ODD, SF, assert_same, duck_for, spark_rows

from carelens.plans.nightly import nightly_fulfillment_run
from carelens.plans.quality import metrics_table
from carelens.plans.sql import load
from carelens.sources.stored import StoredTable


@pytest.mark.parametrize("folder", [SF, ODD])
def test_matches_reference_sql_and_reruns(spark, folder, tmp_path):
    state = str(tmp_path / "run")
    first = nightly_fulfillment_run(spark, folder, state_dir=state)
    assert_same(first, duck_for(folder), load("nightly_fulfillment_run"))
    again = nightly_fulfillment_run(spark, folder, state_dir=state)
    assert spark_rows(again) == spark_rows(first)
    assert StoredTable(spark, f"{state}/result").read().count() == first.count()
    assert metrics_table(spark, folder, f"{state}/quality_metrics").read().count() == 3
    unmapped = spark.read.parquet(f"{state}/crosswalk/exceptions")
    mapped = spark.read.parquet(f"{state}/crosswalk/crosswalk")
    assert unmapped.join(mapped, "source_patient_id").count() == 0
    assert spark.read.parquet(f"{state}/orders/quarantine").where("size(broken_rules) = 0").count() == 0
