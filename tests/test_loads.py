import datetime as dt

import pytest
from conftest import ODD, SF, assert_same

from carelens.plans import billing, loads
from carelens.plans.sql import load

CASES = [(billing, "claim_duplicate_check", True), (billing, "billing_lag_profile", False),
         (loads, "order_log_clean_load", True), (loads, "current_staged_orders", True),
         (loads, "apply_crosswalk_changes", True)]


@pytest.mark.parametrize("folder", [SF, ODD])
@pytest.mark.parametrize("module,name,writes", CASES)
def test_matches_reference_sql(spark, duck, duck_odd, tmp_path, folder, module, name, writes):
    kwargs = {"output_dir": str(tmp_path / name)} if writes else {}
    con = duck if folder == SF else duck_odd
    assert_same(getattr(module, name)(spark, folder, **kwargs), con, load(name))


def test_clean_load_rerun_is_stable(spark, tmp_path):
    out = str(tmp_path / "clean")
    first = sorted(map(tuple, loads.order_log_clean_load(spark, ODD, output_dir=out).collect()), key=repr)
    again = sorted(map(tuple, loads.order_log_clean_load(spark, ODD, output_dir=out).collect()), key=repr)
    assert first == again


def test_quarantine_holds_every_extra_copy(spark, tmp_path):
    out = str(tmp_path / "dups")
    groups = billing.claim_duplicate_check(spark, ODD, output_dir=out)
    extra = spark.read.parquet(f"{out}/quarantine_txn_ids")
    expected = groups.agg({"copies": "sum"}).collect()[0][0] - groups.count()
    assert extra.count() == expected


def test_new_mappings_get_the_defaults_of_columns_they_lack(spark, tmp_path):
    # made-up mappings: one names no state or date, one is switched off
    changes = spark.createDataFrame([("s1", 1, "Manual", True), ("s2", 2, "Manual", False), ("s3", 3, "Manual", None)],
                                    "source_patient_id string, billing_patient_id long, match_method string, active boolean")
    loaded = dt.datetime(2026, 5, 1, 9)

    def added(rows):
        found = loads.apply_crosswalk_changes(spark, ODD, str(tmp_path), changes=rows, loaded_at=loaded)
        return {r.source_patient_id: r.last_updated for r in found.where("source_patient_id like 's_'").collect()}

    assert added(changes.drop("active")) == {"s1": loaded, "s2": loaded, "s3": loaded}
    assert "s1" in added(changes) and "s2" not in added(changes)
    with pytest.raises(ValueError, match="nickname"):
        added(changes.withColumn("nickname", changes["match_method"]))
