import pytest
from builder import AS_OF, d, dec, ts, write_tables
from conftest import ODD, SF, assert_same, duck_for

from carelens.plans import codes, identity, matching, quality
from carelens.plans.sql import load

STORED = ["crosswalk_fulfillment_report", "patient_crosswalk_refresh"]


@pytest.mark.parametrize("folder", [SF, ODD])
@pytest.mark.parametrize("module,name", [(codes, "excluded_volume_by_category"), (matching, "fill_rate_maturity"),
                                         (quality, STORED[0]), (identity, STORED[1])])
def test_matches_reference_sql(spark, tmp_path, folder, module, name):
    stored = {"output_dir": str(tmp_path)} if name in STORED else {}
    assert_same(getattr(module, name)(spark, folder, **stored), duck_for(folder), load(name))


def test_fill_rate_rises_with_postings(spark, tmp_path):
    # made-up orders: posted in the order month, two months later, never
    orders = [{"order_number": k, "patient_id": k, "facility_id": 1, "order_type": "DMEPOS", "order_date": "2023-11-20"}
              for k in (1, 2, 3)]
    claims = [(1, "2023-11-30T23:59:00"), (2, "2024-01-01T00:00:00"), (3, None)]
    folder = write_tables(
        spark, tmp_path / "t", order_log=orders, patient=[{"patient_id": k, "mrn": f"m{k}"} for k in (1, 2, 3)],
        facility=[{"facility_id": 1, "facility_state": "OH"}], dim_location=[{"location_key": 1, "state": "OH"}],
        dim_patient=[{"patient_key": k, "patient_number": f"m{k}"} for k in (1, 2, 3)],
        dim_procedure=[{"procedure_key": 1, "procedure_code": "E0100"}],
        claim_txn=[{"txn_id": k, "claim_id": k, "patient_key": k, "location_key": 1, "procedure_key": 1,
                    "service_date": d("2023-11-25"), "posted_at": at and ts(at)} for k, at in claims])
    rows = matching.fill_rate_maturity(spark, folder, AS_OF).orderBy("age").collect()
    assert [(r.age, str(r.snapshot_day), r.orders, r.filled) for r in rows] == [
        (0, "2023-11-30", 3, 1), (1, "2023-12-31", 3, 1), (2, "2024-01-31", 3, 2), (3, "2024-02-29", 3, 2)]


def test_rejected_mappings_do_not_return(spark, tmp_path):
    # made-up people; patient 1 is mapped, 2 was rejected, 3 is new, 4 pointed to a billing patient that vanished
    mapping = lambda source, billing, active: {
        "source_patient_id": str(source), "billing_patient_id": billing, "active": active, "match_method": "Manual",
        "match_confidence": dec("1.00"), "last_updated": ts("2024-01-01T00:00:00")}
    people = [{"patient_id": k, "mrn": f"m{k}"} for k in (1, 2, 3, 4)]
    tables = {"patient": people, "dim_patient": [{"patient_key": 10 + k, "patient_number": f"m{k}"} for k in (1, 2, 3)]}
    history = [mapping(1, 11, True), mapping(2, 12, False), mapping(4, 14, True)]
    folder = write_tables(spark, tmp_path / "a", **tables, patient_xwalk=history)
    rows = identity.patient_crosswalk_refresh(spark, folder, AS_OF, str(tmp_path / "out")).collect()
    assert {(r.source_patient_id, r.billing_patient_id, r.origin) for r in rows} == {("1", 11, "kept"), ("3", 13, "added")}
    left = spark.read.parquet(str(tmp_path / "out" / "exceptions")).collect()
    assert {r.source_patient_id for r in left} == {"2", "4"}
    again = write_tables(spark, tmp_path / "b", **tables, patient_xwalk=[*history, mapping(3, 13, True)])
    rows = identity.patient_crosswalk_refresh(spark, again, AS_OF, str(tmp_path / "out2")).collect()
    assert {r.origin for r in rows} == {"kept"}


def test_report_names_what_hides_a_claim(spark, tmp_path):
    # made-up orders: one with a claim, then one for each gap
    order = lambda k, patient="p", facility="f", code="E1": {
        "order_id": k, "patient_id": patient, "facility_id": facility, "code": code, "order_date": ts("2023-03-01T00:00:00"),
        "load_date": ts("2023-03-02T00:00:00")}
    folder = write_tables(
        spark, tmp_path / "t",
        staged_orders=[order("claimed"), order("patient", patient="x"), order("facility", facility="x"),
                       order("code", code="E9"), order("no_claim", patient="q")],
        patient_xwalk=[{"source_patient_id": p, "billing_patient_id": k, "match_confidence": dec("1.00")}
                       for k, p in enumerate("pq")],
        facility_xwalk=[{"source_facility_id": "f", "billing_facility_id": 1}],
        code_ref=[{"code": "E1", "include_in_analysis": True}], dim_procedure=[{"procedure_key": 1, "procedure_code": "E1"}],
        claim_txn=[{"txn_id": k, "patient_key": 0, "location_key": 1, "procedure_key": 1, "service_date": d(day),
                    "line_status": "Paid"} for k, day in ((7, "2023-03-09"), (8, "2023-03-05"), (9, "2023-12-01"))])
    rows = {r.order_id: r for r in quality.crosswalk_fulfillment_report(spark, folder, AS_OF, str(tmp_path / "out")).collect()}
    assert (rows["claimed"].lines, rows["claimed"].txn_id, rows["claimed"].status, rows["claimed"].gap) == (2, 8, "filled", None)
    assert all((r.gap, r.status) == (k, "not_filled") for k, r in rows.items() if k != "claimed") and len(rows) == 5
