"""Hand-built cases for the semantics that change numbers without raising errors."""

import datetime as dt

import pytest
from builder import AS_OF, d, dec, ts, write_tables

from carelens.plans import codes, fulfillment, matching, quality

FAC = [{"facility_id": 1, "name": "North Clinic", "facility_state": "MD"}]
LOC = [{"location_key": 10, "facility": "North Clinic", "state": "MD", "region": "R1", "region_active": 1,
        "practice": "P1", "practice_active": 1, "company": "C1"}]
PROC = [{"procedure_key": 1, "procedure_code": "E0601", "procedure_description": "CPAP DEVICE"},
        {"procedure_key": 2, "procedure_code": "L0650", "procedure_description": "BACK BRACE"}]


def patients(*ids):
    return [{"patient_id": i, "mrn": f"M{i:09d}", "first_name": "Ann", "last_name": f"Lee{i}"} for i in ids]


def billing(*ids):
    return [{"patient_key": i, "person_id": i, "patient_number": f"M{i:09d}", "is_deceased": "Not Deceased",
             "source_system": "S", "source_system_key": 1} for i in ids]


def order(n, pid, day, fid=1):
    return {"order_number": n, "patient_id": pid, "facility_id": fid, "order_type": "DMEPOS",
            "provider_name": "Dr A", "order_date": f"{day} 09:30:00"}


def claim(txn, key, day, proc=1, loc=10, status="Paid", claim_id="C"):
    return {"txn_id": txn, "claim_id": f"{claim_id}{txn}", "patient_key": key, "location_key": loc,
            "procedure_key": proc, "service_date": d(day), "posted_at": ts(f"{day} 10:00:00"), "line_status": status}


def plus(day, n):
    return (d(day) + dt.timedelta(days=n)).isoformat()


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "src"


def test_null_link_keys_collapse_to_one_unfilled_row(spark, folder):
    src = write_tables(spark, folder, order_log=[order(1, 1, "2024-01-10"), order(2, 2, "2024-01-11")],
                       patient=[{"patient_id": 1, "mrn": None}, {"patient_id": 2, "mrn": None}], facility=FAC)
    rows = fulfillment.fulfillment_details(spark, src, AS_OF).collect()
    assert len(rows) == 1 and rows[0].cpt_product is None and rows[0].order_number == 2


def test_cutoff_day_excludes_orders_but_keeps_claims(spark, folder):
    src = write_tables(spark, folder, order_log=[order(1, 1, "2023-03-15")], patient=patients(1), facility=FAC,
                       claim_txn=[claim(1, 1, "2023-03-15")], dim_patient=billing(1), dim_location=LOC,
                       dim_procedure=PROC)
    assert fulfillment.patient_order_rollup(spark, src, AS_OF).count() == 0
    assert fulfillment.patient_claim_rollup(spark, src, AS_OF).count() == 1


def test_claim_rollup_takes_alphabetical_code_and_latest_claim_the_real_one(spark, folder):
    src = write_tables(spark, folder, claim_txn=[claim(1, 1, "2024-01-05", proc=2), claim(2, 1, "2024-02-05", proc=1)],
                       dim_patient=billing(1), dim_location=LOC, dim_procedure=PROC)
    assert fulfillment.patient_claim_rollup(spark, src, AS_OF).first().latest_procedure_code == "L0650"
    assert fulfillment.latest_claim_per_patient(spark, src, AS_OF).first().latest_code == "E0601"


def test_pairs_fan_out_but_orders_count_once(spark, folder):
    day = "2024-01-01"
    src = write_tables(spark, folder, order_log=[order(1, 1, day), order(2, 2, day)], patient=patients(1, 2),
                       facility=FAC, claim_txn=[claim(1, 1, plus(day, 10)), claim(2, 1, plus(day, 20)),
                                                claim(3, 1, plus(day, 41))],
                       dim_patient=billing(1, 2), dim_location=LOC, dim_procedure=PROC)
    s = matching.match_summary(spark, src, AS_OF).first()
    assert (s.total_orders, s.matched_orders, s.match_rate_pct, s.avg_days_to_claim) == (4, 3, 75.0, 23)
    assert s.median_days_to_claim == 20.0 and s.p90_days_to_claim == pytest.approx(36.8)
    c = matching.match_rate_check(spark, src, AS_OF).first()
    assert (c.total_orders, c.matched_orders, c.match_rate) == (2, 1, 50.0)
    first = {r.order_number: r.days_to_claim for r in matching.first_claim_match(spark, src, AS_OF).collect()}
    assert first == {1: 10, 2: None}


def test_window_edges(spark, folder):
    day = "2023-10-01"
    claims = [claim(i, 1, plus(day, n)) for i, n in enumerate([-1, 0, 90, 91, 180, 181], start=1)]
    src = write_tables(spark, folder, order_log=[order(1, 1, day)], patient=patients(1), facility=FAC,
                       claim_txn=claims, dim_patient=billing(1), dim_location=LOC, dim_procedure=PROC)
    w = matching.match_windows(spark, src, AS_OF).first()
    assert (w.total_orders, w.within_90, w.within_91_180, w.within_180, w.before_order) == (6, 2, 2, 4, 1)
    assert matching.match_summary(spark, src, AS_OF).first().matched_orders == 4


def test_denied_claim_fills_the_report_but_status_says_denied(spark, folder):
    day = "2024-01-10"
    src = write_tables(spark, folder, order_log=[order(1, 1, day)], patient=patients(1), facility=FAC,
                       claim_txn=[claim(1, 1, plus(day, 5), status="Denied")], dim_patient=billing(1),
                       dim_location=LOC, dim_procedure=PROC)
    assert fulfillment.fulfillment_summary(spark, src, AS_OF).first().dme_filled == 1
    assert matching.fulfillment_status(spark, src, AS_OF).first().status == "denied"


def test_excluded_share_is_taken_after_the_volume_filter(spark, folder):
    proc = [{"procedure_key": 1, "procedure_code": "A7030", "procedure_description": "CPAP MASK"},
            {"procedure_key": 2, "procedure_code": "K0001", "procedure_description": "WHEELCHAIR"},
            {"procedure_key": 3, "procedure_code": "B4034", "procedure_description": "FEEDING KIT"}]
    claims, t = [], 0
    for key, n in ((1, 30), (2, 10), (3, 9)):
        for _ in range(n):
            t += 1
            claims.append(claim(t, 1, "2024-02-01", proc=key))
    src = write_tables(spark, folder, claim_txn=claims, dim_patient=billing(1), dim_location=LOC,
                       dim_procedure=proc)
    rows = {r.procedure_code: r for r in codes.excluded_code_volume(spark, src, AS_OF).collect()}
    assert set(rows) == {"A7030", "K0001"}
    assert rows["A7030"].pct_of_excluded_volume == 75.0 and rows["K0001"].pct_of_excluded_volume == 25.0
    assert rows["A7030"].dme_category == "Sleep Equipment"
    kept = {r.procedure_code for r in codes.mobility_code_breakdown(spark, src, AS_OF, min_claims=10).collect()}
    assert kept == {"K0001"}


def test_score_threshold_edges(spark, folder):
    staged = [{"order_id": o, "patient_id": p, "facility_id": "1", "code": "E0601", "order_date": ts("2024-01-01 00:00:00")}
              for o, p in (("O1", "1"), ("O2", "2"), ("O3", "3"))]
    xw = [{"source_patient_id": "1", "billing_patient_id": 1, "match_confidence": dec("0.25"), "active": True},
          {"source_patient_id": "2", "billing_patient_id": 2, "match_confidence": dec("0.24"), "active": True},
          {"source_patient_id": "3", "billing_patient_id": 3, "match_confidence": dec("1.00"), "active": True}]
    fx = [{"source_facility_id": "1", "billing_facility_id": 10, "active": True}]
    ref = [{"code": "E0601", "include_in_analysis": True, "effective_date": d("2020-01-01")}]
    claims = [claim(1, 1, "2024-01-10"), claim(2, 2, "2024-01-10"), claim(3, 3, "2025-01-10")]
    src = write_tables(spark, folder, staged_orders=staged, patient_xwalk=xw, facility_xwalk=fx, code_ref=ref,
                       claim_txn=claims, dim_procedure=PROC)
    got = {r.order_id: (r.code_match, r.timing_match, str(r.score)) for r in quality.scored_matches(spark, src).collect()}
    assert got == {"O1": (1, 1, "0.700"), "O3": (1, 0, "0.700")}


def test_duplicate_mapping_counts_patients_with_two_active_rows(spark, folder, tmp_path):
    xw = [{"source_patient_id": "1", "billing_patient_id": 1, "active": True},
          {"source_patient_id": "1", "billing_patient_id": 2, "active": True},
          {"source_patient_id": "2", "billing_patient_id": 3, "active": True},
          {"source_patient_id": "2", "billing_patient_id": 4, "active": False}]
    src = write_tables(spark, folder, patient_xwalk=xw)
    r = quality.duplicate_crosswalk_check(spark, src, AS_OF, output_dir=str(tmp_path / "t")).first()
    assert (r.result, r.error_count) == ("FAIL", 1)


def test_empty_input_gives_zero_counts_and_null_rates(spark, folder):
    src = write_tables(spark, folder, facility=FAC, dim_location=LOC, dim_procedure=PROC)
    s = matching.match_summary(spark, src, AS_OF).first()
    assert (s.total_orders, s.matched_orders, s.match_rate_pct, s.median_days_to_claim) == (0, 0, None, None)
    assert matching.latency_distribution(spark, src, AS_OF).first().rate_0_90_pct is None
