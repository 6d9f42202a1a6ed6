import pytest
from conftest import ODD, SF, assert_same

from carelens.plans import codes as C
from carelens.plans.sql import load

NAMES = ["code_inventory", "excluded_code_volume", "supply_code_confidence", "mobility_code_breakdown",
         "code_expansion_impact", "governed_code_filter", "code_priorities"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, duck, name):
    assert_same(getattr(C, name)(spark, SF), duck, load(name))


@pytest.mark.parametrize("name", ["code_inventory", "governed_code_filter"])
def test_odd_tables(spark, duck_odd, name):
    assert_same(getattr(C, name)(spark, ODD), duck_odd, load(name))


def test_approx_counts_within_tolerance(spark, duck):
    exact = {r[0]: r[1:] for r in duck.execute("""
        SELECT pr.procedure_code, count(*), count(DISTINCT d.patient_number), count(DISTINCT l.facility)
        FROM claim_txn c LEFT JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
        LEFT JOIN dim_patient d ON d.patient_key = c.patient_key
        LEFT JOIN dim_location l ON l.location_key = c.location_key
        WHERE c.claim_id IS NOT NULL GROUP BY 1""").fetchall()}
    got = {r.procedure_code: r for r in C.approx_code_patient_counts(spark, SF).collect()}
    assert set(got) == set(exact)
    for code, (n, patients, facilities) in exact.items():
        r = got[code]
        assert r.claim_count == n
        for est, true in ((r.approx_patients, patients), (r.approx_facilities, facilities)):
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true)
