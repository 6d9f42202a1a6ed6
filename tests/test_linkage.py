"""Learned patient links against the same model over plainly listed pairs, and on made-up people with known truth."""

import random

import pytest
from builder import d, write_tables
from conftest import ODD, SMALL

from carelens.plans.linkage import FIELDS, probabilistic_patient_links


def field_values(first, last, dob, phone):
    digits = "".join(c for c in phone or "" if c in "0123456789")
    names = [(n or "").strip(" ").upper() or None for n in (first, last)]
    return (*names, dob, digits if digits and digits != "0000000000" else None)


def listed_pairs(people, billing):
    for pid, a in people:
        for key, b in billing:
            agrees = tuple(None if x is None or y is None else int(x == y) for x, y in zip(a, b))
            if agrees[2] or agrees[3]:
                yield pid, key, agrees


def fitted(pairs):
    """Expectation maximisation pair by pair."""
    share, m, u = 0.1, [0.9] * 4, [0.1] * 4

    def chance(agrees):
        a, b = share, 1 - share
        for k, g in enumerate(agrees):
            if g is not None:
                a, b = a * (m[k] if g else 1 - m[k]), b * (u[k] if g else 1 - u[k])
        return a / (a + b)

    while True:
        p = [chance(g) for g in pairs]
        old = [share, *m, *u]
        share = sum(p) / len(p)
        for rates, weights in ((m, p), (u, [1 - x for x in p])):
            for k in range(4):
                known = sum(w for w, g in zip(weights, pairs) if g[k] is not None)
                if known > 0:
                    rates[k] = min(max(sum(w for w, g in zip(weights, pairs) if g[k]) / known, 1e-6), 1 - 1e-6)
        if max(abs(x - y) for x, y in zip(old, [share, *m, *u])) <= 1e-10:
            return chance


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_report_equals_the_model_over_listed_pairs(spark, folder):
    people = [(r[0], field_values(*r[1:])) for r in spark.read.parquet(f"{folder}/patient.parquet").select(
        "patient_id", "first_name", "last_name", "dob", "preferred_phone_number").collect()]
    billing = [(r[0], field_values(*r[1:])) for r in spark.read.parquet(f"{folder}/dim_patient.parquet").join(
        spark.read.parquet(f"{folder}/patient_phone.parquet"), "patient_key", "left").select(
        "patient_key", "first_name", "last_name", "dob", "phone_number").collect()]
    pairs = list(listed_pairs(people, billing))
    chance = fitted([g for _, _, g in pairs])
    want = {(pid, key): (*g, pytest.approx(chance(g), abs=1e-7)) for pid, key, g in pairs if chance(g) >= 0.5}
    found = probabilistic_patient_links(spark, folder).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == want and len(found) == len(want) > 0


def test_made_up_people_are_found_despite_errors_and_a_frequent_birth_date(spark, tmp_path):
    """A third of all people have the same birth date, a filler that says nothing."""
    draw = random.Random(1)
    people, records, phones = [], [], []
    for k in range(900):
        first, last = f"F{draw.randrange(60)}", f"L{draw.randrange(150)}"
        dob = d("1900-01-01") if k % 3 == 0 else d(f"19{draw.randrange(40, 99)}-0{draw.randrange(1, 9)}-1{draw.randrange(9)}")
        phone = f"555010{k:04d}"
        people.append({"patient_id": k, "first_name": first, "last_name": last, "dob": dob, "preferred_phone_number": phone})
        records.append({"patient_key": k, "first_name": first if k % 10 else "Other", "last_name": last.lower(), "dob": dob if k % 11 else None})
        phones.append({"patient_key": k, "phone_number": f"({phone[:3]}) {phone[3:6]}-{phone[6:]}" if k % 7 else None})
    folder = write_tables(spark, tmp_path / "t", patient=people, dim_patient=records, patient_phone=phones)
    found = probabilistic_patient_links(spark, folder).collect()
    right = {r.patient_id for r in found if r.patient_id == r.patient_key}
    assert len(right) > 0.95 * 900 and len(found) - len(right) < 0.05 * 900
    assert all(0.5 <= r.match_probability <= 1 for r in found)


def test_no_candidates(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "t", patient=[{"patient_id": 1, "first_name": "A"}], dim_patient=[{"patient_key": 1, "first_name": "A"}])
    assert probabilistic_patient_links(spark, folder).count() == 0
    assert probabilistic_patient_links(spark, folder).columns == ["patient_id", "patient_key", *(f"{f}_agrees" for f in FIELDS), "match_probability"]
