import math

import pytest
from builder import d, dec, write_tables
from conftest import ODD, SF, duck_for
from pyspark.sql import functions as F

from carelens.plans import identity as I
from carelens.plans.sql import load


@pytest.fixture(scope="module")
def namesakes(spark, tmp_path_factory):
    """Made-up people, most of them born on one day, with repeated, similar and missing names and numbers."""
    names = ["Hale", "Hall", "Halle", "Holm", "Hume", "Haleigh", None]

    def person(k: int, side: str) -> dict:
        last = names[k % 7]
        return {"first_name": "Ann" if k % 3 else "Anna", "last_name": last if last in ("Hume", None) else last + side,
                "dob": None if k % 11 == 0 else d("1900-01-01") if k % 5 else d("1980-06-01"),
                "ssn": f"made-up {k}" if k % 13 == 0 else None}

    return write_tables(
        spark, tmp_path_factory.mktemp("namesakes"),
        patient=[{"patient_id": k, "mrn": f"M{k % 150}" if k % 4 == 0 else None, **person(k, "")} for k in range(400)],
        dim_patient=[{"patient_key": 1000 + k, "patient_number": f"M{k}" if k % 3 == 0 else None, **person(k, "s")}
                     for k in range(300)])


def test_a_task_matches_no_more_patients_when_there_are_more(spark, namesakes, monkeypatch):
    largest, store = [], I.materialize

    def measured(rows, label):
        largest.append(rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return store(rows, label)

    monkeypatch.setattr(I, "materialize", measured)
    monkeypatch.setattr(I, "TASK_ROWS", 50)
    I.resolve(*(spark.read.parquet(f"{namesakes}/{t}.parquet") for t in ("patient", "dim_patient")))
    assert largest and max(largest) <= 2 * 50


def _components(con):
    """Brute-force union-find over the same edges."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb

    for sid, bid in con.execute("SELECT source_patient_id, billing_patient_id FROM patient_xwalk "
                                "WHERE active AND billing_patient_id IS NOT NULL").fetchall():
        try:
            n = int(sid.strip())
        except (ValueError, AttributeError):
            continue
        union(("source", n), ("billing", bid))
    groups = {}
    for pid, key in con.execute("SELECT person_id, patient_key FROM dim_patient WHERE person_id IS NOT NULL").fetchall():
        groups.setdefault(pid, []).append(key)
    for keys in groups.values():
        if len(keys) > 1:
            for k in keys[1:]:
                union(("billing", keys[0]), ("billing", k))
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = set()
    for nodes in comps.values():
        cid = min(i for t, i in nodes if t == "billing")
        nb = sum(1 for t, _ in nodes if t == "billing")
        for t, i in nodes:
            out.add((t, i, cid, len(nodes), nb))
    return out


@pytest.mark.parametrize("folder", [SF, ODD])
def test_clusters_match_union_find(spark, folder):
    got = {tuple(r) for r in I.patient_identity_clusters(spark, folder).collect()}
    assert got == _components(duck_for(folder))


def test_linkage_weights_favor_agreement(spark):
    rows = {r.field: r for r in I.record_linkage_weights(spark, SF).collect()}
    assert set(rows) == {"first_name", "last_name", "dob", "phone"}
    for r in rows.values():
        assert 0 <= r.u_prob < r.m_prob <= 1
        assert r.agree_weight > 0


def test_linkage_weights_by_hand(spark, tmp_path):
    # made-up people; the last two links were chosen because the names agree, so they teach nothing
    source, billing = ["Ash", "Ash", "Birk", "Cole", "Dorn", "Dorn"], ["Ash", "Ash", "Birk", "Xue", "Dorn", "Dorn"]
    methods = ["Exact_MRN", "Exact_MRN", "SSN", "SSN", "DOB_Name", "DOB_Name"]
    folder = write_tables(
        spark, tmp_path / "t",
        patient=[{"patient_id": k, "last_name": n} for k, n in enumerate(source)],
        dim_patient=[{"patient_key": k, "last_name": n} for k, n in enumerate(billing)],
        patient_xwalk=[{"source_patient_id": str(k), "billing_patient_id": k, "match_method": m, "active": True,
                        "match_confidence": dec("0.90")} for k, m in enumerate(methods)])
    row = next(r for r in I.record_linkage_weights(spark, folder).collect() if r.field == "last_name")
    assert (row.pairs, row.m_prob, row.u_prob) == (4, 0.75, 9 / 36)
    assert row.agree_weight == pytest.approx(math.log2(3)) and row.disagree_weight == pytest.approx(math.log2(1 / 3))


def test_phone_weight_ignores_formats_and_fillers(spark, tmp_path):
    # made-up numbers: two links agree in another format, one differs, and one is the filler on both sides
    source = ["555-010-0001", "(555) 010-0002", "5550100003", "000-000-0000", None]
    billing = ["5550100001", "555-010-0002", "555-010-0009", "0000000000", "555-010-0005"]
    folder = write_tables(
        spark, tmp_path / "t", patient=[{"patient_id": k, "preferred_phone_number": n} for k, n in enumerate(source)],
        dim_patient=[{"patient_key": k} for k in range(5)],
        patient_phone=[{"patient_key": k, "phone_number": n} for k, n in enumerate(billing)],
        patient_xwalk=[{"source_patient_id": str(k), "billing_patient_id": k, "match_method": "SSN", "active": True,
                        "match_confidence": dec("0.90")} for k in range(5)])
    row = next(r for r in I.record_linkage_weights(spark, folder).collect() if r.field == "phone")
    assert (row.pairs, row.m_prob, row.u_prob) == (3, pytest.approx(2 / 3), pytest.approx(2 / 12))
    assert row.agree_weight == pytest.approx(2)
