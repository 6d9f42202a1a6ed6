import hashlib
from collections import defaultdict

import pytest
from builders import prose
from conftest import ODD, SMALL

from carelens.llm import queries
from carelens.llm.exact_copies import exact_copies, frequent_values


def digest(text):
    return hashlib.sha256("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode()).hexdigest()


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_report_equals_a_plain_grouping(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[digest(text)].append(doc_id)
    want = sorted((i, max(groups[d]), len(groups[d]), i == max(groups[d]), d) for i, d in ((i, digest(t)) for i, t in docs))
    assert sorted(map(tuple, queries.exact_duplicate_documents(spark, folder).collect())) == want


def test_frequent_texts_and_odd_rows(spark):
    """A third of the rows share one text, another third has no text, and few counters are kept."""
    texts = [(k, ("Same É" if k % 2 else "same É") if k % 3 == 0 else None if k % 3 == 1 else prose(k, 3)) for k in range(900)]
    texts += [(None, "same É"), (None, "only here"), (None, "only here"), (7, "twice"), (7, "TWICE"), (8, "long " * 200_000)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts],
                                 "doc_id long, text string, digest string, row int").repartition(7)
    found = exact_copies(docs, counters=16).collect()
    assert len(found) == len(texts)
    groups = defaultdict(list)
    for k, text in texts:
        groups[digest(text)].append(k)
    kept = defaultdict(int)
    for row in found:
        own = groups[row.digest]
        assert row.group_size == len(own)
        assert row.keep_id == max((k for k in own if k is not None), default=None)
        kept[row.digest] += row.kept
        assert not row.kept or row.id == row.keep_id
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    assert exact_copies(docs.limit(0)).count() == 0


def test_counters_name_every_frequent_value(spark):
    values = ["a"] * 3000 + ["b"] * 1500 + [f"v{k}" for k in range(9000)]
    rows = spark.createDataFrame([(v,) for v in values], "v string").repartition(9)
    found = [r.v for r in frequent_values(rows, "v", 64).collect()]
    assert {"a", "b"} <= set(found) and len(found) == len(set(found)) <= 64
