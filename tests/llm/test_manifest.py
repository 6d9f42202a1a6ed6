import hashlib
import zlib

import pytest
from conftest import ODD, SMALL
from pyspark.sql import functions as F

from carelens.llm import queries
from carelens.llm.manifest import fold, merkle_manifest, record_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def part(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """Root, and for every node the siblings on its way to it, as pairs of left and right ones."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, k in zip(proofs, place):
            run = nodes[k // 16 * 16:k // 16 * 16 + 16]
            proof.append((run[:k % 16], run[k % 16 + 1:]))
        nodes = [sha(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
        place = [k // 16 for k in place]
    return nodes[0], proofs


def manifest(leaves):
    """Plain trees over (source, id, leaf): id, leaf, subroot, root and proof of every row."""
    sources = sorted({s for s, _, _ in leaves}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(((i, d) for t, i, d in leaves if t == s), key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
             for s in sources}
    climbed = {s: climb([d for _, d in rows]) for s, rows in trees.items()}
    root, above = climb([climbed[s][0] for s in sources])
    for s, rest in zip(sources, above):
        for (i, leaf), proof in zip(trees[s], climbed[s][1]):
            siblings = [x for left, right in proof + rest for x in left + right]
            yield i, leaf, climbed[s][0], root, sha(*siblings), proof + rest


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_report_equals_plain_trees(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    texts = {d.doc_id: d.text for d in docs}
    want = {r[:5] for r in manifest([(d.source, d.doc_id, sha(*map(part, d))) for d in docs])}
    found = queries.dataset_manifest(spark, folder).collect()
    assert len(found) == len(docs) and {tuple(r)[:5] for r in found} == want
    for row in found:
        text = texts[row.doc_id]
        altered = zlib.crc32(str(row.doc_id).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in text or "")
        assert row.verified == (not altered) == (row.folded_root == row.root)


def test_trees_of_several_blocks_and_odd_rows(spark):
    """One source needs a second step of blocks; others have a single row, equal ids or no name."""
    rows = [("big", k, f"t{k}") for k in range(4098)] + [("one", 5, "x"), (None, None, None), (None, None, "y"), (None, 3, "")]
    rows += [("same", 1, "z")] * 40 + [(f"s{k}", k, "few") for k in range(30)]
    docs = spark.createDataFrame([(*r, "a", 1) for r in rows], "source string, key long, text string, leaf string, at int")
    leaf = record_digest(F.col("key"), F.col("text"))
    claimed = F.when(F.col("text") == "t77", F.lit("0" * 64)).otherwise(leaf)
    found = merkle_manifest(docs.repartition(5), "key", "source", leaf, claimed, with_proofs=True).collect()
    want = sorted((r[:5] for r in manifest([(s, k, sha(part(k), part(t))) for s, k, t in rows])), key=repr)
    assert sorted((tuple(r)[:5] for r in found), key=repr) == want
    assert [r.id for r in found if not r.verified] == [77]
    assert all(fold(r.leaf, r.proof) == r.root for r in found)


def test_single_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([("s", 1, "only")], "source string, id long, text string")
    row, = merkle_manifest(docs, "id", "source", record_digest(F.col("text"))).collect()
    assert row.root == row.subroot == row.leaf == sha("4:only") and row.proof_sha256 == sha() and row.verified
    assert merkle_manifest(docs.limit(0), "id", "source", record_digest(F.col("text"))).count() == 0
