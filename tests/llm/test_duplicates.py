import math
from itertools import combinations

import numpy as np
import pytest
from builders import changed, documents, prose

from carelens.llm import minhash, vectors
from carelens.llm.components import star_components
from carelens.llm.pairs import block_pairs
from carelens.llm.words import chunks, shingle_sets, word_hashes


def components(n, linked):
    root = list(range(n))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(n):
        for b in range(a):
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return [find(k) for k in range(n)]


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def runs(text, n):
    words = fold(text).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def test_word_hashes_follow_the_words():
    import pyarrow as pa

    texts = pa.array(["One two  ONE\tÉcole", None, "", "two", "école one"])
    (_, _, data, offsets), = chunks(texts)
    words, at = word_hashes(data, offsets)
    assert np.diff(at).tolist() == [4, 0, 0, 1, 2]
    assert words[0] == words[2] == words[6] and words[1] == words[4] and words[3] != words[5]
    assert [len(s) for s in shingle_sets(data, offsets, 2)] == [3, 0, 0, 1, 1]
    assert [c[:2] for c in chunks(texts, max_bytes=3)] == [(0, 1), (1, 4), (4, 5)]


@pytest.fixture(scope="module")
def texts():
    base = [prose(k, 60 + 30 * k) for k in range(8)]
    found = [*base, *(changed(b, e) for b in base for e in (23, 60, 140)), None, "", " \n ", "short", "Short", "a b",
             base[0], base[0].upper(), prose(99, 30_000), changed(prose(99, 30_000), 900)]
    hub = prose(50, 90)  # many copies that resemble the first text more than each other
    return found + [hub] + [" ".join([*hub.split()[:k], "new", *hub.split()[k + 1:]]) for k in range(5, 85, 3)]


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_equal_all_pairs(spark, texts, words):
    sets = [runs(t, words) for t in texts]
    want = components(len(texts), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    got = {r.id: r for r in minhash.near_duplicates(documents(spark, list(enumerate(texts))), words=words).collect()}
    assert [got[k].component_id for k in range(len(texts))] == want
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert [got[k].kept for k in range(len(texts))] == [w == k for k, w in enumerate(want)]


def test_near_duplicates_of_odd_rows(spark):
    text = prose(1, 50)
    docs = documents(spark, [(1, text), (1, text), (2, text)]).unionByName(
        documents(spark, [(3, text)]).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars", "copies",
                                                 "component_id"))
    got = sorted((r.id or 0, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect())
    assert got == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert minhash.near_duplicates(docs.where("false")).count() == 0


def test_linked_sets_equals_set_arithmetic():
    draw = np.random.default_rng(3)
    pool = np.sort(draw.integers(0, 1 << 60, 70, dtype=np.uint64))
    sets = [np.sort(draw.choice(pool, n, replace=False)) for n in draw.integers(50, 70, 30)]
    every = np.ones((30, 30), bool)
    want = [[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for b in sets] for a in sets]
    assert (minhash.linked_sets(sets, sets, every, 80) == np.array(want)).all()


def test_blocks_spare_rows_that_are_joined_already(spark):
    # bucket 1: a large joined group and three strays; 2: two joined groups; 3: few rows; 4: one joined group alone
    rows = [(1, k, 0 if k < 2000 else k) for k in range(2003)] + [(2, 3000 + k, k % 2) for k in range(250)]
    rows += [(3, 4000 + k, k // 2) for k in range(6)] + [(4, 5000 + k, 7) for k in range(500)]
    schema = spark.createDataFrame([], "a long, b long, met long").schema

    def score(_, left, right, same):
        apart = left["joined"][:, None] != right["joined"][None, :]
        i, j = np.nonzero(np.triu(apart, 1) if same else apart)
        met = np.zeros(len(i) + 1, int)
        met[-1] = len(left["id"]) + (0 if same else len(right["id"]))
        return {"a": np.append(left["id"][i], -1), "b": np.append(right["id"][j], -1), "met": met}

    found = block_pairs(spark.createDataFrame(rows, "key long, id long, joined long"), "key", ["id", "joined"], score, schema,
                        block=100, joined="joined").collect()
    pairs = sorted(tuple(sorted((r.a, r.b))) for r in found if r.a >= 0)
    assert pairs == sorted((a, b) for (k, a, x), (q, b, y) in combinations(rows, 2) if k == q and x != y)
    # the 20 blocks of the large group are read once each
    assert sum(r.met for r in found) < 2003 + 20 * 3 + 250 * 4 + 20


def test_star_components(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(50, 60), (60, 50), (60, 60), (70, 70), (90, 80), (85, 90)] + [(None, 3)]
    got = {r.node: r.component for r in star_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), 50: 50, 60: 50, 70: 70, 80: 80, 85: 80, 90: 80}
    assert star_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_vector_duplicates_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((300, 24))
    near = np.concatenate([base[:60] + s * draw.standard_normal((60, 24)) for s in (0.1, 0.3, 0.45, 0.5)])
    x = np.concatenate([base, near, base[:20], base[:5] * 3])
    rows = [(k, v.tolist(), "label") for k, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [math.nan] + [1.0] * 23, [math.inf] + [1.0] * 23, [None] + [1.0] * 23, [1.0]]
    rows += [(1000 + k, v, "label") for k, v in enumerate(odd)] + [(None, x[0].tolist(), "label")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string")
    got = {r.id: r for r in vectors.vector_duplicates(table).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    want = components(len(x), lambda a, b: close[a, b])
    assert [got[k].n_links for k in range(len(x))] == (close.sum(axis=1) - 1).tolist()
    assert [got[k].component_id for k in range(len(x))] == want
    assert all((got[1000 + k].n_links, got[1000 + k].component_id, got[1000 + k].kept) == (0, 1000 + k, True)
               for k in range(len(odd)))
    assert (got[None].n_links, got[None].component_id, got[None].kept) == (0, None, True)
    assert vectors.vector_duplicates(table.where("false")).count() == 0
