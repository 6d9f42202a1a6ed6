import re

import numpy as np
import pytest
from builders import changed, documents, prose
from pyspark.sql import functions as F

from carelens.llm import decontamination, licenses, secrets, separators, toxicity, url_filter

# every credential below is made up for the tests
KEY, HEX = "AKIA" + "Z7" * 8, "0f" * 20
LONG = "x9Kd82mQpL0vTz51RrWq77"


def test_certain_secrets():
    text = f"é password: 'abcd1234' token=short {KEY} AKIA12 {HEX} API_KEY = {LONG} secret: token: abcdefgh"
    found = secrets.find_secrets(text)
    assert [(k, text[s:e]) for k, s, e in found] == [
        ("assign", "password: 'abcd1234"), ("access", KEY), ("hex", HEX), ("assign", f"API_KEY = {LONG}")]
    assert secrets.find_secrets(None) == secrets.find_secrets("") == []


def test_weak_parts_need_a_completing_part_in_scope():
    alone = [LONG, "user=mary.ann", "db://10.0.0.7:5432/main", "10.0.0.7"]
    assert all(secrets.find_secrets(t) == [] for t in alone)
    assert secrets.find_secrets("user=mary.ann at 10.0.0.7") == []
    pair = f"user=mary.ann {LONG}"
    assert [k for k, _, _ in secrets.find_secrets(pair)] == ["account", "random"]
    assert secrets.find_secrets(f"user=mary.ann {'word ' * 60} {LONG}") == []
    assert [k for k, _, _ in secrets.find_secrets(f"password=abcd12345 on 10.0.0.7 {'word ' * 60} 10.0.0.8")] == ["assign", "server"]


def test_random_strings_with_few_digits():
    # made-up keys: no digit, one digit, and base64 with one digit beside its access id
    for key in ("xQKdWmbpLvTzRrWqhGsN", "kqzvwmbplctxr7hgsnyd", "wJalrXUtnFEMI/KpMDENG/bPxRfiCYzEXAMPLEKe"):
        assert secrets.find_secrets(key) == []
        for other in ("user=mary.ann", "10.0.0.7", KEY):
            assert ("random", len(other) + 1, len(other) + 1 + len(key)) in secrets.find_secrets(f"{other} {key}")
    assert secrets.find_secrets("user=mary.ann uncharacteristically-well-behaved") == []


def test_addresses_do_not_complete_their_own_paths():
    assert secrets.find_secrets("see https://pages.example/wiki/Some_Long_Article_Name and https://a.example/List_of_7_Great-Books") == []
    # a made-up token in a webhook's address
    assert [k for k, _, _ in secrets.find_secrets("https://hooks.example/services/xQKdWmbpLvTzRrWqhGsN")] == ["server", "random"]


def test_ordinary_code_and_documentation_hold_no_secrets():
    texts = ["See https://docs.example/guide for AbstractSingletonProxyFactoryBean",
             "from https://git.example/team/tool/blob/main/README.md import getApplicationContextOrDefault2  # user: mary.ann",
             "class HttpServletRequestWrapperTest2 extends AbstractIntegrationTestCase  // login: see 10.0.0.7",
             "src/main/java/org/example/UserAccountServiceImplementation.java user = currentAuthenticatedPrincipal()",
             "account: MAX_CONNECTION_POOL_SIZE_V2 and https://a.example/How_To_Write_A_Good_Commit_Message"]
    assert [secrets.find_secrets(t) for t in texts] == [[]] * len(texts)
    # made-up keys beside addresses that one logs in to
    for address in ("https://mary@db.example/", "http://db.example:8443/x", "url = https://db.example/x", "db://db.example/x"):
        assert {k for k, _, _ in secrets.find_secrets(f"{address} xQKdWmbpLvTzRrWqhGsN")} == {"server", "random"}


def test_random_keys_are_hardly_ever_taken_for_names():
    draw = np.random.default_rng(6)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    keys = ["".join(draw.choice(letters, n)) for n in (20, 32, 40) for _ in range(300)]  # made up
    missed = [k for k in keys if not any(kind == "random" for kind, _, _ in secrets.find_secrets(f"user=mary.ann {k}"))]
    assert len(missed) < 0.03 * len(keys)


def test_linking_against_all_pairs():
    draw = np.random.default_rng(4)
    for _ in range(200):
        parts = [(secrets.KINDS[draw.integers(6)], s := int(draw.integers(400)), s + int(draw.integers(1, 150))) for _ in range(9)]
        certain, weak = ([p for p in parts if (p[0] in secrets.BASE_KINDS) == base] for base in (True, False))
        free = [w for w in weak if not any(c[1] < w[2] and w[1] < c[2] for c in certain)]
        near = [w for w in free if any(secrets.ROLE[o[0]] in secrets.COMPLETED_BY[secrets.ROLE[w[0]]]
                                       and o[2] >= w[1] - 30 and o[1] <= w[2] + 30 for o in certain + free)]
        assert sorted(secrets.link_parts(certain, weak, 30)) == sorted(near)


def test_secret_spans_of_rows(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, f"{'a b ' * 50_000}{KEY}")])
    got = {r.doc_id: r.spans for r in docs.select("doc_id", secrets.span_list(secrets.secret_spans(F.col("text"))).alias("spans")).collect()}
    assert got == {1: "", 2: "", 3: f"access:200000:{200000 + len(KEY)}"}


def test_phrases_repeated_in_a_very_long_text():
    compiled = [licenses.compile_template(*t) for t in licenses.PHRASES.items()]
    found = licenses.scan_licenses("cc by nc, " * 300_000, compiled, [])
    assert found["n_words"] == 900_000 and found["places"] == list(range(0, 900_000, 3))


def test_license_phrases_and_templates(spark):
    texts = ["Under the MIT-License. under the mit license", "Licensed under the Apache License, Version 2.0 (the \"License\")",
             "CC BY-NC 4.0", "under the terms of the GNU General Public License, version 3", "under the GNU Public License version 3",
             "Copyright (c) 2020 Jane Doe and friends. All rights reserved", None, "", "mit license"]
    got = {r.doc_id: r.m for r in documents(spark, list(enumerate(texts))).select(
        "doc_id", licenses.license_matches(F.col("text")).alias("m")).collect()}
    assert [(got[k].places, got[k].phrase_labels) for k in range(4)] == [
        ([0, 4], ["mit"]), ([3], ["apache-2"]), ([0], ["cc-by-nc"]), ([], [])]
    assert [got[k].notice_labels for k in range(9)] == [
        ["mit-notice"], ["apache-2-notice"], ["cc-by"], ["gpl"], [], ["all-rights-reserved"], [], [], []]
    assert [got[k].n_words for k in (0, 2, 6, 7)] == [8, 5, 0, 0]
    assert all(0 <= got[k].score < 1 for k in got) and got[8].score == 0


def filled(markup):
    """A licence text made from its template: options dropped, replaceable regions named."""
    return re.sub(r"\{\{\d+\}\}", "Jane Doe", re.sub(r"\[\[.*?\]\]", "", markup))


def test_whole_licence_texts():
    templates = licenses.license_texts()
    compiled = [licenses.compile_template(*t) for t in templates.items()]
    labels = lambda text: licenses.scan_licenses(text, [], compiled)["notice_labels"]
    assert {"mit-text", "bsd-2-text", "bsd-3-text", "isc-text", "zlib-text", "apache-2-text", "mpl-2-text"} <= set(templates)
    draw = np.random.default_rng(8)
    for label, markup in templates.items():
        text = filled(markup)
        assert labels(f"Copyright 2020 Jane Doe\n\n{text}\n\nint main() {{}}") == [label]
        assert labels(re.sub(r"(?m)^", " * ", text).replace('"', "“")) == [label]
        assert labels(re.sub(r"\[\[|\]\]", "", re.sub(r"\{\{\d+\}\}", "", markup))) == [label]
        words = text.split(" ")
        for at in draw.integers(1, len(words), 20).tolist():
            if "Doe" not in " ".join(words[max(0, at - 2):at + 2]):  # within a name any word may stand
                assert labels(" ".join([*words[:at], "never", *words[at:]])) == []


def test_changed_conditions_leave_only_the_grant(spark):
    mit = filled(licenses.license_texts()["mit-text"])
    texts = [mit, mit.replace("and/or sell copies", "but not sell copies"),
             mit.replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil.\nTHE SOFTWARE IS PROVIDED")]
    got = {r.doc_id: r.m for r in documents(spark, list(enumerate(texts))).select(
        "doc_id", licenses.license_matches(F.col("text")).alias("m")).collect()}
    assert [got[k].notice_labels for k in range(3)] == [["mit-grant", "mit-text"], ["mit-grant"], ["mit-grant"]]
    assert got[0].score > 0.95 > got[1].score


def test_template_automaton():
    t = licenses.compile_template("x", "grant {{2}} use [[and copy]] freely")
    accepts = lambda s: bool(licenses.template_places(licenses.normal_words(s), t))
    assert accepts("Grant use freely") and accepts("grant you all use, and copy freely")
    assert not accepts("grant a b c use freely") and not accepts("grant use and freely") and not accepts("regrant use freely")


def test_toxicity_on_held_out_texts(spark):
    # invented insults mark the toxic texts
    texts = [(k, prose(k, 40 + k % 90) + (f" you {['blorfhead', 'snarkface'][k % 2]}!" if k % 5 == 0 else "")) for k in range(500)]
    docs = documents(spark, texts).withColumn("toxic", (F.col("doc_id") % 5 == 0).cast("int"))
    model = toxicity.train_toxicity(docs.where("doc_id < 350"))
    odd = documents(spark, [(900, None), (901, ""), (902, prose(5, 30_000))]).withColumn("toxic", F.lit(0))
    rows = docs.where("doc_id >= 350").unionByName(odd).select("toxic", model.score(F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.3) == bool(r.toxic) for r in rows]) > 0.98
    assert all(0 <= r.s <= 1 for r in rows)
    for part in (docs.where("false"), docs.where("toxic = 0"), docs.withColumn("toxic", F.lit(None).cast("int"))):
        few = toxicity.train_toxicity(part)
        assert docs.limit(3).select(few.score(F.col("text")).alias("s")).where("s < 0.3").count() == 3


def test_toxicity_that_shows_in_how_often_a_word_returns(spark):
    # every text holds the invented word; toxic ones repeat it
    def text(k):
        words = prose(k, 80).split()
        return " ".join(w + " snarkface" * (i % (8 if k % 4 == 0 else 79) == 0) for i, w in enumerate(words))

    docs = documents(spark, [(k, text(k)) for k in range(400)]).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxicity.train_toxicity(docs.where("doc_id < 300"))
    rows = docs.where("doc_id >= 300").select("toxic", model.score(F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.3) == bool(r.toxic) for r in rows]) > 0.98


def test_benchmark_copies(spark):
    items = [prose(1000 + k, 30 + k) for k in range(6)]
    table = spark.createDataFrame([*enumerate(items), (7, None), (8, "w1 w2"), (9, ""), (0, items[0]), (None, items[1])],
                                  "item_id long, text string")
    words = prose(7, 300).split()
    put = lambda passage, at: " ".join([*words[:at], passage, *words[at:]])
    texts = {1: put(items[0], 0), 2: put(items[1].upper(), 300), 3: put(changed(items[2], 6), 120), 4: " ".join(words),
             5: put(" ".join(items[3].split()[:8]), 50), 6: None, 7: "", 8: put(items[4], 10) + " " + items[5],
             9: prose(8, 40_000) + " " + items[0], 10: items[0]}
    docs = documents(spark, list(texts.items()))
    found = decontamination.benchmark_copies(docs.unionByName(docs.where("doc_id = 10")), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (3, 2), (8, 4), (8, 5), (9, 0), (10, 0)}
    assert len(found) == 7 and all((r.score == 1) == (r.doc_id != 3) for r in found)
    assert decontamination.benchmark_copies(docs.where("false"), table).count() == 0
    assert decontamination.benchmark_copies(docs, table.where("false")).count() == 0


def test_edited_copies_are_found_in_a_corpus_of_any_size(spark):
    """A lower chance acts like more words around: here about 10 ** 13 of them."""
    items = [prose(3000 + k, 16 + k % 40) for k in range(200)]
    table = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    docs = documents(spark, [(k, f"{prose(k, 60)} {changed(item, 4)} {prose(900 + k, 60)}") for k, item in enumerate(items)])
    words = sum(len(r.text.split()) for r in docs.collect())
    right = {(k, k) for k, item in enumerate(items) if len(item.split()) // 4 * 1.5 <= 0.4 * len(item.split())}
    for chance in (1.0, words / 1e13):
        found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_copies(docs, table, chance=chance).collect()}
        assert len(found & right) >= 0.9 * len(right) and len(found - {(k, k) for k in range(200)}) == 0


def test_long_quotes_from_longer_items(spark):
    # few different words, so that no run of them is rare by itself
    item = prose(60, 200, 12).split()
    table = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    part = lambda lo, n: f"{prose(61, 80)} {' '.join(item[lo:lo + n])} {prose(62, 80)}"
    texts = {k: part(lo, 50) for k, lo in enumerate(range(0, 151, 15))} | {100: part(20, 40), 101: part(0, 100)}
    docs = documents(spark, [*texts.items(), (200, prose(63, 60_000, 12)[:9000])])
    found = {r.doc_id: r.score for r in decontamination.benchmark_copies(docs, table).collect()}
    assert set(texts) - {100} <= set(found) and 100 not in found
    assert found[0] == 0.25 and found[101] == 0.5


def test_alignment_against_the_full_table():
    draw = np.random.default_rng(2)
    for _ in range(20):
        a, b = draw.integers(0, 4, draw.integers(1, 15)), draw.integers(0, 4, draw.integers(1, 12))
        h = np.zeros((len(a) + 1, len(b) + 1))
        for i in range(len(a)):
            for j in range(len(b)):
                h[i + 1, j + 1] = max(0, h[i, j] + (1 if a[i] == b[j] else -0.5), h[i, j + 1] - 0.5, h[i + 1, j] - 0.5)
        assert decontamination.align([a, a[:1]], [b, b])[0][0] == pytest.approx(h.max())


def test_separators_round_trip(spark, tmp_path):
    draw = np.random.default_rng(1)
    want, rows = {}, []
    for file in range(4):
        lengths = [0, 0, 2500, *draw.integers(0, 40, 50).tolist(), 7][: 0 if file == 3 else None]
        ids = np.concatenate([np.append(draw.integers(0, 9, n), 9) for n in lengths] or [np.zeros(0)]).astype("<u2")
        ids = ids[:-1] if file == 1 else ids  # the last document isn't closed
        ids.tofile(tmp_path / f"{file}.bin")
        rows += [(file, k, bytearray(ids[at:at + 100].tobytes())) for k, at in enumerate(range(0, len(ids), 100))]
        want |= {(file, k): n for k, n in enumerate(lengths)}
    blocks = spark.createDataFrame([*rows, (0, 10_000, None), (1, 10_000, bytearray())], "file int, block long, tokens binary")
    got = separators.separated_documents(blocks, 9).collect()
    assert {(r.file, r.doc_no): r.n_tokens for r in got} == want and len(got) == len(want)
    assert sum(not r.closed for r in got) == 1
    read = separators.separated_documents(separators.read_token_blocks(spark, str(tmp_path), block_bytes=64), 9).collect()
    name = lambda r: int(re.search(r"(\d)\.bin", r.file)[1])
    assert {(name(r), r.doc_no): (r.start, r.n_tokens) for r in read} == {(r.file, r.doc_no): (r.start, r.n_tokens) for r in got}
    assert separators.separated_documents(blocks.where("false"), 9).count() == 0


def test_token_file_over_two_gigabytes(spark, tmp_path):
    size = (1 << 31) + 10
    with open(tmp_path / "a b.bin", "wb") as f:  # zeros that take no disk, then two separators
        f.seek(size - 6)
        f.write(np.array([9, 1, 9], "<u2").tobytes())
    blocks = separators.read_token_blocks(spark, str(tmp_path))
    assert blocks.rdd.getNumPartitions() > 8
    got = separators.separated_documents(blocks, 9).collect()
    assert sorted((r.doc_no, r.start, r.n_tokens) for r in got) == [(0, 0, size // 2 - 3), (1, size // 2 - 2, 1)]


def test_url_verdicts(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = [(1, "http://a.bad.net/x", None), (2, "https://SUB.Good.net/en/1?q#f", ""), (3, "http://bad.net", ""), (4, None, ""),
             (5, "no scheme", ""), (6, "http://one.org/a/", link("http://two.org/a")), (7, "http://two.org/a", link("http://bad.net/q")),
             (8, "http://ok.org/fr/1", link("http://bad.net/z")), (9, "http://same.org/p?utm_source=x", link("http://ok.org/fr/1")),
             (10, "http://x.org/1", '<META http-equiv="Refresh" content="0; url=/2">'), (11, "http://x.org/2", link("http://a.bad.net/")),
             (1, "http://a.bad.net/x", None)]
    rules = spark.createDataFrame([("net", "/", "block"), ("good.net", "/en/", "allow"), ("org", "/fr/", "allow")],
                                  "host string, path string, action string")
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("verdict", F.lit("x"))
    rows = url_filter.judge_urls(table, rules).collect()
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 12
    assert got[1] == ("a.bad.net", "/x", "net/", "block") and got[2] == ("sub.good.net", "/en/1", "good.net/en/", "allow")
    assert got[3] == ("bad.net", "", None, "allow") and got[4] == got[5] == ("", "", None, "allow")
    assert [got[k][3] for k in (6, 7, 8, 9, 10, 11)] == ["block", "block", "allow", "allow", "block", "block"]
    assert url_filter.judge_urls(table.where("false"), rules).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(table, rules.where("false")).collect()} == {"allow"}


def test_link_targets(spark):
    page = "https://host.org/a/b.html?id=1#top"
    want = {"http://x.net/a": "http://x.net/a", "//shop.net/a": "https://shop.net/a", "/c": "https://host.org/c",
            "page.html": "https://host.org/a/page.html", "?id=2&amp;k=3": "https://host.org/a/b.html?id=2&k=3",
            "/login?next=https://shop.net/": "https://host.org/login?next=https://shop.net/", "#x": "https://host.org/a/b.html?id=1#x",
            "../c/./d/../e?f=/../": "https://host.org/c/e?f=/../", "../../..": "https://host.org/", "./": "https://host.org/a/",
            "mailto:a@shop.net": None, "": None}
    rows = spark.createDataFrame([(page, t) for t in want] + [("https://host.org", "p"), ("no scheme", "/x?u=http://shop.net/")],
                                 "url string, target string")
    got = [r[0] for r in rows.select(url_filter.resolved_url(F.col("url"), F.col("target"))).collect()]
    assert got == [*want.values(), "https://host.org/p", None]


def test_verdicts_follow_relative_links(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = [(1, "https://a.org/1", link("//shop.net/a")), (2, "https://a.org/2", link("/login?next=https://shop.net/")),
             (3, "https://a.org/x/3", link("bad.html")), (4, "https://a.org/4", "<link rel=canonical>")]
    rules = spark.createDataFrame([("shop.net", "/", "block"), ("a.org", "/x/bad", "block")], "host string, path string, action string")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.id: r.verdict for r in url_filter.judge_urls(table, rules).collect()} == {1: "block", 2: "allow", 3: "block", 4: "allow"}
