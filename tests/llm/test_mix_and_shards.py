import itertools

import numpy as np
import pytest
from builders import changed, documents, prose
from pyspark.sql import functions as F

import corpus_pipeline
from carelens.llm import mixture, sharding


def filled(sizes, weights, share, epochs):
    """Water-filling by repeated clamping."""
    left, target, free = share * sum(sizes), [0.0] * len(sizes), {k for k, w in enumerate(weights) if w}
    while free:
        level = left / sum(weights[k] for k in free)
        over = {k for k in free if level * weights[k] > epochs * sizes[k]}
        for k in over or free:
            target[k] = epochs * sizes[k] if over else level * weights[k]
            left -= target[k]
        free = free - over if over else set()
    return target


@pytest.mark.parametrize("share, epochs", [(1.5, 2.0), (0.3, 1.0), (3.0, 2.0)])
def test_targets_equal_repeated_clamping(spark, share, epochs):
    sizes, weights = [100, 5000, 20, 0, 700, 900], [5, 2, 1, 5, 0, 1]
    rows = spark.createDataFrame([(f"s{k}", s, w) for k, (s, w) in enumerate(zip(sizes, weights))],
                                 "source string, source_size long, weight int")
    got = {r.source: r.target for r in mixture.fill_targets(rows, share, epochs).collect()}
    assert [got[f"s{k}"] for k in range(6)] == pytest.approx(filled(sizes, weights, share, epochs))


def test_mix_meets_its_targets(spark):
    docs = documents(spark, [(k, prose(k, 5 + k % 40)) for k in range(900)] + [(901, None), (902, "")],
                     source=lambda k: "hot" if k % 3 else f"s{k % 4}")
    sized = docs.withColumn("size", mixture.word_count(F.col("text")))
    weights = mixture.repeating_weights(docs, "source", (5, 2, 1))
    plan = mixture.mixing_plan(sized, weights, "doc_id", "source", "size")
    rows = mixture.with_copies(sized, plan, "doc_id", "source").collect()
    assert len(rows) == 902 and all(0 <= r.copies <= 2 for r in rows)
    key = lambda r: r.source or ""
    for _, own in itertools.groupby(sorted(rows, key=key), key):
        own = list(own)
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].mix.target) <= 22
    again = mixture.with_copies(sized, mixture.mixing_plan(sized, weights, "doc_id", "source", "size"), "doc_id", "source")
    assert {r.doc_id: r.copies for r in again.collect()} == {r.doc_id: r.copies for r in rows}
    none = sized.where("false")
    assert mixture.with_copies(none, mixture.mixing_plan(none, weights, "doc_id", "source", "size"), "doc_id", "source").count() == 0


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dimensions, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = sharding.curve_index(points, bits)
    assert sorted(index.tolist()) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_gapless(spark):
    docs = documents(spark, [(k, "same") for k in range(205)] + [(7, "same"), (300, None)]).withColumn("slot", F.lit("old"))
    got = sharding.curve_shards(docs, ["source", "lang", "n_chars"], "doc_id", 8).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert len(got) == 207 and {len(s) for s in slots.values()} == {25, 26}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert sharding.curve_shards(docs.where("false"), ["source", "n_chars"], "doc_id", 8).count() == 0
    ranges = sharding.shard_ranges(sharding.curve_shards(docs, ["n_chars"], "doc_id", 2), ["n_chars"]).collect()
    assert sorted(r.n for r in ranges) == [103, 104]


def test_sources_with_a_long_common_start_are_told_apart(spark):
    docs = documents(spark, [(k, "t") for k in range(1, 800)], source=lambda k: f"common-crawl-20{k % 8:02d}").where("source is not null")
    sharded = sharding.curve_shards(docs, ["source"], "doc_id", 8)
    ranges = sharding.shard_ranges(sharded, ["source"]).collect()
    assert sum(len({r.min_source, r.max_source}) for r in ranges) <= 16
    assert all(int(r.max_source[-2:]) - int(r.min_source[-2:]) <= 1 for r in ranges)


def test_pipeline(spark, tmp_path):
    # invented insults mark the toxic texts
    text = lambda k: prose(k, 60) + (" you blorfhead, blorfhead!" if k % 10 == 0 else "")
    item, base = prose(5000, 30), prose(77, 90)
    extra = [(1001, prose(1, 40) + " " + item), (1002, base), (1003, changed(base, 80)), (1004, None), (1005, "")]
    docs = documents(spark, [(k, text(k)) for k in range(1, 300)] + extra).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.where("doc_id < 250").selectExpr("doc_id", "1 quality", "int(doc_id % 10 = 0) toxic").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    gone = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, kept, str(tmp_path))
        assert after.columns == docs.columns
        gone.append({r.doc_id for r in kept.select("doc_id").subtract(after.select("doc_id")).collect()})
        kept = after
    assert gone == [set(range(10, 300, 10)), {1003}, {1001}]
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert {"shard", "slot", *docs.columns} <= set(final.columns)
    sizes = [r["count"] for r in final.groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    empty = docs.where("false")
    assert all(stage(spark, empty, str(tmp_path)).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_pipeline_decides_by_row(spark, tmp_path):
    item, text = prose(5000, 30), {k: prose(k, 60) for k in range(5)}
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leak = f"{text[4]} {item}"
    rows = [(1, text[0]), (1, text[0]), (2, text[1]), (2, text[0]), (None, text[1]), (None, text[2]), (None, text[2]),
            (3, leak), (3, text[3]), (None, f"{item} {text[4]}"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    for given in (docs, spark.read.parquet(f"{tmp_path}/documents.parquet"), docs.unionByName(docs.where("text is not null"))):
        unique = stages["near_duplicates"](spark, given, str(tmp_path))
        clean = stages["benchmark_copies"](spark, unique, str(tmp_path))
        assert order(clean.collect()) == order([(1, text[0]), (2, text[1]), (None, text[2]), (3, text[3]), (None, None), (None, None)])
