"""Benchmark passages in training documents: rare word runs as seeds, Smith-Waterman alignment as proof.

1. The words of the test items are counted over the whole corpus.
2. Runs of a few words that these counts would hardly ever let occur by chance
   are an item's seeds. A passage copied into very many documents keeps its
   seeds, because rarity is judged by its words, not by its copies. An item
   without such a run keeps its rarest ones.
3. Documents are scanned for seeds with a bitmap of fixed size. Stretches with
   hits, wide enough for a whole item, are joined to the items by exact seed.
4. Each stretch is aligned with each of its items, which also finds copies with
   changed, added or dropped words. Most of an item counts as a copy, and so does
   a long quote from a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.config import remove_own_path, run_id, work_dir
from carelens.llm.words import chunks, run_hashes, word_hashes

WORD_SLOTS, SEED_SLOTS = 1 << 20, 1 << 21
CHANGED, GAP = 0.5, 0.5  # taken off for a changed word, and for an added or a dropped one


def _slots(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes & np.uint64(size - 1)).astype(np.int64)


def _flags(slots: DataFrame, size: int) -> np.ndarray:
    """The distinct values of a one-column frame as a bitmap of ``size`` bits."""
    flags = np.zeros(size, bool)
    flags[slots.distinct().toPandas().iloc[:, 0].to_numpy(np.int64)] = True
    return np.packbits(flags)


def _word_counts(docs: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """Occurrences over all documents of the words whose slots are flagged; the last entry counts every word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_SLOTS + 1, np.int64)
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column(0)):
                words, _ = word_hashes(data, offsets)
                total[:-1] += np.bincount(_slots(words, WORD_SLOTS), minlength=WORD_SLOTS)
                total[-1] += len(words)
        keep = np.flatnonzero(total * np.append(np.unpackbits(wanted), 1))
        yield pa.RecordBatch.from_arrays([pa.array(keep), pa.array(total[keep])], names=["slot", "n"])

    counts = np.zeros(WORD_SLOTS + 1)
    found = docs.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts[found["slot"].to_numpy(np.int64)] = found["n"]
    return counts


def align(texts: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each text with its item, and the text's word where it ends.

    An equal word adds 1. All pairs advance together, one word of the texts at a time.
    """
    width, steps = max(map(len, items)), max(map(len, texts))
    item = np.full((len(items), width), -1, np.int64)
    text = np.full((len(texts), steps), -2, np.int64)
    for k, (t, i) in enumerate(zip(texts, items)):
        text[k, :len(t)], item[k, :len(i)] = t, i
    above = np.zeros((len(items), width + 1), np.float32)
    slope = (np.arange(width + 1) * GAP).astype(np.float32)
    best, where = np.zeros(len(items), np.float32), np.zeros(len(items), np.int64)
    for step in range(steps):
        now = np.zeros_like(above)
        np.maximum(above[:, :-1] + np.where(item == text[:, step, None], np.float32(1), np.float32(-CHANGED)),
                   above[:, 1:] - np.float32(GAP), out=now[:, 1:])
        np.maximum(now, 0, out=now)
        now = np.maximum.accumulate(now + slope, axis=1) - slope
        top = now.max(axis=1)
        better = top > best + 1e-4
        best[better], where[better] = top[better], step
        above = now
    return best, where


def benchmark_copies(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", seed_words: int = 3,
                     chance: float = 1.0, min_score: float = 0.6, long_quote: int = 50) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``end_word`` for every document that holds most or much of a test item.

    ``score`` is the best alignment divided by the item's words: 1 for an exact
    copy, less 1.5 words for each changed one and 0.5 for each added one. It must
    reach ``min_score``, or the alignment ``long_quote`` words, whatever share of
    a long item these are.
    ``chance`` is the number of accidental occurrences in the corpus up to which
    a run of ``seed_words`` words is a seed. In a corpus so large that few runs are
    that rare, the rarer of every two neighbouring runs is one all the same, so
    edited copies are found at any size. Null and empty texts, documents and
    items with a null id, and items of fewer than ``seed_words`` words are in no
    result. Repeated rows give one result.
    """
    spark = docs.sparkSession
    root = work_dir(spark, "decontamination", run_id())
    doc_type, item_type = docs.schema[id_col].dataType, items.schema[item_col].dataType
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("item is not null")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = []
            for _, _, data, offsets in chunks(batch.column(1)):
                hashes, at = word_hashes(data, offsets)
                words += np.split(hashes.view(np.int64), at[1:-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.int64()))],
                                             names=["item", "item_words"])

    def words_of(rows: DataFrame) -> DataFrame:
        return rows.mapInArrow(split, T.StructType([T.StructField("item", item_type),
                                                    T.StructField("item_words", T.ArrayType(T.LongType()))]))

    tests = store(words_of(items.distinct()).where(F.size("item_words") >= seed_words), "items")
    reach = tests.agg(F.max(F.size("item_words"))).first()[0] or 0
    word = F.explode("item_words").alias("w")
    wanted = _flags(tests.select(word).select(F.col("w").bitwiseAND(WORD_SLOTS - 1)), WORD_SLOTS)
    counts = spark.sparkContext.broadcast(_word_counts(docs.select("text"), wanted))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = max(1.0, counts.value[-1])
        for batch in batches:
            owner, found = [], []
            for row, own in enumerate(batch.column(1)):
                hashes = np.array(own.as_py(), np.int64).view(np.uint64)
                share = np.log(np.maximum(1, counts.value[_slots(hashes, WORD_SLOTS)]) / total)
                runs = run_hashes(hashes, seed_words).view(np.int64)
                expected = np.log(total) + sum(share[k:k + len(runs)] for k in range(seed_words))
                # seeds all over the item, as an edited copy or a quote keeps only some of its runs
                one = np.arange(0, len(runs), 2)
                other = np.minimum(one + 1, len(runs) - 1)
                rarer = np.where(expected[other] < expected[one], other, one)
                rare = np.union1d(np.flatnonzero(expected <= np.log(chance)), rarer)
                kept = np.unique(runs[rare])
                owner.append(np.full(len(kept), row)), found.append(kept)
            if owner:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(owner))), pa.array(np.concatenate(found))],
                    names=["item", "seed"])

    rare = store(tests.mapInArrow(seeds, T.StructType([T.StructField("item", item_type),
                                                       T.StructField("seed", T.LongType())])).distinct(), "seeds")
    bitmap = spark.sparkContext.broadcast(_flags(rare.select(F.col("seed").bitwiseAND(SEED_SLOTS - 1)), SEED_SLOTS))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(bitmap.value).astype(bool)
        for batch in batches:
            row, start, texts, hits = [], [], [], []
            for lo, _, data, offsets in chunks(batch.column(1)):
                words, at = word_hashes(data, offsets)
                runs = run_hashes(words, seed_words)
                places = np.flatnonzero(flags[_slots(runs, SEED_SLOTS)])
                owner = np.searchsorted(at, places, "right") - 1
                inside = places + seed_words <= at[owner + 1]
                places, owner = places[inside], owner[inside]
                if not len(places):
                    continue
                new = (np.diff(places) > 2 * reach) | (np.diff(owner) > 0)
                for some in np.split(np.arange(len(places)), np.flatnonzero(new) + 1):
                    doc = owner[some[0]]
                    a = max(at[doc], places[some[0]] - reach)
                    b = min(at[doc + 1], places[some[-1]] + seed_words + reach)
                    row.append(lo + doc), start.append(a - at[doc])
                    texts.append(words[a:b].view(np.int64))
                    hits.append(np.unique(runs[places[some]].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(start, pa.int64()),
                 pa.array(texts, pa.list_(pa.int64())), pa.array(hits, pa.list_(pa.int64()))],
                names=["id", "start", "words", "hits"])

    stretches = store(docs.mapInArrow(scan, T.StructType([
        T.StructField("id", doc_type), T.StructField("start", T.LongType()),
        T.StructField("words", T.ArrayType(T.LongType())), T.StructField("hits", T.ArrayType(T.LongType()))])),
        "stretches")
    met = (stretches.select("id", "start", F.explode("hits").alias("seed")).join(rare, "seed")
           .select("id", "start", "item").distinct())
    pairs = stretches.select("id", "start", "words").join(met, ["id", "start"]).join(tests, "item")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.asarray(x.values) for x in batch.column(2)]
            own = [np.asarray(x.values) for x in batch.column(3)]
            equal, end = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
            order = np.lexsort(([len(x) for x in own], [len(x) for x in texts]))
            for lo in range(0, len(order), 128):
                part = order[lo:lo + 128]
                equal[part], end[part] = align([texts[k] for k in part], [own[k] for k in part])
            score = equal / np.array([len(x) for x in own])
            keep = np.flatnonzero((score >= min_score - 1e-6) | (equal >= long_quote - 1e-3))
            begun = batch.column(4).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keep)), batch.column(1).take(pa.array(keep)),
                 pa.array(score[keep]), pa.array((begun + end)[keep])], names=["id", "item", "score", "end_word"])

    found = pairs.select("id", "item", "words", "item_words", "start").mapInArrow(judge, T.StructType([
        T.StructField("id", doc_type), T.StructField("item", item_type), T.StructField("score", T.DoubleType()),
        T.StructField("end_word", T.LongType())]))
    best = store(found.groupBy("id", "item").agg(F.max(F.struct("score", (-F.col("end_word")).alias("e"))).alias("b")),
                 "found")
    remove_own_path(spark, f"{root}/stretches")
    return best.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"),
                       F.round("b.score", 4).alias("score"), (-F.col("b.e")).alias("end_word"))
