"""Exact text-matching joins that never enumerate all pairs of a block.

* Containment ("one name contains the other"): every distinct substring of
  each left text is emitted once, then joined by equality with whole right
  texts. A pair is produced only when one text truly contains the other.
* Edit distance <= k: each left text of length L is cut into k + 1 segments.
  At most k edits leave at least one segment intact, and that segment then
  appears in the right text shifted by at most k positions. Right texts emit
  their substrings at exactly those positions, so an equality join on
  (length, segment number, segment text) yields every pair within distance k,
  which ``levenshtein`` then verifies. Rows per text grow with k, not with the
  number of texts sharing a block.
* Word sets with a similarity of at least t: two such sets share a word among
  the rarest few of either, so only those few are joined. Frequent words never
  bring texts together by themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_substrings(text: Column) -> Column:
    """Array of every distinct substring of ``text`` (code points), including ''."""
    n = F.char_length(text)
    subs = F.flatten(F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.transform(F.sequence(i, n), lambda j: text.substr(i, j - i + 1))))
    return F.when(text.isNull(), F.lit(None)).when(n == 0, F.array(F.lit(""))).otherwise(
        F.array_union(F.array(F.lit("")), subs))


def contained_pairs(outer: DataFrame, inner: DataFrame, outer_id: str, inner_id: str, outer_text: str,
                    inner_text: str, block: Sequence[str] = ()) -> DataFrame:
    """Distinct (outer_id, inner_id) where ``inner_text`` occurs inside ``outer_text`` literally."""
    o = (outer.where(F.col(outer_text).isNotNull())
         .select(outer_id, *block, F.explode(all_substrings(F.col(outer_text))).alias("_s")))
    i = inner.where(F.col(inner_text).isNotNull()).select(inner_id, *[F.col(b).alias(f"_i_{b}") for b in block],
                                                         F.col(inner_text).alias("_t"))
    cond = o["_s"] == i["_t"]
    for b in block:
        cond = cond & (o[b] == i[f"_i_{b}"])
    return o.join(i, cond, "inner").select(outer_id, inner_id).distinct()


def _segment(length: Column, i: Column, k: int):
    parts = k + 1
    base = F.floor(length / parts).cast("int")
    rem = (length % parts).cast("int")
    short = parts - rem
    start = 1 + i * base + F.greatest(F.lit(0), i - short)
    seg_len = base + F.when(i >= short, 1).otherwise(0)
    return start, seg_len


def edit_candidates(left: DataFrame, right: DataFrame, left_id: str, right_id: str, left_text: str,
                    right_text: str, k: int, block: Sequence[str] = ()) -> DataFrame:
    """All (left_id, right_id, distance) with Levenshtein distance <= k, blocked on ``block``."""
    lt = left.where(F.col(left_text).isNotNull()).select(
        left_id, *block, F.col(left_text).alias("_ls"), F.char_length(left_text).alias("_len"))
    lt = lt.select("*", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("_seg"))
    start, seg_len = _segment(F.col("_len"), F.col("_seg"), k)
    lt = lt.select("*", F.col("_ls").substr(start, seg_len).alias("_piece"))

    rt = right.where(F.col(right_text).isNotNull()).select(
        right_id, *[F.col(b).alias(f"_r_{b}") for b in block], F.col(right_text).alias("_rs"),
        F.char_length(right_text).alias("_rlen"))
    rt = rt.select("*", F.explode(F.sequence(F.col("_rlen") - k, F.col("_rlen") + k)).alias("_len"))
    rt = rt.where(F.col("_len") >= 0)
    rt = rt.select("*", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("_seg"))
    rt = rt.select("*", F.explode(F.sequence(F.lit(-k), F.lit(k))).alias("_shift"))
    start, seg_len = _segment(F.col("_len"), F.col("_seg"), k)
    rt = rt.select("*", (start + F.col("_shift")).alias("_start"), seg_len.alias("_slen"))
    rt = rt.where((F.col("_start") >= 1) & (F.col("_start") + F.col("_slen") - 1 <= F.col("_rlen")))
    rt = rt.select(right_id, *[f"_r_{b}" for b in block], "_rs", F.col("_len").alias("_rl"),
                   F.col("_seg").alias("_rseg"),
                   F.col("_rs").substr(F.col("_start"), F.col("_slen")).alias("_rpiece"))

    cond = (lt["_len"] == rt["_rl"]) & (lt["_seg"] == rt["_rseg"]) & (lt["_piece"] == rt["_rpiece"])
    for b in block:
        cond = cond & (lt[b] == rt[f"_r_{b}"])
    pairs = lt.join(rt, cond, "inner").select(left_id, right_id, "_ls", "_rs").distinct()
    d = F.levenshtein("_ls", "_rs", k)
    return pairs.select(left_id, right_id, d.alias("distance")).where(F.col("distance") >= 0)


def word_set(text: Column) -> Column:
    """Distinct runs of letters and digits of the upper-cased text; NULL for none."""
    words = F.array_distinct(F.regexp_extract_all(F.upper(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    return F.when(F.size(words) > 0, words)


def similar_word_sets(left: DataFrame, right: DataFrame, left_id: str, right_id: str, left_text: str, right_text: str,
                      min_similarity: float, block: Sequence[str] = ()) -> DataFrame:
    """All (left_id, right_id, shared_words, similarity) of one block whose word sets are similar enough.

    Similarity is the number of shared words over that of all words of both.
    """
    def worded(rows: DataFrame, ident: str, text: str) -> DataFrame:
        return rows.select(F.col(ident).alias("_id"), *block, word_set(F.col(text)).alias("_words")).where("_words is not null")

    sides = worded(left, left_id, left_text), worded(right, right_id, right_text)
    used = sides[0].select(F.explode("_words").alias("_word")).unionByName(sides[1].select(F.explode("_words").alias("_word")))
    ranks = used.groupBy("_word").agg(F.count(F.lit(1)).alias("_uses"))

    def rarest(rows: DataFrame) -> DataFrame:
        """A row per word that a similar set must share at least one of."""
        each = rows.select("_id", *block, "_words", F.explode("_words").alias("_word")).join(ranks, "_word")
        ranked = each.groupBy("_id", *block, "_words").agg(F.array_sort(F.collect_list(F.struct("_uses", "_word"))).alias("_ranked"))
        needed = F.size("_words") - F.ceil(F.size("_words") * min_similarity - 1e-9) + 1
        return ranked.select("_id", *block, "_words", F.explode(F.slice("_ranked", 1, needed.cast("int"))["_word"]).alias("_word"))

    a, b = (rarest(rows) for rows in sides)
    b = b.select(F.col("_id").alias("_other"), *block, F.col("_words").alias("_other_words"), "_word")
    pairs = a.join(b, [*block, "_word"]).select("_id", "_other", "_words", "_other_words").distinct()
    shared = F.size(F.array_intersect("_words", "_other_words"))
    pairs = pairs.select(F.col("_id").alias(left_id), F.col("_other").alias(right_id), shared.alias("shared_words"),
                         (shared / (F.size("_words") + F.size("_other_words") - shared)).alias("similarity"))
    return pairs.where(F.col("similarity") >= min_similarity)
