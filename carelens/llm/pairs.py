"""Comparison of all members of a bucket with each other, split so that no task holds a whole large bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 1024

Columns = dict[str, np.ndarray]


def local_roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Least place that each of ``size`` places reaches through the links i-j."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def block_pairs(members: DataFrame, key: str, columns: list[str],
                score: Callable[[int, Columns, Columns, bool], Columns], schema: T.StructType,
                block: int = BLOCK, joined: str | None = None) -> DataFrame:
    """Rows that ``score`` makes from every two blocks of rows with equal ``key``.

    Rows of a bucket are dealt into blocks of about ``block`` rows, and every
    two blocks meet in a group of their own. ``score`` gets the key, the columns
    of two blocks and whether they are one and the same; it returns the columns
    of ``schema``. ``columns`` starts with the id; a block is ordered by it.

    Rows with equal ``joined`` need not meet. In a bucket of several blocks, the
    largest set of such rows then has blocks of its own, which meet the other
    rows' blocks only.
    """
    ident = columns[0]
    blocks = lambda n: F.ceil(n / block).cast("int")
    if joined:
        of_set = members.groupBy(key, joined).agg(F.count(F.lit(1)).alias("_n"))
        sizes = of_set.groupBy(key).agg(F.sum("_n").alias("_all"), F.max(F.struct("_n", joined)).alias("_most")).where(
            F.col("_all") > block)
        sizes = sizes.select(key, blocks(F.col("_all") - F.col("_most._n")).alias("_blocks"), blocks(F.col("_most._n")).alias("_more"),
                             F.col(f"_most.{joined}").alias("_largest"))
        large = F.coalesce(F.col(joined) == F.col("_largest"), F.lit(False))
    else:
        sizes = members.groupBy(key).agg(blocks(F.count(F.lit(1))).alias("_blocks"), F.lit(0).alias("_more")).where("_blocks > 1")
        large = F.lit(False)
    dealt = members.select(*dict.fromkeys([key, *columns, *([joined] if joined else [])])).join(sizes, key, "left").withColumns(
        {"_blocks": F.coalesce("_blocks", F.lit(1)), "_more": F.coalesce("_more", F.lit(0)), "_large": large})
    own = F.when(F.col("_large"), F.col("_blocks") + F.pmod(F.hash(ident), F.col("_more"))).otherwise(
        F.pmod(F.hash(ident), F.col("_blocks")))
    met = F.when(F.col("_large"), F.col("_blocks")).otherwise(F.col("_blocks") + F.col("_more"))
    dealt = dealt.withColumn("_own", own).where(met > 0).withColumn("_other", F.explode(F.sequence(F.lit(0), met - 1)))
    dealt = dealt.select(key, *columns, "_own", F.least("_own", "_other").alias("_i"),
                         F.greatest("_own", "_other").alias("_j"))
    group = [key, "_i", "_j"]
    placed = dealt.repartition(*group).sortWithinPartitions(*group, "_own", ident)

    def compare(whole: pd.DataFrame) -> Iterator[pd.DataFrame]:
        marks = whole[group].to_numpy()
        edges = np.flatnonzero(np.append(True, (marks[1:] != marks[:-1]).any(axis=1)))
        data = {c: whole[c].to_numpy() for c in columns}
        side = whole["_own"].to_numpy()
        made = []
        for lo, hi in zip(edges.tolist(), [*edges[1:].tolist(), len(whole)]):
            if hi - lo < 2:
                continue
            same = marks[lo][1] == marks[lo][2]
            cut = hi if same else lo + int(np.searchsorted(side[lo:hi], marks[lo][1], "right"))
            left = {c: x[lo:cut] for c, x in data.items()}
            right = left if same else {c: x[cut:hi] for c, x in data.items()}
            if len(left[ident]) and len(right[ident]):
                made.append(score(int(marks[lo][0]), left, right, bool(same)))
        if made:
            yield pd.DataFrame({c: np.concatenate([m[c] for m in made]) for c in schema.names})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last group of a batch may go on in the next
        for batch in batches:
            whole = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if not len(whole):
                continue
            last = (whole[group] == whole[group].iloc[-1]).all(axis=1).to_numpy()
            first = int(np.argmax(last))
            rest = whole.iloc[first:].reset_index(drop=True)
            if first:
                yield from compare(whole.iloc[:first].reset_index(drop=True))
        if rest is not None and len(rest):
            yield from compare(rest)

    return placed.mapInPandas(run, schema)
