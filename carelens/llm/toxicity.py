"""Toxicity by a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

N-grams are hashed into a table of fixed size and count by the logarithm of their
occurrences, because some toxic texts differ only in how often common parts of
words return. Each n-gram is scaled by the log ratio of its counts in toxic and in
other texts, and a logistic regression is fitted on the scaled features. The fitted
model is one weight per table entry, so scoring is a weighted sum over a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.words import chunks

TABLE_BITS = 18
LENGTHS = (4, 5)
LEAST_RATIO = 0.5  # n-grams about as frequent on both sides tell nothing

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32  # lower case
_FOLD[[9, 10, 11, 12, 13]] = 32
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class NgramCounts:
    """Distinct hashed n-grams of texts with the logarithm of their counts; reuses its tables to count without sorting."""

    def __init__(self) -> None:
        self.last = np.zeros(1 << TABLE_BITS, np.int32)
        self.count = np.zeros(1 << TABLE_BITS, np.int32)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        order = np.arange(1 << 16, dtype=np.int32)
        for _, _, data, offsets in chunks(texts):
            codes = _FOLD[data]
            for lo, hi in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own = np.concatenate([[np.uint64(32)], codes[lo:hi], [np.uint64(32)]])
                keys = []
                for n in LENGTHS:
                    size = len(own) - n + 1
                    if size > 0:
                        key = own[:size].copy()
                        for k in range(1, n):
                            key |= own[k:k + size] << np.uint64(8 * k)
                        keys.append((key * _SPREAD + np.uint64(n)) * _SPREAD >> np.uint64(64 - TABLE_BITS))
                found = np.concatenate(keys).astype(np.int64) if keys else np.zeros(0, np.int64)
                if len(order) < len(found):
                    order = np.arange(len(found), dtype=np.int32)
                np.add.at(self.count, found, np.int32(1))  # much faster than with a Python number
                self.last[found] = order[:len(found)]
                own = found[self.last[found] == order[:len(found)]]
                times = np.log1p(self.count[own], dtype=np.float32)
                self.count[own] = 0
                yield own.astype(np.int32), times


@dataclass(frozen=True)
class ToxicityModel:
    """Weights per hashed n-gram and a constant."""

    weights: np.ndarray
    constant: float

    def score(self, text: Column) -> Column:
        """Probability between 0 and 1 that a text is toxic; null and empty texts get the constant's."""
        shared = SparkSession.getActiveSession().sparkContext.broadcast((self.weights, self.constant))

        @F.pandas_udf("double")
        def apply(texts: pd.Series) -> pd.Series:
            weights, constant = shared.value
            grams = NgramCounts()(pa.array(texts, pa.string(), from_pandas=True))
            sums = np.array([(weights[own] * times).sum(dtype=float) for own, times in grams])
            return pd.Series(1 / (1 + np.exp(-np.clip(sums + constant, -50, 50))))

        return apply(text)


def _fit(grams: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, steps: int = 150,
         ridge: float = 10.0) -> tuple[np.ndarray, float]:
    """Logistic regression on n-gram counts scaled by their log-count ratios; full-batch Adam."""
    size = 1 << TABLE_BITS
    hits, others, texts = np.ones(size), np.ones(size), np.zeros(size, np.int32)
    for (own, times), side in zip(grams, toxic):
        (hits if side else others)[own] += times
        texts[own] += 1
    ratio = np.log(hits / hits.sum()) - np.log(others / others.sum())
    telling = (texts >= 3) & (np.abs(ratio) > LEAST_RATIO)
    used, place = np.flatnonzero(telling), np.cumsum(telling) - 1
    scale = ratio[used]
    kept = [(place[own[k]], times[k]) for own, times in grams for k in [telling[own]]]
    owner = np.repeat(np.arange(len(grams)), [len(own) for own, _ in kept])
    column = np.concatenate([own for own, _ in kept])
    value = scale[column] * np.concatenate([times for _, times in kept])
    w, constant = np.zeros(len(used)), float(np.log((toxic.sum() + 1) / ((1 - toxic).sum() + 1)))
    m, v = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(owner, value * w[column], len(grams)) + constant
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic
        slope = np.append((np.bincount(column, value * error[owner], len(used)) + ridge * w) / len(grams), error.mean())
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        move = 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        w, constant = w - move[:-1], constant - move[-1]
    weights = np.zeros(size, np.float32)
    weights[used] = scale * w
    return weights, constant


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
                   max_rows: int = 16_000) -> ToxicityModel:
    """Fit a model on rows with a text and a 0/1 label.

    A seeded selection of about ``max_rows`` rows is fitted in one task; all rows
    are used when there are fewer. Rows with another or no label are ignored.
    Without both labels, every text gets the same score.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(label_col).cast("int").alias("toxic"))
    rows = rows.where("toxic in (0, 1)")
    total = rows.count()
    share = min(1.0, max_rows / max(1, total))
    chosen = rows.where(F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, labels, reader = [], [], NgramCounts()
        for batch in batches:
            grams += list(reader(batch.column(0)))
            labels.append(batch.column(1).to_numpy(zero_copy_only=False))
        toxic = np.concatenate(labels) if labels else np.zeros(0)
        weights, constant = (_fit(grams, toxic) if 0 < toxic.sum() < len(toxic)
                             else (np.zeros(1 << TABLE_BITS, np.float32), 10.0 * (toxic.sum() > 0) - 5))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()]), pa.array([float(constant)])],
                                         names=["weights", "constant"])

    found = chosen.select("text", "toxic").repartition(1).sortWithinPartitions("toxic", "text").mapInArrow(
        fit, "weights binary, constant double").first()
    if found is None:
        return ToxicityModel(np.zeros(1 << TABLE_BITS, np.float32), -5.0)
    return ToxicityModel(np.frombuffer(found["weights"], np.float32), found["constant"])
