"""Near-duplicate embeddings by randomised-rotation binary codes with correction factors.

A vector is turned by a random rotation and kept as one sign bit per dimension,
with the inner product of the vector and its code as correction factor. The
product of a code with another rotated vector, divided by the factor, is an
unbiased estimate of the cosine whose error has a known bound. Only pairs whose
bound reaches the threshold are recomputed exactly, in double precision.

Vectors meet in buckets: each of several further rotations gives a short code,
and vectors with equal short codes share a bucket. The code length grows with
the logarithm of the number of vectors, so buckets stay about equally full, and
the number of rotations follows from the recall wanted at the threshold.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.config import run_id, work_dir
from carelens.llm.components import star_components
from carelens.llm.pairs import Columns, block_pairs, local_roots

BUCKET_ROWS = 512
ERROR_BOUND = 4.75  # standard errors of the estimate


@functools.lru_cache(maxsize=8)
def _rotation(size: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng([seed, size]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


@functools.lru_cache(maxsize=16)
def _planes(size: int, need: int) -> np.ndarray:
    """The first ``need`` directions of further rotations."""
    return np.concatenate([_rotation(size, 1 + k) for k in range(-(-need // size))], axis=1)[:, :need]


def table_plan(rows: int, threshold: float, miss: float = 1e-5) -> tuple[int, int]:
    """Bits of a short code and number of tables for ``rows`` vectors.

    A pair right at the threshold shares no bucket with probability ``miss``.
    """
    bits = min(30, max(1, round(math.log2(max(2, rows / BUCKET_ROWS)))))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - same))


def _short_codes(units: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Bucket number in every table, as rows x tables; table t uses numbers from t * 2 ** bits."""
    size = units.shape[1]
    signs = (units @ _planes(size, bits * tables) > 0).reshape(len(units), tables, bits)
    return (signs * (1 << np.arange(bits))).sum(axis=2) + (np.arange(tables, dtype=np.int64) << bits)


def encode(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector_key`` (equal for equal vectors), ``unit`` (scaled to length 1), ``code`` and ``factor``.

    All but the id are null for a vector that is null, empty or zero or has a
    null or non-finite component.
    """
    schema = T.StructType([T.StructField("id", vectors.schema[id_col].dataType),
                           T.StructField("vector_key", T.BinaryType()), T.StructField("unit", T.BinaryType()),
                           T.StructField("code", T.BinaryType()), T.StructField("factor", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            out: list[tuple | None] = [None] * len(lists)
            for size in np.unique(sizes[sizes > 0]).tolist():
                at = np.flatnonzero(sizes == size)
                x = pc.list_flatten(lists.take(pa.array(at))).cast(pa.float64()).to_numpy(zero_copy_only=False)
                x = x.reshape(-1, size)
                top = np.abs(x).max(axis=1)
                fine = np.isfinite(top) & (top > 0)
                at, x = at[fine], x[fine] / top[fine, None]
                units = x / np.sqrt((x * x).sum(axis=1))[:, None]
                turned = units @ _rotation(size, 0)
                codes = np.packbits(turned > 0, axis=1)
                factors = np.abs(turned).sum(axis=1) / math.sqrt(size)
                for k, u, c, f in zip(at.tolist(), units, codes, factors.tolist()):
                    raw = (u + 0.0).tobytes()
                    out[k] = (hashlib.blake2b(raw, digest_size=16).digest(), raw, c.tobytes(), f)
            columns = [[None if o is None else o[i] for o in out] for i in range(4)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.binary()) for c in columns[:3]), pa.array(columns[3], pa.float64())],
                names=schema.names)

    return vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).mapInArrow(run, schema)


def vector_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      threshold: float = 0.9) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors are linked when their cosine is at least ``threshold``;
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    least id reachable and ``kept`` marks the row that has it. Vectors that are
    null, empty or zero or hold null or non-finite components have no links, nor
    have vectors of different lengths with each other. A row with a null id has
    no links either, a null component, and is kept. Repeated ids count as rows.
    """
    spark = vectors.sparkSession
    root = work_dir(spark, "vectors", run_id())

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    coded = store(encode(vectors, id_col, vector_col), "coded")
    classes = store(coded.where("vector_key is not null and id is not null").groupBy("vector_key")
                    .agg(F.min("id").alias("head"), F.count(F.lit(1)).alias("copies")), "classes")
    heads = coded.join(classes, (coded["vector_key"] == classes["vector_key"]) & (coded["id"] == classes["head"])) \
        .select("id", "unit", "code", "factor", "copies").dropDuplicates(["id", "unit"])
    bits, tables = table_plan(classes.count(), threshold)

    @F.pandas_udf("array<long>")
    def buckets(units):
        raw = [np.frombuffer(u) for u in units]
        out = [None] * len(raw)
        sizes = np.array([len(u) for u in raw])
        for size in np.unique(sizes).tolist():
            at = np.flatnonzero(sizes == size)
            for k, row in zip(at.tolist(), _short_codes(np.stack([raw[k] for k in at]), bits, tables)):
                out[k] = row
        return units.__class__(out)

    members = heads.withColumn("bucket", F.explode(buckets("unit")))

    def score(bucket: int, left: Columns, right: Columns, same: bool) -> Columns:
        table = bucket >> bits
        found = []
        sizes = {len(u) for u in left["unit"]} & {len(u) for u in right["unit"]}
        for size in sizes:
            a, b = (np.flatnonzero([len(u) == size for u in x["unit"]]) for x in (left, right))
            ua, ub = (np.stack([np.frombuffer(u) for u in x["unit"][at]]) for x, at in ((left, a), (right, b)))
            dims = ua.shape[1]
            signs = np.unpackbits(np.stack([np.frombuffer(c, np.uint8) for c in left["code"][a]]), axis=1)[:, :dims]
            factor = left["factor"][a].astype(float)
            turned = (ub @ _rotation(dims, 0)).astype(np.float32)
            estimate = (signs.astype(np.float32) * 2 - 1) @ turned.T / (math.sqrt(dims) * factor[:, None])
            error = np.sqrt(np.maximum(0, 1 - factor ** 2)) / factor / math.sqrt(max(1, dims - 1))
            open_ = estimate + (ERROR_BOUND * error[:, None] + 1e-5) >= threshold
            if same:
                open_ = np.triu(open_, 1)
            rows, cols = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
            if not len(rows):
                continue
            i, j = np.nonzero((ua[rows] @ ub[cols].T >= threshold) & open_[np.ix_(rows, cols)])
            i, j = rows[i], cols[j]
            if table and len(i):  # a pair counts in the first table where it meets
                ca, cb = (_short_codes(u, bits, tables) for u in (ua, ub))
                for t in range(table):
                    new = ca[i, t] != cb[j, t]
                    i, j = i[new], j[new]
            found.append((a[i], b[j]))
        i, j = (np.concatenate([f[k] for f in found] or [np.zeros(0, int)]) for k in (0, 1))
        both = {c: x if same else np.concatenate([x, right[c]]) for c, x in left.items()}
        j = j if same else j + len(left["id"])
        links = np.bincount(i, both["copies"][j], len(both["id"])) + np.bincount(j, both["copies"][i], len(both["id"]))
        some = np.flatnonzero(links)
        return {"id": both["id"][some], "links": links[some].astype(np.int64),
                "near": both["id"][local_roots(len(links), i, j)[some]]}

    id_type = coded.schema["id"].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("links", T.LongType()),
                           T.StructField("near", id_type)])
    linked = store(block_pairs(members, "bucket", ["id", "unit", "code", "factor", "copies"], score, schema), "linked")
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    components = star_components(linked.select(F.col("id").alias("src"), F.col("near").alias("dst")))
    of_class = (classes.join(counts, classes["head"] == counts["id"], "left")
                .join(components, classes["head"] == components["node"], "left")
                .select("vector_key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                        F.coalesce("component", "head").alias("component")))
    out = coded.select("id", F.when(F.col("id").isNotNull(), F.col("vector_key")).alias("vector_key")) \
        .join(of_class, "vector_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
