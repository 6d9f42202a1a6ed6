"""Shards along a Hilbert curve, so that each covers a small range of several columns at once.

Every chosen column is cut into bins of about equal counts, the bins are the
coordinates of a point, and rows are sorted by the point's place on the curve.
A reader that filters on any of the columns can skip most shards by their
ranges (:func:`shard_ranges`).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.config import run_id, work_dir


def curve_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points (rows) with ``bits``-bit coordinates (columns)."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns of the larger cells
        low = q - 1
        for k in range(len(x)):
            turned = (x[k] & q) > 0
            swap = np.where(turned, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[k] ^= swap
        q >>= 1
    for k in range(1, len(x)):  # Gray code
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for k in range(len(x)):
            index = (index << 1) | ((x[k] >> bit) & 1)
    return index


def _edges(rows: DataFrame, dimensions: list[str], bits: int) -> list[list]:
    """Per dimension, the values above which its next bin of about equal counts begins.

    Numbers are cut at approximate percentiles. Texts are cut by the running count
    of their distinct values in order, whatever start they have in common.
    """
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    texts = [d for d in dimensions if isinstance(rows.schema[d].dataType, T.StringType)]
    numbers = [d for d in dimensions if d not in texts]
    edges = dict(zip(numbers, rows.agg(*(F.percentile_approx(_as_number(d), steps, 10000) for d in numbers)).first())) if numbers else {}
    for name in texts:
        path = work_dir(rows.sparkSession, "curve", run_id(), "values")
        counts = rows.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()).write.parquet(path)
        counts = rows.sparkSession.read.parquet(path)
        earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = counts.groupBy("part").agg(F.sum("n").alias("_n")).select(
            "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("before"), F.sum("_n").over(Window.partitionBy()).alias("all"))
        upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
        bins = counts.join(F.broadcast(parts), "part").select("value", F.expr("all").alias("all"), upto.alias("upto"))
        last = bins.groupBy(F.floor(F.col("upto") * (1 << bits) / F.col("all")).alias("bin")).agg(F.max("value").alias("value"))
        edges[name] = [r.value for r in last.where("value is not null").orderBy("bin").collect()]
    return [edges[d] or [] for d in dimensions]


def _as_number(name: str) -> Column:
    """The column as a number; null and NaN come first."""
    return F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(-1e300)), F.lit(-1e300))


def curve_shards(rows: DataFrame, dimensions: list[str], tie_col: str, shards: int, bits: int = 5) -> DataFrame:
    """``rows`` with ``curve``, ``shard`` and ``slot``, cut so that shard sizes differ by at most one row.

    ``slot`` counts from 0 within a shard. Rows at one point of the curve are
    ordered by a hash of ``tie_col``, so a frequent point is spread like any
    other. Nulls are the lowest value of a dimension. Columns of ``rows`` with
    the new names are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("curve", "shard", "slot")
    bins = []
    for name, edges in zip(dimensions, _edges(rows, dimensions, bits)):
        value = F.col(name) if isinstance(rows.schema[name].dataType, T.StringType) else _as_number(name)
        bins.append(sum((F.coalesce(value > F.lit(x), F.lit(False)).cast("int") for x in set(edges)), F.lit(0)))

    @F.pandas_udf("long")
    def place(*coordinates: pd.Series) -> pd.Series:
        return pd.Series(curve_index(np.column_stack([c.to_numpy() for c in coordinates]), bits))

    order = ["curve", "_tie"]
    placed = (rows.withColumn("curve", place(*bins)).withColumn("_tie", F.xxhash64(tie_col))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id()))
    path = work_dir(spark, "curve", run_id())
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)

    # a row's rank is its place in its partition plus the rows of all partitions before
    part = F.shiftright("_at", 33)
    parts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"),
                         F.sum("n").over(Window.partitionBy()).alias("_all"))
    # one short row per partition, so it is broadcast whatever the rows' size
    ranked = placed.withColumn("_part", part).join(F.broadcast(parts), "_part").withColumn(
        "_rank", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1))
    ranked = ranked.withColumn("shard", F.expr(f"int(_rank * {shards} div _all)"))
    first = F.expr(f"(shard * _all + {shards - 1}) div {shards}")
    return ranked.withColumn("slot", F.col("_rank") - first).select(*rows.columns, "curve", "shard", "slot")


def shard_ranges(sharded: DataFrame, dimensions: list[str]) -> DataFrame:
    """Rows, least and greatest value of every dimension per shard, by which readers skip shards."""
    return sharded.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n"), *(f(d).alias(f"{name}_{d}") for d in dimensions
                                        for name, f in (("min", F.min), ("max", F.max))))
