"""Apply a change table to a snapshot: the latest version of each key wins.

Plain Parquet has no merge, so the result is a new snapshot: the snapshot's
rows and the changes are unioned, one row per key is kept by ``max`` over a
struct whose leading fields are the ordering columns (one aggregate, partial
aggregation absorbs hot keys), and keys whose winning row is marked deleted
are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_changes(snapshot: DataFrame | None, changes: DataFrame, keys: Sequence[str],
                  order_by: Sequence[str | Column], deleted: Column | None = None) -> DataFrame:
    """Latest row per ``keys`` by ``order_by`` (greatest wins, NULL lowest); drop rows where ``deleted``."""
    rows = changes if snapshot is None else snapshot.unionByName(changes, allowMissingColumns=True)
    values = [c for c in rows.columns if c not in keys]
    order = [(c if isinstance(c, Column) else F.col(c)).alias(f"_o{i}") for i, c in enumerate(order_by)]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order, *[F.col(c) for c in values])).alias("_b"))
    out = best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in values])
    if deleted is not None:
        out = out.where(~F.coalesce(deleted, F.lit(False)))
    return out
