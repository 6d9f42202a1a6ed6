"""Small hand-built source folders for semantic edge cases.

Every table is written with its declared schema; tables not given are written
empty. All names, numbers and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

from carelens.sources.tables import SCHEMAS


def write_tables(spark, folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        cols = [f.name for f in schema.fields]
        data = [tuple(r.get(c) for c in cols) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def dec(s: str) -> decimal.Decimal:
    return decimal.Decimal(s)


AS_OF = dt.datetime(2024, 3, 15, 12, 0, 0)
