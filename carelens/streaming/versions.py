"""Versioned Parquet tables for upserts without a table format that supports merge.

A table is a folder of versions ``v=<number>``; each version is a complete
copy written by one batch. A version counts only once Spark's success marker
is present, so a batch that died half-way is simply written again under the
same number on replay. Readers take the highest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.config import list_subdirs, path_exists


def version_name(n: int) -> str:
    return f"v={n:012d}"


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_subdirs(spark, root):
        if name.startswith("v=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    vs = [v for v in complete_versions(spark, root) if before is None or v < before]
    return vs[-1] if vs else None


def read_version(spark: SparkSession, root: str, n: int, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(f"{root}/{version_name(n)}")


def write_version(df: DataFrame, root: str, n: int) -> str:
    path = f"{root}/{version_name(n)}"
    df.write.mode("overwrite").parquet(path)
    return path
