"""Stored intermediate results. Lasting tables are in :mod:`carelens.sources.stored`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

MONTH_FILES = 16  # files that a month of a table partitioned by month is spread over at most


def run_key(value) -> str:
    """Folder-safe text for an as_of moment or a date."""
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%dT%H-%M-%S")
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value).replace(":", "-").replace(" ", "T")


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def materialize(df: DataFrame, label: str, root: str | None = None) -> DataFrame:
    """Compute ``df`` once into Parquet under the shared work folder and return the stored copy.

    This cuts the lineage like a checkpoint, but computes the input a single
    time, and the stored copy survives the loss of the executors that made it.
    """
    from carelens.config import run_id, work_dir

    spark = df.sparkSession
    path = f"{root}/{label}" if root else work_dir(spark, "stages", run_id(), label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
