"""Lasting tables that jobs replace in parts or extend, safe for readers, reruns and stops.

A table is a folder of unchangeable versions and a numbered list of manifests.
Each version holds the rows of one write. The newest manifest names, for every
key (a report moment, or a date of a metrics table), the version whose rows
count; keys are the table's partitions, without a folder for each. A write first
stores its version and then publishes a manifest, so

* readers see the table before or after a write, never a mix;
* a write that stopped half-way leaves rows that no manifest names;
* what a job returned stays readable after later writes.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.config import list_files, read_text, run_id, state_key, work_dir, write_new_text


class StoredTable:
    """The lasting table at ``root``.

    With ``key``, a write replaces the rows of the values that this column has in
    it. Without, each write belongs to one run as a whole and replaces that run.
    """

    def __init__(self, spark: SparkSession, root: str, key: str | None = None):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key

    @classmethod
    def of_job(cls, spark: SparkSession, job: str, source_dir: str, root: str | None = None,
               key: str | None = None) -> StoredTable:
        """The table of one job and source folder: at ``root``, or at its fixed place in the shared work folder."""
        return cls(spark, root or work_dir(spark, job, state_key(source_dir)), key)

    def _manifest(self) -> tuple[int, dict[str, str]]:
        """Number of the last manifest, and the version of every key in the last whole one."""
        names = sorted((n for n in list_files(self.spark, f"{self.root}/manifests") if n.endswith(".json")), reverse=True)
        last = int(names[0].removesuffix(".json")) if names else 0
        for name in names:
            text = read_text(self.spark, f"{self.root}/manifests/{name}")
            if text.endswith("\n"):  # else its writer stopped
                return last, json.loads(text)
        return last, {}

    def _publish(self, changes: dict[str, str]) -> None:
        while True:
            number, current = self._manifest()
            text = json.dumps(current | changes, sort_keys=True) + "\n"
            if write_new_text(self.spark, f"{self.root}/manifests/{number + 1:012d}.json", text):
                return  # else another writer was first: merge with what it published

    def write(self, rows: DataFrame, run=None, partition_by: str | None = None) -> DataFrame:
        """Store ``rows``, publish them and return the stored copy.

        ``run`` names the run they belong to; without a name or a key column they
        are added to the table and replace nothing.
        """
        version = f"{time.time_ns():020d}-{run_id()}"
        path = f"{self.root}/versions/version={version}"
        (rows.write.partitionBy(partition_by) if partition_by else rows.write).parquet(path)
        stored = self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
        keys = [str(run) if run is not None else version]
        if self.key:
            keys = [r[0] for r in stored.select(F.col(self.key).cast("string")).distinct().collect()]
        self._publish(dict.fromkeys(keys, version))
        return stored

    def read(self) -> DataFrame | None:
        """All current rows, those of runs with the run's name in ``run``. None before the first write."""
        _, current = self._manifest()
        if not current:
            return None
        rows = self.spark.read.option("basePath", f"{self.root}/versions").parquet(
            *(f"{self.root}/versions/version={v}" for v in sorted(set(current.values()))))
        names = self.spark.createDataFrame([(v, k) for k, v in current.items()], "version string, run string")
        if self.key:
            names = names.withColumnRenamed("run", "_key")
            return rows.join(names, (rows["version"] == names["version"]) & (F.col(self.key).cast("string") == F.col("_key")),
                             "left_semi").drop("version")
        return rows.join(names, "version").drop("version")

    def newest(self) -> tuple[DataFrame | None, str | None]:
        """Rows and name of the run with the greatest name, or None and None before the first write."""
        _, current = self._manifest()
        if not current:
            return None, None
        run = max(current)
        return self.spark.read.parquet(f"{self.root}/versions/version={current[run]}"), run
