"""Batch loads of the raw feeds into clean, current tables.

* :func:`order_log_clean_load` reads the raw order log with its declared
  schema, parses the date text once, drops whole repeated rows and sets aside
  rows whose date cannot be read.
* :func:`current_staged_orders` keeps the latest received version of each
  staged order with the number of versions seen.
* :func:`apply_crosswalk_changes` applies the crosswalk change history: the
  latest version of each mapping wins and an inactive latest version deletes it.

Every load writes a new snapshot and never overwrites the path it reads;
rerunning a load on the same input produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.config import DEFAULT_AS_OF, result_dir, run_id
from carelens.functions import rules as R
from carelens.operators.changes import apply_changes
from carelens.sources.snapshots import MONTH_FILES, materialize, read_snapshot
from carelens.sources.tables import Warehouse, new_rows

ORDER_LOG_COLUMNS = ["order_number", "patient_id", "facility_id", "order_name", "order_type", "provider_name",
                     "order_date"]


# What makes one version of a mapping prevail over another: the greatest values, in this order.
XWALK_ORDER = ["last_updated", "active", "match_confidence", "match_method", "source_mrn", "billing_mrn", "source_system"]


def clean_order_log(order_log: DataFrame) -> DataFrame:
    """Distinct order-log rows with the parsed ``order_day`` and ``date_ok``."""
    day = R.order_day("order_date")
    return order_log.distinct().select(*ORDER_LOG_COLUMNS, day.alias("order_day"),
                                       day.isNotNull().alias("date_ok"))


def latest_order_versions(staged: DataFrame) -> DataFrame:
    """Latest received row per order_id (load date, then status, then order date) and its version count."""
    distinct = staged.distinct()
    return distinct.groupBy("order_id").agg(
        F.max(F.struct("load_date", "order_status", "order_date")).alias("_b"),
        F.count(F.lit(1)).alias("versions")
    ).select("order_id", F.col("_b.order_status").alias("order_status"),
             F.col("_b.order_date").alias("order_date"), F.col("_b.load_date").alias("load_date"), "versions")


def crosswalk_after_changes(patient_xwalk: DataFrame) -> DataFrame:
    """The surviving mapping per (source patient, billing patient) after applying all versions.

    Later ``last_updated`` wins; ties go to the active row, then the greatest
    confidence, method, record numbers and source system. An inactive winner deletes the mapping.
    """
    out = apply_changes(None, patient_xwalk, ["source_patient_id", "billing_patient_id"],
                        XWALK_ORDER,
                        deleted=~F.col("active"))
    return out.select("source_patient_id", "billing_patient_id", "source_mrn", "billing_mrn", "match_method",
                      "match_confidence", "source_system", "last_updated")


def order_log_clean_load(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean rows by order month and unreadable-date rows to quarantine; returns every distinct row."""
    root = output_dir or result_dir(spark, "order_log_clean", source_dir)
    rows = materialize(clean_order_log(Warehouse(spark, source_dir).order_log), "distinct_orders")
    (rows.where(F.col("date_ok")).withColumn("order_month", R.month_start("order_day"))
     .repartition("order_month", F.pmod(F.hash("order_number"), F.lit(MONTH_FILES)))
     .write.mode("overwrite").partitionBy("order_month").parquet(f"{root}/clean"))
    rows.where(~F.col("date_ok")).write.mode("overwrite").parquet(f"{root}/quarantine")
    clean = read_snapshot(spark, f"{root}/clean").drop("order_month")
    bad = read_snapshot(spark, f"{root}/quarantine")
    cols = [*ORDER_LOG_COLUMNS, "order_day", "date_ok"]
    return clean.select(*cols).unionByName(bad.select(*cols))


def current_staged_orders(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write a new snapshot of the current-order table and return it."""
    path = f"{output_dir or result_dir(spark, 'current_staged_orders', source_dir)}/snapshot={run_id()}"
    latest_order_versions(Warehouse(spark, source_dir).staged_orders).write.mode("overwrite").parquet(path)
    return read_snapshot(spark, path)


def apply_crosswalk_changes(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                            changes: DataFrame | None = None, loaded_at=DEFAULT_AS_OF) -> DataFrame:
    """Write the crosswalk after all changes as a new snapshot and return it.

    ``changes`` are further versions of mappings. They may leave out columns that
    have a default: mappings are active and were updated at ``loaded_at``.
    """
    path = f"{output_dir or result_dir(spark, 'patient_xwalk_snapshots', source_dir)}/snapshot={run_id()}"
    versions = Warehouse(spark, source_dir).patient_xwalk
    if changes is not None:
        versions = versions.unionByName(new_rows(changes, "patient_xwalk", loaded_at))
    crosswalk_after_changes(versions).write.mode("overwrite").parquet(path)
    return read_snapshot(spark, path)
