"""Nightly run: load orders, keep up the patient crosswalk, link claims, and tell how far every order came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.config import DEFAULT_AS_OF, as_date, as_timestamp
from carelens.plans import identity, matching, quality
from carelens.sources.snapshots import materialize
from carelens.sources.stored import StoredTable
from carelens.sources.tables import Warehouse
from carelens.streaming.orders import incremental_order_load


def order_progress(received: DataFrame, orders: DataFrame, patient_xwalk: DataFrame, facility_xwalk: DataFrame, claim_txn: DataFrame,
                   dim_procedure: DataFrame, code_ref: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How far every received order came: ``outcome``, its claim ``lines`` and their ``status``.

    ``orders`` has the valid version of each order; the others are 'invalid'. An
    order stops at the first of patient, facility and code that can't be mapped.
    """
    facilities, codes = facility_xwalk.where("active"), code_ref.where("include_in_analysis")

    def known(table: DataFrame, column: str, name: str, flag: str) -> DataFrame:
        return table.select(F.col(column).alias(name)).distinct().withColumn(flag, F.lit(True))

    day = F.to_date("order_date")
    in_effect = (orders.select("order_id", F.col("code").alias("_code"), day.alias("_day"))
                 .join(codes, (F.col("_code") == F.col("code")) & (F.col("_day") >= F.col("effective_date"))
                       & (F.col("expiration_date").isNull() | (F.col("_day") <= F.col("expiration_date"))), "left_semi")
                 .select("order_id", F.lit(True).alias("_coded")))
    placed = (orders.join(known(patient_xwalk, "source_patient_id", "patient_id", "_patient"), "patient_id", "left")
              .join(known(facilities, "source_facility_id", "facility_id", "_facility"), "facility_id", "left")
              .join(in_effect, "order_id", "left").withColumn("order_day", day)
              .withColumn("stopped", F.when(F.col("_patient").isNull(), "patient").when(F.col("_facility").isNull(), "facility")
                          .when(F.col("_coded").isNull(), "code")))
    placed = materialize(placed.select("order_id", "patient_id", "facility_id", "code", "order_date", "order_day", "stopped"), "placed_orders")
    lines = quality.order_lines(placed.where("stopped is null"), patient_xwalk, facilities, claim_txn, dim_procedure, codes)
    linked = placed.join(lines.groupBy("order_id").agg(*matching.status_counts("line_status")), "order_id", "left").select(
        "order_id", F.coalesce("stopped", F.when(F.col("n").isNull(), "no_claim").otherwise("linked")).alias("outcome"),
        F.coalesce("n", F.lit(0)).alias("lines"), matching.claim_status(as_of).alias("status"))
    return received.select("order_id").distinct().join(linked, "order_id", "left").select(
        "order_id", F.coalesce("outcome", F.lit("invalid")).alias("outcome"), F.coalesce("lines", F.lit(0)).alias("lines"), "status")


def nightly_fulfillment_run(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, state_dir: str | None = None) -> DataFrame:
    """Load new orders, refresh the patient crosswalk, link claims, and store how far every received order came.

    Invalid order rows go to the loader's quarantine, patients without a mapping to
    the exception queue, and the day's quality metrics to the metrics table. A
    rerun for the same ``as_of`` replaces its result. ``state_dir`` keeps all of
    this in one folder instead of the session's work folder.
    """
    def place(name: str) -> str | None:
        return f"{state_dir}/{name}" if state_dir else None

    w = Warehouse(spark, source_dir)
    orders = incremental_order_load(spark, source_dir, place("orders"))
    crosswalk = identity.patient_crosswalk_refresh(spark, source_dir, as_of, place("crosswalk"))
    progress = order_progress(w.staged_orders, orders, crosswalk, w.facility_xwalk, w.claim_txn, w.dim_procedure, w.code_ref, as_of)
    quality.daily_quality_metrics(spark, source_dir, as_date(as_of), place("quality_metrics"))
    return StoredTable.of_job(spark, "nightly_fulfillment", source_dir, place("result")).write(progress, as_timestamp(as_of))
