"""Call list of patients whose equipment orders have waited long for a claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.config import DEFAULT_AS_OF, as_date
from carelens.functions import rules as R
from carelens.plans import matching
from carelens.sources.tables import Warehouse

CONTACT = ("patient_id", "preferred_phone_number", "preferred_phone", "ok_to_leave_detailed_message")


def waiting_patients(orders: DataFrame, claims: DataFrame, as_of=DEFAULT_AS_OF, min_days: int = 90) -> DataFrame:
    """One row per patient with orders of at least ``min_days`` days ago that have no claim in their window."""
    linked = matching.linked_claims(orders, claims).select("link_key", "order_day")
    old = orders.where((F.col("order_day") <= F.date_sub(F.lit(as_date(as_of)), min_days)) & F.col("patient_id").isNotNull())
    return old.join(linked, ["link_key", "order_day"], "left_anti").groupBy("patient_id").agg(
        *(F.max(c).alias(c) for c in ("patient_name", "mrn_normalized", *CONTACT[1:])),
        F.count_distinct("order_number").alias("open_orders"), F.min("order_day").alias("oldest_order"))


def next_appointments(appointment: DataFrame, dim_patient: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per normalized record number: the next appointment that isn't cancelled, and whether a record says deceased."""
    coming = (appointment.where((F.col("appt_date") > F.lit(as_date(as_of))) & (F.col("cancel_reason_key") <= 1))
              .groupBy("patient_key").agg(F.min("appt_date").alias("next_appt")))
    deceased = F.col("is_deceased").isNotNull() & ~R.is_alive("is_deceased")
    return (dim_patient.select("patient_key", R.normalize_mrn("patient_number").alias("mrn_normalized"), deceased.alias("deceased"))
            .where(F.col("mrn_normalized").isNotNull()).join(coming, "patient_key", "left")
            .groupBy("mrn_normalized").agg(F.min("next_appt").alias("next_appt"), F.max("deceased").alias("deceased")))


def unfilled_order_call_list(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, min_days: int = 90) -> DataFrame:
    """Living patients whose equipment orders have had no claim for ``min_days`` days, with contact details and next appointment."""
    w = Warehouse(spark, source_dir)
    orders = matching.order_rows(w.order_log, w.patient.withColumn("_known", F.lit(True)), w.facility, as_of, carried=(*CONTACT, "_known"))
    claims = matching.claim_days(w.claim_txn, w.dim_patient, w.dim_location, w.dim_procedure, as_of)
    waiting = waiting_patients(orders.where("_known"), claims, as_of, min_days)
    rows = waiting.join(next_appointments(w.appointment, w.dim_patient, as_of), "mrn_normalized", "left")
    return rows.where(~F.coalesce("deceased", F.lit(False))).select(
        "patient_id", "patient_name", F.col("preferred_phone_number").alias("phone"), F.col("preferred_phone").alias("phone_type"),
        F.col("ok_to_leave_detailed_message").alias("message_ok"), "open_orders", "oldest_order", "next_appt")
