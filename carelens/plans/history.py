"""Reports on how orders and patient mappings changed over time.

* :func:`order_stage_times` rebuilds each order's sequence of statuses from all
  its received versions and measures how long it stayed in each.
* :func:`crosswalk_at_order_date` finds the patient mapping that was valid when
  an order was placed, from the whole change history of the crosswalk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.config import DEFAULT_AS_OF
from carelens.functions import rules as R
from carelens.operators.changes import apply_changes
from carelens.plans.loads import XWALK_ORDER
from carelens.plans.quality import CLOSED_STATUSES, staged_rules, valid_rows, whole_days, with_broken_rules
from carelens.sources.snapshots import materialize
from carelens.sources.tables import Warehouse
from carelens.streaming.orders import latest_valid_rows


# ---------------------------------------------------------------- time in each status
def status_stays(staged: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per stay of an order in a status: ``order_id``, ``vendor_id``, ``order_status``, ``next_status``, ``start``, ``end``.

    A version with an unchanged status prolongs its stay. The last stay has no
    next status and runs to ``as_of``.
    """
    versions = (staged.where((F.col("load_date") <= R.ts_literal(as_of)) & F.col("order_status").isNotNull())
                .groupBy("order_id", "load_date").agg(F.max(F.struct("order_status", "vendor_id")).alias("v"))
                .select("order_id", "load_date", "v.*"))
    in_time = Window.partitionBy("order_id").orderBy("load_date")
    before = F.lag("order_status").over(in_time)
    starts = versions.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("order_status")))
    return starts.select(
        "order_id", "vendor_id", "order_status", F.lead("order_status").over(in_time).alias("next_status"),
        F.col("load_date").alias("start"), F.coalesce(F.lead("load_date").over(in_time), R.ts_literal(as_of)).alias("end"))


def stage_times(stays: DataFrame) -> DataFrame:
    """Number, median and 90th percentile of the days of all stays per vendor, status and next status.

    Orders that rest in a closed status are not stuck and don't count.
    """
    moving = stays.where(F.col("next_status").isNotNull() | ~F.col("order_status").isin(CLOSED_STATUSES))
    days = moving.withColumn("days", whole_days(F.col("start"), F.col("end")))
    return days.groupBy("vendor_id", "order_status", "next_status").agg(
        F.count(F.lit(1)).alias("stays"), F.percentile("days", F.lit(0.5)).alias("median_days"),
        F.percentile("days", F.lit(0.9)).alias("p90_days"))


# ---------------------------------------------------------------- mappings as of a past date
def mapping_versions(patient_xwalk: DataFrame) -> DataFrame:
    """Versions of every mapping with the time in which they hold: from ``valid_from`` until before ``valid_to``."""
    keys = ["source_patient_id", "billing_patient_id"]
    chosen = apply_changes(None, patient_xwalk, [*keys, "last_updated"], XWALK_ORDER[1:])
    following = F.lead("last_updated").over(Window.partitionBy(*keys).orderBy("last_updated"))
    return chosen.select(*keys, "match_confidence", "active", F.col("last_updated").alias("valid_from"), following.alias("valid_to"))


def mapping_timeline(versions: DataFrame) -> DataFrame:
    """The one mapping in force per patient and period: ``source_patient_id``, ``start``, ``end`` and ``mapping`` (or null).

    A mapping that starts is the latest, so it is in force at once. Only where
    mappings end without a successor are the patient's other ones looked up.
    """
    # of several mappings in force the latest one counts, then the surest, then the one with the least billing id
    rank = F.when(F.col("active"), F.struct("valid_from", "match_confidence", (-F.col("billing_patient_id")).alias("_least")))
    best = F.max_by(F.struct("billing_patient_id", "match_confidence", "valid_from", "valid_to"), rank)
    changes = versions.groupBy("source_patient_id", F.col("valid_from").alias("start")).agg(
        F.max("active").alias("starts"), best.alias("own"))
    others = versions.where("active").withColumnRenamed("source_patient_id", "_patient")
    rest = (changes.where(~F.col("starts")).join(
        others, (F.col("source_patient_id") == F.col("_patient")) & (F.col("valid_from") < F.col("start"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("start"))))
        .groupBy("source_patient_id", "start").agg(best.alias("left")))
    until = F.lead("start").over(Window.partitionBy("source_patient_id").orderBy("start"))
    return changes.join(rest, ["source_patient_id", "start"], "left").select(
        "source_patient_id", "start", until.alias("end"), F.when(F.col("starts"), F.col("own")).otherwise(F.col("left")).alias("mapping"))


def mapping_at(orders: DataFrame, timeline: DataFrame) -> DataFrame:
    """Each order with the mapping of its patient in force at its order date.

    Periods of the timeline don't overlap, and orders meet only those of their
    own quarter, so a patient with very many orders is spread over time.
    """
    def quarter(moment: Column) -> Column:
        return F.year(moment) * 4 + F.quarter(moment)

    span = orders.agg(F.min("order_date"), F.max("order_date")).first()
    first, last = (F.lit(x).cast("timestamp_ntz") for x in span)
    periods = (timeline.where(F.col("mapping").isNotNull() & (F.col("start") <= last)
                              & (F.col("end").isNull() | (F.col("end") > first)))
               .withColumn("_quarter", F.explode(F.sequence(quarter(F.greatest("start", first)), quarter(F.least("end", last))))))
    o = orders.select("order_id", "patient_id", "order_date", quarter(F.col("order_date")).alias("_at"))
    found = o.join(periods, (o["patient_id"] == periods["source_patient_id"]) & (F.col("_at") == F.col("_quarter"))
                   & (F.col("order_date") >= F.col("start")) & (F.col("end").isNull() | (F.col("order_date") < F.col("end"))), "left")
    return found.select("order_id", "patient_id", "order_date", "mapping.*")


# ---------------------------------------------------------------- jobs on a source folder
def order_stage_times(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Where orders get stuck: days spent in each status before the next one, per vendor."""
    return stage_times(status_stays(Warehouse(spark, source_dir).staged_orders, as_of))


def crosswalk_at_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current valid order with the patient mapping that was in force when it was placed."""
    w = Warehouse(spark, source_dir)
    current = latest_valid_rows(valid_rows(with_broken_rules(w.staged_orders, staged_rules())))
    orders = materialize(current.select("order_id", "patient_id", "order_date"), "dated_orders")
    return mapping_at(orders, mapping_timeline(materialize(mapping_versions(w.patient_xwalk), "mapping_versions")))
