"""Reconciliation of equipment orders with billed claims, one to one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.config import DEFAULT_AS_OF
from carelens.operators.assignment import assign_in_windows
from carelens.plans import matching
from carelens.sources.snapshots import materialize
from carelens.sources.tables import Warehouse


def reconcile(orders: DataFrame, claims: DataFrame, max_days: int = matching.MAX_DAYS) -> DataFrame:
    """Every order with the claim it takes, and every claim that no order takes.

    ``orders`` has ``order_number``, ``order_day`` and ``link_key``; ``claims`` has
    ``claim_id``, ``service_date`` and ``link_key``.
    """
    o = orders.select(F.col("link_key").alias("key"), F.col("order_day").alias("day"), F.col("order_number").alias("id")).distinct()
    c = claims.groupBy(F.col("link_key").alias("key"), F.col("claim_id").alias("id")).agg(F.min("service_date").alias("day"))
    pairs = assign_in_windows(materialize(o, "orders_to_fill"), materialize(c, "dated_claims"), max_days)
    outcome = F.when(F.col("order").isNull(), "claim_only").when(F.col("claim").isNull(), "order_only").otherwise("filled")
    return pairs.select(
        F.col("order.id").alias("order_number"), F.col("order.day").alias("order_day"),
        F.coalesce("order.key", "claim.key").alias("link_key"), F.col("claim.id").alias("claim_id"),
        F.col("claim.day").alias("service_date"), F.datediff("claim.day", "order.day").cast("int").alias("days_to_claim"),
        outcome.alias("outcome"))


def order_claim_reconciliation(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                               max_days: int = matching.MAX_DAYS) -> DataFrame:
    """Orders filled by a claim of their own, orders without one, and claims billed without an order."""
    w = Warehouse(spark, source_dir)
    return reconcile(matching.order_rows(w.order_log, w.patient, w.facility, as_of), matching.claim_starts(w, as_of), max_days)
