"""Billing-table audits: transactions posted twice, and how late transactions arrive.

Duplicate postings are found by grouping on every column except the
transaction id; grouping treats NULL as equal to NULL, and partial aggregation
absorbs a group that holds a large share of the table. The quarantine list is
produced by an equi-join back to the duplicate groups, which adaptive skew
handling splits when one group is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.config import result_dir
from carelens.functions import rules as R
from carelens.sources.snapshots import read_snapshot
from carelens.sources.tables import Warehouse


def duplicate_groups(claim_txn: DataFrame) -> DataFrame:
    """Groups of transactions equal in every column but ``txn_id``, with more than one row."""
    cols = [c for c in claim_txn.columns if c != "txn_id"]
    g = (claim_txn.groupBy(*cols)
         .agg(F.count(F.lit(1)).alias("copies"), F.min("txn_id").alias("first_txn_id"))
         .where(F.col("copies") > 1))
    return g


def duplicate_report(groups: DataFrame) -> DataFrame:
    extra = (F.col("amount") * (F.col("copies") - 1)).cast("decimal(30,2)")
    return groups.select("first_txn_id", "claim_id", "patient_key", "service_date", "procedure_key", "amount",
                         "copies", extra.alias("extra_amount"))


def extra_copies(claim_txn: DataFrame, groups: DataFrame) -> DataFrame:
    """Transaction ids of every copy except the first of its group."""
    cols = [c for c in claim_txn.columns if c != "txn_id"]
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in cols], "first_txn_id")
    cond = None
    for c in cols:
        e = claim_txn[c].eqNullSafe(g[f"_g_{c}"])
        cond = e if cond is None else cond & e
    return (claim_txn.join(g, cond, "inner").where(F.col("txn_id") != F.col("first_txn_id"))
            .select("txn_id", "first_txn_id"))


def lag_profile(claim_txn: DataFrame) -> DataFrame:
    c = claim_txn.where(F.col("service_date").isNotNull() & F.col("posted_at").isNotNull())
    lag = F.datediff(F.to_date("posted_at"), F.col("service_date"))
    c = c.select(R.month_start("service_date").alias("service_month"), lag.alias("lag_days"))
    d = F.col("lag_days")
    return c.groupBy("service_month").agg(
        F.count(F.lit(1)).alias("txns"), F.count_if(d <= 30).alias("within_30"),
        F.count_if(d > 60).alias("over_60"), F.count_if(d > 180).alias("over_180"),
        F.max(d).cast("int").alias("max_lag_days"),
        F.percentile(d, F.lit(0.95)).cast("double").alias("p95_lag_days"))


def denial_rates(claim_txn: DataFrame, dim_procedure: DataFrame) -> DataFrame:
    """Lines, denied lines and denial rate per procedure code and service month."""
    proc = dim_procedure.select("procedure_key", "procedure_code")
    c = claim_txn.select("procedure_key", R.month_start("service_date").alias("service_month"), "line_status")
    g = (c.join(proc, "procedure_key", "left")
         .groupBy("procedure_code", "service_month")
         .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("line_status") == "Denied").alias("denied_lines")))
    return g.select("procedure_code", "service_month", "lines", "denied_lines",
                    R.pct("denied_lines", "lines").alias("denial_rate_pct"))


def denial_rate_by_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of denied lines per procedure code and service month, to spot codes needing prior authorization."""
    w = Warehouse(spark, source_dir)
    return denial_rates(w.claim_txn, w.dim_procedure)


def claim_duplicate_check(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per group of duplicate postings; extra copies are written to a quarantine list."""
    claims = Warehouse(spark, source_dir).claim_txn
    root = output_dir or result_dir(spark, "claim_duplicates", source_dir)
    groups_path = f"{root}/groups"
    # the groups are materialized once and reused by the report and the quarantine join
    duplicate_groups(claims).write.mode("overwrite").parquet(groups_path)
    groups = read_snapshot(spark, groups_path)
    extra_copies(claims, groups).write.mode("overwrite").parquet(f"{root}/quarantine_txn_ids")
    return duplicate_report(groups)


def billing_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from service to posting per service month: counts by lag band, maximum and P95."""
    return lag_profile(Warehouse(spark, source_dir).claim_txn)
