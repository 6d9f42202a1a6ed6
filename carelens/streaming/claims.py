"""Claim totals kept current as transactions are posted.

* :func:`monthly_claim_totals_stream` is a Structured Streaming aggregate of
  lines and amounts per service month and line status. No watermark is set, so
  transactions posted months after their service date still land in their
  month; the state is one row per (month, status) and stays small.
* :func:`claim_incremental_refresh` refreshes the stored patient claim rollup
  from transactions posted after the last run's watermark: it recomputes only
  the patients those transactions touch and appends their rows to a change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.config import DEFAULT_AS_OF, as_timestamp, state_key, work_dir
from carelens.functions import rules as R
from carelens.operators.changes import apply_changes
from carelens.plans.fulfillment import claim_rollup
from carelens.sources.snapshots import read_snapshot
from carelens.sources.tables import Warehouse, stream_table
from carelens.streaming.versions import (complete_versions, latest_version, read_version, version_name,
                                          write_version)

LATE_DAYS = 60


def claim_totals(claims: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    late = F.datediff(F.to_date("posted_at"), F.col("service_date")) > late_days
    return claims.groupBy(R.month_start("service_date").alias("service_month"), "line_status").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(30,2)").alias("amount"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"))


def monthly_claim_totals_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                                feed_dir: str | None = None, files_per_batch: int = 64) -> DataFrame:
    """Run the streaming totals over every posted file not yet consumed and return the totals table.

    The feed is the claim_txn table of ``source_dir``, or the files in ``feed_dir``.
    """
    state = state_dir or work_dir(spark, "monthly_claim_totals", state_key(feed_dir or source_dir))
    stream = stream_table(spark, source_dir, "claim_txn", files_per_batch, feed_dir)
    table = f"{state}/totals"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # complete output: each batch carries the whole (small) result, so a rewrite is idempotent
        batch.write.mode("overwrite").parquet(table)

    query = (claim_totals(stream).writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_snapshot(spark, table)


WATERMARK_SCHEMA = T.StructType([T.StructField("posted_through", T.TimestampNTZType()),
                                 T.StructField("as_of", T.TimestampNTZType())])
ROLLUP_COLUMNS = ["patient_number", "facility_state", "facility", "latest_procedure_code", "latest_service_date"]


def claim_incremental_refresh(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                              state_dir: str | None = None, posted_through=None) -> DataFrame:
    """Merge transactions posted since the stored watermark into the stored claim rollup.

    The stored rollup is a change log: refresh ``n`` writes ``changes/v=n`` with
    the recomputed rows of the patients its new transactions touch, plus a
    deletion marker for touched patients that no longer have a row. The current
    rollup is the latest change per patient number, so a refresh costs the
    touched patients, not the whole rollup. When ``as_of`` moves, patients with
    claims between the old and the new start of the report period are touched too.
    ``posted_through`` limits a run to
    transactions posted up to that moment (default: everything available).

    The change version is written before its watermark; a run that stops in
    between leaves the old watermark, so the next run rewrites the same version
    instead of merging twice.
    """
    as_of = as_timestamp(as_of)
    w = Warehouse(spark, source_dir)
    state = state_dir or work_dir(spark, "claim_rollup_refresh", state_key(source_dir))
    changes_root, mark_root = f"{state}/changes", f"{state}/watermark"
    last = latest_version(spark, mark_root)
    claims = w.claim_txn
    if posted_through is not None:
        # rows without a posting time belong to the first load
        claims = claims.where(F.col("posted_at").isNull()
                              | (F.col("posted_at") <= R.ts_literal(posted_through)))
    mark, before = (None, None) if last is None else read_version(spark, mark_root, last, WATERMARK_SCHEMA).first()
    new_rows = claims
    if mark is not None:
        # rows without a posting time may be new in any run, so their patients are always recomputed
        new = F.col("posted_at").isNull() | (F.col("posted_at") > R.ts_literal(mark))
        if before != as_of:
            # claims that the moved report period lets in or drops
            cutoffs = [R.months_before(t, 12) for t in (before, as_of)]
            new |= F.col("service_date").between(F.least(*cutoffs), F.greatest(*cutoffs))
        new_rows = claims.where(new)
    new_mark, rows = new_rows.agg(F.max("posted_at"), F.count(F.lit(1))).first()
    new_mark = max((m for m in (mark, new_mark) if m is not None), default=None)
    if mark is None or rows:
        n = 0 if last is None else last + 1
        if mark is None:
            changes = claim_rollup(claims, w.dim_patient, w.dim_location, w.dim_procedure, as_of)
            changes = changes.withColumn("deleted", F.lit(False))
        else:
            numbers = w.dim_patient.select("patient_key", "patient_number")
            touched = (new_rows.select("patient_key").distinct().join(numbers, "patient_key")
                       .select(F.col("patient_number").alias("_t")).distinct())
            # NULL patient numbers form one rollup group, so the touched set matches null-safely
            keys = numbers.join(touched, numbers["patient_number"].eqNullSafe(touched["_t"]), "left_semi")
            fresh = claim_rollup(claims.join(keys.select("patient_key"), "patient_key", "left_semi"),
                                 w.dim_patient, w.dim_location, w.dim_procedure, as_of)
            gone = (touched.join(fresh, touched["_t"].eqNullSafe(fresh["patient_number"]), "left_anti")
                    .select(F.col("_t").alias("patient_number"),
                            *[F.lit(None).cast(t).alias(c) for c, t in
                              (("facility_state", "string"), ("facility", "string"),
                               ("latest_procedure_code", "string"), ("latest_service_date", "date"))]))
            changes = (fresh.withColumn("deleted", F.lit(False))
                       .unionByName(gone.withColumn("deleted", F.lit(True))))
        write_version(changes.withColumn("version", F.lit(n)), changes_root, n)
        write_version(spark.createDataFrame([(new_mark, as_of)], WATERMARK_SCHEMA), mark_root, n)
        last = n
    log = spark.read.parquet(*[f"{changes_root}/{version_name(v)}"
                               for v in complete_versions(spark, changes_root) if v <= last])
    return apply_changes(None, log, ["patient_number"], ["version"], deleted=F.col("deleted")).select(
        *ROLLUP_COLUMNS)
