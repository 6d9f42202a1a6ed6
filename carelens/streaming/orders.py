"""Incremental load of the staged order feed with Structured Streaming.

New feed files are read once, as a stream with the declared schema, and checked
against the feed's rules. Each micro-batch writes, under its batch id:

* ``quarantine``: the rows that break a rule, with the rules they break;
* ``changes``: the latest valid version of every order in the batch;
* ``counts``: what the batch adds to the daily quality metrics, per load day.

No streaming state is kept: the current-order table is the latest change per
order, and the metrics are sums of the counts, so a load reads its own rows only.
Restarts are safe, since the checkpoint records consumed files and a replayed
batch rewrites its own folders with the same rows. Metrics that a stopped run did
not publish are published by the next one.

:func:`compact_orders` folds the changes of many batches into one snapshot.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.config import list_subdirs, path_exists, state_key, work_dir, write_new_text
from carelens.functions import rules as R
from carelens.plans.quality import load_day_counts, metrics_from_counts, metrics_table, staged_rules, valid_rows, with_broken_rules
from carelens.sources.stored import StoredTable
from carelens.sources.tables import SCHEMAS, Warehouse, stream_table

STAGED_COLUMNS = [f.name for f in SCHEMAS["staged_orders"].fields]
_RANKED = ["load_date", "order_status", "order_date"]
_OTHERS = [c for c in STAGED_COLUMNS if c not in ("order_id", *_RANKED)]
DEFAULT_CUTOFF = dt.datetime(2026, 6, 1)


def latest_valid_rows(rows: DataFrame) -> DataFrame:
    """One row per order_id: greatest load_date, then order_status, then order_date, then the other columns."""
    best = rows.groupBy("order_id").agg(F.max(F.struct(*_RANKED, *_OTHERS)).alias("_b"))
    return best.select(*[F.col(c if c == "order_id" else f"_b.{c}").alias(c) for c in STAGED_COLUMNS])


def incremental_order_load(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                           feed_dir: str | None = None, files_per_batch: int = 64) -> DataFrame:
    """Consume every feed file not yet loaded and return the current valid version of every order.

    The feed is the staged_orders table of ``source_dir``, or the files in
    ``feed_dir``; the crosswalks and code list for the metrics come from
    ``source_dir``. New rows renew the daily quality metrics of every load date.
    State lives under ``state_dir`` (default: a folder in the session's checkpoint
    dir named after the feed), and so do the metrics if it is given.
    """
    state = state_dir or work_dir(spark, "incremental_order_load", state_key(feed_dir or source_dir))
    feed = with_broken_rules(stream_table(spark, source_dir, "staged_orders", files_per_batch, feed_dir), staged_rules())
    w = Warehouse(spark, source_dir)

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        parts = {"quarantine": rows.where(F.size("broken_rules") > 0), "changes": latest_valid_rows(valid_rows(rows)),
                 "counts": load_day_counts(rows, w.patient_xwalk, w.facility_xwalk, w.code_ref).coalesce(1)}
        with ThreadPoolExecutor(len(parts)) as pool:  # small loads mostly wait for job starts, so they start together
            list(pool.map(lambda name: parts[name].write.mode("overwrite").parquet(f"{state}/{name}/batch={batch_id}"), parts))
        rows.unpersist()

    query = (feed.writeStream.foreachBatch(load).option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    publish_metrics(spark, state, source_dir, f"{state}/quality_metrics" if state_dir else None)
    return current_orders(spark, state)


def batches(spark: SparkSession, state: str, part: str) -> list[int]:
    """Ids of the complete batches of ``part``, rising."""
    names = [n for n in list_subdirs(spark, f"{state}/{part}") if n.startswith("batch=")]
    return sorted(int(n.removeprefix("batch=")) for n in names if path_exists(spark, f"{state}/{part}/{n}/_SUCCESS"))


def publish_metrics(spark: SparkSession, state: str, source_dir: str, metrics_dir: str | None) -> None:
    """Bring the table of daily quality metrics up to the last loaded batch, unless it is there already."""
    counted = batches(spark, state, "counts")
    if not counted or path_exists(spark, f"{state}/published/{counted[-1]}"):
        return
    rows = metrics_from_counts(spark.read.parquet(f"{state}/counts")).select(
        F.col("load_day").alias("metric_date"), "metric_name", F.col("since_pct").alias("metric_value"))
    metrics_table(spark, source_dir, metrics_dir).write(rows)
    write_new_text(spark, f"{state}/published/{counted[-1]}", "")


def current_orders(spark: SparkSession, state: str) -> DataFrame:
    """The current-order table: the latest valid version of every order over the snapshot and all later batches."""
    rows = _change_log(spark, state)[0]
    return spark.createDataFrame([], SCHEMAS["staged_orders"]) if rows is None else latest_valid_rows(rows)


def _change_log(spark: SparkSession, state: str) -> tuple[DataFrame | None, int]:
    """Rows of the newest compacted log and of the batches after it, and the last batch among them."""
    base, through = _compacted(spark, state).newest()
    parts = [] if base is None else [base.select(*STAGED_COLUMNS)]
    later = [b for b in batches(spark, state, "changes") if through is None or b > int(through)]
    if later:
        parts.append(spark.read.schema(SCHEMAS["staged_orders"]).parquet(*(f"{state}/changes/batch={b}" for b in later)))
    last = later[-1] if later else int(through or 0)
    return (parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None), last


# ---------------------------------------------------------------- compaction
def compacted(log: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The log's valid rows with all that were loaded before ``cutoff`` reduced to the current version of each order.

    ``part`` is 'snapshot' for those and 'change' for later rows, which stay as
    they are; exact repeats count once. Readers of the latest version of every
    order find the same, and compacting again changes nothing.
    """
    rows = valid_rows(with_broken_rules(log.select(*STAGED_COLUMNS), staged_rules()))
    early = F.col("load_date") < R.ts_literal(cutoff)
    snapshot = latest_valid_rows(rows.where(early)).select(F.lit("snapshot").alias("part"), *STAGED_COLUMNS)
    return snapshot.unionByName(rows.where(~early).distinct().select(F.lit("change").alias("part"), *STAGED_COLUMNS))


def _compacted(spark: SparkSession, state: str) -> StoredTable:
    return StoredTable(spark, f"{state}/compacted")


def compact_orders(spark: SparkSession, state: str, cutoff=DEFAULT_CUTOFF) -> None:
    """Replace the loader's change log by a compacted version of it.

    Batches that arrive meanwhile are no part of it and stay in the log. Readers
    use the former version until the new one is complete.
    """
    log, last = _change_log(spark, state)
    if log is not None:
        _compacted(spark, state).write(compacted(log, cutoff), f"{last:012d}")


def order_log_compaction(spark: SparkSession, source_dir: str, cutoff=DEFAULT_CUTOFF, output_dir: str | None = None) -> DataFrame:
    """The staged order log as one snapshot of all orders loaded before ``cutoff`` plus later changes, stored as a new version."""
    log = compacted(Warehouse(spark, source_dir).staged_orders, cutoff)
    return StoredTable.of_job(spark, "order_log_compaction", source_dir, output_dir).write(log, "current")


# ---------------------------------------------------------------- metrics from the feed
def quality_metrics_by_load_day(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                                feed_dir: str | None = None, files_per_batch: int = 64) -> DataFrame:
    """Counts of the daily quality metrics per load day, kept up from newly arrived order rows only.

    Each batch stores its own counts under its id, so a replayed batch replaces
    them, and late rows add to the day they were loaded on.
    """
    state = state_dir or work_dir(spark, "quality_metrics_by_load_day", state_key(feed_dir or source_dir))
    w = Warehouse(spark, source_dir)

    def count(batch: DataFrame, batch_id: int) -> None:
        counts = load_day_counts(batch, w.patient_xwalk, w.facility_xwalk, w.code_ref)
        counts.coalesce(1).write.mode("overwrite").parquet(f"{state}/counts/batch={batch_id}")

    query = (stream_table(spark, source_dir, "staged_orders", files_per_batch, feed_dir).writeStream.foreachBatch(count)
             .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if not batches(spark, state, "counts"):
        nothing = spark.createDataFrame([], SCHEMAS["staged_orders"])
        return metrics_from_counts(load_day_counts(nothing, w.patient_xwalk, w.facility_xwalk, w.code_ref))
    return metrics_from_counts(spark.read.parquet(f"{state}/counts"))
