import datetime as dt

import pyarrow.parquet as pq
import pytest
from conftest import ODD, SF, SMALL, assert_same, duck_for, spark_rows
from pyspark.sql import functions as F

from carelens.plans.fulfillment import patient_claim_rollup
from carelens.plans.quality import daily_quality_metrics, metrics_table, staged_rules, with_broken_rules
from carelens.plans.sql import load
from carelens.streaming import claims, orders


def _split_by_month(src, column, out_dir):
    """Write one feed file per month of ``column``, in time order, to stand in for daily arrivals."""
    table = pq.read_table(src)
    df = table.to_pandas()
    months = df[column].dt.to_period("M")
    for i, m in enumerate(sorted(months.dropna().unique())):
        part = df[months == m]
        pq.write_table(table.from_pandas(part, schema=table.schema, preserve_index=False), f"{out_dir}/{i:04d}.parquet")
    rest = df[months.isna()]
    if len(rest):
        pq.write_table(table.from_pandas(rest, schema=table.schema, preserve_index=False), f"{out_dir}/9999.parquet")


def test_order_stream_equals_batch_rule(spark, tmp_path):
    got = orders.incremental_order_load(spark, SF, state_dir=str(tmp_path / "state"))
    assert_same(got, duck_for(SF), load("incremental_order_load"))


def test_order_stream_in_many_batches_and_replay(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    _split_by_month(f"{ODD}/staged_orders.parquet", "load_date", str(feed))
    state = str(tmp_path / "state")
    got = orders.incremental_order_load(spark, ODD, state_dir=state, feed_dir=str(feed), files_per_batch=1)
    assert_same(got, duck_for(ODD), load("incremental_order_load"))
    again = orders.incremental_order_load(spark, ODD, state_dir=state, feed_dir=str(feed))
    assert_same(again, duck_for(ODD), load("incremental_order_load"))
    quarantined = spark.read.parquet(f"{state}/quarantine").count()
    invalid = with_broken_rules(spark.read.parquet(f"{ODD}/staged_orders.parquet"), staged_rules())
    assert quarantined == invalid.where(F.size("broken_rules") > 0).count()


def test_claim_totals_stream_equals_batch(spark, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    _split_by_month(f"{ODD}/claim_txn.parquet", "posted_at", str(feed))
    got = claims.monthly_claim_totals_stream(spark, ODD, state_dir=str(tmp_path / "s"), feed_dir=str(feed), files_per_batch=3)
    assert_same(got, duck_for(ODD), load("monthly_claim_totals_stream"))


def test_claim_totals_stream_registered_form(spark, tmp_path):
    assert_same(claims.monthly_claim_totals_stream(spark, SF, state_dir=str(tmp_path / "s")), duck_for(SF),
                load("monthly_claim_totals_stream"))


def test_incremental_refresh_equals_full_recompute(spark, tmp_path):
    state = str(tmp_path / "rollup")
    for cut in (dt.datetime(2025, 9, 1), dt.datetime(2026, 3, 1), None):
        out = claims.claim_incremental_refresh(spark, ODD, state_dir=state, posted_through=cut)
    assert_same(out, duck_for(ODD), load("claim_incremental_refresh"))
    # a rerun with nothing new keeps the stored rollup
    again = claims.claim_incremental_refresh(spark, ODD, state_dir=state)
    assert_same(again, duck_for(ODD), load("claim_incremental_refresh"))


def test_refresh_after_a_stop_between_writes_merges_once(spark, tmp_path):
    state = str(tmp_path / "rollup")
    claims.claim_incremental_refresh(spark, ODD, state_dir=state, posted_through=dt.datetime(2025, 9, 1))
    # a later run that stopped after writing its changes but before its watermark: made-up leftover rows
    leftover = spark.read.parquet(f"{state}/changes/v=000000000000").limit(5)
    leftover.write.mode("overwrite").parquet(f"{state}/changes/v=000000000001")
    out = claims.claim_incremental_refresh(spark, ODD, state_dir=state)
    assert_same(out, duck_for(ODD), load("claim_incremental_refresh"))


def _as_folders(spark, source, target, *split):
    """The same tables, those in ``split`` stored as folders of several part files."""
    for name in ("staged_orders", "claim_txn", "patient_xwalk", "facility_xwalk", "code_ref", "dim_patient",
                 "dim_location", "dim_procedure"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        (df.repartition(5) if name in split else df.coalesce(1)).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    folder = _as_folders(spark, ODD, tmp_path / "tables", "staged_orders", "claim_txn")
    state = tmp_path / "orders"
    got = orders.incremental_order_load(spark, folder, state_dir=str(state), files_per_batch=2)
    assert_same(got, duck_for(ODD), load("incremental_order_load"))
    totals = claims.monthly_claim_totals_stream(spark, folder, state_dir=str(tmp_path / "claims"), files_per_batch=2)
    assert_same(totals, duck_for(ODD), load("monthly_claim_totals_stream"))
    # the metrics of every load date equal those computed for that date alone
    stored = metrics_table(spark, folder, f"{state}/quality_metrics").read()
    days = sorted(r[0] for r in stored.select("metric_date").distinct().collect())
    for day in (days[0], days[len(days) // 2], days[-1]):
        want = daily_quality_metrics(spark, ODD, report_date=day, output_dir=str(tmp_path / "metrics"))
        assert spark_rows(stored.where(F.col("metric_date") == day).select(*want.columns)) == spark_rows(want)


def test_missing_feed_is_an_error(spark, tmp_path):
    for job in (orders.incremental_order_load, claims.monthly_claim_totals_stream):
        with pytest.raises(FileNotFoundError):
            job(spark, str(tmp_path / "nowhere"), state_dir=str(tmp_path / "state"))


def test_refresh_follows_a_moving_report_date_and_late_rows(spark, tmp_path):
    folder, state = _as_folders(spark, SMALL, tmp_path / "tables"), str(tmp_path / "state")
    late = spark.read.parquet(f"{SMALL}/claim_txn.parquet").where("txn_id % 3 = 0")
    for k, day in enumerate((dt.datetime(2026, 1, 1), dt.datetime(2026, 4, 1), dt.datetime(2026, 7, 1, 12))):
        if k == 1:  # made-up late arrivals, with and without a posting time
            rows = late.withColumn("txn_id", F.col("txn_id") + 10_000_000).withColumn(
                "posted_at", F.when(F.col("txn_id") % 2 == 0, F.lit("2026-12-01").cast("timestamp_ntz"))).withColumn(
                "service_date", F.date_add("service_date", 30))
            rows.write.mode("append").parquet(f"{folder}/claim_txn.parquet")
        got = claims.claim_incremental_refresh(spark, folder, as_of=day, state_dir=state)
        assert spark_rows(got) == spark_rows(patient_claim_rollup(spark, folder, as_of=day))


def test_refresh_after_a_load_without_posting_times(spark, tmp_path):
    folder, state = _as_folders(spark, SMALL, tmp_path / "tables"), str(tmp_path / "state")
    claims.claim_incremental_refresh(spark, folder, state_dir=state, posted_through=dt.datetime(1990, 1, 1))
    got = claims.claim_incremental_refresh(spark, folder, state_dir=state)
    assert spark_rows(got) == spark_rows(patient_claim_rollup(spark, folder))


@pytest.mark.parametrize("folder", [SF, ODD])
def test_metrics_by_load_day(spark, folder, tmp_path):
    got = orders.quality_metrics_by_load_day(spark, folder, state_dir=str(tmp_path / "state"))
    assert_same(got, duck_for(folder), load("quality_metrics_by_load_day"))


def test_metrics_of_many_loads_with_late_rows_and_a_replay(spark, tmp_path):
    feed, state = tmp_path / "feed", tmp_path / "state"
    table = spark.read.parquet(f"{ODD}/staged_orders.parquet")
    for part in range(3):  # every load has rows of all days
        table.where(F.pmod(F.hash("order_id", "quantity"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(str(feed))
        got = orders.quality_metrics_by_load_day(spark, ODD, state_dir=str(state), feed_dir=str(feed))
    assert_same(got, duck_for(ODD), load("quality_metrics_by_load_day"))
    # a stop after the last batch was stored, before the stream noted it
    for name in ("2", ".2.crc"):
        (state / "checkpoint" / "commits" / name).unlink(missing_ok=True)
    again = orders.quality_metrics_by_load_day(spark, ODD, state_dir=str(state), feed_dir=str(feed))
    assert_same(again, duck_for(ODD), load("quality_metrics_by_load_day"))


def test_metrics_are_complete_after_a_stop_before_they_were_published(spark, tmp_path, monkeypatch):
    state = str(tmp_path / "state")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(orders, "publish_metrics", stop)
        with pytest.raises(RuntimeError):
            orders.incremental_order_load(spark, SMALL, state_dir=state)
    table = metrics_table(spark, SMALL, f"{state}/quality_metrics")
    assert table.read() is None
    got = orders.incremental_order_load(spark, SMALL, state_dir=state)
    assert_same(got, duck_for(SMALL), load("incremental_order_load"))
    want = orders.quality_metrics_by_load_day(spark, SMALL, state_dir=str(tmp_path / "other"))
    assert spark_rows(table.read().select("metric_date", "metric_name", "metric_value")) == spark_rows(
        want.select("load_day", "metric_name", "since_pct"))
