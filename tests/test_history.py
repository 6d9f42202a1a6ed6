"""Time in each order status, past mappings and the compacted order log."""

import datetime as dt

import pytest
from builder import AS_OF, dec, ts, write_tables
from conftest import ODD, SF, assert_same, duck_for, spark_rows
from pyspark.sql import functions as F

from carelens.plans import history
from carelens.plans.sql import load
from carelens.streaming import orders


@pytest.mark.parametrize("folder", [SF, ODD])
@pytest.mark.parametrize("job", [history.order_stage_times, history.crosswalk_at_order_date], ids=lambda j: j.__name__)
def test_matches_reference_sql(spark, job, folder):
    assert_same(job(spark, folder), duck_for(folder), load(job.__name__))


def test_stays_of_hand_made_histories(spark, tmp_path):
    def version(order, day, status, vendor="V1"):
        return {"order_id": order, "load_date": ts(day), "order_status": status, "vendor_id": vendor}

    rows = [version("a", "2024-01-01", "Placed"), version("a", "2024-01-04", "Placed", "V2"),  # sent again, unchanged
            version("a", "2024-01-11", "Sent_to_Vendor"), version("a", "2024-01-12", None), version("a", "2024-01-21", "Placed"),
            version("b", "2024-01-01", "Placed"), version("b", "2024-01-03", "Delivered"), version("b", "2024-01-03", "Delivered"),
            version("c", "2024-03-14 13:00:00", "Placed"), version("c", "2024-03-20", "Denied")]  # the last is after the report
    src = write_tables(spark, tmp_path / "src", staged_orders=rows)
    found = {(r.vendor_id, r.order_status, r.next_status): (r.stays, r.median_days, r.p90_days)
             for r in history.order_stage_times(spark, src, AS_OF).collect()}
    assert found == {("V1", "Placed", "Sent_to_Vendor"): (1, 10, 10), ("V1", "Sent_to_Vendor", "Placed"): (1, 10, 10),
                     ("V1", "Placed", "Delivered"): (1, 2, 2), ("V1", "Placed", None): (2, 27, pytest.approx(48.6))}


def test_mappings_that_end_return_and_overlap(spark, tmp_path):
    """A replay of every version in time order gives the mapping that each order should find."""
    def mapping(billing, day, active=True, confidence="0.90"):
        return {"source_patient_id": "1", "billing_patient_id": billing, "last_updated": ts(day), "active": active,
                "match_confidence": dec(confidence), "match_method": "Manual", "source_mrn": "M1", "billing_mrn": "B", "source_system": "S"}

    versions = [mapping(10, "2024-01-01"), mapping(20, "2024-02-01"), mapping(20, "2024-03-01", False), mapping(30, "2024-03-01", False),
                mapping(10, "2024-04-01", False), mapping(40, "2024-05-01"), mapping(50, "2024-05-01"), mapping(60, "2024-05-01", confidence="0.80"),
                mapping(20, "2024-08-01"), mapping(20, "2024-08-01", False)]
    days = [dt.datetime(2023, 12, 20) + dt.timedelta(hours=36 * k) for k in range(180)] + [v["last_updated"] for v in versions]
    whole = {"patient_id": "1", "mrn": "M1", "facility_id": "1", "provider_id": "1", "order_type": "DMEPOS", "category": "c", "code": "E1",
             "order_status": "Placed", "quantity": 1, "rental_or_purchase": "Rental", "load_date": ts("2025-01-01")}
    src = write_tables(spark, tmp_path / "src", patient_xwalk=versions,
                       staged_orders=[{**whole, "order_id": str(k), "order_date": d} for k, d in enumerate(days)])

    def in_force(day):
        state = {}
        for v in sorted(versions, key=lambda v: (v["last_updated"], v["active"])):
            if v["last_updated"] <= day:
                state[v["billing_patient_id"]] = v
        live = [v for v in state.values() if v["active"]]
        return max(live, key=lambda v: (v["last_updated"], v["match_confidence"], -v["billing_patient_id"]))["billing_patient_id"] if live else None

    found = history.crosswalk_at_order_date(spark, src).collect()
    assert len(found) == len(days)
    assert [(r.order_id, r.billing_patient_id) for r in found if r.billing_patient_id != in_force(r.order_date)] == []


@pytest.mark.parametrize("folder", [SF, ODD])
def test_compaction_keeps_every_readers_result(spark, folder, tmp_path):
    log = orders.order_log_compaction(spark, folder, output_dir=str(tmp_path / "log"))
    assert_same(log, duck_for(folder), load("order_log_compaction"))
    assert_same(orders.latest_valid_rows(log), duck_for(folder), load("incremental_order_load"))
    assert spark_rows(orders.compacted(log)) == spark_rows(log)


def test_loader_reads_the_same_before_during_and_after_compaction(spark, tmp_path):
    feed, state = tmp_path / "feed", str(tmp_path / "state")
    table = spark.read.parquet(f"{ODD}/staged_orders.parquet")
    early = F.col("load_date") < "2026-03-01"

    def run():
        return spark_rows(orders.incremental_order_load(spark, ODD, state_dir=state, feed_dir=str(feed)))

    table.where(early).coalesce(1).write.mode("append").parquet(str(feed))
    before, reader = run(), orders.current_orders(spark, state)
    # a compaction that stopped before it was published: made-up rows that nobody may see
    table.limit(3).write.parquet(f"{state}/compacted/versions/version=stopped")
    orders.compact_orders(spark, state, "2026-01-01")
    assert spark_rows(reader) == before == spark_rows(orders.current_orders(spark, state))
    table.where(~early).coalesce(1).write.mode("append").parquet(str(feed))
    assert_same(spark.createDataFrame(orders.incremental_order_load(spark, ODD, state_dir=state, feed_dir=str(feed)).collect(),
                                      table.schema), duck_for(ODD), load("incremental_order_load"))
    orders.compact_orders(spark, state, "2026-06-01")
    assert_same(orders.current_orders(spark, state), duck_for(ODD), load("incremental_order_load"))
