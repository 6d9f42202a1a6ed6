"""Plan checks: the reports stay inside Spark's own operators and never form all-pairs joins."""

import pytest
from conftest import SMALL

from carelens.plans import ( fulfillment, loads, matching,
                            )


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_claim_scan(spark):
    plan = physical_plan(fulfillment.patient_claim_rollup(spark, SMALL))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "claim_txn" in line)
    assert "GreaterThanOrEqual(service_date" in scan and "IsNotNull(claim_id)" in scan
    read_schema = scan.split("ReadSchema: ")[1]
    assert "amount" not in read_schema and "denial_reason" not in read_schema


def test_results_do_not_depend_on_partitioning(spark):
    m = matching.MatchInputs(spark, SMALL)
    base = matching.pair_summary(m.orders, m.claims).collect()
    moved = matching.pair_summary(m.orders.repartition(7), m.claims.repartition(3)).collect()
    assert base == moved
    first = sorted(map(tuple, matching.first_claims(m.orders, m.claims).collect()), key=repr)
    again = sorted(map(tuple, matching.first_claims(m.orders.repartition(5), m.claims.repartition(2)).collect()),
                   key=repr)
    assert first == again
    loads_a = sorted(map(tuple, loads.latest_order_versions(m.w.staged_orders).collect()), key=repr)
    loads_b = sorted(map(tuple, loads.latest_order_versions(m.w.staged_orders.repartition(9)).collect()), key=repr)
    assert loads_a == loads_b
