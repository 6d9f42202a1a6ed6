"""Stored results have a lasting place, and what a job returned stays readable after later calls."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from conftest import ODD, SMALL, spark_rows

from carelens.config import write_new_text
from carelens.plans import loads, quality
from carelens.sources.stored import StoredTable


def test_every_check_adds_its_row(spark):
    table = StoredTable.of_job(spark, "test_results", ODD)
    before = 0 if table.read() is None else table.read().count()
    first, second = (quality.duplicate_crosswalk_check(spark, ODD) for _ in range(2))
    assert spark_rows(first) == spark_rows(second)
    assert table.read().count() == before + 2


def test_metrics_of_several_dates_stay_and_a_rerun_replaces_its_own(spark, tmp_path):
    root = str(tmp_path / "metrics")
    days = [dt.date(2026, 5, 1), dt.date(2026, 6, 1)]
    returned = [quality.daily_quality_metrics(spark, ODD, day, root) for day in days]
    rows = [spark_rows(r) for r in returned]
    again = quality.daily_quality_metrics(spark, SMALL, days[0], root)  # other numbers for the same date
    stored = quality.metrics_table(spark, ODD, root).read()
    assert spark_rows(stored) == sorted(spark_rows(again) + rows[1])
    assert [spark_rows(r) for r in returned] == rows


def test_writers_at_once_and_writers_that_stopped(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t"), key="day")
    rows = [spark.createDataFrame([(k % 3, k), (3 + k, k)], "day int, n int").coalesce(1) for k in range(6)]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(table.write, rows))
    last = max(int(p.name[:12]) for p in (tmp_path / "t" / "manifests").glob("0*.json"))
    write_new_text(spark, f"{table.root}/manifests/{last + 1:012d}.json", '{"0": "half a manif')
    assert sorted(r.day for r in table.read().collect()) == list(range(9))
    table.write(spark.createDataFrame([(0, 99)], "day int, n int"))
    found = {r.day: r.n for r in table.read().collect()}
    assert found[0] == 99 and len(found) == 9 and found[8] == 5
