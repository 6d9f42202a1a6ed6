"""Results must not depend on the session time zone: every timestamp is zone-free."""

import pytest
from conftest import ODD

from carelens.plans import  quality
from carelens.plans.sql import load


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_test_date_keeps_the_wall_clock_time(new_york, tmp_path):
    row = quality.duplicate_crosswalk_check(new_york, ODD, output_dir=str(tmp_path / "t")).first()
    assert str(row.test_date) == "2026-07-01 12:00:00"
