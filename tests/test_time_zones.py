"""Wall times become the same instants in every session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicflow.functions.temporal import fixed_offset_to_instant, instant_to_wall, round_to_unit, wall_to_instant


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Kolkata"])
def zoned(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("wall,zone,utc", [
    ("2021-07-01 12:00:00", "America/Chicago", "2021-07-01 17:00:00"),
    ("2021-11-07 01:30:00", "America/New_York", "2021-11-07 06:30:00"),
    ("2021-03-14 02:30:00", "UTC", "2021-03-14 02:30:00"),
    ("1969-12-31 23:00:00.25", "UTC", "1969-12-31 23:00:00.25"),
])
def test_wall_time_to_instant_and_back(zoned, wall, zone, utc):
    w = F.lit(wall).cast("timestamp_ntz")
    instant = F.lit(utc + "Z").cast("timestamp")
    row = zoned.range(1).select(
        wall_to_instant(w, zone) == instant, instant_to_wall(instant, zone) == w,
        fixed_offset_to_instant(F.lit(utc).cast("timestamp_ntz"), 0) == instant).first()
    assert tuple(row) == (True, True, True)


def test_rounding_keeps_wall_time(zoned):
    t = F.lit("2021-03-14 01:59:59.997").cast("timestamp_ntz")
    assert zoned.range(1).select(round_to_unit(t, 3600).cast("string")).first()[0] == "2021-03-14 02:00:00"
