"""Weather and bike-trip jobs against reference SQL, plus the measurement and time rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.functions.numeric import parse_measurement
from civicflow.functions.temporal import fixed_offset_to_instant, instant_to_wall, wall_to_instant
from civicflow.operators.timeseries import find_gaps
from civicflow.plans import bikes, bikes_sql, weather, weather_sql

ORACLE_CASES = [
    (weather.hourly_weather_load, weather_sql.HOURLY_WEATHER_LOAD_SQL),
    (weather.weather_gaps, weather_sql.WEATHER_GAPS_SQL),
    (weather.weather_completeness, weather_sql.WEATHER_COMPLETENESS_SQL),
    (weather.weather_hourly_profile, weather_sql.WEATHER_HOURLY_PROFILE_SQL),
    (weather.weather_daily_resample, weather_sql.WEATHER_DAILY_RESAMPLE_SQL),
    (bikes.bike_trip_load, bikes_sql.BIKE_TRIP_LOAD_SQL),
    (bikes.trip_station_counts, bikes_sql.TRIP_STATION_COUNTS_SQL),
    (bikes.bike_model_lookup, bikes_sql.BIKE_MODEL_LOOKUP_SQL),
    (bikes.trip_weather_join, bikes_sql.TRIP_WEATHER_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, sf001, duck, same_rows, job, sql):
    same_rows(job(spark, sf001), duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_odd_rows_match_reference_sql(spark, odd, duck, same_rows, job, sql):
    same_rows(job(spark, odd), duck(odd).execute(sql).fetchall())


def test_measurement_markers(spark):
    df = spark.createDataFrame([(" 3.5 ",), ("12V",), ("7s",), ("VRB",), ("",), ("T",), ("*",), ("1d",)], "v string")
    plain = [r[0] for r in df.select(parse_measurement("v")).collect()]
    trace = [r[0] for r in df.select(parse_measurement("v", trace_zero=True)).collect()]
    assert plain == [3.5, 12.0, None, None, None, None, None, None]
    assert trace[5] == 0.0


def test_standard_time_to_local(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 7, 1, 12, 0),)], "t timestamp_ntz")
    utc = fixed_offset_to_instant(F.col("t"), 5)
    r = df.select(utc.alias("u"), instant_to_wall(utc, "America/New_York").alias("l")).first()
    assert r.u == dt.datetime(2024, 7, 1, 17, 0) and r.l == dt.datetime(2024, 7, 1, 13, 0)


def test_repeated_wall_time_uses_standard_time(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 11, 4, 1, 30),), (dt.datetime(2018, 3, 11, 2, 30),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(wall_to_instant("t", "America/New_York")).collect()]
    assert got == [dt.datetime(2018, 11, 4, 6, 30), dt.datetime(2018, 3, 11, 7, 30)]


def test_gaps_across_month_buckets(spark):
    times = [dt.datetime(2021, 1, 31, 22), dt.datetime(2021, 1, 31, 23), dt.datetime(2021, 2, 1, 2), dt.datetime(2021, 2, 1, 3)]
    df = spark.createDataFrame([("s", t) for t in times], "station string, t timestamp_ntz")
    got = [(r.gap_start, r.gap_hours) for r in find_gaps(df, ["station"], "t").collect()]
    assert got == [(dt.datetime(2021, 1, 31, 23), 3)]


def test_bike_models(spark):
    df = spark.createDataFrame([("5",), ("39500",), ("J9123",), ("x",), ("50000",)], "bike_id string")
    assert {r.bike_id: r.model for r in bikes.bike_models(df).collect()} == {
        "5": "1st generation 3-speed", "39500": None, "J9123": "2nd generation 3-speed", "x": None, "50000": "continuous gear"}
