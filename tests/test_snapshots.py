"""Station feed streaming jobs: reference SQL, stream equals batch, restart adds nothing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from civicflow.streaming import snapshots, snapshots_sql

ORACLE_CASES = [
    (snapshots.station_snapshot_ingest, snapshots_sql.STATION_SNAPSHOT_INGEST_SQL),
    (snapshots.station_latest_snapshot, snapshots_sql.STATION_LATEST_SNAPSHOT_SQL),
    (snapshots.hourly_station_rollup, snapshots_sql.HOURLY_STATION_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, sf001, duck, same_rows, job, sql):
    same_rows(job(spark, sf001), duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_odd_rows_match_reference_sql(spark, odd, duck, same_rows, job, sql):
    same_rows(job(spark, odd), duck(odd).execute(sql).fetchall())


def _doc(last_updated, stations):
    return json.dumps({"last_updated": last_updated, "ttl": 5, "data": {"stations": stations}})


def _landing(spark, path, rows):
    df = spark.createDataFrame(rows, "feed_name string, fetched_at timestamp_ntz, payload string")
    df.coalesce(1).write.mode("append").parquet(path)


def test_late_file_is_dropped_from_rollup(spark):
    t0 = 1615530000
    st = [{"station_id": "a", "num_bikes_available": 3}]
    late = [{"station_id": "a", "num_bikes_available": 9}]
    rows = [("station_status", dt.datetime(2021, 3, 12, 6, 25), _doc(t0, st)),
            ("station_status", dt.datetime(2021, 3, 12, 12, 0), _doc(t0 + 60, late))]
    files = spark.createDataFrame(rows, "feed_name string, fetched_at timestamp_ntz, payload string")
    out = snapshots.hourly_rollup(files).collect()
    assert len(out) == 1 and out[0].snapshots == 1 and out[0].max_bikes == 3
    assert files.filter(F.col("feed_name") == "station_status").count() == 2


def test_rollup_writes_each_hour_once_across_restarts(spark, tmp_path):
    landing, table, cp = (str(tmp_path / n) for n in ("landing", "hours", "cp"))
    start = dt.datetime(2021, 3, 12, tzinfo=dt.timezone.utc)

    def land(hours):
        rows = []
        for minute in range(hours[0] * 60, hours[1] * 60, 20):
            at = start + dt.timedelta(minutes=minute)
            doc = _doc(int(at.timestamp()), [{"station_id": "a", "num_bikes_available": minute % 7}])
            rows += [("station_status", (at + dt.timedelta(minutes=late)).replace(tzinfo=None), doc) for late in (1, 5)]
        _landing(spark, landing, rows)

    for hours in ((0, 5), (5, 9), None):
        if hours:
            land(hours)
        files = spark.read.parquet(landing)
        stream = spark.readStream.schema(files.schema).parquet(landing)
        snapshots.rollup_stream(stream, table, cp).awaitTermination()
        closed = snapshots.closed_hours(files, table)
        held = [r.hour_start for r in closed.collect()]
        assert len(held) == len(set(held))
        both = closed.unionByName(snapshots.open_hours(files, closed)).orderBy("hour_start").collect()
        assert both == snapshots.hourly_rollup(files).orderBy("hour_start").collect()
    assert 4 <= len(held) < len(both) == 9
