"""Fare and flight jobs against reference SQL, plus the weighting and overnight rules."""

from __future__ import annotations

import pytest

from civicflow.plans import fares_sql, flights

ORACLE_CASES = [
    (flights.flight_local_times, fares_sql.FLIGHT_LOCAL_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, sf001, duck, same_rows, job, sql):
    same_rows(job(spark, sf001), duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_odd_rows_match_reference_sql(spark, odd, duck, same_rows, job, sql):
    same_rows(job(spark, odd), duck(odd).execute(sql).fetchall())


def test_overnight_arrival_moves_a_day(spark):
    rows = [("2023-03-11", "XX", "1", "WXW", "SMB", "2300", "2300", "0100", "0130", "0.00", "1.00"),
            ("2023-03-11", "XX", "2", "WXW", "SMB", "2400", None, "0100", None, "1.00", "1.00")]
    cols = ("fl_date string, op_unique_carrier string, op_carrier_fl_num string, origin string, dest string, "
            "crs_dep_time string, dep_time string, crs_arr_time string, arr_time string, cancelled string, distance string")
    out = flights.localize_flights(spark.createDataFrame(rows, cols)).orderBy("op_carrier_fl_num").collect()
    assert out[0].sched_arr > out[0].sched_dep and out[0].arr < out[0].sched_arr
    assert str(out[1].sched_dep) == "2023-03-11 05:00:00" and out[1].dep is None
