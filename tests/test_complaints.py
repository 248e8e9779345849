"""Complaint jobs against reference SQL, plus the date and id repair rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicflow.functions.temporal import combine_date_time, midnight_as_zero, repair_century
from civicflow.plans import complaints, complaints_sql

ORACLE_CASES = [
    (complaints.complaint_borough_counts, complaints_sql.COMPLAINT_BOROUGH_COUNTS_SQL),
    (complaints.complaint_top_offense_trend, complaints_sql.COMPLAINT_TOP_OFFENSE_TREND_SQL),
    (complaints.complaint_key_check, complaints_sql.COMPLAINT_KEY_CHECK_SQL),
    (complaints.complaint_tables, complaints_sql.COMPLAINT_TABLES_SQL),
    (complaints.complaint_code_lookup, complaints_sql.COMPLAINT_CODE_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, sf001, duck, same_rows, job, sql):
    same_rows(job(spark, sf001), duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_odd_rows_match_reference_sql(spark, odd, duck, same_rows, job, sql):
    same_rows(job(spark, odd), duck(odd).execute(sql).fetchall())


def test_century_and_midnight_repairs(spark):
    df = spark.createDataFrame([("01/02/1015", "24:00:00"), ("12/31/2020", "23:59:00")], "d string, t string")
    out = df.select(repair_century("d").alias("d"),
                    combine_date_time(repair_century("d"), midnight_as_zero("t"), "MM/dd/yyyy", "HH:mm:ss").alias("ts")
                    ).collect()
    assert out[0].d == "01/02/2015"
    assert str(out[0].ts) == "2015-01-02 00:00:00"
    assert str(out[1].ts) == "2020-12-31 23:59:00"


def test_repeated_ids_are_all_dropped(spark):
    cols = ["cmplnt_num"] + [c for c in spark.read.parquet(
        __import__("os").path.join(__import__("os").environ["TEST_DATA_DIR"], "sf0.001", "complaint_reports.parquet")
    ).columns if c != "cmplnt_num"]
    rest = (None,) * (len(cols) - 1)
    rows = [("1.0",) + rest, ("1",) + rest, ("0001",) + rest, ("2-0",) + rest, ("x",) + rest]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = [r.cmplnt_num for r in complaints.repaired_complaints(df).select("cmplnt_num").collect()]
    # '1.0' reads as 10 (only digits kept); '1' and '0001' are the same number, so both go
    assert sorted(got) == [10, 20]
    assert df.select(complaints.complaint_id().alias("i")).filter(F.col("i").isNull()).count() == 1
