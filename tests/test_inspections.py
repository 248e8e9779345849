"""Inspection jobs against reference SQL, and the reject-rule and dense-id rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicflow.operators.dedup import dense_ids
from civicflow.plans import inspections, inspections_sql

ORACLE_CASES = [
    (inspections.inspection_tables, inspections_sql.INSPECTION_TABLES_SQL),
    (inspections.inspection_latest_per_restaurant, inspections_sql.INSPECTION_LATEST_PER_RESTAURANT_SQL),
    (inspections.inspection_score_by_cuisine, inspections_sql.INSPECTION_SCORE_BY_CUISINE_SQL),
    (inspections.top_violations, inspections_sql.TOP_VIOLATIONS_SQL),
    (inspections.inspection_panel, inspections_sql.INSPECTION_PANEL_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, sf001, duck, same_rows, job, sql):
    same_rows(job(spark, sf001), duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_odd_rows_match_reference_sql(spark, odd, duck, same_rows, job, sql):
    same_rows(job(spark, odd), duck(odd).execute(sql).fetchall())


def test_score_by_cuisine_with_low_threshold(spark, sf001, duck, same_rows):
    got = inspections.inspection_score_by_cuisine(spark, sf001, min_restaurants=1)
    sql = inspections_sql.INSPECTION_SCORE_BY_CUISINE_SQL.replace(">= 100", ">= 1")
    same_rows(got, duck(sf001).execute(sql).fetchall())


def test_dense_ids_match_global_order(spark):
    df = spark.createDataFrame([(f"{k:03d}", d) for k in range(50) for d in range(k % 4)], "k string, d int")
    got = dense_ids(df, ["k", "d"], "id").orderBy("id").collect()
    assert [r.id for r in got] == list(range(len(got)))
    assert [(r.k, r.d) for r in got] == sorted((r.k, r.d) for r in got)


def test_reject_report_counts_rows(spark, sf001):
    from civicflow.operators import quality
    from civicflow.tables import read_with_position

    raw = read_with_position(spark, sf001, "inspection_rows")
    flagged = quality.flag_rows(inspections.typed_rows(raw), inspections.reject_rules())
    report = quality.reject_totals(flagged, list(inspections.reject_rules())).collect()
    kept, rejected = quality.split_flagged(flagged)
    assert kept.count() + rejected.count() == raw.count()
    assert report[-1].running_removed == rejected.count()


def test_written_tables_pass_checks(spark, sf0001):
    out = inspections.inspection_tables(spark, sf0001)
    assert out.count() > 0
