"""Hand-made cases for rules that the landed tables rarely or never touch. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from civicflow.operators.spatial import geometry_intersects_polygon
from civicflow.plans import bonds, collisions, inspections, marketplace, marketplace_sql


def test_pairs_and_candidates_without_a_shared_date(spark):
    day = dt.date(2024, 1, 1)
    series = spark.createDataFrame([("A", day, 1.0), ("B", day + dt.timedelta(1), 2.0)], "cusip string, trade_date date, price double")
    pairs = bonds.pairwise_correlation(series, series.select("cusip").distinct()).collect()
    assert [tuple(r) for r in pairs] == [("A", "B", 0, None)]
    assert {r.cusip: r.similarity for r in bonds.similar_series(series, "A").collect()} == {"A": 1.0, "B": None}


def test_no_violation_without_a_code(spark, sf001):
    assert inspections.inspection_panel(spark, sf001).where("violation_code is null").count() == 0
    assert inspections.top_violations(spark, sf001).where("violation_code is null").count() == 0


def test_second_part_inside_the_region(spark):
    def square(x, y):
        return [[(x, y), (x + 1.0, y), (x + 1.0, y + 1.0), (x, y + 1.0), (x, y)]]

    kind = "id int, geometry array<array<array<struct<x: double, y: double>>>>"
    zones = spark.createDataFrame([(1, [square(50.0, 50.0), square(4.0, 4.0)]), (2, [square(50.0, 50.0)])], kind)
    region = [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)]
    assert [r.id for r in zones.where(geometry_intersects_polygon("geometry", region)).collect()] == [1]


def test_issue_trend_agrees_with_the_rows(spark, sf001):
    rows = collisions.collision_issue_trend(spark, sf001).collect()
    for period, step in (("week", 7), ("month", None)):
        own = sorted((r for r in rows if r.period == period), key=lambda r: r.period_end)
        assert own[0].any_issue and own[-1].any_issue
        top = max(r.any_issue for r in own)
        assert [r.period_end for r in own if r.worst] == [next(r.period_end for r in own if r.any_issue == top)]
        ends = [r.period_end for r in own]
        if step:
            assert all((b - a).days == step for a, b in zip(ends, ends[1:])) and ends[0].weekday() == 6
        else:
            assert all((e + dt.timedelta(1)).day == 1 for e in ends) and len(set(ends)) == len(ends)
    totals = {p: sum(r.any_issue for r in rows if r.period == p) for p in ("week", "month")}
    assert totals["week"] == totals["month"]


@pytest.mark.parametrize("job,sql", [
    (marketplace.marketplace_reward_bands, marketplace_sql.MARKETPLACE_REWARD_BANDS_SQL),
    (marketplace.marketplace_keyword_counts, marketplace_sql.MARKETPLACE_KEYWORD_COUNTS_SQL),
])
def test_marketplace_matches_reference_sql(spark, sf001, duck, same_rows, job, sql):
    engine = duck(sf001)
    engine.execute(f"CREATE OR REPLACE VIEW marketplace_groups AS SELECT * FROM '{sf001}/marketplace_groups.parquet'")
    same_rows(job(spark, sf001), engine.execute(sql).fetchall())
