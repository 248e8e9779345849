"""Collision jobs against reference SQL, and hand-built geometry cases for the spatial join."""

from __future__ import annotations

import pytest

from civicflow.functions.text import recode
from civicflow.operators.spatial import point_in_polygon_join
from civicflow.plans import collisions, collisions_sql

ORACLE_CASES = [
    (collisions.collision_issue_report, collisions_sql.COLLISION_ISSUE_REPORT_SQL),
    (collisions.collision_crosstab, collisions_sql.COLLISION_CROSSTAB_SQL),
    (collisions.collision_group_sizes, collisions_sql.COLLISION_GROUP_SIZES_SQL),
    (collisions.vehicle_type_counts, collisions_sql.VEHICLE_TYPE_COUNTS_SQL),
    (collisions.crash_hour_profile, collisions_sql.CRASH_HOUR_PROFILE_SQL),
    (collisions.weekly_collision_counts, collisions_sql.WEEKLY_COLLISION_COUNTS_SQL),
    (collisions.coordinate_hotspots, collisions_sql.COORDINATE_HOTSPOTS_SQL),
    (collisions.collision_zone_join, collisions_sql.COLLISION_ZONE_JOIN_SQL),
    (collisions.coordinate_classes, collisions_sql.COORDINATE_CLASSES_SQL),
    (collisions.collision_tables, collisions_sql.COLLISION_TABLES_SQL),
    (collisions.daily_casualties, collisions_sql.DAILY_CASUALTIES_SQL),
    (collisions.column_profile, collisions_sql.COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, sf001, duck, same_rows, job, sql):
    same_rows(job(spark, sf001), duck(sf001).execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_odd_rows_match_reference_sql(spark, odd, duck, same_rows, job, sql):
    same_rows(job(spark, odd), duck(odd).execute(sql).fetchall())


def _square(x0, y0, x1, y1):
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


def test_hole_and_boundary(spark):
    zones = spark.createDataFrame([("z", [[_square(0.0, 0.0, 10.0, 10.0), _square(4.0, 4.0, 6.0, 6.0)]])],
                                  "zone_id string, geometry array<array<array<struct<x:double,y:double>>>>")
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 5.0, 5.0), (3, 0.0, 5.0), (4, None, 1.0), (5, 4.0, 5.0)],
                                "id int, x double, y double")
    within = {r.id: r.zone_id for r in point_in_polygon_join(pts, zones, "x", "y", "within", "left").collect()}
    inter = {r.id: r.zone_id for r in point_in_polygon_join(pts, zones, "x", "y", "intersects", "left").collect()}
    assert within == {1: "z", 2: None, 3: None, 4: None, 5: None}
    assert inter == {1: "z", 2: None, 3: "z", 4: None, 5: "z"}


def test_overlapping_zones_multiply_rows(spark):
    zones = spark.createDataFrame([("a", [[_square(0.0, 0.0, 2.0, 2.0)]]), ("b", [[_square(1.0, 1.0, 3.0, 3.0)]])],
                                  "zone_id string, geometry array<array<array<struct<x:double,y:double>>>>")
    pts = spark.createDataFrame([(1, 1.5, 1.5)], "id int, x double, y double")
    got = sorted(r.zone_id for r in point_in_polygon_join(pts, zones, "x", "y", "within", "left").collect())
    assert got == ["a", "b"]


def test_chained_recode(spark):
    df = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "v string")
    got = [r[0] for r in df.select(recode("v", [("a", "b"), ("b", "c")]).alias("v")).collect()]
    assert got == ["c", "c", "z", None]
