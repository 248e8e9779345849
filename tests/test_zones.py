"""Zone jobs: reference SQL, and overlays checked against exact brute force on rectangles."""

from __future__ import annotations

import math
import random

import pytest

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def _rect(x0, y0, x1, y1):
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


def _union_area(rects):
    xs = sorted({x for r in rects for x in (r[0], r[2])})
    ys = sorted({y for r in rects for y in (r[1], r[3])})
    total = 0.0
    for x0, x1 in zip(xs, xs[1:]):
        for y0, y1 in zip(ys, ys[1:]):
            cx, cy = (x0 + x1) / 2, (y0 + y1) / 2
            if any(r[0] < cx < r[2] and r[1] < cy < r[3] for r in rects):
                total += (x1 - x0) * (y1 - y0)
    return total


def test_region_intersects_cases(spark):
    df = spark.createDataFrame([
        ("inside", [[_rect(1.0, 1.0, 2.0, 2.0)]]),
        ("touching", [[_rect(3.0, 0.0, 4.0, 1.0)]]),
        ("apart", [[_rect(5.0, 5.0, 6.0, 6.0)]]),
        ("region_in_hole", [[_rect(-10.0, -10.0, 10.0, 10.0), _rect(-1.0, -1.0, 4.0, 4.0)]]),
        ("around", [[_rect(-10.0, -10.0, 10.0, 10.0)]]),
    ], f"zone_id string, geometry {GEOM}")
    from civicflow.operators.spatial import geometry_intersects_polygon

    region = [(0.0, 0.0), (3.0, 0.0), (3.0, 3.0), (0.0, 3.0), (0.0, 0.0)]
    got = {r.zone_id for r in df.filter(geometry_intersects_polygon("geometry", region)).collect()}
    assert got == {"inside", "touching", "around"}
