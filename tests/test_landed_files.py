"""Jobs on files landed line by line, and other jobs on raw tables, against reference SQL and small cases."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from civicflow.plans import listings
from civicflow.plans import  traffic
from civicflow.streaming import snapshots


def landed(spark, files: dict[str, list[str]]):
    """Made-up files as landed lines; the year is the last part of the file's name."""
    rows = [(name, i, int(name[-4:]), line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "source_file string, line_number long, year int, line string")


def test_listings_are_typed(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/listings.parquet")
    table = listings.typed_listings(raw)
    assert len(table.columns) == 32
    assert table.count() == raw.where("property_id is not null").count()
    assert table.where("current_price < 0 or bedrooms < 0 or days_on_market < 0").isEmpty()
    assert not {r[0] for r in table.select("property_type").distinct().collect()} & set(listings.PROPERTY_TYPES)


def test_traffic_means_weigh_times_alike(spark):
    header = "SegmentID,Yr,M,D,HH,MM,Vol,WktGeom"
    point = "POINT (982279.5 242674.052)"
    lines = landed(spark, {"counts_2022": [header, f"1,2019,2,9,3,45,10,{point}", f"1,2019,2,9,3,45,30,{point}",
                                           f"1,2019,2,9,4,0,60,{point}", f"1,2019,2,30,4,0,99,{point}", "1,2019,2,9,5,0,,"]})
    counts = traffic.traffic_counts(lines)
    assert counts.where("counted_at is null").count() == 1
    assert traffic.segment_means(counts).select("segment_id", "year", "mean_volume").collect() == [(1, 2019, 40.0)]


def test_foot_traffic_has_one_row_per_place_and_week(spark, sf001):
    rows = traffic.foot_traffic_weekly(spark, sf001)
    assert rows.count() == rows.select("placekey", "week_start").distinct().count() > 0


def fields_of(value, names=(), places=()):
    """The fields of a parsed document, one by one."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from fields_of(inner, (*names, name), places)
    elif isinstance(value, list):
        for place, inner in enumerate(value):
            yield from fields_of(inner, names, (*places, place))
    elif value is not None:
        text = str(value).lower() if isinstance(value, bool) else value if isinstance(value, str) else None
        yield ".".join(names), places, text, None if text is not None else float(value)
