"""Hand-checked cases for the generic operators and column functions."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from civicflow.functions.temporal import parse_hour_ending, round_to_unit, timestamp_from_parts
from civicflow.functions.text import bucketize, json_field, override_by_key
from civicflow.operators import quality, reshape
from civicflow.operators.dedup import dedup_keep_first, drop_ambiguous_keys
from civicflow.operators.ranges import range_lookup
from civicflow.operators.timeseries import as_of_values, forward_fill, running_values


def test_keep_first_and_drop_ambiguous(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (2, "c", 3)], "k int, v string, pos int")
    first = {r.k: r.v for r in dedup_keep_first(df, ["k"], ["pos"]).collect()}
    assert first == {1: "a", 2: "c"}
    assert [r.k for r in drop_ambiguous_keys(df, ["k"]).collect()] == [2]


def test_unpivot_slots_keeps_half_filled(spark):
    df = spark.createDataFrame([("x", "c1", "t1", None, None, None, "t3")],
                               "id string, f1 string, t1 string, f2 string, t2 string, f3 string, t3 string")
    out = reshape.unpivot_groups(df, ["id"], {"cause": ["f1", "f2", "f3"], "vehicle": ["t1", "t2", "t3"]}).collect()
    assert [(r.slot, r.cause, r.vehicle) for r in out] == [(1, "c1", "t1"), (3, None, "t3")]


def test_rank_keywords_and_flows(spark):
    df = spark.createDataFrame([("c", ["a", "b", ""]), ("d", ["b", None])], "city string, items array<string>")
    ranks = [(r.city, r.rank, r._item) for r in reshape.rank_by_position(df, "items", ["city"]).collect()]
    assert ranks[:3] == [("c", 1, "a"), ("c", 2, "b"), ("c", 3, "")]
    assert [(r.keyword, r["count"]) for r in reshape.keyword_counts(df, "items", 1).collect()] == [("b", 2)]
    d = spark.createDataFrame([(3,), (-2,), (None,)], "d int")
    arrived, done = reshape.signed_flows("d")
    assert [tuple(r) for r in d.select(arrived, done).collect()] == [(3, 0), (0, 2), (None, None)]


def test_key_sets(spark):
    a = spark.createDataFrame([(1,), (2,)], "k int")
    b = spark.createDataFrame([(2,), (3,)], "k int")
    ops = reshape.key_set_ops(a, b, ["k"])
    assert sorted(r.k for r in ops["union"].collect()) == [1, 2, 3]
    assert [r.k for r in ops["difference"].collect()] == [1]
    assert [r.k for r in ops["intersection"].collect()] == [2]


def test_bands_override_json(spark):
    df = spark.createDataFrame([(0.0, "x", '{"k": 69}'), (0.5, "y", "{bad"), (3.0, "z", None)],
                               "v double, code string, props string")
    out = df.select(bucketize("v", [1.0, 5.0], ["0-1", "1-5"], zero_label="zero").alias("b"),
                    override_by_key("code", F.lit("keep"), {"y": "changed"}).alias("o"),
                    json_field("props", "$.k").alias("j")).collect()
    assert [tuple(r) for r in out] == [("zero", "keep", "69"), ("0-1", "changed", None), ("1-5", "keep", None)]


def test_hour_ending_rollover_and_parts(spark):
    df = spark.createDataFrame([("12/31/2020 24:00",), ("12/31/2020 10:24",), ("03/14/2021 02:00 DST",)], "t string")
    roll = [r[0] for r in df.select(parse_hour_ending("t")).collect()]
    same = [r[0] for r in df.select(parse_hour_ending("t", rollover=False)).collect()]
    assert roll == [dt.datetime(2021, 1, 1), dt.datetime(2020, 12, 31, 10, 24), dt.datetime(2021, 3, 14, 2, 0)]
    assert same[0] == dt.datetime(2020, 12, 31)
    parts = spark.createDataFrame([(2024, 2, 29, 13, 5), (2023, 2, 29, 0, 0)], "y int, m int, d int, h int, mi int")
    got = [r[0] for r in parts.select(timestamp_from_parts("y", "m", "d", "h", "mi")).collect()]
    assert got == [dt.datetime(2024, 2, 29, 13, 5), None]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 1, 30),), (dt.datetime(2024, 1, 1, 2, 30),)], "t timestamp_ntz")
    assert [r[0].hour for r in ts.select(round_to_unit("t", 3600)).collect()] == [2, 2]


def test_expectations_and_reconcile(spark):
    df = spark.createDataFrame([("A", 10, "X", "X"), ("B", 30, None, "Y"), ("C", None, "Z", "W")],
                               "grade string, score int, reported string, detected string")
    res = {r.check: r for r in quality.expect(df, {
        "band": quality.grade_band_ok("grade", "score"), "score_present": F.col("score").isNotNull()}).collect()}
    assert res["band"].violations == 2 and not res["band"].passed and res["score_present"].violations == 1
    strict = quality.reconcile_fields(df, "reported", "detected", null_is_conflict=True)
    assert [r.conflict for r in strict.collect()] == [False, True, True]
    loose = quality.reconcile_fields(df, "reported", "detected")
    assert [(r.resolved, r.conflict) for r in loose.collect()] == [("X", False), ("Y", False), ("W", True)]
    assert [tuple(r) for r in quality.mismatch_pairs(df, "reported", "detected").collect()] == [("Z", "W", 1)]


def test_flatten_and_year_routing(spark):
    df = spark.createDataFrame([("2021-01-02", (1, (2,)))], "d string, s struct<a: int, b: struct<c: int>>")
    assert reshape.flatten_structs(df).columns == ["d", "s.a", "s.b.c"]
    rows = spark.createDataFrame([("2021-01-02",), ("0000/00/00",), ("",), ("2201-01-01",)], "d string")
    kept, rejected = reshape.route_by_year(rows, "d")
    assert [r.year for r in kept.collect()] == [2021] and rejected.count() == 3


def test_two_stage_mean_and_profile(spark):
    df = spark.createDataFrame([("s", dt.datetime(2024, 1, 1, 1), 10.0), ("s", dt.datetime(2024, 1, 1, 1), 20.0),
                                ("s", dt.datetime(2024, 6, 1, 1), 30.0)], "seg string, t timestamp_ntz, vol double")
    r = reshape.two_stage_mean(df, "seg", "t", "vol", F.year("t")).first()
    assert r.mean_vol == 22.5
    assert reshape.seasonal_profile(df, "t", ["vol"]).first().mean_vol == 20.0


def test_running_values_of_a_key_with_most_rows(spark):
    rows = [("hot" if i % 9 else f"k{i % 5}", (i * 7919) % 1000, None if i % 3 else i, None if i % 4 == 1 else i % 10) for i in range(1000)]
    df = spark.createDataFrame([*rows, (None, 1, 5, 5), (None, 2, None, 1)], "k string, t int, v int, n int")
    want, last, total = {}, {}, {}
    for k, t, v, n in sorted([*rows, (None, 1, 5, 5), (None, 2, None, 1)], key=lambda r: r[1]):
        last[k] = v if v is not None else last.get(k)
        total[k] = total.get(k) if n is None else (total.get(k) or 0) + n
        want[k, t] = last[k], total[k]
    found = running_values(df, ["k"], ["t"], last=["v"], total=["n"]).collect()
    assert len(found) == len(want) and {(r.k, r.t): (r.v, r.n) for r in found} == want
    filled = forward_fill(df, ["k"], ["t"], ["v"], {"v": -1}).collect()
    assert {(r.k, r.t): r.v for r in filled} == {at: -1 if v is None else v for at, (v, _) in want.items()}
    probes = df.where("k is not null").select("k", (F.col("t") + 1).alias("t")).distinct()
    events = {k: sorted((t, v) for q, t, v, _ in rows if q == k and v is not None) for k in last}
    for r in as_of_values(df, probes, ["k"], "t", "v").collect():
        assert r.v == ([0] + [v for t, v in events[r.k] if t <= r.t])[-1]


def test_range_lookup_in_many_ranges(spark):
    ranges = spark.range(100_000).selectExpr("id * 10 as low", "id * 10 + id % 9 as high", "id as name")
    odd = spark.createDataFrame([(-50, 2_000_000, -1), (None, 5, -2), (9, 3, -3), (-2**63, 2**63 - 1, -4)], "low long, high long, name long")
    values = [-51, -50, 0, 1, 15, 11, 999_999, 999_990, 3_000_000, None, 11]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    found = collections.Counter((r.v, r.name) for r in range_lookup(df, "v", ranges.union(odd)).collect())
    expected = collections.Counter()
    for v in values:
        names = [] if v is None else [-4] + [-1] * (-50 <= v <= 2_000_000)
        if v is not None and 0 <= v < 1_000_000 and v % 10 <= v // 10 % 9:
            names.append(v // 10)
        expected.update((v, n) for n in names or [None])
    assert found == expected
    assert [tuple(r) for r in range_lookup(df.limit(1), "v", ranges.where("false")).collect()] == [(-51, None)]
