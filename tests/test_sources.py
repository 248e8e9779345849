"""Archive, tolerant and projection readers on small files built by the tests."""

from __future__ import annotations

import io
import zipfile

import pytest

from civicflow.functions.projection import LAT_0, LON_0, lonlat_to_state_plane, state_plane_to_lonlat, wkt_point_xy
from civicflow.sources.archives import rows_to_columns, scan_tolerant, scan_zipped_rows


def _zip(files: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in files.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_zipped_members_nested_and_reordered(spark, tmp_path):
    # small made-up fare files: two vintages with reordered headers, a nested archive, an exact copy,
    # another file of the same name with a short row, and OS litter
    inner = _zip({"q2.csv": b"Origin,Year,Fare\nAAA,2022,10.5\n"})
    outer = _zip({"data/q1.csv": b"year,origin,fare\n2022,BBB,7\n2022,CCC,\n",
                  "copy/q1.csv": b"year,origin,fare\n2022,BBB,7\n2022,CCC,\n",
                  "other/q1.csv": b"year,origin,fare\n2023,DDD\n",
                  "__MACOSX/data/._q1.csv": b"junk", "more.zip": inner})
    (tmp_path / "a.zip").write_bytes(outer)
    rows = scan_zipped_rows(spark, str(tmp_path))
    table = rows_to_columns(rows, ["year", "origin", "fare"])
    got = sorted(((r.year, r.origin, r.fare) for r in table.collect()), key=str)
    assert got == [("2022", "AAA", "10.5"), ("2022", "BBB", "7"), ("2022", "CCC", ""), ("2023", "DDD", None)]


def test_tolerant_scan_budget(spark, tmp_path):
    # made-up rows: a quoted newline, a short row and a value that is not a number
    (tmp_path / "t.csv").write_text('id,price,note\n1,2.5,"two\nlines"\n2,abc,x\n3\n')
    good, bad = scan_tolerant(spark, str(tmp_path / "t.csv"), {"id": "int", "price": "double", "note": "string"})
    assert sorted(r.id for r in good.collect()) == [1, 3]
    assert bad.count() == 1
    with pytest.raises(RuntimeError):
        scan_tolerant(spark, str(tmp_path / "t.csv"), {"id": "int", "price": "double"}, max_bad=0)


def test_state_plane_round_trip(spark):
    pts = [(-74.0, LAT_0), (-73.95, 40.75), (-74.2, 40.55)]
    rows = [lonlat_to_state_plane(lon, lat) for lon, lat in pts]
    df = spark.createDataFrame(rows, "x double, y double")
    back = [(r.p.lon, r.p.lat) for r in df.select(state_plane_to_lonlat("x", "y").alias("p")).collect()]
    for (lon, lat), (blon, blat) in zip(pts, back):
        assert blon == pytest.approx(lon, abs=1e-9) and blat == pytest.approx(lat, abs=1e-9)
    assert rows[0][0] == pytest.approx(984250.0, abs=1e-3) and rows[0][1] == pytest.approx(0.0, abs=1e-3)
    assert LON_0 == -74.0


def test_point_text(spark):
    df = spark.createDataFrame([("POINT (985000.5 190000)",), ("LINESTRING (1 2, 3 4)",)], "w string")
    got = [tuple(r.p) for r in df.select(wkt_point_xy("w").alias("p")).collect()]
    assert got == [(985000.5, 190000.0), (None, None)]
