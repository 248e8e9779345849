"""GeoJSON feature collections to rows of properties and nested polygon geometry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.geometry import GEOMETRY_TYPE


def scan_geojson(spark: SparkSession, paths: str | Sequence[str], properties: Sequence[str]) -> DataFrame:
    """Read FeatureCollection files (pretty-printed allowed) into one row per feature.

    Coordinates are kept as raw JSON text while the collection is parsed, then typed by the
    geometry's type: a ``Polygon`` becomes a list of one polygon, a ``MultiPolygon`` is
    taken as it is. Properties become columns (strings).
    """
    props = ", ".join(f"{p}: string" for p in properties)
    schema = (f"struct<type: string, features: array<struct<type: string, properties: struct<{props}>, "
              f"geometry: struct<type: string, coordinates: string>>>>")
    text = spark.read.text(paths, wholetext=True)
    fc = text.select(F.from_json("value", schema).alias("fc"))
    feats = fc.select(F.explode("fc.features").alias("f"))
    gtype, coords = F.col("f.geometry.type"), F.col("f.geometry.coordinates")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    single = F.from_json(coords, "array<array<array<double>>>")
    nested = F.when(gtype == "MultiPolygon", multi).when(gtype == "Polygon", F.array(single))
    geom = F.transform(nested, lambda poly: F.transform(
        poly, lambda ring: F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))))
    return feats.select(*[F.col(f"f.properties.{p}").alias(p) for p in properties], geom.cast(GEOMETRY_TYPE).alias("geometry"))
