"""Spatial table jobs: point-in-polygon joins, bbox filters and polygon overlay.

Spark has no spatial join strategy, so the point-in-polygon join is turned into equi-joins:
every zone is listed under the cells of a grid that fits its size, and each point looks up
its cell in every grid in use. The exact ring test runs only in cells that an edge of the
zone crosses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import geometry as geo
from civicflow.session import new_run_dir

PREDICATES = ("within", "intersects")


def zone_cover(zones: DataFrame, geometry: str = "geometry") -> DataFrame:
    """The grid cells that a zone touches: at most 81, however large or small it is.

    Grids are nested: a cell of ``_level`` n has sides of 4**-n, and each zone uses the grid whose cells are about a
    fifth of its box. ``_inner`` says that the zone covers the whole cell, so that its points need no test; the
    geometry is null there.
    """
    g, box = F.col(geometry), F.col("_box")
    boxed = zones.withColumn("_box", geo.bbox(g)).where("_box.minx is not null")
    extent = F.greatest(box["maxx"] - box["minx"], box["maxy"] - box["miny"], F.lit(1e-9))
    cells = boxed.withColumn("_level", F.floor(F.log(8 / extent) / F.log(F.lit(4.0))).cast("int"))
    side = F.pow(F.lit(4.0), -F.col("_level"))
    for name, axis in (("_cx", "x"), ("_cy", "y")):
        cells = cells.withColumn(name, F.explode(F.sequence(F.floor(box[f"min{axis}"] / side), F.floor(box[f"max{axis}"] / side))))
    # A cell is taken as slightly larger than it is, so that rounding can't hide an edge.
    low_x, low_y = (F.col("_cx") - 1e-6) * side, (F.col("_cy") - 1e-6) * side
    high_x, high_y = low_x + side * (1 + 2e-6), low_y + side * (1 + 2e-6)

    def touches(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        near = ((F.least(a["x"], b["x"]) <= high_x) & (F.greatest(a["x"], b["x"]) >= low_x)
                & (F.least(a["y"], b["y"]) <= high_y) & (F.greatest(a["y"], b["y"]) >= low_y))
        sides = [(b["x"] - a["x"]) * (y - a["y"]) - (b["y"] - a["y"]) * (x - a["x"])
                 for x in (low_x, high_x) for y in (low_y, high_y)]
        return near & (F.least(*sides) <= 0) & (F.greatest(*sides) >= 0)

    edge_in_cell = F.exists(F.flatten(g), lambda ring: F.exists(geo.ring_edges(ring), touches))
    centre = geo.point_in_geometry(g, (F.col("_cx") + 0.5) * side, (F.col("_cy") + 0.5) * side)
    placed = cells.withColumn("_edge", edge_in_cell).withColumn("_inner", ~F.col("_edge") & centre).where("_edge or _inner")
    return placed.withColumn(geometry, F.when(F.col("_edge"), g)).drop("_box", "_edge")


def point_in_polygon_join(points: DataFrame, zones: DataFrame, x: str, y: str, predicate: str = "intersects",
                          how: str = "left", geometry: str = "geometry") -> DataFrame:
    """Join points to the zones that contain them; the result has the zones' columns but their geometry.

    ``within`` excludes the boundary (a point on an edge or in a hole does not match);
    ``intersects`` includes the boundary. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. With ``left``
    every point appears, with null zone columns when nothing matches; a point inside several
    zones gives several rows. Points with a null coordinate never match.

    The cover of the zones is written first, so that Spark knows its size. Each grid in use, two or three
    for zones of like size, is joined by its cells. A cell stands in one row with all its zones, so
    points are neither repeated nor moved twice for a cell where zones overlap.
    """
    if predicate not in PREDICATES:
        raise ValueError(f"predicate must be one of {PREDICATES}")
    spark = points.sparkSession
    path = new_run_dir(spark, "zone-cover")
    names = [c for c in zones.columns if c != geometry]
    held = F.struct("_inner", F.col(geometry).alias("_shape"), F.struct(*names).alias("_zone") if names else F.lit(1).alias("_zone"))
    zone_cover(zones, geometry).groupBy("_level", "_cx", "_cy").agg(F.collect_list(held).alias("_zones")).write.parquet(path)
    cover = spark.read.parquet(path)
    levels = sorted(r[0] for r in cover.select("_level").distinct().collect())
    joined, found = points, [F.array().cast(cover.schema["_zones"].dataType)]
    for n, level in enumerate(levels):
        cells = cover.where(F.col("_level") == level).select(
            F.col("_cx").alias(f"_cx{n}"), F.col("_cy").alias(f"_cy{n}"), F.col("_zones").alias(f"_zones{n}"))
        side = 4.0 ** -level
        joined = joined.join(cells, (F.floor(F.col(x) / side) == F.col(f"_cx{n}")) & (F.floor(F.col(y) / side) == F.col(f"_cy{n}")), "left")
        found.append(F.coalesce(f"_zones{n}", found[0]))
    test = geo.point_strictly_inside if predicate == "within" else geo.point_intersects
    hits = F.filter(F.concat(*found), lambda z: z["_inner"] | test(z["_shape"], F.col(x), F.col(y)))
    if how in ("left_semi", "left_anti"):
        return joined.where((F.size(hits) > 0) == F.lit(how == "left_semi")).select(*points.columns)
    each = F.explode_outer if how == "left" else F.explode
    return joined.select(*points.columns, each(F.transform(hits, lambda z: z["_zone"])).alias("_zone")).select(
        *points.columns, *(F.col("_zone")[c].alias(c) for c in names))


def bbox_within(geometry, minx: float, miny: float, maxx: float, maxy: float) -> Column:
    """The vertex bounding box lies inside the envelope (touching its edges allowed)."""
    b = geo.bbox(geometry)
    return (b["minx"] >= minx) & (b["maxx"] <= maxx) & (b["miny"] >= miny) & (b["maxy"] <= maxy)


def _segments_intersect(e: Column, f: Column) -> Column:
    """Closed segments ``e`` and ``f`` share at least one point."""
    def orient(p, q, r):
        return F.signum((q["x"] - p["x"]) * (r["y"] - p["y"]) - (q["y"] - p["y"]) * (r["x"] - p["x"]))

    def on_seg(p, q, r):
        return (r["x"] >= F.least(p["x"], q["x"])) & (r["x"] <= F.greatest(p["x"], q["x"])) & \
               (r["y"] >= F.least(p["y"], q["y"])) & (r["y"] <= F.greatest(p["y"], q["y"]))

    a, b, c, d = e["a"], e["b"], f["a"], f["b"]
    o1, o2, o3, o4 = orient(a, b, c), orient(a, b, d), orient(c, d, a), orient(c, d, b)
    general = (o1 != o2) & (o3 != o4)
    return general | ((o1 == 0) & on_seg(a, b, c)) | ((o2 == 0) & on_seg(a, b, d)) | \
        ((o3 == 0) & on_seg(c, d, a)) | ((o4 == 0) & on_seg(c, d, b))


def geometry_intersects_polygon(geometry, region: list[tuple[float, float]]) -> Column:
    """The geometry shares at least one point with the simple polygon ``region``.

    True when an edge of one crosses or touches an edge of the other, when a vertex of the
    region lies inside or on the geometry (the region inside a zone), or when a vertex of
    any of its parts lies inside the region (a part inside the region). A region that lies
    wholly in a hole touches nothing.
    """
    g = F.col(geometry) if isinstance(geometry, str) else geometry
    ring = F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y")) for x, y in region])
    region_geom = F.array(F.array(ring))
    region_edges = geo.ring_edges(ring)
    rings = F.flatten(g)
    edge_hit = F.exists(rings, lambda r: F.exists(geo.ring_edges(r), lambda e: F.exists(region_edges, lambda f: _segments_intersect(e, f))))
    rx, ry = region[0]
    region_in_zone = geo.point_intersects(g, F.lit(float(rx)), F.lit(float(ry)))
    first_vertices = F.transform(g, lambda part: F.get(F.get(part, F.lit(0)), F.lit(0)))
    zone_in_region = F.exists(first_vertices, lambda v: geo.point_intersects(region_geom, v["x"], v["y"]))
    return edge_hit | region_in_zone | zone_in_region


# ---------------------------------------------------------------------------------------------
# Overlay by slab decomposition
# ---------------------------------------------------------------------------------------------

def polygon_edges(df: DataFrame, keys: Sequence[str], geometry: str = "geometry", extra: Sequence[str] = ()) -> DataFrame:
    """One row per non-vertical edge: keys, zone id, polygon index, endpoints ordered by x."""
    polys = df.select(*keys, *extra, F.posexplode(geometry).alias("_pi", "_poly"))
    rings = polys.select(*keys, *extra, "_pi", F.explode("_poly").alias("_ring"))
    edges = rings.select(*keys, *extra, "_pi", F.explode(geo.ring_edges(F.col("_ring"))).alias("_e"))
    a, b = F.col("_e.a"), F.col("_e.b")
    left = F.when(a["x"] <= b["x"], a).otherwise(b)
    right = F.when(a["x"] <= b["x"], b).otherwise(a)
    return edges.select(*keys, *extra, "_pi", left["x"].alias("x1"), left["y"].alias("y1"),
                        right["x"].alias("x2"), right["y"].alias("y2")).filter(F.col("x1") < F.col("x2"))


def _edge_tiles(edges: DataFrame, keys: Sequence[str], tiles: int):
    """Each edge listed under every x-tile of its key that its x-range touches."""
    ext = edges.groupBy(*keys).agg(F.min("x1").alias("_kx0"), F.max("x2").alias("_kx1"))
    width = F.greatest((F.col("_kx1") - F.col("_kx0")) / tiles, F.lit(1e-12))
    t = edges.join(ext, list(keys))

    def tile_of(x):
        return F.least(F.floor((x - F.col("_kx0")) / width).cast("long"), F.lit(tiles - 1))

    return t.withColumn("_tile", F.explode(F.sequence(tile_of(F.col("x1")), tile_of(F.col("x2"))))), tile_of


def slab_pieces(edges: DataFrame, keys: Sequence[str], owner: str, role: str, roles: Sequence[str], keep,
                tiles: int = 64) -> DataFrame:
    """Disjoint trapezoids covering the region where ``keep(counts)`` holds, per key.

    ``edges`` has ``keys``, ``owner`` (which shape an edge bounds), ``role`` (which layer it
    belongs to), ``_pi`` (polygon index) and ordered endpoints. The plane of each key is cut
    at every vertex x and at every x where two edges cross; inside a slab no edges cross, so
    sorting them by their height at mid-slab and keeping a running count of how many
    polygons of each role enclose the gap above each edge gives exact coverage. ``keep``
    maps a column of per-role counts (``struct`` named by role values) to a boolean.

    Both joins that pair edges (edge with edge for crossings, edge with slab for spans) are
    equi-joins on the key and an x-tile, so a large key is split into ``tiles`` independent
    pieces of work instead of one quadratic self-join. Returns keys, slab bounds, lower and
    upper segment heights at both slab ends and the area of each piece.
    """
    keys = list(keys)
    tiled, tile_of = _edge_tiles(edges, keys, tiles)
    xs = edges.select(*keys, F.explode(F.array("x1", "x2")).alias("x"))
    cols = ("x1", "y1", "x2", "y2")
    a = tiled.select(*keys, "_tile", *[F.col(c).alias(f"a_{c}") for c in cols])
    b = tiled.select(*keys, "_tile", *[F.col(c).alias(f"b_{c}") for c in cols])
    overlap = (
        (F.col("a_x1") < F.col("b_x2")) & (F.col("b_x1") < F.col("a_x2"))
        & (F.least("a_y1", "a_y2") <= F.greatest("b_y1", "b_y2")) & (F.least("b_y1", "b_y2") <= F.greatest("a_y1", "a_y2"))
    )
    pairs = a.join(b, keys + ["_tile"]).filter(overlap)
    sa = (F.col("a_y2") - F.col("a_y1")) / (F.col("a_x2") - F.col("a_x1"))
    sb = (F.col("b_y2") - F.col("b_y1")) / (F.col("b_x2") - F.col("b_x1"))
    ix = (F.col("b_y1") - F.col("a_y1") + sa * F.col("a_x1") - sb * F.col("b_x1")) / (sa - sb)
    crossings = pairs.filter(sa != sb).select(*keys, ix.alias("x"), "a_x1", "b_x1", "a_x2", "b_x2").filter(
        (F.col("x") > F.greatest("a_x1", "b_x1")) & (F.col("x") < F.least("a_x2", "b_x2"))).select(*keys, "x")
    cuts = xs.unionByName(crossings).distinct()
    w = Window.partitionBy(*keys).orderBy("x")
    slabs = cuts.select(*keys, F.col("x").alias("sx1"), F.lead("x").over(w).alias("sx2")).filter(F.col("sx2").isNotNull())
    ext = tiled.select(*keys, "_kx0", "_kx1").distinct()
    slabs = slabs.join(ext, keys).withColumn("_tile", tile_of(F.col("sx1"))).drop("_kx0", "_kx1")
    spans = tiled.drop("_kx0", "_kx1").join(slabs, keys + ["_tile"]).filter(
        (F.col("x1") <= F.col("sx1")) & (F.col("x2") >= F.col("sx2")))
    slope = (F.col("y2") - F.col("y1")) / (F.col("x2") - F.col("x1"))
    spans = spans.withColumn("yl", F.col("y1") + slope * (F.col("sx1") - F.col("x1")))
    spans = spans.withColumn("yr", F.col("y1") + slope * (F.col("sx2") - F.col("x1")))
    spans = spans.withColumn("ym", (F.col("yl") + F.col("yr")) / 2)
    slab_key = keys + ["sx1", "sx2"]
    order = [F.col("ym"), F.col(owner), F.col("_pi")]
    # parity of each polygon flips at each of its edges; +1 entering, -1 leaving
    wp = Window.partitionBy(*slab_key, role, owner, "_pi").orderBy(*order)
    spans = spans.withColumn("_d", F.when(F.row_number().over(wp) % 2 == 1, F.lit(1)).otherwise(F.lit(-1)))
    ws = Window.partitionBy(*slab_key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for r in roles:
        spans = spans.withColumn(f"_c_{r}", F.sum(F.when(F.col(role) == r, F.col("_d")).otherwise(0)).over(ws))
    counts = F.struct(*[F.col(f"_c_{r}").alias(r) for r in roles])
    wn = Window.partitionBy(*slab_key).orderBy(*order)
    spans = spans.withColumn("_ul", F.lead("yl").over(wn)).withColumn("_ur", F.lead("yr").over(wn))
    pieces = spans.filter(F.col("_ul").isNotNull() & keep(counts))
    width = F.col("sx2") - F.col("sx1")
    area = width * ((F.col("_ul") + F.col("_ur")) / 2 - (F.col("yl") + F.col("yr")) / 2)
    return pieces.select(*keys, "sx1", "sx2", F.col("yl").alias("lower_left"), F.col("yr").alias("lower_right"),
                         F.col("_ul").alias("upper_left"), F.col("_ur").alias("upper_right"), area.alias("area")
                         ).filter(F.col("area") > 0)


def pieces_as_geometry() -> Column:
    """A trapezoid row as a one-polygon geometry (closed ring)."""
    def p(x, y):
        return F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
    ring = F.array(p("sx1", "lower_left"), p("sx2", "lower_right"), p("sx2", "upper_right"), p("sx1", "upper_left"),
                   p("sx1", "lower_left"))
    return F.array(F.array(ring))
