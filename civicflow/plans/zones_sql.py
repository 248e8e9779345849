"""Reference SQL (DuckDB dialect) for the zone-shape queries."""

RINGS_CTE = """
polys AS (
  SELECT z.layer, z.zone_id, p.poly, p.pi FROM zone_shapes z, unnest(z.geometry) WITH ORDINALITY AS p(poly, pi)
),
rings AS (SELECT layer, zone_id, pi, r.ring, r.ri FROM polys, unnest(poly) WITH ORDINALITY AS r(ring, ri)),
edges AS (
  SELECT layer, zone_id, pi, ri, ring[t.i] AS a, ring[t.i + 1] AS b FROM rings, range(1, len(ring)) AS t(i)
),
ring_sums AS (
  SELECT layer, zone_id, pi, ri, sum(a.x * b.y - b.x * a.y) / 2 AS signed_area,
         sum((a.x + b.x) * (a.x * b.y - b.x * a.y)) AS sx, sum((a.y + b.y) * (a.x * b.y - b.x * a.y)) AS sy
  FROM edges GROUP BY 1, 2, 3, 4
),
weighted AS (
  SELECT layer, zone_id, CASE WHEN ri = 1 THEN 1 ELSE -1 END * abs(signed_area) AS w,
         CASE WHEN ri = 1 THEN 1 ELSE -1 END * sign(signed_area) * sx / 6 AS mx,
         CASE WHEN ri = 1 THEN 1 ELSE -1 END * sign(signed_area) * sy / 6 AS my
  FROM ring_sums
)"""

ZONE_CENTROIDS_SQL = f"""
WITH {RINGS_CTE}
SELECT layer, zone_id, sum(w) AS area, CASE WHEN sum(w) <> 0 THEN sum(mx) / sum(w) END AS cx,
       CASE WHEN sum(w) <> 0 THEN sum(my) / sum(w) END AS cy
FROM weighted GROUP BY 1, 2
"""

REGION_FILTER_INSIDE_SQL = """
WITH v AS (SELECT z.layer, z.zone_id, unnest(flatten(flatten(z.geometry))) AS p FROM zone_shapes z WHERE z.layer = 'tract')
SELECT 'inside' AS mode, layer, zone_id FROM v GROUP BY layer, zone_id
HAVING min(p.x) >= -74.05 AND max(p.x) <= -73.90 AND min(p.y) >= 40.60 AND max(p.y) <= 40.75
"""

_WKT_NUM = "CAST({v} AS VARCHAR)"

GEOMETRY_EXPORT_SQL = """
WITH polys AS (
  SELECT z.layer, z.zone_id, p.poly, p.pi FROM zone_shapes z, unnest(z.geometry) WITH ORDINALITY AS p(poly, pi)
),
rings AS (SELECT layer, zone_id, pi, r.ring, r.ri FROM polys, unnest(poly) WITH ORDINALITY AS r(ring, ri)),
ring_text AS (
  SELECT layer, zone_id, pi, ri,
         '(' || array_to_string(list_transform(ring, lambda v: CAST(v.x AS VARCHAR) || ' ' || CAST(v.y AS VARCHAR)), ', ') || ')' AS t
  FROM rings
),
poly_text AS (
  SELECT layer, zone_id, pi, '(' || string_agg(t, ', ' ORDER BY ri) || ')' AS t FROM ring_text GROUP BY 1, 2, 3
)
SELECT layer, zone_id, 'MULTIPOLYGON (' || string_agg(t, ', ' ORDER BY pi) || ')' AS wkt FROM poly_text GROUP BY 1, 2
"""


def _orient(p: str, q: str, r: str) -> str:
    return f"sign(({q}x - {p}x) * ({r}y - {p}y) - ({q}y - {p}y) * ({r}x - {p}x))"


def _on_segment(p: str, q: str, r: str) -> str:
    return (f"({r}x BETWEEN least({p}x, {q}x) AND greatest({p}x, {q}x) "
            f"AND {r}y BETWEEN least({p}y, {q}y) AND greatest({p}y, {q}y))")


_A, _B, _C, _D = "e.a.", "e.b.", "g.c", "g.d"
_O1, _O2 = _orient(_A, _B, "g.c"), _orient(_A, _B, "g.d")
_O3, _O4 = _orient("g.c", "g.d", _A), _orient("g.c", "g.d", _B)
_SEGMENTS_MEET = (
    f"(({_O1} <> {_O2} AND {_O3} <> {_O4}) OR ({_O1} = 0 AND {_on_segment(_A, _B, 'g.c')}) "
    f"OR ({_O2} = 0 AND {_on_segment(_A, _B, 'g.d')}) OR ({_O3} = 0 AND {_on_segment('g.c', 'g.d', _A)}) "
    f"OR ({_O4} = 0 AND {_on_segment('g.c', 'g.d', _B)}))"
)


def _region_filter_sql() -> str:
    from civicflow.plans.collisions_sql import point_hits_cte, zone_edges_cte

    return f"""
WITH {zone_edges_cte('nta')},
g AS (
  SELECT struct_pack(x := x1, y := y1) AS c, struct_pack(x := x2, y := y2) AS d
  FROM (VALUES (-74.05, 40.60, -73.90, 40.60), (-73.90, 40.60, -73.90, 40.75),
               (-73.90, 40.75, -74.05, 40.75), (-74.05, 40.75, -74.05, 40.60)) AS r(x1, y1, x2, y2)
),
edge_hit AS (
  SELECT DISTINCT e.zone_id FROM zone_edges e, g
  WHERE {_SEGMENTS_MEET.replace('g.cx', 'g.c.x').replace('g.cy', 'g.c.y').replace('g.dx', 'g.d.x').replace('g.dy', 'g.d.y')}
),
zone_in AS (
  SELECT DISTINCT zone_id FROM zone_edges
  WHERE e_ax BETWEEN -74.05 AND -73.90 AND e_ay BETWEEN 40.60 AND 40.75
),
corner AS (SELECT 1 AS rid, -74.05 AS px, 40.60 AS py),
{point_hits_cte('corner', 'zone_edges', 'px', 'py', 'corner_hits')},
region_in AS (SELECT zone_id FROM corner_hits WHERE inside OR on_edge)
SELECT 'intersects' AS mode, 'nta' AS layer, zone_id
FROM (SELECT zone_id FROM edge_hit UNION SELECT zone_id FROM zone_in UNION SELECT zone_id FROM region_in)
"""


REGION_FILTER_INTERSECTS_SQL = _region_filter_sql().replace("e_ax", "a.x").replace("e_ay", "a.y")
REGION_FILTER_SQL = REGION_FILTER_INSIDE_SQL + "\nUNION ALL\n" + REGION_FILTER_INTERSECTS_SQL.replace(
    "WITH ", "SELECT * FROM (WITH ", 1) + ")"
