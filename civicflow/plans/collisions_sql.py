"""Reference SQL (DuckDB dialect) for the collision queries, over ``collision_reports`` and ``zone_shapes``."""

NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def num(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '{NUMBER}') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def count0(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR trim({c}) = '' THEN 0 "
            f"WHEN regexp_matches(trim({c}), '^[+-]?\\d+$') THEN TRY_CAST(trim({c}) AS BIGINT) END")


def slot(n: int) -> str:
    return f"(contributing_factor_vehicle_{n} IS NOT NULL OR vehicle_type_code_{n} IS NOT NULL)"


SLOT_COUNT = " + ".join(f"CAST({slot(n)} AS INTEGER)" for n in range(1, 6))
HIGHEST_SLOT = "greatest(" + ", ".join(f"CASE WHEN {slot(n)} THEN {n} ELSE 0 END" for n in range(1, 6)) + ")"


def parts_differ(outcome: str) -> str:
    total = " + ".join(count0(f"number_of_{p}_{outcome}") for p in ("pedestrians", "cyclist", "motorist"))
    return f"coalesce({count0(f'number_of_persons_{outcome}')} <> ({total}), false)"


ROW_FLAGS = f"""
  {parts_differ('injured')} AS injured,
  {parts_differ('killed')} AS killed,
  ({SLOT_COUNT}) = 0 AS no_vehicle,
  ({SLOT_COUNT}) <> {HIGHEST_SLOT} AS slot_gap"""

ID_ISSUES_CTE = f"""
flags AS (SELECT collision_id, {ROW_FLAGS} FROM collision_reports),
ids AS (
  SELECT collision_id, bool_or(injured) AS injured, bool_or(killed) AS killed, bool_or(no_vehicle) AS no_vehicle,
         count(*) > 1 AS repeated_key, bool_or(slot_gap) AS slot_gap
  FROM flags GROUP BY collision_id
)"""

_ISSUES = ["injured", "killed", "no_vehicle", "repeated_key", "slot_gap"]
_PAIRS = [(a, b) for i, a in enumerate(_ISSUES) for b in _ISSUES[i:]]

COLLISION_ISSUE_REPORT_SQL = f"""
WITH {ID_ISSUES_CTE}
""" + "\nUNION ALL\n".join(
    [f"SELECT '{a}' AS issue_a, '{b}' AS issue_b, count(*) FILTER (WHERE {a} AND {b}) AS collisions FROM ids"
     for a, b in _PAIRS]
    + ["SELECT 'any', 'any', count(*) FILTER (WHERE " + " OR ".join(_ISSUES) + ") FROM ids"]
)

COLLISION_CROSSTAB_SQL = """
WITH c AS (
  SELECT CASE WHEN trim(borough) = '' OR borough IS NULL THEN 'UNKNOWN' ELSE upper(trim(borough)) END AS borough,
         CASE WHEN trim(vehicle_type_code_1) = '' OR vehicle_type_code_1 IS NULL THEN 'UNKNOWN'
              ELSE upper(trim(vehicle_type_code_1)) END AS vehicle_type
  FROM collision_reports
)
SELECT borough, vehicle_type, count(*) AS collisions FROM c GROUP BY 1, 2
UNION ALL SELECT borough, 'All', count(*) FROM c GROUP BY 1
UNION ALL SELECT 'All', vehicle_type, count(*) FROM c GROUP BY 2
UNION ALL SELECT 'All', 'All', count(*) FROM c
"""

COLLISION_GROUP_SIZES_SQL = f"""
SELECT 'rows_per_id' AS kind, CAST(n AS INTEGER) AS size, count(*) AS count
FROM (SELECT collision_id, count(*) AS n FROM collision_reports GROUP BY 1) GROUP BY 2
UNION ALL
SELECT 'vehicles_per_row', CAST({SLOT_COUNT} AS INTEGER), count(*) FROM collision_reports GROUP BY 2
"""

_TYPE = "upper(trim(t))"
VEHICLE_TYPE_COUNTS_SQL = f"""
WITH t AS (
  SELECT unnest([vehicle_type_code_1, vehicle_type_code_2, vehicle_type_code_3, vehicle_type_code_4,
                 vehicle_type_code_5]) AS t FROM collision_reports
),
u AS (SELECT {_TYPE} AS t FROM t WHERE t IS NOT NULL AND trim(t) <> ''),
r1 AS (SELECT CASE WHEN t = '4 DR SEDAN' THEN 'SEDAN' ELSE t END AS t FROM u),
r2 AS (SELECT CASE WHEN t = 'AMBUL' THEN 'AMBULANCE' ELSE t END AS t FROM r1),
r3 AS (SELECT CASE WHEN t = 'BICYCLE' THEN 'BIKE' ELSE t END AS t FROM r2),
r4 AS (SELECT CASE WHEN t = 'FDNY' THEN 'FIRE TRUCK' ELSE t END AS t FROM r3),
r5 AS (SELECT CASE WHEN t = 'FIRE TRUCK' THEN 'FIRETRUCK' ELSE t END AS t FROM r4),
r6 AS (SELECT CASE WHEN t = 'UNK' THEN 'UNKNOWN' ELSE t END AS t FROM r5)
SELECT t AS vehicle_type, count(*) AS slots FROM r6 GROUP BY 1
"""

CRASH_TS = "try_strptime(trim(crash_date) || ' ' || trim(crash_time), '%m/%d/%Y %H:%M')"

CRASH_HOUR_PROFILE_SQL = f"""
WITH t AS (SELECT {CRASH_TS} AS ts, {count0('number_of_persons_injured')} AS inj FROM collision_reports)
SELECT CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS collisions,
       CAST(sum(inj) AS BIGINT) AS persons_injured, sum(inj) / count(*) AS injured_per_collision
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_COLLISION_COUNTS_SQL = f"""
WITH {ID_ISSUES_CTE},
d AS (
  SELECT r.collision_id, CAST(try_strptime(trim(r.crash_date), '%m/%d/%Y') AS DATE) AS d
  FROM collision_reports r
),
w AS (
  SELECT d.collision_id, CAST(d.d + ((7 - isodow(d.d)) % 7) * INTERVAL 1 DAY AS DATE) AS week_ending
  FROM d WHERE d.d IS NOT NULL
),
tagged AS (
  SELECT w.week_ending, coalesce(ids.injured OR ids.killed OR ids.no_vehicle OR ids.repeated_key OR ids.slot_gap, false) AS flag
  FROM w LEFT JOIN ids USING (collision_id)
),
weekly AS (SELECT week_ending, count(*) AS collisions, count(*) FILTER (WHERE flag) AS flagged FROM tagged GROUP BY 1),
spine AS (
  SELECT CAST(unnest(generate_series(min(week_ending), max(week_ending), INTERVAL 7 DAY)) AS DATE) AS week_ending FROM w
)
SELECT spine.week_ending, coalesce(weekly.collisions, 0) AS collisions, coalesce(weekly.flagged, 0) AS flagged
FROM spine LEFT JOIN weekly USING (week_ending)
"""

COORDINATE_HOTSPOTS_SQL = f"""
WITH p AS (
  SELECT CAST(round_even(CAST(trim(latitude) AS DECIMAL(20, 10)), 3) AS DOUBLE) AS lat3,
         CAST(round_even(CAST(trim(longitude) AS DECIMAL(20, 10)), 3) AS DOUBLE) AS lon3
  FROM collision_reports
  WHERE (borough IS NULL OR trim(borough) = '')
    AND {num('latitude')} IS NOT NULL AND {num('longitude')} IS NOT NULL
    AND {num('latitude')} <> 0 AND {num('longitude')} <> 0
),
c AS (SELECT lat3, lon3, count(*) AS rows FROM p GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, lat3, lon3) AS INTEGER) AS rank, lat3, lon3, rows
FROM c ORDER BY rows DESC, lat3, lon3 LIMIT 10
"""


def zone_edges_cte(layer: str, name: str = "zone_edges") -> str:
    """Edges of every ring of every polygon of one layer, with the polygon's index."""
    return f"""
{name} AS (
  SELECT z.zone_id, z.zone_name, z.boro_name, p.pi, r.ring[t.i] AS a, r.ring[t.i + 1] AS b
  FROM zone_shapes z, unnest(z.geometry) WITH ORDINALITY AS p(poly, pi), unnest(p.poly) AS r(ring),
       range(1, len(r.ring)) AS t(i)
  WHERE z.layer = '{layer}'
)"""


def point_hits_cte(points: str, edges: str, x: str, y: str, name: str) -> str:
    """Per (point id, zone): whether inside by even-odd over some polygon, and whether on an edge."""
    cross = (f"CASE WHEN ((e.a.y > p.{y}) <> (e.b.y > p.{y})) AND p.{x} < e.a.x + (p.{y} - e.a.y) * (e.b.x - e.a.x) "
             f"/ (e.b.y - e.a.y) THEN 1 ELSE 0 END")
    on_edge = (f"((e.b.x - e.a.x) * (p.{y} - e.a.y) - (e.b.y - e.a.y) * (p.{x} - e.a.x) = 0 "
               f"AND p.{x} BETWEEN least(e.a.x, e.b.x) AND greatest(e.a.x, e.b.x) "
               f"AND p.{y} BETWEEN least(e.a.y, e.b.y) AND greatest(e.a.y, e.b.y))")
    return f"""
{name}_poly AS (
  SELECT p.rid, e.zone_id, e.pi, sum({cross}) AS crossings, bool_or({on_edge}) AS on_edge
  FROM {points} p JOIN {edges} e ON p.{x} IS NOT NULL AND p.{y} IS NOT NULL
  GROUP BY p.rid, e.zone_id, e.pi
),
{name} AS (
  SELECT rid, zone_id, bool_or(crossings % 2 = 1) AS inside, bool_or(on_edge) AS on_edge
  FROM {name}_poly GROUP BY rid, zone_id
)"""


POINTS_CTE = f"""
pts AS (
  SELECT row_number() OVER () AS rid, *,
         CASE WHEN {num('latitude')} <> 0 AND {num('longitude')} <> 0 THEN {num('latitude')} END AS py,
         CASE WHEN {num('latitude')} <> 0 AND {num('longitude')} <> 0 THEN {num('longitude')} END AS px,
         {num('latitude')} AS lat, {num('longitude')} AS lon
  FROM collision_reports
)"""

COLLISION_ZONE_JOIN_SQL = f"""
WITH {POINTS_CTE}, {zone_edges_cte('nta')}, {point_hits_cte('pts', 'zone_edges', 'px', 'py', 'hits')},
strict AS (SELECT rid, zone_id FROM hits WHERE inside AND NOT on_edge),
zones AS (SELECT zone_id, boro_name FROM zone_shapes WHERE layer = 'nta')
SELECT pts.collision_id, pts.latitude, pts.longitude, strict.zone_id, zones.boro_name
FROM pts LEFT JOIN strict USING (rid) LEFT JOIN zones USING (zone_id)
"""

COORDINATE_CLASSES_SQL = f"""
WITH {POINTS_CTE}, {zone_edges_cte('nta')}, {point_hits_cte('pts', 'zone_edges', 'px', 'py', 'hits')},
matched AS (SELECT DISTINCT rid FROM hits WHERE inside AND NOT on_edge),
c AS (
  SELECT CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing'
              WHEN lat = 0 OR lon = 0 THEN 'zero'
              WHEN NOT (lat BETWEEN 40.4 AND 40.95 AND lon BETWEEN -74.3 AND -73.65) THEN 'outside'
              WHEN rid NOT IN (SELECT rid FROM matched) THEN 'unmatched'
              ELSE 'matched' END AS class
  FROM pts
)
SELECT class, count(*) AS rows, count(*) / (SELECT count(*) FROM collision_reports) AS share FROM c GROUP BY 1
"""

ACCEPTED_COLLISIONS_CTE = f"""
{POINTS_CTE}, {zone_edges_cte('nta', 'nta_edges')}, {zone_edges_cte('zcta', 'zcta_edges')},
{point_hits_cte('pts', 'nta_edges', 'px', 'py', 'nta_hits')},
{point_hits_cte('pts', 'zcta_edges', 'px', 'py', 'zcta_hits')},
nta_in AS (
  SELECT h.rid, z.zone_name AS neighbourhood, z.boro_name AS borough
  FROM nta_hits h JOIN zone_shapes z ON z.layer = 'nta' AND z.zone_id = h.zone_id
  WHERE h.inside AND NOT h.on_edge
),
zcta_in AS (SELECT rid, zone_id AS zip_code FROM zcta_hits WHERE inside AND NOT on_edge),
geo AS (
  SELECT pts.*, nta_in.neighbourhood, nta_in.borough AS detected_borough, zcta_in.zip_code AS detected_zip,
         {ROW_FLAGS.replace('number_of', 'pts.number_of').replace('contributing', 'pts.contributing').replace('vehicle_type_code', 'pts.vehicle_type_code')},
         nta_in.neighbourhood IS NULL AS unmatched
  FROM pts LEFT JOIN nta_in USING (rid) LEFT JOIN zcta_in USING (rid)
),
per_id AS (
  SELECT collision_id, bool_or(unmatched) OR bool_or(injured) OR bool_or(killed) OR bool_or(no_vehicle)
                       OR count(*) > 1 OR bool_or(slot_gap) AS rejected
  FROM geo GROUP BY collision_id
),
accepted AS (
  SELECT collision_id, {CRASH_TS} AS crash_ts, lat AS latitude, lon AS longitude, detected_zip AS zip_code,
         neighbourhood, detected_borough AS borough,
         {count0('number_of_persons_injured')} AS persons_injured,
         {count0('number_of_persons_killed')} AS persons_killed,
         trim(zip_code) AS reported_zip, trim(borough) AS reported_borough
  FROM geo WHERE collision_id IN (SELECT collision_id FROM per_id WHERE NOT rejected)
)"""

COLLISION_TABLES_SQL = f"""
WITH {ACCEPTED_COLLISIONS_CTE}
SELECT * FROM accepted
"""

DAILY_CASUALTIES_SQL = f"""
WITH {ACCEPTED_COLLISIONS_CTE}
SELECT CAST(crash_ts AS DATE) AS crash_date, count(*) AS collisions, CAST(sum(persons_injured) AS BIGINT) AS persons_injured,
       CAST(sum(persons_killed) AS BIGINT) AS persons_killed
FROM accepted WHERE crash_ts IS NOT NULL GROUP BY 1 HAVING sum(persons_injured) > 0
"""

COLUMN_PROFILE_SQL_TEMPLATE = """
SELECT {position} AS position, '{name}' AS column_name, count(*) FILTER (WHERE "{name}" IS NULL) AS null_count,
       count(*) FILTER (WHERE "{name}" IS NULL) / count(*) AS null_share,
       count(DISTINCT "{name}") AS distinct_count, min("{name}") AS min_value, max("{name}") AS max_value,
       CAST(max(length("{name}")) AS INTEGER) AS max_length,
       CASE WHEN count(DISTINCT "{name}") <= 20
            THEN list_sort(list(DISTINCT "{name}") FILTER (WHERE "{name}" IS NOT NULL)) END AS domain
FROM collision_reports
"""

_COLLISION_COLUMNS = [
    "collision_id", "crash_date", "crash_time", "borough", "zip_code", "latitude", "longitude", "on_street_name",
    "cross_street_name", "off_street_name", "number_of_persons_injured", "number_of_persons_killed",
    "number_of_pedestrians_injured", "number_of_pedestrians_killed", "number_of_cyclist_injured",
    "number_of_cyclist_killed", "number_of_motorist_injured", "number_of_motorist_killed",
    "contributing_factor_vehicle_1", "vehicle_type_code_1", "contributing_factor_vehicle_2", "vehicle_type_code_2",
    "contributing_factor_vehicle_3", "vehicle_type_code_3", "contributing_factor_vehicle_4", "vehicle_type_code_4",
    "contributing_factor_vehicle_5", "vehicle_type_code_5",
]

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    COLUMN_PROFILE_SQL_TEMPLATE.format(position=i, name=c) for i, c in enumerate(_COLLISION_COLUMNS, 1))

COLLISION_LOCATION_MISMATCH_SQL = f"""
WITH {POINTS_CTE}, {zone_edges_cte('nta', 'nta_edges')}, {point_hits_cte('pts', 'nta_edges', 'px', 'py', 'nta_hits')},
{zone_edges_cte('zcta', 'zcta_edges')}, {point_hits_cte('pts', 'zcta_edges', 'px', 'py', 'zcta_hits')},
found AS (
  SELECT DISTINCT rid, 'borough' AS field, upper(trim(borough)) AS reported, upper(trim(z.boro_name)) AS detected
  FROM pts JOIN nta_hits h USING (rid) JOIN zone_shapes z ON z.layer = 'nta' AND z.zone_id = h.zone_id
  WHERE h.inside AND NOT h.on_edge
  UNION ALL
  SELECT DISTINCT rid, 'zip_code', regexp_replace(trim(zip_code), '\\.0$', ''), h.zone_id
  FROM pts JOIN zcta_hits h USING (rid) WHERE h.inside AND NOT h.on_edge
)
SELECT field, reported, detected, count(*) AS collisions FROM found
WHERE reported <> '' AND reported <> detected GROUP BY ALL
"""
