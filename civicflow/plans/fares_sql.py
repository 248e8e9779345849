"""Reference SQL (DuckDB dialect) for the fare and flight queries."""

FARE_ROUTE_REPORT_SQL = """
WITH f AS (SELECT DISTINCT * FROM market_fares),
g AS (
  SELECT origin, dest, tk_carrier AS carrier,
         sum(CAST(round(passengers * 10000) AS BIGINT) * CAST(round(mkt_fare * 100) AS BIGINT)) AS pf_cents,
         sum(CAST(round(passengers * 10000) AS BIGINT)) AS p_int,
         sum(CASE WHEN mkt_distance <> 0 THEN passengers * mkt_fare / mkt_distance END) AS pm,
         sum(passengers) AS passengers, round(avg(mkt_distance), 0) AS distance
  FROM f WHERE tk_carrier NOT IN ('--', '99') GROUP BY 1, 2, 3
),
r AS (
  SELECT origin, dest, carrier,
         CASE WHEN p_int <> 0 THEN CAST(sign(pf_cents) * ((2 * abs(pf_cents) + 100 * p_int) // (200 * p_int)) AS DOUBLE) END AS fare,
         round(coalesce(pm, 0) / NULLIF(passengers, 0), 3) AS fare_per_mile, passengers, distance
  FROM g
)
SELECT * FROM r WHERE passengers > 20 AND fare > 50 AND fare < 5000
"""

FARE_TOP_ROUTES_SQL = """
WITH f AS (SELECT DISTINCT * FROM market_fares),
g AS (
  SELECT origin, dest, sum(passengers * 10) AS estimated_total_passengers, (sign(sum(CAST(round(mkt_fare * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(mkt_fare * 100) AS BIGINT))) + count(mkt_fare)) // (2 * count(mkt_fare))) / 100.0) AS avg_fare,
         count(*) AS num_tickets
  FROM f WHERE year = 2024 GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY estimated_total_passengers DESC, origin, dest) AS INTEGER) AS rank, *
FROM g ORDER BY estimated_total_passengers DESC, origin, dest LIMIT 10
"""

FARE_CARRIER_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT * FROM market_fares)
SELECT tk_carrier AS carrier, count(*) AS num_tickets, (sign(sum(CAST(round(mkt_fare * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(mkt_fare * 100) AS BIGINT))) + count(mkt_fare)) // (2 * count(mkt_fare))) / 100.0) AS avg_fare,
       round(stddev_samp(mkt_fare), 2) AS fare_stddev, sum(passengers * 10) AS estimated_total_passengers
FROM f WHERE year = 2024 AND quarter = 2 AND mkt_fare > 0 GROUP BY 1 HAVING count(*) > 1000
"""

FARE_AIRPORT_TREND_SQL = """
WITH f AS (SELECT DISTINCT * FROM market_fares)
SELECT year, quarter, count(DISTINCT dest) AS num_destinations, sum(passengers * 10) AS estimated_total_passengers,
       (sign(sum(CAST(round(mkt_fare * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(mkt_fare * 100) AS BIGINT))) + count(mkt_fare)) // (2 * count(mkt_fare))) / 100.0) AS avg_fare
FROM f WHERE origin = 'WXW' GROUP BY 1, 2
"""

FARE_MARKET_CONCENTRATION_SQL = """
WITH f AS (SELECT DISTINCT * FROM market_fares),
g AS (
  SELECT origin, dest, count(DISTINCT tk_carrier) AS num_carriers, sum(passengers * 10) AS total_passengers
  FROM f WHERE year = 2024 GROUP BY 1, 2 HAVING sum(passengers * 10) > 100000
)
SELECT CAST(row_number() OVER (ORDER BY num_carriers, total_passengers DESC, origin, dest) AS INTEGER) AS rank,
       origin, dest, num_carriers, total_passengers, round(total_passengers / num_carriers, 0) AS avg_passengers_per_carrier
FROM g ORDER BY num_carriers, total_passengers DESC, origin, dest LIMIT 20
"""

FARE_AIRPORTS_SQL = """
SELECT origin AS airport, origin_state AS state, origin_state_name AS state_name FROM market_fares
UNION
SELECT dest, dest_state, dest_state_name FROM market_fares
"""

FARE_QUARTER_LOAD_SQL = """
SELECT year, quarter, count(*) AS rows_loaded, true AS newly_loaded
FROM (SELECT DISTINCT * FROM market_fares) GROUP BY 1, 2
"""

_ZONES = {
    "WXW": "America/New_York", "NPK": "America/New_York", "SOQ": "America/Chicago", "KGT": "America/Chicago",
    "XGT": "America/Denver", "HXI": "America/Denver", "WYA": "America/Phoenix", "CEW": "America/Phoenix",
    "SMB": "America/Los_Angeles", "KMW": "America/Los_Angeles", "UAW": "Pacific/Honolulu", "IMT": "Pacific/Honolulu",
    "ZQP": "America/Anchorage", "KOQ": "America/Anchorage",
}
_ZONE_VALUES = ", ".join(f"('{a}', '{z}')" for a, z in _ZONES.items())


def _wall(t: str) -> str:
    v = f"trim({t})"
    padded = f"lpad(regexp_replace({v}, '\\.0+$', ''), 4, '0')"
    hh, mm = f"substr({padded}, 1, 2)", f"substr({padded}, 3, 2)"
    ok = (f"regexp_matches(regexp_replace({v}, '\\.0+$', ''), '^\\d{{1,4}}$') AND CAST({hh} AS INTEGER) <= 24 "
          f"AND CAST({mm} AS INTEGER) < 60 AND NOT ({hh} = '24' AND {mm} <> '00')")
    hm = f"CASE WHEN {hh} = '24' THEN '00' ELSE {hh} END || ':' || {mm}"
    return f"CASE WHEN {ok} THEN try_strptime(strftime(d, '%Y-%m-%d') || ' ' || {hm}, '%Y-%m-%d %H:%M') END"


def _instant(t: str, zone: str) -> str:
    w = _wall(t)
    early = f"timezone('UTC', timezone({zone}, {w}))"
    later = f"({early} + INTERVAL 1 HOUR)"
    return f"CASE WHEN timezone({zone}, timezone('UTC', {later})) = {w} THEN {later} ELSE {early} END"


FLIGHT_LOCAL_TIMES_SQL = f"""
WITH z(airport, zone) AS (VALUES {_ZONE_VALUES}),
f AS (
  SELECT l.*, CAST(coalesce(try_strptime(regexp_extract(trim(fl_date), '^(\\S+)', 1), '%Y-%m-%d'),
                            try_strptime(regexp_extract(trim(fl_date), '^(\\S+)', 1), '%m/%d/%Y')) AS DATE) AS d,
         zo.zone AS dep_zone, zd.zone AS arr_zone
  FROM flight_legs l LEFT JOIN z zo ON zo.airport = l.origin LEFT JOIN z zd ON zd.airport = l.dest
),
t AS (
  SELECT d AS fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest,
         {_instant('crs_dep_time', 'dep_zone')} AS sched_dep,
         {_instant('dep_time', 'dep_zone')} AS dep,
         {_instant('crs_arr_time', 'arr_zone')} AS sched_arr,
         {_instant('arr_time', 'arr_zone')} AS arr
  FROM f
)
SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin, dest, sched_dep, dep,
       CASE WHEN sched_arr < sched_dep THEN sched_arr + INTERVAL 1 DAY ELSE sched_arr END AS sched_arr, arr
FROM t
"""

FLIGHT_PUNCTUALITY_SQL = FLIGHT_LOCAL_TIMES_SQL.replace(
    "AS fl_date, op_unique_carrier", "AS fl_date, TRY_CAST(cancelled AS DOUBLE) = 1 AS off, op_unique_carrier").replace(
    "SELECT fl_date, op_unique_carrier, op_carrier_fl_num, origin", ", local AS (SELECT fl_date, off, op_unique_carrier, origin") + """),
delays AS (
  SELECT op_unique_carrier AS carrier, CAST(date_trunc('month', fl_date) AS DATE) AS month, coalesce(off, false) AS off,
         CASE WHEN NOT coalesce(off, false) THEN (((epoch(dep) - epoch(sched_dep)) / 60 + 720) % 1440 + 1440) % 1440 - 720 END AS departure,
         CASE WHEN NOT coalesce(off, false) THEN (((epoch(arr) - epoch(sched_arr)) / 60 + 720) % 1440 + 1440) % 1440 - 720 END AS arrival
  FROM local WHERE fl_date IS NOT NULL)
SELECT carrier, month, count(*), count(*) FILTER (WHERE off), avg(departure), avg(arrival), avg(CAST(arrival < 15 AS INT))
FROM delays GROUP BY 1, 2
"""

FARE_PAIR_REPORT_SQL = """
WITH f AS (
  SELECT year, quarter, least(origin, dest) AS a1, greatest(origin, dest) AS a2, tk_carrier AS c,
         CAST(sum(passengers) AS DOUBLE) AS p, CAST(sum(passengers * CAST(mkt_fare AS DECIMAL(18, 4))) AS DOUBLE) AS v
  FROM (SELECT DISTINCT * FROM market_fares) WHERE mkt_fare > 0 GROUP BY ALL),
pairs AS (SELECT year, quarter, a1, a2, sum(p) AS p, sum(v) AS v FROM f GROUP BY ALL),
carriers AS (SELECT *, round(v / p, 9) AS fare FROM f WHERE c NOT IN ('--', '99') AND p > 0),
big AS (SELECT DISTINCT ON (year, quarter, a1, a2) * FROM carriers ORDER BY year, quarter, a1, a2, p DESC, c),
low AS (SELECT DISTINCT ON (year, quarter, a1, a2) * FROM carriers ORDER BY year, quarter, a1, a2, fare, c)
SELECT year, quarter, a1, a2, 10 * x.p / days, 10 * x.p / days >= 10, CASE WHEN x.p > 0 THEN x.v / x.p END,
       b.c, 100 * b.p / x.p, b.fare, l.c, 100 * l.p / x.p, l.fare
FROM (SELECT *, date_diff('day', make_date(year, 3 * quarter - 2, 1), make_date(year, 3 * quarter - 2, 1) + INTERVAL 3 MONTH) AS days FROM pairs) x
LEFT JOIN big b USING (year, quarter, a1, a2) LEFT JOIN low l USING (year, quarter, a1, a2)
"""

# Fields of a landed line: quotes around a field are not part of it, and no field holds a comma.
_FILES_CTE = """
parsed AS (
  SELECT source_file, line_number, year, list_transform(string_split(line, ','), lambda f: trim(f, '"')) AS fields
  FROM file_lines WHERE dataset = 'fares'
),
headers AS (SELECT source_file, year, fields AS header FROM parsed WHERE line_number = 1)"""

_FILE_COLUMNS = {
    "ItinID": ("itin_id", "BIGINT"), "MktID": ("mkt_id", "BIGINT"), "MktCoupons": ("mkt_coupons", "INTEGER"),
    "Year": ("year", "INTEGER"), "Quarter": ("quarter", "INTEGER"), "Origin": ("origin", "VARCHAR"),
    "OriginWac": ("origin_wac", "INTEGER"), "Dest": ("dest", "VARCHAR"), "DestWac": ("dest_wac", "INTEGER"),
    "TkCarrier": ("tk_carrier", "VARCHAR"), "Passengers": ("passengers", "DOUBLE"), "MktFare": ("mkt_fare", "DOUBLE"),
    "BulkFare": ("bulk_fare", "DOUBLE"), "MktDistance": ("mkt_distance", "DOUBLE"),
    "NonStopMiles": ("non_stop_miles", "DOUBLE"),
}

FARE_FILE_LOAD_SQL = f"""
WITH {_FILES_CTE},
named AS (
  SELECT source_file, line_number, {", ".join(
      f"nullif(fields[list_position(header, '{name}')], '') AS {column}" for name, (column, _) in _FILE_COLUMNS.items())}
  FROM parsed JOIN headers USING (source_file)
  WHERE line_number > 1 AND len(fields) <= len(header)
)
SELECT source_file, line_number, {", ".join(f"TRY_CAST({c} AS {kind}) AS {c}" for c, kind in _FILE_COLUMNS.values())}
FROM named
WHERE {" AND ".join(f"({c} IS NULL OR " + (f"regexp_matches({c}, '^[+-]?[0-9]+$')" if kind != "DOUBLE"
                                            else f"TRY_CAST({c} AS DOUBLE) IS NOT NULL") + ")"
                    for c, kind in _FILE_COLUMNS.values() if kind != "VARCHAR")}
"""

FARE_SCHEMA_DRIFT_SQL = f"""
WITH {_FILES_CTE},
ranked AS (SELECT *, row_number() OVER (ORDER BY year, source_file) AS file_rank FROM headers),
names AS (
  SELECT source_file, year, file_rank, min(place) AS place,
         CASE WHEN name = '' THEN 'Unnamed: ' || (place - 1) ELSE name END AS column_name
  FROM ranked, unnest(header) WITH ORDINALITY AS h(name, place)
  GROUP BY source_file, year, file_rank, column_name
),
positions AS (
  SELECT column_name, row_number() OVER (ORDER BY min(file_rank * 100000 + place)) AS position, min(file_rank) = 1 AS base
  FROM names GROUP BY column_name
)
SELECT r.source_file, r.year, p.column_name,
       CASE WHEN n.column_name IS NULL THEN 'removed' WHEN p.base THEN 'kept' ELSE 'added' END AS status,
       CAST(p.position AS INTEGER) AS position
FROM ranked r CROSS JOIN positions p
LEFT JOIN names n ON n.source_file = r.source_file AND n.column_name = p.column_name
WHERE p.base OR n.column_name IS NOT NULL
"""
