"""Reference SQL (DuckDB dialect) for the station feed queries, over ``station_snapshots``."""

_LU = "make_timestamp(lu * 1000000)"

ENTRIES_CTE = f"""
s AS (SELECT fetched_at, payload FROM station_snapshots WHERE feed_name = 'station_status'),
p AS (SELECT fetched_at, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM s),
ok AS (
  SELECT fetched_at, TRY_CAST(json_extract(j, '$.last_updated') AS BIGINT) AS lu,
         json_extract(j, '$.data.stations') AS st
  FROM p
  WHERE j IS NOT NULL AND json_type(json_extract(j, '$.data.stations')) = 'ARRAY'
    AND TRY_CAST(json_extract(j, '$.last_updated') AS BIGINT) IS NOT NULL
),
e AS (SELECT fetched_at, lu, u.s, u.i FROM ok, unnest(CAST(st AS JSON[])) WITH ORDINALITY AS u(s, i)),
entries AS (
  SELECT fetched_at, i,
         CAST(timezone('America/New_York', timezone('UTC', {_LU})) AS DATE) AS snapshot_date,
         {_LU} AS last_updated,
         json_extract_string(s, '$.station_id') AS station_id,
         TRY_CAST(json_extract(s, '$.num_bikes_available') AS BIGINT) AS num_bikes_available,
         TRY_CAST(json_extract(s, '$.num_ebikes_available') AS BIGINT) AS num_ebikes_available,
         TRY_CAST(json_extract(s, '$.num_docks_available') AS BIGINT) AS num_docks_available,
         TRY_CAST(json_extract(s, '$.is_renting') AS INTEGER) AS is_renting,
         make_timestamp(TRY_CAST(json_extract(s, '$.last_reported') AS BIGINT) * 1000000) AS last_reported
  FROM e
),
rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY last_updated, station_id ORDER BY fetched_at, i) AS rn FROM entries)
  WHERE rn = 1
)"""

STATION_SNAPSHOT_INGEST_SQL = f"""
WITH {ENTRIES_CTE}
SELECT snapshot_date, last_updated, station_id, num_bikes_available, num_ebikes_available, num_docks_available,
       is_renting, last_reported
FROM rows
"""

STATION_LATEST_SNAPSHOT_SQL = f"""
WITH {ENTRIES_CTE}
SELECT station_id, last_updated, num_bikes_available, num_docks_available FROM rows
WHERE last_updated = (SELECT max(last_updated) FROM rows)
"""

HOURLY_STATION_ROLLUP_SQL = f"""
WITH {ENTRIES_CTE},
timely AS (SELECT * FROM entries WHERE fetched_at <= last_updated + INTERVAL 3 HOUR),
d AS (SELECT DISTINCT ON (last_updated, station_id) last_updated, station_id, num_bikes_available FROM timely)
SELECT station_id, date_trunc('hour', last_updated) AS hour_start, count(*) AS snapshots,
       avg(num_bikes_available) AS avg_bikes, min(num_bikes_available) AS min_bikes, max(num_bikes_available) AS max_bikes
FROM d GROUP BY 1, 2
"""

STATION_BIKE_FLOWS_SQL = f"""
WITH {ENTRIES_CTE},
changes AS (
  SELECT station_id, last_updated,
         num_bikes_available - lag(num_bikes_available) OVER (PARTITION BY station_id ORDER BY last_updated) AS change
  FROM rows WHERE num_bikes_available IS NOT NULL
)
SELECT station_id, date_trunc('hour', last_updated) AS hour_start,
       CAST(coalesce(sum(greatest(-change, 0)) FILTER (WHERE change IS NOT NULL), 0) AS BIGINT) AS bikes_taken,
       CAST(coalesce(sum(greatest(change, 0)) FILTER (WHERE change IS NOT NULL), 0) AS BIGINT) AS bikes_returned
FROM changes GROUP BY 1, 2
"""

STATION_OUTAGES_SQL = f"""
WITH {ENTRIES_CTE},
spans AS (
  SELECT station_id, last_updated AS a, lead(last_updated) OVER (PARTITION BY station_id ORDER BY last_updated) AS b,
         num_bikes_available AS bikes, num_docks_available AS docks
  FROM rows WHERE station_id IS NOT NULL),
days AS (
  SELECT *, unnest(generate_series(date_trunc('day', timezone('America/New_York', timezone('UTC', a))),
                                   timezone('America/New_York', timezone('UTC', b)), INTERVAL 1 DAY)) AS d
  FROM spans WHERE b IS NOT NULL),
parts AS (
  SELECT station_id, CAST(d AS DATE) AS local_date, bikes, docks,
         epoch(least(b, timezone('UTC', timezone('America/New_York', d + INTERVAL 1 DAY))))
         - epoch(greatest(a, timezone('UTC', timezone('America/New_York', d)))) AS s
  FROM days)
SELECT station_id, local_date, CAST(sum(s) AS BIGINT), CAST(coalesce(sum(s) FILTER (WHERE bikes = 0), 0) AS BIGINT),
       CAST(coalesce(sum(s) FILTER (WHERE docks = 0), 0) AS BIGINT)
FROM parts WHERE s > 0 GROUP BY 1, 2
"""
