"""Reference SQL (DuckDB dialect) for the bike trip queries."""

from civicflow.plans.collisions_sql import num
from civicflow.plans.weather_sql import OBSERVATIONS_CTE


def clean(c: str) -> str:
    return f"CASE WHEN trim({c}) IN ('NULL', 'nan', '\\N', '') THEN NULL ELSE trim({c}) END"


def sid(c: str) -> str:
    return f"regexp_replace({clean(c)}, '\\.0$', '')"


def ts(c: str) -> str:
    return f"try_strptime({clean(c)}, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])"


def cnum(c: str) -> str:
    return num(clean(c))


TRIPS_CTE = f"""
trips AS (
  SELECT 'old' AS era, {ts('starttime')} AS start_time, {ts('stoptime')} AS stop_time,
         {sid('start_station_id')} AS start_station_id, {sid('end_station_id')} AS end_station_id,
         {cnum('start_station_latitude')} AS start_station_latitude,
         {cnum('start_station_longitude')} AS start_station_longitude,
         {cnum('end_station_latitude')} AS end_station_latitude, {cnum('end_station_longitude')} AS end_station_longitude,
         {clean('source_file')} AS source_file
  FROM bike_trips WHERE starttime IS NOT NULL
  UNION ALL
  SELECT 'new', {ts('started_at')}, {ts('ended_at')}, {sid('start_station_id')}, {sid('end_station_id')},
         {cnum('start_lat')}, {cnum('start_lng')}, {cnum('end_lat')}, {cnum('end_lng')}, {clean('source_file')}
  FROM bike_trips WHERE starttime IS NULL
)"""

BIKE_TRIP_LOAD_SQL = f"""
WITH {TRIPS_CTE}
SELECT * FROM trips
"""

TRIP_STATION_COUNTS_SQL = f"""
WITH {TRIPS_CTE},
g AS (
  SELECT start_station_id, count(*) AS trips,
         avg(date_diff('microsecond', start_time, stop_time) / 1e6) AS avg_duration_s
  FROM trips WHERE start_station_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_station_id) AS INTEGER) AS rank, * FROM g
ORDER BY trips DESC, start_station_id LIMIT 10
"""

_RANGES = [
    (1, 9999, "1st generation 3-speed"), (10000, 13999, "2nd generation 3-speed"), (14000, 19999, "continuous gear"),
    (20000, 29999, "2nd generation 3-speed"), (30000, 35999, "continuous gear"),
    (36000, 38999, "1st generation electric"), (40000, 44999, "continuous gear"), (50000, 77999, "continuous gear"),
    (78000, 83999, "1st generation electric"), (84000, 87999, "continuous gear"),
]
_MODEL = ("CASE WHEN starts_with(b, 'J9') THEN '2nd generation 3-speed' "
          + " ".join(f"WHEN regexp_matches(b, '^\\d+$') AND TRY_CAST(b AS BIGINT) BETWEEN {lo} AND {hi} THEN '{m}'"
                     for lo, hi, m in _RANGES) + " END")

BIKE_MODEL_LOOKUP_SQL = f"""
WITH b AS (SELECT regexp_replace(trim(bikeid), '\\.0$', '') AS b FROM bike_trips WHERE starttime IS NOT NULL)
SELECT {_MODEL} AS model, count(*) AS trips, count(DISTINCT b) AS bikes FROM b GROUP BY 1
"""

TRIP_WEATHER_JOIN_SQL = f"""
WITH {TRIPS_CTE}, {OBSERVATIONS_CTE},
st AS (SELECT min(station) AS s FROM obs),
hours AS (
  SELECT * FROM (
    SELECT date_local, hour_local, temp_f, prcp_inches, is_raining,
           row_number() OVER (PARTITION BY date_local, hour_local ORDER BY obs_time_utc) AS rn
    FROM obs WHERE report_type = 'FM-15' AND station = (SELECT s FROM st)) WHERE rn = 1
)
SELECT t.start_time, t.start_station_id, t.source_file, h.temp_f, h.prcp_inches, h.is_raining
FROM trips t LEFT JOIN hours h
  ON h.date_local = CAST(t.start_time AS DATE) AND h.hour_local = hour(t.start_time)
"""
