"""Reference SQL (DuckDB dialect) for the weather queries and the trip-weather join."""

from civicflow.plans.collisions_sql import num

MEASURES = (
    "hourly_dry_bulb_temperature", "hourly_dew_point_temperature", "hourly_wet_bulb_temperature",
    "hourly_relative_humidity", "hourly_precipitation", "hourly_sea_level_pressure", "hourly_station_pressure",
    "hourly_altimeter_setting", "hourly_wind_speed", "hourly_wind_gust_speed", "hourly_wind_direction",
    "hourly_visibility",
)


def measure(c: str, trace_zero: bool = False) -> str:
    v = f"trim({c})"
    trace = "0.0" if trace_zero else "NULL"
    return (f"CASE WHEN {c} IS NULL OR {v} = '' OR {v} = 'VRB' OR {v} = '*' OR ends_with({v}, 's') THEN NULL "
            f"WHEN {v} = 'T' THEN {trace} ELSE {num(f'regexp_replace({v}, ' + chr(39) + 'V$' + chr(39) + ', ' + chr(39) + chr(39) + ')')} END")


OBSERVATIONS_CTE = f"""
wraw AS (SELECT row_number() OVER () AS _pos, * FROM weather_reports),
wr AS (
  SELECT *, trim(report_type) AS rt, try_strptime(trim(date), '%Y-%m-%dT%H:%M:%S') AS obs_time_lst FROM wraw
  WHERE trim(report_type) IN ('FM-15', 'FM-16')
),
wd AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station, obs_time_lst, rt ORDER BY source_file, _pos) AS rn
                 FROM wr) WHERE rn = 1
),
obs AS (
  SELECT station, obs_time_lst, rt AS report_type, obs_time_lst + INTERVAL 5 HOUR AS obs_time_utc,
         CAST(timezone('America/New_York', timezone('UTC', obs_time_lst + INTERVAL 5 HOUR)) AS DATE) AS date_local,
         CAST(hour(timezone('America/New_York', timezone('UTC', obs_time_lst + INTERVAL 5 HOUR))) AS INTEGER) AS hour_local,
         round({measure('hourly_dry_bulb_temperature')} * 9 / 5 + 32, 1) AS temp_f,
         round({measure('hourly_precipitation', True)} / 25.4, 3) AS prcp_inches,
         round({measure('hourly_wind_speed')} * 2.23694, 1) AS wind_mph,
         round({measure('hourly_visibility')} / 1.609344, 1) AS visibility_miles,
         CAST(regexp_matches(coalesce(hourly_present_weather_type, ''), 'RA|DZ') AS INTEGER) AS is_raining,
         CAST(regexp_matches(coalesce(hourly_present_weather_type, ''), 'SN|SG|PL|GS') AS INTEGER) AS is_snowing,
         CAST(regexp_matches(coalesce(hourly_present_weather_type, ''), 'FG') AS INTEGER) AS is_foggy,
         CAST(regexp_matches(coalesce(hourly_present_weather_type, ''), 'TS') AS INTEGER) AS is_thunder
  FROM wd
)"""

HOURLY_WEATHER_LOAD_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT * FROM obs
"""

WEATHER_GAPS_SQL = f"""
WITH {OBSERVATIONS_CTE},
t AS (SELECT DISTINCT station, obs_time_lst FROM obs WHERE report_type = 'FM-15' AND obs_time_lst IS NOT NULL),
p AS (SELECT station, obs_time_lst AS gap_start,
             lead(obs_time_lst) OVER (PARTITION BY station ORDER BY obs_time_lst) AS gap_end FROM t)
SELECT station, gap_start, gap_end,
       CAST(floor(date_diff('microsecond', gap_start, gap_end) / 3600000000) AS BIGINT) AS gap_hours
FROM p WHERE gap_end IS NOT NULL AND floor(date_diff('microsecond', gap_start, gap_end) / 3600000000) > 1
"""

_NULL_CELLS = " + ".join(f"CAST(({m} IS NULL OR trim({m}) = '') AS BIGINT)" for m in MEASURES)

WEATHER_COMPLETENESS_SQL = f"""
WITH r AS (
  SELECT station, TRY_CAST(substr(date, 1, 4) AS INTEGER) AS year, date, {_NULL_CELLS} AS nulls
  FROM weather_reports WHERE trim(report_type) = 'FM-15'
),
g AS (SELECT station, year, count(*) AS observations, CAST(sum(nulls) AS BIGINT) AS null_cells, count(DISTINCT date) AS d
      FROM r GROUP BY 1, 2)
SELECT station, year, observations,
       CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784 ELSE 8760 END AS expected,
       abs(observations - CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 8784 ELSE 8760 END) <= 2
         AS complete,
       null_cells, observations - d AS duplicate_times
FROM g
"""

WEATHER_HOURLY_PROFILE_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT station, hour_local, count(*) AS observations, avg(temp_f) AS avg_temp_f, avg(is_raining) AS rain_share
FROM obs GROUP BY 1, 2
"""

WEATHER_DAILY_RESAMPLE_SQL = f"""
WITH {OBSERVATIONS_CTE},
daily AS (
  SELECT station, date_local, count(*) AS observations, max(temp_f) AS max_temp_f, min(temp_f) AS min_temp_f,
         avg(temp_f) AS mean_temp_f, sum(prcp_inches) AS prcp_inches
  FROM obs GROUP BY 1, 2
),
spine AS (
  SELECT station, CAST(unnest(generate_series(min(date_local), max(date_local), INTERVAL 1 DAY)) AS DATE) AS date_local
  FROM obs GROUP BY station
)
SELECT s.station, s.date_local, coalesce(d.observations, 0) AS observations, d.max_temp_f, d.min_temp_f,
       d.mean_temp_f, d.prcp_inches
FROM spine s LEFT JOIN daily d USING (station, date_local)
"""
