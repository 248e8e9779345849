"""Reference SQL (DuckDB dialect) for the catalog round trips."""

DELIMITED_ROUND_TRIP_SQL = """
SELECT NULLIF(collision_id, '') AS collision_id, NULLIF(crash_date, '') AS crash_date, NULLIF(borough, '') AS borough,
       NULLIF(latitude, '') AS latitude, NULLIF(on_street_name, '') AS on_street_name,
       NULLIF(vehicle_type_code_5, '') AS vehicle_type_code_5
FROM collision_reports
"""

JDBC_ROUND_TRIP_SQL = """
SELECT season_id, team_id, team_abbreviation, team_name, game_id, game_date, matchup, wl, pts, plus_minus FROM game_log
"""

DATASET_FRESHNESS_SQL = """
WITH days AS (
  SELECT 'bond_trades' AS dataset, TRY_CAST(replace(trim(trade_date), '/', '-') AS DATE) AS day FROM bond_trades
  WHERE regexp_matches(trim(trade_date), '^[0-9]{4}.[0-9]{2}.[0-9]{2}$')
  UNION ALL SELECT 'collision_reports', TRY_STRPTIME(crash_date, '%m/%d/%Y') FROM collision_reports
  UNION ALL SELECT 'complaint_reports', TRY_STRPTIME(rpt_dt, '%m/%d/%Y') FROM complaint_reports
  UNION ALL SELECT 'inspection_rows', TRY_STRPTIME(inspection_date, '%m/%d/%Y') FROM inspection_rows
  UNION ALL SELECT 'weather_reports', TRY_CAST(left(date, 10) AS DATE) FROM weather_reports
  UNION ALL SELECT 'station_snapshots', CAST(fetched_at AS DATE) FROM station_snapshots
  UNION ALL SELECT 'bike_trips', TRY_CAST(left(starttime, 10) AS DATE) FROM bike_trips
  UNION ALL SELECT 'bike_trips', TRY_CAST(left(started_at, 10) AS DATE) FROM bike_trips
  UNION ALL SELECT 'flight_legs', coalesce(TRY_STRPTIME(split_part(fl_date, ' ', 1), '%m/%d/%Y'),
                                           TRY_STRPTIME(split_part(fl_date, ' ', 1), '%Y-%m-%d')) FROM flight_legs
  UNION ALL SELECT 'market_fares', last_day(make_date(year, quarter * 3, 1)) FROM market_fares
  UNION ALL SELECT 'game_log', TRY_CAST(game_date AS DATE) FROM game_log
  UNION ALL SELECT 'marketplace_groups', CAST(last_seen AS DATE) FROM marketplace_groups
  UNION ALL
  SELECT 'foot_traffic', TRY_CAST(split_part(line, ',', 3) AS DATE) FROM file_lines
  WHERE dataset = 'foot_traffic' AND line_number > 1
)
SELECT dataset, CAST(max(day) FILTER (WHERE day <= DATE '2024-12-31') AS DATE) AS latest_date,
       coalesce(max(day) FILTER (WHERE day <= DATE '2024-12-31') < DATE '2024-09-01', true) AS stale
FROM days GROUP BY dataset
"""
